"""Reference SQL (DuckDB dialect) for price windows and valuation spans, written day by day and pair by pair."""

from ledgerline.plans.portfolio_sql import HOLDINGS_CTE, LOT_ENTRY_PRICE_SQL, PRICES_CTE, WITH_DAILY
from ledgerline.plans.sqltext import pct_sql

VALUATION_SPANS_SQL = f"""{WITH_DAILY},
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR closing_price IS DISTINCT FROM lag(closing_price) OVER w THEN 1 ELSE 0 END AS starts
  FROM daily WINDOW w AS (PARTITION BY portfolio, ticker, lot_date ORDER BY date)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY portfolio, ticker, lot_date ORDER BY date) AS span FROM marked)
SELECT portfolio, ticker, lot_date, min(date) AS valid_from, max(date) AS valid_to, any_value(shares) AS shares,
       max(closing_price) AS closing_price, max(portfolio_value) AS portfolio_value,
       CAST(sum(received_dividends) AS DECIMAL(31,2)) AS received_dividends
FROM numbered GROUP BY portfolio, ticker, lot_date, span"""

TRAILING_PRICE_RANGE_SQL = f"""WITH {PRICES_CTE},
p AS (SELECT ticker, date, closing_price FROM prices WHERE closing_price IS NOT NULL),
m AS (
  SELECT a.ticker, a.date, a.closing_price, count(*) AS prices, max(b.closing_price) AS high_close,
         min(b.closing_price) AS low_close, CAST(sum(b.closing_price) * 100 AS HUGEINT) AS cents
  FROM p a JOIN p b ON b.ticker = a.ticker AND b.date BETWEEN a.date - 29 AND a.date GROUP BY ALL)
SELECT ticker, date, closing_price, prices, high_close, low_close,
       CAST(CAST((2 * cents * 100 + prices) // (2 * prices) AS DECIMAL(18,0)) / 10000 AS DECIMAL(14,4)) AS mean_close FROM m"""

PURCHASE_TIMING_SQL = f"""WITH {HOLDINGS_CTE},{PRICES_CTE},
entry AS ({LOT_ENTRY_PRICE_SQL}),
ahead AS (
  SELECT h.portfolio_name, h.ticker, h.lot_date, p.date, p.closing_price AS c
  FROM holdings h JOIN prices p ON p.ticker = h.ticker AND p.date > h.lot_date AND p.closing_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.portfolio_name, h.ticker, h.lot_date ORDER BY p.date) <= 20),
w AS (
  SELECT portfolio_name, ticker, lot_date, count(*) AS prices, max(c) AS best_close, min(c) AS worst_close,
         (list(date ORDER BY c DESC, date))[1] AS best_date, (list(date ORDER BY c, date))[1] AS worst_date
  FROM ahead GROUP BY ALL)
SELECT e.portfolio_name, e.ticker, e.lot_date, e.entry_price, CAST(coalesce(prices, 0) AS INTEGER) AS prices,
       best_close, best_date, worst_close, worst_date,
       {pct_sql('best_close - entry_price', 'entry_price', scale=2, precision=16)} AS best_pct,
       {pct_sql('worst_close - entry_price', 'entry_price', scale=2, precision=16)} AS worst_pct
FROM entry e LEFT JOIN w USING (portfolio_name, ticker, lot_date)"""

DIVIDEND_EVENT_YIELDS_SQL = """
WITH e AS (SELECT DISTINCT ticker, ex_time, amount FROM dividends),
known AS (
  SELECT e.ticker, e.ex_time, q.trade_date, q.close FROM e JOIN quotes q ON q.ticker = e.ticker AND q.received_at < e.ex_time
  QUALIFY row_number() OVER (PARTITION BY e.ticker, e.ex_time, q.trade_date ORDER BY q.received_at DESC) = 1),
last AS (
  SELECT * FROM known WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, ex_time ORDER BY trade_date DESC) = 1)
SELECT e.ticker, e.ex_time, e.amount, l.trade_date AS price_date, l.close AS last_close,
       CASE WHEN l.close <> 0 THEN e.amount / l.close * 100 END AS yield_pct
FROM e LEFT JOIN last l USING (ticker, ex_time)"""
