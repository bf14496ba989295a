"""Reference SQL (DuckDB dialect) for the portfolio jobs, written independently of the Spark plans.

Each constant is a complete query over the landed tables registered as views under their own
names; the tests run it next to the Spark job and compare the rows.
"""

from ledgerline.plans.sqltext import pct_sql

END = "DATE '2024-12-31'"

HOLDINGS_CTE = f"""
lots_n AS (SELECT DISTINCT lot_date, upper(trim(ticker)) AS ticker, shares, name, portfolio_name FROM lots),
lots_k AS (SELECT *, count(*) OVER (PARTITION BY lot_date, ticker, portfolio_name) AS key_rows FROM lots_n),
holdings AS (
  SELECT lot_date, ticker, shares, name, portfolio_name FROM lots_k
  WHERE key_rows = 1 AND lot_date IS NOT NULL AND ticker IS NOT NULL AND shares IS NOT NULL
    AND name IS NOT NULL AND portfolio_name IS NOT NULL
    AND length(ticker) <= 10 AND length(name) <= 50 AND length(portfolio_name) <= 50)"""

PRICES_CTE = """
q_latest AS (
  SELECT ticker, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) AS rn FROM quotes)
  WHERE rn = 1),
div_days AS (
  SELECT ticker, CAST(timezone('America/New_York', ex_time) AS DATE) AS d,
         CAST(sum(round(CAST(amount AS DECIMAL(24,8)), 2)) AS DECIMAL(10,2)) AS amt
  FROM (SELECT DISTINCT ticker, ex_time, amount FROM dividends) GROUP BY 1, 2),
prices AS (
  SELECT q.trade_date AS date, q.ticker,
         CAST(round(CAST(q.close AS DECIMAL(24,8)), 2) AS DECIMAL(10,2)) AS closing_price,
         CAST(coalesce(dd.amt, 0) AS DECIMAL(10,2)) AS dividend_amount
  FROM q_latest q LEFT JOIN div_days dd ON dd.ticker = q.ticker AND dd.d = q.trade_date)"""

FILLED_CTE = f"""
starts AS (SELECT ticker, min(lot_date) AS s FROM holdings GROUP BY ticker),
spine AS (
  SELECT ticker, CAST(unnest(generate_series(s, {END}, INTERVAL 1 DAY)) AS DATE) AS date
  FROM starts WHERE s <= {END}),
filled AS (
  SELECT sp.ticker, sp.date, p.closing_price AS own_close,
         last_value(p.closing_price IGNORE NULLS) OVER (
           PARTITION BY sp.ticker ORDER BY sp.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_price,
         CAST(coalesce(p.dividend_amount, 0) AS DECIMAL(10,2)) AS dividend_amount
  FROM spine sp LEFT JOIN prices p ON p.ticker = sp.ticker AND p.date = sp.date)"""

DAILY_CTE = f"""
lot_days AS (
  SELECT h.*, CAST(unnest(generate_series(h.lot_date, {END}, INTERVAL 1 DAY)) AS DATE) AS date
  FROM holdings h WHERE h.lot_date <= {END}),
daily AS (
  SELECT ld.date, ld.ticker, ld.lot_date, ld.shares, f.closing_price,
         CAST(ld.shares * f.closing_price AS DECIMAL(21,2)) AS portfolio_value,
         CAST(coalesce(ld.shares * f.dividend_amount, 0) AS DECIMAL(21,2)) AS received_dividends,
         ld.name, ld.portfolio_name AS portfolio
  FROM lot_days ld LEFT JOIN filled f ON f.ticker = ld.ticker AND f.date = ld.date)"""

WITH_DAILY = f"WITH {HOLDINGS_CTE},{PRICES_CTE},{FILLED_CTE},{DAILY_CTE}"

LOAD_HOLDINGS_SQL = f"WITH {HOLDINGS_CTE} SELECT * FROM holdings"

HOLDINGS_VIOLATIONS_SQL = f"""
WITH lots_n AS (SELECT DISTINCT lot_date, upper(trim(ticker)) AS ticker, shares, name, portfolio_name FROM lots),
k AS (SELECT *, count(*) OVER (PARTITION BY lot_date, ticker, portfolio_name) AS key_rows FROM lots_n)
SELECT lot_date, ticker, shares, name, portfolio_name, 'null' AS rule, key_rows FROM k
 WHERE lot_date IS NULL OR ticker IS NULL OR shares IS NULL OR name IS NULL OR portfolio_name IS NULL
UNION ALL
SELECT lot_date, ticker, shares, name, portfolio_name, 'length', key_rows FROM k
 WHERE length(ticker) > 10 OR length(name) > 50 OR length(portfolio_name) > 50
UNION ALL
SELECT lot_date, ticker, shares, name, portfolio_name, 'key', key_rows FROM k WHERE key_rows > 1"""

MERGE_PRICE_FEED_SQL = f"WITH {PRICES_CTE} SELECT * FROM prices"

QUOTE_DUPLICATES_SQL = """
SELECT ticker, trade_date, count(*) AS deliveries, count(DISTINCT close) AS distinct_closes,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (list(close ORDER BY received_at DESC))[1] AS latest_close
FROM quotes GROUP BY ticker, trade_date HAVING count(*) > 1"""

QUOTE_GAPS_SQL = """
WITH bounds AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM quotes GROUP BY ticker),
days AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
missing AS (
  SELECT days.ticker, days.d FROM days
  WHERE isodow(days.d) <= 5
    AND NOT EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = days.ticker AND q.trade_date = days.d)),
numbered AS (
  SELECT ticker, d,
         -- weekday ordinal: consecutive weekdays differ by one across a weekend
         (date_diff('day', DATE '1970-01-05', d) // 7) * 5 + (date_diff('day', DATE '1970-01-05', d) % 7) AS wd
  FROM missing),
grp AS (SELECT *, wd - row_number() OVER (PARTITION BY ticker ORDER BY d) AS g FROM numbered)
SELECT ticker, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM grp GROUP BY ticker, g"""

FILLED_DAILY_CLOSES_SQL = f"""WITH {HOLDINGS_CTE},{PRICES_CTE},{FILLED_CTE}
SELECT ticker, date, closing_price,
       CASE WHEN own_close IS NOT NULL THEN false WHEN closing_price IS NOT NULL THEN true END AS filled,
       dividend_amount
FROM filled"""

DAILY_VALUATION_SQL = f"{WITH_DAILY} SELECT * FROM daily"

YEAR_END_VALUE_SQL = f"""{WITH_DAILY},
ranked AS (SELECT *, rank() OVER (PARTITION BY portfolio, ticker, year(date) ORDER BY date DESC) AS rk FROM daily)
SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS year_end_value
FROM ranked WHERE rk = 1 GROUP BY portfolio, year(date)"""

MONTH_END_CTE = """
m_ranked AS (SELECT *, rank() OVER (PARTITION BY portfolio, ticker, year(date), month(date) ORDER BY date DESC) AS rk
             FROM daily),
month_end AS (
  SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS month_end_value
  FROM m_ranked WHERE rk = 1 GROUP BY portfolio, year(date), month(date))"""

YEAR_END_CTE = """
y_ranked AS (SELECT *, rank() OVER (PARTITION BY portfolio, ticker, year(date) ORDER BY date DESC) AS rk FROM daily),
year_end AS (
  SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS year_end_value
  FROM y_ranked WHERE rk = 1 GROUP BY portfolio, year(date))"""

MONTH_END_VALUE_SQL = f"{WITH_DAILY},{MONTH_END_CTE} SELECT * FROM month_end"

ROLLING_MONTH_END_VALUE_SQL = f"""{WITH_DAILY},{MONTH_END_CTE}
SELECT portfolio, year, month, month_end_value,
       CAST(avg(month_end_value) OVER (PARTITION BY portfolio ORDER BY year, month
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_avg_3
FROM month_end"""


def _dividend_summary_sql(by: str) -> str:
    return f"""{WITH_DAILY},
y AS (SELECT {by}, CAST(year(date) AS INTEGER) AS year, CAST(sum(received_dividends) AS DECIMAL(31,2)) AS dividends
      FROM daily GROUP BY {by}, year(date))
SELECT {by}, year, dividends,
       CAST(sum(dividends) OVER (PARTITION BY {by} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total,
       CAST(avg(dividends) OVER (PARTITION BY {by} ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS trailing_avg_3
FROM y"""


DIVIDEND_SUMMARY_SQL = _dividend_summary_sql("portfolio")
TICKER_DIVIDEND_SUMMARY_SQL = _dividend_summary_sql("ticker")

QUARTERLY_RETURNS_SQL = f"""{WITH_DAILY},
fr AS (SELECT *, rank() OVER (PARTITION BY portfolio, year(date), quarter(date) ORDER BY date) AS rk FROM daily),
q AS (SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
             CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS start_value
      FROM fr WHERE rk = 1 GROUP BY 1, 2, 3),
l AS (SELECT *, lead(start_value) OVER (PARTITION BY portfolio ORDER BY year, quarter) AS end_value FROM q)
SELECT portfolio, year, quarter, start_value, end_value,
       {pct_sql('end_value - start_value', 'start_value', scale=2)} AS return_pct,
       CAST(sum(start_value) OVER (PARTITION BY portfolio, year ORDER BY quarter
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_start
FROM l"""

VALUE_CHANGE_SQL = f"""{WITH_DAILY},{MONTH_END_CTE},{YEAR_END_CTE},
both_ AS (
  SELECT portfolio, 'month' AS grain, make_date(year, month, 1) AS period_start, month_end_value AS value FROM month_end
  UNION ALL
  SELECT portfolio, 'year', make_date(year, 1, 1), year_end_value FROM year_end),
l AS (SELECT *, lag(value) OVER (PARTITION BY portfolio, grain ORDER BY period_start) AS previous_value FROM both_)
SELECT portfolio, grain, period_start, value, previous_value,
       CAST(value - previous_value AS DECIMAL(32,2)) AS change,
       {pct_sql('value - previous_value', 'previous_value', scale=2)} AS change_pct
FROM l"""

DIVIDEND_YIELD_SQL = f"""{WITH_DAILY},{YEAR_END_CTE},
dv AS (SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(sum(received_dividends) AS DECIMAL(31,2)) AS dividends
       FROM daily GROUP BY 1, 2)
SELECT dv.portfolio, dv.year, dv.dividends, y.year_end_value,
       {pct_sql('dv.dividends', 'y.year_end_value', scale=2)} AS yield_pct
FROM dv JOIN year_end y ON y.portfolio = dv.portfolio AND y.year = dv.year"""

SECTOR_ALLOCATION_SQL = f"""{WITH_DAILY},
s AS (
  SELECT d.portfolio, coalesce(sec.sector, 'Unknown') AS sector,
         CAST(coalesce(sum(d.portfolio_value), 0) AS DECIMAL(31,2)) AS value
  FROM daily d LEFT JOIN securities sec ON sec.ticker = d.ticker
  WHERE d.date = {END} GROUP BY 1, 2),
t AS (SELECT *, sum(value) OVER (PARTITION BY portfolio) AS total FROM s)
SELECT portfolio, sector, value, {pct_sql('value', 'total', scale=2)} AS share_pct FROM t"""

LARGEST_POSITIONS_SQL = f"""{WITH_DAILY},
p AS (SELECT portfolio, ticker, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS value
      FROM daily WHERE date = {END} GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY portfolio ORDER BY value DESC) AS INTEGER) AS rank
      FROM p WHERE value IS NOT NULL)
SELECT portfolio, ticker, value, rank FROM r WHERE rank <= 3"""

PORTFOLIO_DAILY_TOTALS_SQL = f"""{WITH_DAILY},
t AS (SELECT portfolio, date, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS total_value,
             CAST(sum(received_dividends) AS DECIMAL(31,2)) AS dividends, count(DISTINCT ticker) AS positions
      FROM daily GROUP BY 1, 2),
a AS (SELECT *, sum(total_value) OVER (PARTITION BY date) AS all_value FROM t)
SELECT portfolio, date, total_value, dividends, positions,
       {pct_sql('total_value', 'all_value', places=4, scale=2, precision=14)} AS share_of_all_pct
FROM a"""

PORTFOLIO_VALUE_STATS_SQL = f"""{WITH_DAILY},
t AS (SELECT portfolio, date, CAST(sum(portfolio_value) AS DOUBLE) AS total FROM daily GROUP BY 1, 2)
SELECT portfolio, CAST(year(date) AS INTEGER) AS year, count(total) AS days,
       quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.9) AS p90,
       stddev_pop(total) AS stddev_pop, stddev_samp(total) AS stddev_samp
FROM t GROUP BY 1, 2"""

LOT_ENTRY_PRICE_SQL = f"""WITH {HOLDINGS_CTE},{PRICES_CTE},
m AS (
  SELECT h.portfolio_name, h.ticker, h.lot_date, h.shares,
         (SELECT max(p.date) FROM prices p WHERE p.ticker = h.ticker AND p.date <= h.lot_date
            AND p.closing_price IS NOT NULL) AS price_date
  FROM holdings h)
SELECT m.portfolio_name, m.ticker, m.lot_date, m.shares, m.price_date, p.closing_price AS entry_price,
       CAST(m.shares * p.closing_price AS DECIMAL(21,2)) AS entry_value
FROM m LEFT JOIN prices p ON p.ticker = m.ticker AND p.date = m.price_date"""

UNPRICED_HOLDINGS_SQL = f"""WITH {HOLDINGS_CTE},{PRICES_CTE}
SELECT h.portfolio_name, h.ticker, h.lot_date, h.shares,
       EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = h.ticker) AS ever_quoted
FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.ticker = h.ticker AND p.closing_price IS NOT NULL
                  AND p.date >= h.lot_date AND p.date <= {END})"""

PORTFOLIO_TICKER_LIST_SQL = f"""WITH {HOLDINGS_CTE}
SELECT portfolio_name, string_agg(DISTINCT ticker, ', ' ORDER BY ticker) AS tickers, count(*) AS lots,
       min(lot_date) AS first_lot_date
FROM holdings GROUP BY portfolio_name"""

SECURITY_COVERAGE_SQL = f"""WITH {HOLDINGS_CTE},
t AS (SELECT ticker FROM securities UNION SELECT ticker FROM quotes UNION SELECT ticker FROM holdings)
SELECT t.ticker,
       EXISTS (SELECT 1 FROM securities s WHERE s.ticker = t.ticker) AS in_securities,
       EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = t.ticker) AS quoted,
       EXISTS (SELECT 1 FROM holdings h WHERE h.ticker = t.ticker) AS held,
       (SELECT count(DISTINCT portfolio_name) FROM holdings h WHERE h.ticker = t.ticker) AS portfolios,
       (SELECT min(trade_date) FROM quotes q WHERE q.ticker = t.ticker) AS first_quote,
       (SELECT max(trade_date) FROM quotes q WHERE q.ticker = t.ticker) AS last_quote
FROM t"""

LOT_HOLDING_AGE_SQL = f"""WITH {HOLDINGS_CTE},
a AS (
  SELECT *, (year({END}) - year(lot_date)) * 12 + month({END}) - month(lot_date)
            - CASE WHEN day({END}) < day(lot_date) THEN 1 ELSE 0 END AS tm,
         CASE WHEN day({END}) < day(lot_date) THEN day({END}) - day(lot_date) + day(last_day(lot_date))
              ELSE day({END}) - day(lot_date) END AS dd
  FROM holdings WHERE lot_date <= {END})
SELECT portfolio_name, ticker, lot_date, CAST(tm // 12 AS INTEGER) AS years, CAST(tm % 12 AS INTEGER) AS months,
       CAST(dd AS INTEGER) AS days, CAST(tm AS INTEGER) AS total_months,
       CAST(date_diff('day', lot_date, {END}) AS INTEGER) AS held_days
FROM a"""

UNMATCHED_DIVIDENDS_SQL = f"""WITH {PRICES_CTE}
SELECT ticker, d AS date, amt AS dividend_amount FROM div_days dd
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = dd.ticker AND q.trade_date = dd.d)"""

PERIOD_START_VALUES_SQL = f"""{WITH_DAILY},
t AS (SELECT portfolio, date, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS value FROM daily GROUP BY 1, 2),
p AS (SELECT DISTINCT portfolio FROM daily),
period_days AS (
  SELECT 'month' AS period, CAST(date_trunc('month', {END}) - to_months(CAST(k AS INTEGER)) AS DATE) AS start_date FROM range(12) r(k)
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', {END}) - to_months(CAST(3 * k AS INTEGER)) AS DATE) FROM range(8) r(k)
  UNION ALL SELECT 'year', CAST(date_trunc('year', {END}) - to_years(CAST(k AS INTEGER)) AS DATE) FROM range(5) r(k))
SELECT p.portfolio, period_days.period, period_days.start_date, t.value
FROM p CROSS JOIN period_days LEFT JOIN t ON t.portfolio = p.portfolio AND t.date = period_days.start_date"""

SECTOR_VALUE_HISTORY_SQL = f"""{WITH_DAILY},
m_ranked AS (SELECT *, rank() OVER (PARTITION BY portfolio, ticker, year(date), month(date) ORDER BY date DESC) AS rk
             FROM daily),
s AS (
  SELECT d.portfolio, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
         coalesce(sec.sector, 'Unknown') AS sector, CAST(coalesce(sum(d.portfolio_value), 0) AS DECIMAL(31,2)) AS value
  FROM m_ranked d LEFT JOIN securities sec ON sec.ticker = d.ticker
  WHERE d.rk = 1 GROUP BY 1, 2, 3, 4),
t AS (SELECT *, sum(value) OVER (PARTITION BY portfolio, year, month) AS total FROM s)
SELECT portfolio, year, month, sector, value, {pct_sql('value', 'total', scale=2)} AS share_pct FROM t"""

TICKER_CONTRIBUTION_SQL = f"""{WITH_DAILY},
y_ranked AS (SELECT *, rank() OVER (PARTITION BY portfolio, ticker, year(date) ORDER BY date DESC) AS rk FROM daily),
v AS (SELECT portfolio, ticker, CAST(year(date) AS INTEGER) AS year, CAST(sum(portfolio_value) AS DECIMAL(31,2)) AS value
      FROM y_ranked WHERE rk = 1 GROUP BY 1, 2, 3),
p AS (SELECT *, lag(value) OVER (PARTITION BY portfolio, ticker ORDER BY year) AS previous_value FROM v),
c AS (SELECT *, CAST(value - coalesce(previous_value, 0) AS DECIMAL(32,2)) AS change FROM p),
t AS (SELECT *, sum(change) OVER (PARTITION BY portfolio, year) AS total FROM c)
SELECT portfolio, year, ticker, value, previous_value, change, {pct_sql('change', 'total', scale=2)} AS share_pct
FROM t"""
