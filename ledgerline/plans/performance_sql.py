"""Reference SQL (DuckDB dialect) for position gains and time-weighted returns, from the daily valuation."""

from ledgerline.plans.portfolio_sql import LOT_ENTRY_PRICE_SQL, WITH_DAILY
from ledgerline.plans.sqltext import pct_sql

POSITION_GAINS_SQL = f"""{WITH_DAILY},
entry AS ({LOT_ENTRY_PRICE_SQL}),
paid AS (
  SELECT portfolio_name AS portfolio, ticker, sum(shares) AS shares,
         CASE WHEN bool_and(entry_value IS NOT NULL) THEN sum(entry_value) END AS cost
  FROM entry WHERE lot_date <= DATE '2024-12-31' GROUP BY ALL),
worth AS (
  SELECT portfolio, ticker, sum(portfolio_value) FILTER (date = DATE '2024-12-31') AS value,
         sum(received_dividends) AS dividends
  FROM daily GROUP BY ALL),
g AS (SELECT *, value + dividends - cost AS gain FROM paid JOIN worth USING (portfolio, ticker))
SELECT portfolio, ticker, CAST(shares AS BIGINT) AS shares, cost, value, dividends, gain,
       {pct_sql('gain', 'cost', scale=2, precision=16)} AS gain_pct
FROM g"""

TIME_WEIGHTED_RETURNS_SQL = f"""{WITH_DAILY},
lagged AS (
  SELECT *, lag(portfolio_value) OVER (PARTITION BY portfolio, ticker, lot_date ORDER BY date) AS before FROM daily),
days AS (
  SELECT portfolio, date, sum(before) AS base,
         sum(portfolio_value + received_dividends) FILTER (before IS NOT NULL) AS now
  FROM lagged GROUP BY ALL),
factors AS (
  SELECT *, CASE WHEN base > 0 AND now > 0 THEN CAST(now AS DOUBLE) / CAST(base AS DOUBLE) ELSE 1 END AS factor FROM days),
months AS (
  SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(ln(factor)) AS growth
  FROM factors GROUP BY ALL)
SELECT portfolio, year, month, round((exp(growth) - 1) * 100, 6) AS return_pct,
       100 * exp(sum(growth) OVER (PARTITION BY portfolio ORDER BY year, month)) AS index_value
FROM months"""

# The close known on a day: over all earlier trade dates, the latest one whose newest delivery by then has a price.
VALUATION_RESTATEMENTS_SQL = f"""{WITH_DAILY},
known AS (
  SELECT s.ticker, s.date, q.trade_date, arg_max(struct_pack(c := q.close), q.received_at).c AS close
  FROM spine s JOIN starts ON starts.ticker = s.ticker
  JOIN quotes q ON q.ticker = s.ticker AND q.trade_date BETWEEN starts.s AND s.date
    AND q.received_at < CAST(s.date + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY ALL),
first_closes AS (
  SELECT ticker, date, CAST(round(CAST(arg_max(close, trade_date) AS DECIMAL(24,8)), 2) AS DECIMAL(10,2)) AS first_close
  FROM known WHERE close IS NOT NULL GROUP BY ALL),
v AS (
  SELECT d.portfolio, d.date, sum(d.shares * f.first_close) AS first_value, sum(d.portfolio_value) AS final_value,
         count(DISTINCT d.ticker) FILTER (f.first_close IS DISTINCT FROM d.closing_price) AS tickers
  FROM daily d LEFT JOIN first_closes f USING (ticker, date) GROUP BY ALL)
SELECT portfolio, date, first_value, final_value, final_value - first_value AS difference, tickers
FROM v WHERE first_value IS DISTINCT FROM final_value"""
