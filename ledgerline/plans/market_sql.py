"""Reference SQL (DuckDB dialect) for the market reports, written independently of the Spark plans."""

from ledgerline.plans.portfolio_sql import HOLDINGS_CTE, PRICES_CTE
from ledgerline.plans.sqltext import pct_sql

BARS_CTE = """
bars AS (
  SELECT ticker, date_trunc('month', date) AS month_start,
         max(date) FILTER (WHERE closing_price IS NOT NULL) AS last_day,
         (list(closing_price ORDER BY date DESC) FILTER (WHERE closing_price IS NOT NULL))[1] AS month_close,
         max(closing_price) AS high_close, min(closing_price) AS low_close,
         CAST(sum(dividend_amount) AS DECIMAL(20,2)) AS dividends
  FROM prices GROUP BY 1, 2 HAVING count(closing_price) > 0)"""

RETURNS_CTE = f"""
rets AS (
  SELECT ticker, month_start, month_close, previous_close,
         CAST(month_close - previous_close AS DECIMAL(11,2)) AS change,
         {pct_sql('month_close - previous_close', 'previous_close', scale=2)} AS return_pct,
         CASE WHEN previous_close <> 0 THEN CAST(month_close - previous_close AS DOUBLE) / CAST(previous_close AS DOUBLE) END AS ret
  FROM (SELECT *, lag(month_close) OVER (PARTITION BY ticker ORDER BY month_start) AS previous_close FROM bars))"""

WITH_BARS = f"WITH {PRICES_CTE},{BARS_CTE}"

MONTHLY_BARS_SQL = f"""{WITH_BARS}
SELECT ticker, CAST(month_start AS DATE) AS month_start, last_day, month_close, high_close, low_close, dividends FROM bars"""

MOVING_CLOSE_SQL = f"""{WITH_BARS},
s AS (SELECT ticker, month_start, month_close,
             sum(month_close) OVER w AS s2, count(*) OVER w AS n2
      FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY month_start ROWS BETWEEN 1 PRECEDING AND CURRENT ROW))
SELECT ticker, CAST(month_start AS DATE) AS month_start, month_close,
       {pct_sql('s2', 'n2', scale=2, factor=1, precision=12)} AS moving_avg
FROM s"""

CENTRED_MOVING_CLOSE_SQL = f"""WITH {PRICES_CTE},
s AS (SELECT ticker, date, closing_price, sum(closing_price) OVER w AS s3, count(*) OVER w AS n3
      FROM prices WHERE closing_price IS NOT NULL
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
SELECT ticker, date, closing_price, {pct_sql('s3', 'n3', places=4, scale=2, factor=1, precision=14)} AS centred_avg
FROM s"""

MONTHLY_RETURNS_SQL = f"""{WITH_BARS},{RETURNS_CTE}
SELECT ticker, CAST(month_start AS DATE) AS month_start, month_close, previous_close, change, return_pct FROM rets"""

BEST_WORST_PERFORMERS_SQL = f"""{WITH_BARS},{RETURNS_CTE},
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY ret DESC NULLS FIRST) AS INTEGER) AS best_rank,
                CAST(rank() OVER (PARTITION BY month_start ORDER BY ret ASC NULLS LAST) AS INTEGER) AS worst_rank
      FROM rets WHERE year(month_start) = 2022),
k AS (SELECT *, CASE WHEN best_rank <= 3 THEN 'top' ELSE 'bottom' END AS label FROM r
      WHERE best_rank <= 3 OR worst_rank <= 3)
SELECT CAST(month_start AS DATE) AS month_start, ticker, return_pct, best_rank, worst_rank, label,
       count(*) FILTER (WHERE label = 'top') OVER (PARTITION BY ticker) AS top_count,
       count(*) FILTER (WHERE label = 'bottom') OVER (PARTITION BY ticker) AS bottom_count
FROM k"""

RUNNER_UP_STREAK_SQL = f"""{WITH_BARS},{RETURNS_CTE},
r AS (SELECT *, rank() OVER (PARTITION BY month_start ORDER BY ret DESC) AS rk FROM rets WHERE ret IS NOT NULL),
m AS (SELECT month_start, row_number() OVER (ORDER BY month_start) AS mno FROM (SELECT DISTINCT month_start FROM r)),
h AS (SELECT r.ticker, r.month_start, m.mno FROM r JOIN m USING (month_start) WHERE rk = 2),
g AS (SELECT *, mno - row_number() OVER (PARTITION BY ticker ORDER BY mno) AS isl FROM h)
SELECT ticker, CAST(min(month_start) AS DATE) AS first_month, CAST(max(month_start) AS DATE) AS last_month,
       CAST(count(*) AS INTEGER) AS months
FROM g GROUP BY ticker, isl HAVING count(*) >= 3"""

RISING_CTE = """
rise AS (
  SELECT ticker, date, closing_price,
         coalesce(closing_price > lag(closing_price) OVER (PARTITION BY ticker ORDER BY date), false) AS rising
  FROM prices WHERE closing_price IS NOT NULL)"""

RISING_CLOSE_STREAKS_SQL = f"""WITH {PRICES_CTE},{RISING_CTE},
g AS (SELECT *, sum(CASE WHEN rising THEN 0 ELSE 1 END) OVER (PARTITION BY ticker ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM rise)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
       CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS span_days,
       min(closing_price) AS min_close, max(closing_price) AS max_close
FROM g WHERE rising GROUP BY ticker, run HAVING count(*) >= 10"""

SLIDING_UP_STREAK_SQL = f"""WITH {PRICES_CTE},{RISING_CTE},
s AS (SELECT *, sum(CASE WHEN rising THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date
                ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS hits FROM rise)
SELECT ticker, count(*) AS kept_days, min(date) AS first_date, max(date) AS last_date, max(closing_price) AS max_close
FROM s WHERE hits = 10 GROUP BY ticker"""

MONTHLY_POSITIONS_SQL = f"""WITH {HOLDINGS_CTE},{PRICES_CTE},{BARS_CTE},
lm AS (SELECT h.*, CAST(unnest(generate_series(date_trunc('month', h.lot_date), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
       FROM holdings h WHERE date_trunc('month', h.lot_date) <= DATE '2024-12-01')
SELECT lm.portfolio_name, lm.ticker, lm.lot_date, lm.month_start, lm.shares,
       CAST(lm.shares * b.month_close AS DECIMAL(21,2)) AS closing_value,
       CAST(lm.shares * b.high_close AS DECIMAL(21,2)) AS high_value,
       CAST(lm.shares * b.low_close AS DECIMAL(21,2)) AS low_value,
       CAST(lm.shares * b.dividends AS DECIMAL(31,2)) AS dividends
FROM lm LEFT JOIN bars b ON b.ticker = lm.ticker AND CAST(b.month_start AS DATE) = lm.month_start"""
