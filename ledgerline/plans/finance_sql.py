"""Reference SQL (DuckDB dialect) for the finance metrics, written independently of the Spark plans."""

from ledgerline.plans.sqltext import pct_sql

U = "(SELECT DISTINCT ON (period, division) * FROM ledger)"

LOAD_LEDGER_SQL = f"""
SELECT period, division, cost, revenue, profitloss, fte, billable, nonbillable, away, year,
       CASE WHEN regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN CAST(period || '-01' AS DATE) END AS month_start,
       revenue - cost AS profit
FROM {U}"""

LEDGER_VIOLATIONS_SQL = """
WITH c AS (SELECT period, division, count(*) AS n, any_value(cost) AS cost, any_value(revenue) AS revenue,
                  any_value(profitloss) AS profitloss, any_value(fte) AS fte, any_value(year) AS year
           FROM ledger GROUP BY 1, 2)
SELECT period, division, 'repeated' AS rule, n AS detail FROM c WHERE n > 1
UNION ALL SELECT period, division, 'profitloss', profitloss - (revenue - cost) FROM c WHERE profitloss <> revenue - cost
UNION ALL SELECT period, division, 'null_fte', NULL FROM c WHERE fte IS NULL
UNION ALL SELECT period, division, 'year', year FROM c
  WHERE NOT regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') OR CAST(substr(period, 1, 4) AS INTEGER) <> year"""

PROFIT_AND_LOSS_SQL = f"""
SELECT year, division, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(cost) AS BIGINT) AS cost,
       CAST(sum(revenue) - sum(cost) AS BIGINT) AS profit, count(DISTINCT period) AS months
FROM {U} GROUP BY year, division
UNION ALL
SELECT year, NULL, CAST(sum(revenue) AS BIGINT), CAST(sum(cost) AS BIGINT), CAST(sum(revenue) - sum(cost) AS BIGINT),
       count(DISTINCT period)
FROM {U} GROUP BY year"""

PROFIT_MARGIN_SQL = f"""
WITH g AS (
  SELECT division, 'month' AS grain, period, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(cost) AS BIGINT) AS cost
  FROM {U} GROUP BY division, period
  UNION ALL
  SELECT division, 'year', lpad(CAST(year AS VARCHAR), 4, '0'), CAST(sum(revenue) AS BIGINT), CAST(sum(cost) AS BIGINT)
  FROM {U} GROUP BY division, year)
SELECT *, {pct_sql('revenue - cost', 'revenue')} AS margin_pct FROM g"""

PRODUCTIVITY_SQL = f"""
WITH g AS (
  SELECT division, year, CAST(sum(billable + nonbillable + away) AS BIGINT) AS hours,
         sum(billable) AS b, sum(nonbillable) AS nb, sum(away) AS a,
         CAST(coalesce(sum(fte) FILTER (WHERE fte IS NOT NULL), 0) AS BIGINT) AS fte_months,
         sum(revenue) FILTER (WHERE fte IS NOT NULL) AS rev
  FROM {U} GROUP BY division, year)
SELECT division, year, hours, {pct_sql('b', 'hours')} AS billable_pct, {pct_sql('nb', 'hours')} AS nonbillable_pct,
       {pct_sql('a', 'hours')} AS away_pct, fte_months,
       {pct_sql('rev', 'fte_months', factor=1, precision=20)} AS revenue_per_fte
FROM g"""

TARGET_ACHIEVEMENT_SQL = f"""
SELECT l.period, l.division, l.revenue, t.target, {pct_sql('l.revenue', 't.target')} AS achievement_pct,
       l.revenue >= t.target AS met
FROM {U} l LEFT JOIN (SELECT DISTINCT period, division, target FROM revenue_targets) t
  ON t.period = l.period AND t.division = l.division"""

CUMULATIVE_FINANCIALS_SQL = f"""
SELECT period, division, year, revenue, cost, revenue - cost AS profit,
       CAST(sum(revenue) OVER w AS BIGINT) AS ytd_revenue, CAST(sum(cost) OVER w AS BIGINT) AS ytd_cost,
       CAST(sum(revenue - cost) OVER w AS BIGINT) AS ytd_profit
FROM {U}
WINDOW w AS (PARTITION BY division, year ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DIVISION_PROFIT_STREAK_LABELS_SQL = f"""
WITH q AS (SELECT division, period, revenue - cost > 0 AS qualifies FROM {U}),
s AS (SELECT *, CASE WHEN qualifies AND coalesce(lag(qualifies) OVER (PARTITION BY division ORDER BY period), false)
                     THEN 0 ELSE 1 END AS st FROM q),
i AS (SELECT *, CAST(sum(st) OVER (PARTITION BY division ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     AS INTEGER) AS streak_id FROM s)
SELECT division, period, qualifies, streak_id,
       CAST(count(*) OVER (PARTITION BY division, streak_id) AS INTEGER) AS streak_len
FROM i"""

DIVISION_MONTH_GRID_SQL = f"""
WITH u AS (SELECT division, CAST(period || '-01' AS DATE) AS month_start, revenue, cost FROM {U}
           WHERE regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
b AS (SELECT division, min(month_start) AS lo, max(month_start) AS hi FROM u GROUP BY division),
g AS (SELECT division, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b)
SELECT g.division, g.month_start, u.revenue, u.cost, u.revenue IS NOT NULL AS present
FROM g LEFT JOIN u ON u.division = g.division AND u.month_start = g.month_start"""

DIVISION_SCORECARD_SQL = f"""
WITH pl AS (SELECT year, division, sum(revenue) AS revenue, sum(revenue) - sum(cost) AS profit,
                   {pct_sql('sum(revenue) - sum(cost)', 'sum(revenue)')} AS margin_pct,
                   {pct_sql('sum(billable)', 'sum(billable + nonbillable + away)')} AS billable_pct,
                   {pct_sql('sum(revenue) FILTER (WHERE fte IS NOT NULL)', 'coalesce(sum(fte) FILTER (WHERE fte IS NOT NULL), 0)', factor=1, precision=20)} AS revenue_per_fte
            FROM {U} GROUP BY year, division),
long AS (
  SELECT year, division, 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM pl
  UNION ALL SELECT year, division, 'profit', CAST(profit AS DOUBLE) FROM pl
  UNION ALL SELECT year, division, 'margin_pct', CAST(margin_pct AS DOUBLE) FROM pl
  UNION ALL SELECT year, division, 'billable_pct', CAST(billable_pct AS DOUBLE) FROM pl
  UNION ALL SELECT year, division, 'revenue_per_fte', CAST(revenue_per_fte AS DOUBLE) FROM pl)
SELECT year, division, metric, value,
       CAST(CASE WHEN value IS NOT NULL THEN rank() OVER (PARTITION BY year, metric ORDER BY value DESC NULLS LAST) END
            AS INTEGER) AS rank
FROM long"""

COMPANY_OVERVIEW_SQL = f"""
WITH t AS (SELECT DISTINCT ON (period, division) period, division, target FROM revenue_targets),
s AS (SELECT u.period, count(*) AS divisions, sum(u.revenue) AS revenue, sum(u.cost) AS cost, sum(u.billable) AS billable,
             sum(u.billable + u.nonbillable + u.away) AS hours, sum(t.target) AS target,
             sum(u.revenue) FILTER (t.target IS NOT NULL) AS aimed
      FROM {U} u LEFT JOIN t USING (period, division) GROUP BY u.period)
SELECT period, divisions, CAST(revenue AS BIGINT) AS revenue, CAST(cost AS BIGINT) AS cost,
       CAST(revenue - cost AS BIGINT) AS profit, {pct_sql('revenue - cost', 'revenue')} AS margin_pct,
       {pct_sql('billable', 'hours')} AS billable_pct, CAST(target AS BIGINT) AS target,
       {pct_sql('aimed', 'target')} AS achievement_pct
FROM s"""
