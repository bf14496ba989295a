"""Reference SQL (DuckDB dialect) for the org-tree reports, written with recursive CTEs."""

from ledgerline.plans.sqltext import pct_sql

# Ancestors are found by walking up from each rooted node.
CLOSURE_CTE = """
RECURSIVE lv AS (
  SELECT employee_id, employee_id AS root_id, 1 AS level FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, lv.root_id, lv.level + 1 FROM employees e JOIN lv ON e.manager_id = lv.employee_id),
up AS (
  SELECT e.employee_id AS descendant_id, e.manager_id AS ancestor_id, 1 AS distance
  FROM employees e JOIN lv USING (employee_id) WHERE e.manager_id IS NOT NULL
  UNION ALL
  SELECT up.descendant_id, e.manager_id, up.distance + 1 FROM up JOIN employees e ON e.employee_id = up.ancestor_id
  WHERE e.manager_id IS NOT NULL)"""

ORG_LEVELS_SQL = f"WITH {CLOSURE_CTE} SELECT employee_id, root_id, CAST(level AS INTEGER) AS level FROM lv"

ORG_CLOSURE_SQL = f"""WITH {CLOSURE_CTE}
SELECT ancestor_id, descendant_id, CAST(distance AS INTEGER) AS distance FROM up"""

ANCESTOR_CHAIN_SQL = f"""WITH {CLOSURE_CTE}
SELECT descendant_id AS employee_id, ancestor_id, CAST(distance AS INTEGER) AS hops FROM up
UNION ALL SELECT employee_id, NULL, CAST(level AS INTEGER) FROM lv"""

# Sorting by the path of ids puts everybody below an employee right after them.
ORG_RANGES_SQL = """
WITH RECURSIVE w AS (
  SELECT employee_id, manager_id, 1 AS level, [employee_id] AS path FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, w.level + 1, list_append(w.path, e.employee_id)
  FROM employees e JOIN w ON e.manager_id = w.employee_id),
n AS (SELECT *, row_number() OVER (ORDER BY path) AS first_no FROM w),
below AS (SELECT unnest(path) AS employee_id FROM n),
sizes AS (SELECT employee_id, count(*) AS people FROM below GROUP BY 1)
SELECT employee_id, manager_id, CAST(level AS INTEGER) AS level, first_no, first_no + people - 1 AS last_no
FROM n JOIN sizes USING (employee_id)"""

SUBTREE_ROLLUP_SQL = f"""WITH {CLOSURE_CTE},
t AS (SELECT up.ancestor_id, count(*) AS n, sum(coalesce(e.salary, 0)) AS s FROM up
      JOIN employees e ON e.employee_id = up.descendant_id GROUP BY 1)
SELECT lv.employee_id, e.employee_name, CAST(lv.level AS INTEGER) AS level, CAST(coalesce(t.n, 0) AS BIGINT) AS team_size,
       CAST(coalesce(e.salary, 0) + coalesce(t.s, 0) AS BIGINT) AS budget
FROM lv JOIN employees e USING (employee_id) LEFT JOIN t ON t.ancestor_id = lv.employee_id"""

SUBORDINATE_DETAIL_SQL = f"""WITH {CLOSURE_CTE},
x AS (SELECT up.*, e.salary FROM up JOIN employees e ON e.employee_id = up.descendant_id)
SELECT ancestor_id AS manager_id, descendant_id AS subordinate_id, CAST(distance AS INTEGER) AS distance,
       salary AS subordinate_salary, count(*) OVER (PARTITION BY ancestor_id) AS team_size,
       CAST(sum(coalesce(salary, 0)) OVER (PARTITION BY ancestor_id) AS BIGINT) AS team_budget
FROM x"""

HIERARCHY_VIOLATIONS_SQL = """
WITH RECURSIVE lv AS (
  SELECT employee_id FROM employees WHERE manager_id IS NULL
  UNION ALL SELECT e.employee_id FROM employees e JOIN lv ON e.manager_id = lv.employee_id),
walk AS (
  SELECT employee_id AS start, employee_id AS node, manager_id AS next, 0 AS steps, [employee_id] AS seen
  FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM lv)
  UNION ALL
  SELECT w.start, e.employee_id, e.manager_id, w.steps + 1, list_append(w.seen, e.employee_id)
  FROM walk w JOIN employees e ON e.employee_id = w.next
  WHERE NOT list_contains(w.seen, e.employee_id)),
ends AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY steps DESC) = 1)
SELECT start AS employee_id,
       CASE WHEN next IS NOT NULL AND next NOT IN (SELECT employee_id FROM employees) THEN 'orphan' ELSE 'cycle' END AS problem,
       CASE WHEN next IS NOT NULL AND next NOT IN (SELECT employee_id FROM employees) THEN next
            ELSE list_min(seen[list_position(seen, next):]) END AS blocking_id
FROM ends"""

DEPARTMENT_SALARY_STATS_SQL = f"""
WITH d AS (
  SELECT department, count(*) AS employees, count(salary) AS paid, CAST(sum(salary) AS BIGINT) AS total_salary,
         quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median_salary, stddev_pop(CAST(salary AS DOUBLE)) AS stddev_pop,
         stddev_samp(CAST(salary AS DOUBLE)) AS stddev_samp
  FROM employees GROUP BY department)
SELECT *, {pct_sql('total_salary', 'sum(total_salary) OVER ()')} AS payroll_share_pct FROM d"""
