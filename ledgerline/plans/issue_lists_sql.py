"""Reference SQL (DuckDB dialect) for issue lists, closing times and mentions of external ids."""

from ledgerline.plans.tracker_sql import CUR, ts

ISSUE_LIST_PAGES_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY {ts('updated_on')} DESC NULLS LAST, id DESC) - 1 AS k FROM {CUR})
SELECT k // 100 + 1 AS page, CAST(k % 100 + 1 AS INTEGER) AS place, id, subject, status.name AS status_name, updated_on FROM n"""

RESOLUTION_TIMES_SQL = f"""
WITH t AS (
  SELECT project.id AS project_id, (epoch_us({ts('closed_on')}) - epoch_us({ts('created_on')})) / 3.6e9 AS h FROM {CUR}),
s AS (SELECT 'project' AS scope, project_id, h FROM t UNION ALL SELECT 'all', NULL, h FROM t)
SELECT scope, project_id, count(h) AS resolved, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours,
       quantile_cont(h, 0.99) AS p99_hours, max(h) AS longest_hours
FROM s WHERE h IS NOT NULL GROUP BY scope, project_id"""

IMPORT_ID_MENTIONS_SQL = f"""
WITH ids AS (SELECT DISTINCT trim(xid) AS xid FROM import_rows WHERE trim(xid) <> ''),
tok AS (SELECT DISTINCT id AS issue_id, unnest(regexp_extract_all(description, 'Xid: ([^\\r\\n]*)', 1)) AS xid FROM {CUR})
SELECT ids.xid, i.id AS issue_id, CAST(instr(i.description, ids.xid) AS INTEGER) AS position, tok.xid IS NOT NULL AS exact
FROM ids JOIN {CUR} i ON contains(i.description, ids.xid) LEFT JOIN tok ON tok.xid = ids.xid AND tok.issue_id = i.id"""
