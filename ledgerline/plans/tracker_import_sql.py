"""Reference SQL (DuckDB dialect) for the import planning reports, written independently of the Spark plans."""

from ledgerline.plans.tracker_sql import CUR

STATUS_VALUES = """(VALUES ('Jauns', 'New'), ('Procesā', 'In Progress'), ('Gatavs', 'Resolved'), ('Apturēts', 'On Hold'),
        ('Beigts', 'Closed'), ('Atteikts', 'Closed'), ('Gaida', 'Waiting')) AS m(src, target)"""
ASSIGNEE_VALUES = "(VALUES ('AB', 24), ('CK', 312), ('DL', 415)) AS a(code, uid)"

FLAG_ORIGIN_SQL = "SELECT seq, trim(xid) AS xid, upper(trim(xid)) LIKE 'R%' AS tracker_origin FROM import_rows"

RESOLVE_STATUS_SQL = f"""
SELECT r.seq, r.status AS source_status, coalesce(m.target, 'Registered') AS target_name, s.id AS status_id
FROM import_rows r LEFT JOIN {STATUS_VALUES} ON m.src = r.status
LEFT JOIN tracker_statuses s ON s.name = coalesce(m.target, 'Registered')"""

RESOLVE_ASSIGNEE_SQL = f"""
SELECT r.seq, upper(trim(r.assignee)) AS code, CAST(coalesce(a.uid, 7037) AS BIGINT) AS assignee_id,
       a.uid IS NOT NULL AS recognized, a.uid IS NOT NULL AS sent
FROM import_rows r LEFT JOIN {ASSIGNEE_VALUES} ON a.code = upper(trim(r.assignee))"""

MATCH_CTE = f"""
tok AS (SELECT DISTINCT id AS issue_id, unnest(regexp_extract_all(description, 'Xid: ([^\\r\\n]*)', 1)) AS xid FROM {CUR}),
hits AS (SELECT xid, min(issue_id) AS issue_id, count(DISTINCT issue_id) AS matches FROM tok GROUP BY xid)"""

MATCH_EXISTING_SQL = f"""WITH {MATCH_CTE}
SELECT r.seq, trim(r.xid) AS xid, h.issue_id, coalesce(h.matches, 0) AS matches
FROM import_rows r LEFT JOIN hits h ON h.xid = trim(r.xid)"""

PLAN_CTE = f"""{MATCH_CTE},
p AS (
  SELECT r.seq, trim(r.xid) AS xid, r.subject, 'Xid: ' || trim(r.xid) || chr(10) || 'ID: url=' || substr(trim(r.xid), 2) AS description,
         s.id AS status_id, a.uid AS sent_assignee,
         a.uid IS NOT NULL AS recognized, h.issue_id,
         CASE WHEN regexp_full_match(r.start_date, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
              THEN CAST(try_strptime(r.start_date, '%d.%m.%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(r.due_date, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
              THEN CAST(try_strptime(r.due_date, '%d.%m.%Y') AS DATE) END AS due_date,
         r.estimated_hours IS NOT NULL AND trim(r.estimated_hours) <> '' AS hours_present,
         regexp_full_match(r.estimated_hours, ' *[0-9]+(\\.[0-9]+)? *') AS hours_ok,
         CASE WHEN regexp_full_match(r.estimated_hours, ' *[0-9]+(\\.[0-9]+)? *') THEN CAST(trim(r.estimated_hours) AS DOUBLE) END AS hours,
         trim(r.xid) IS NOT NULL AND r.seq < max(r.seq) OVER (PARTITION BY trim(r.xid)) AS superseded
  FROM import_rows r
  LEFT JOIN {STATUS_VALUES} ON m.src = r.status
  LEFT JOIN tracker_statuses s ON s.name = coalesce(m.target, 'Registered')
  LEFT JOIN {ASSIGNEE_VALUES} ON a.code = upper(trim(r.assignee))
  LEFT JOIN hits h ON h.xid = trim(r.xid)),
c AS (SELECT id, subject, description, status.id AS st, tracker.id AS tr, priority.id AS pr, assigned_to.id AS asg,
             CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS sd, CAST(try_strptime(due_date, '%Y-%m-%d') AS DATE) AS dd,
             estimated_hours AS eh FROM {CUR}),
planned AS (
  SELECT p.*, CASE
      WHEN superseded THEN 'superseded'
      WHEN p.xid IS NULL THEN 'error'
      WHEN upper(p.xid) LIKE 'R%' THEN 'skip'
      WHEN p.status_id IS NULL THEN 'skip'
      WHEN hours_present AND NOT coalesce(hours_ok, false) THEN 'error'
      WHEN p.issue_id IS NULL THEN 'create'
      WHEN p.subject IS NOT DISTINCT FROM c.subject AND p.description IS NOT DISTINCT FROM c.description
           AND CAST(p.status_id AS BIGINT) IS NOT DISTINCT FROM c.st AND c.tr = 1 AND c.pr = 2
           AND (p.sent_assignee IS NULL OR p.sent_assignee = c.asg)
           AND (p.start_date IS NULL OR p.start_date = c.sd) AND (p.due_date IS NULL OR p.due_date = c.dd)
           AND (p.hours IS NULL OR p.hours = c.eh) THEN 'unchanged'
      ELSE 'update' END AS action
  FROM p LEFT JOIN c ON c.id = p.issue_id)"""

PLAN_UPSERT_SQL = f"""WITH {PLAN_CTE}
SELECT seq, xid, action, CASE WHEN action IN ('update', 'unchanged') THEN issue_id END AS issue_id,
       CAST(status_id AS INTEGER) AS status_id,
       CAST(CASE WHEN action IN ('create', 'update', 'unchanged') THEN sent_assignee END AS BIGINT) AS assigned_to_id,
       CASE WHEN action IN ('create', 'update', 'unchanged') THEN recognized END AS recognized
FROM planned"""

IMPORT_SUMMARY_SQL = f"""WITH {PLAN_CTE}
SELECT count(*) AS processed, count(*) FILTER (WHERE action IN ('create', 'update')) AS successful,
       count(*) FILTER (WHERE action = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE action IN ('create', 'update', 'unchanged') AND recognized) AS recognized,
       count(*) FILTER (WHERE action = 'skip') AS skipped, count(*) FILTER (WHERE action = 'error') AS failed
FROM planned WHERE action <> 'superseded'"""

MISSING_TARGET_STATUSES_SQL = f"""
SELECT DISTINCT target AS status_name FROM (SELECT target FROM {STATUS_VALUES} UNION SELECT 'Registered')
WHERE target NOT IN (SELECT name FROM tracker_statuses)"""
