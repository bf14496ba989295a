"""Reference SQL (DuckDB dialect) for the tracker export reports, written independently of the Spark plans."""

CUR = "(SELECT * FROM tracker_issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1)"


def ts(col: str) -> str:
    """Strict ``yyyy-MM-ddTHH:mm:ssZ`` parse; anything else is NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') END)")


def shown(col: str) -> str:
    return f"coalesce(strftime({ts(col)}, '%d.%m.%Y %H:%M'), '')"


def clean(col: str) -> str:
    return f"substr(replace(replace(coalesce({col}, ''), chr(13), ' '), chr(10), ' '), 1, 500)"


def field_text(col: str) -> str:
    return (f"(CASE WHEN ltrim({col}) LIKE '[%' THEN array_to_string(from_json({col}, '[\"VARCHAR\"]'), ', ') "
            f"ELSE json_extract_string({col}, '$') END)")


LOAD_TRACKER_ISSUES_SQL = f"SELECT * FROM {CUR}"

SELECT_PROJECTS_SQL = """
WITH r AS (SELECT id, identifier, 0 AS distance FROM tracker_projects WHERE id IN (1000001, 1000002)),
c AS (SELECT p.id, p.identifier, 1 AS distance FROM tracker_projects p JOIN r ON p.parent.id = r.id)
SELECT id, identifier, CAST(min(distance) AS INTEGER) AS distance FROM (SELECT * FROM r UNION ALL SELECT * FROM c)
GROUP BY id, identifier"""

SELECT_ISSUES_SQL = f"""
WITH r AS (SELECT id FROM tracker_projects WHERE id IN (1000001, 1000002)),
sel AS (SELECT id FROM r UNION SELECT p.id FROM tracker_projects p JOIN r ON p.parent.id = r.id)
SELECT i.id, i.project.id AS project_id, i.status.name AS status_name, i.created_on
FROM {CUR} i WHERE i.project.id IN (SELECT id FROM sel)
  AND CAST({ts('i.created_on')} AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""

NIGHTLY_TRACKER_EXPORT_SQL = f"""
WITH r AS (SELECT id FROM tracker_projects WHERE id IN (1000001, 1000002)),
sel AS (SELECT id, identifier FROM tracker_projects WHERE id IN (SELECT id FROM r) OR parent.id IN (SELECT id FROM r)),
i AS (SELECT id, project.id AS project_id, journals FROM {CUR}
      WHERE CAST({ts('created_on')} AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
j AS (SELECT id, project_id, unnest(journals) AS j FROM i),
changes AS (
  SELECT id, project_id, CASE WHEN coalesce(len(j.details), 0) = 0 THEN 1
         ELSE len(list_filter(j.details, lambda d: d.property = 'attr' AND d.name = 'status_id')) END AS n FROM j),
counts AS (
  SELECT 'full' AS report, project_id, count(*) AS issues, count(*) AS rows FROM i GROUP BY project_id
  UNION ALL SELECT 'journal', project_id, count(DISTINCT id), sum(n) FROM changes WHERE n > 0 GROUP BY project_id)
SELECT sel.id AS project_id, sel.identifier, p.report, coalesce(c.issues, 0) AS issues, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM sel CROSS JOIN (VALUES ('full'), ('journal')) AS p(report)
LEFT JOIN counts c ON c.project_id = sel.id AND c.report = p.report"""

ENUM_MAPPING_SQL = """
WITH f AS (SELECT * FROM tracker_fields WHERE len(possible_values) > 0
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY field_id) = 1),
e AS (SELECT name AS field_name, unnest(possible_values) AS pv, unnest(range(len(possible_values))) AS pos FROM f)
SELECT field_name, pv.value AS value, pv.label AS label FROM e
QUALIFY row_number() OVER (PARTITION BY field_name, pv.value ORDER BY pos DESC) = 1"""

FIELDS_CTE = f"""
e AS (SELECT id, unnest(custom_fields) AS cf, unnest(range(len(custom_fields))) AS pos FROM {CUR}),
w AS (SELECT id, cf.name AS field_name, cf.value AS raw FROM e
      QUALIFY row_number() OVER (PARTITION BY id, cf.name ORDER BY pos DESC) = 1)"""

CUSTOM_FIELD_MAP_SQL = f"WITH {FIELDS_CTE} SELECT id, field_name, {field_text('raw')} AS field_value FROM w"

CUSTOM_FIELD_NAMES_SQL = f"""
WITH e AS (SELECT id, unnest(custom_fields).name AS field_name FROM {CUR})
SELECT field_name, count(DISTINCT id) AS issues FROM e GROUP BY field_name"""

CUSTOM_FIELD_LIST_VALUES_SQL = f"""WITH {FIELDS_CTE},
l AS (SELECT id, field_name, from_json(raw, '["VARCHAR"]') AS items FROM w WHERE ltrim(raw) LIKE '[%')
SELECT id, field_name, CAST(unnest(range(1, len(items) + 1)) AS INTEGER) AS position, unnest(items) AS element FROM l"""

LAST_JOURNAL_SQL = f"""
SELECT id, journals[-1].id AS journal_id, coalesce(journals[-1].user.name, '') AS last_updated_by,
       {clean('journals[-1].notes')} AS last_notes
FROM {CUR}"""

JOURNAL_REPORT_SQL = f"""
WITH j AS (SELECT id, project, subject, unnest(journals) AS j FROM {CUR}),
d AS (SELECT j.*, unnest(CASE WHEN len(j.j.details) > 0 THEN j.j.details ELSE [NULL] END) AS d FROM j),
k AS (SELECT * FROM d WHERE coalesce(len(j.details), 0) = 0 OR (d.property = 'attr' AND d.name = 'status_id')),
s AS (SELECT CAST(id AS VARCHAR) AS sid, name FROM tracker_statuses)
SELECT k.id AS issue_id, k.j.id AS journal_id, k.project.name AS project, k.subject, k.j.user.name AS author,
       {shown('k.j.created_on')} AS created_on, {clean('k.j.notes')} AS notes,
       CASE WHEN coalesce(len(k.j.details), 0) = 0 THEN '' ELSE 'attr:status_id' END AS changed_field,
       coalesce(so.name, CASE WHEN coalesce(len(k.j.details), 0) = 0 THEN NULL ELSE k.d.old_value END, '') AS old_value,
       coalesce(sn.name, CASE WHEN coalesce(len(k.j.details), 0) = 0 THEN NULL ELSE k.d.new_value END, '') AS new_value
FROM k LEFT JOIN s so ON so.sid = k.d.old_value AND coalesce(len(k.j.details), 0) > 0
       LEFT JOIN s sn ON sn.sid = k.d.new_value AND coalesce(len(k.j.details), 0) > 0"""

TIME_IN_STATUS_SQL = f"""
WITH c AS (SELECT id, CAST(status.id AS VARCHAR) AS cur_status, {ts('created_on')} AS created,
                  {ts('closed_on')} AS closed, journals FROM {CUR}),
c2 AS (SELECT * FROM c WHERE created IS NOT NULL),
j AS (SELECT id, unnest(journals) AS j FROM c2),
d AS (SELECT id, j.id AS jid, {ts('j.created_on')} AS t, unnest(j.details) AS d,
             unnest(range(len(j.details))) AS dpos FROM j),
ch AS (SELECT id, jid, t, dpos, d.old_value AS old, d.new_value AS new FROM d
       WHERE d.property = 'attr' AND d.name = 'status_id'),
fst AS (SELECT id, old FROM ch QUALIFY row_number() OVER (PARTITION BY id ORDER BY t ASC NULLS LAST, jid, dpos) = 1),
ev AS (SELECT c2.id, c2.created AS t, 0 AS kind, NULL AS jid, NULL AS dpos,
              CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.id = c2.id) THEN fst.old ELSE c2.cur_status END AS status
       FROM c2 LEFT JOIN fst ON fst.id = c2.id
       UNION ALL SELECT id, t, 1, jid, dpos, new FROM ch WHERE t IS NOT NULL),
tm AS (SELECT ev.id, ev.status,
              coalesce(lead(ev.t) OVER (PARTITION BY ev.id ORDER BY ev.t, ev.kind, ev.jid, ev.dpos),
                       coalesce(c2.closed, TIMESTAMP '2025-01-01 00:00:00')) AS nxt, ev.t
       FROM ev JOIN c2 ON c2.id = ev.id)
SELECT tm.id AS issue_id, coalesce(s.name, tm.status) AS status, CAST(sum(epoch(nxt) - epoch(t)) AS BIGINT) AS seconds
FROM tm LEFT JOIN tracker_statuses s ON CAST(s.id AS VARCHAR) = tm.status
GROUP BY 1, 2"""

PROJECT_ROLLUP_ISSUE_COUNTS_SQL = f"""
WITH RECURSIVE up(project, ancestor, path) AS (
  SELECT id, id, [id] FROM tracker_projects
  UNION ALL
  SELECT up.project, p.parent.id, list_append(up.path, p.parent.id) FROM up JOIN tracker_projects p ON p.id = up.ancestor
  WHERE p.parent.id IS NOT NULL AND NOT list_contains(up.path, p.parent.id)),
lv AS (SELECT id, 1 AS level FROM tracker_projects WHERE parent.id IS NULL
       UNION ALL SELECT p.id, lv.level + 1 FROM tracker_projects p JOIN lv ON p.parent.id = lv.id),
own AS (SELECT project.id AS project, count(*) AS n, count(*) FILTER (WHERE closed_on IS NULL) AS n_open
        FROM {CUR} GROUP BY 1),
pairs AS (SELECT DISTINCT project, ancestor FROM up),
sub AS (SELECT ancestor, sum(n) AS s, sum(n_open) AS so FROM pairs JOIN own USING (project) GROUP BY ancestor)
SELECT p.id AS project_id, p.identifier, CAST(lv.level AS INTEGER) AS level, coalesce(own.n, 0) AS own_issues,
       CAST(coalesce(sub.s, 0) AS BIGINT) AS subtree_issues, CAST(coalesce(sub.so, 0) AS BIGINT) AS subtree_open
FROM tracker_projects p LEFT JOIN lv ON lv.id = p.id LEFT JOIN own ON own.project = p.id
LEFT JOIN sub ON sub.ancestor = p.id"""

DAYS_CTE = f"""
days AS (SELECT CAST({ts('created_on')} AS DATE) AS day, count(*) AS issues FROM {CUR}
         WHERE {ts('created_on')} IS NOT NULL GROUP BY 1),
busy AS (SELECT *, issues * 10 * (SELECT count(*) FROM days) >= (SELECT sum(issues) FROM days) * 12 AS qualifies
         FROM days)"""

BUSY_DAY_STREAK_LABELS_SQL = f"""WITH {DAYS_CTE},
s AS (SELECT *, CASE WHEN qualifies AND coalesce(lag(qualifies) OVER (ORDER BY day), false) THEN 0 ELSE 1 END AS st
      FROM busy),
i AS (SELECT *, CAST(sum(st) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS streak_id
      FROM s)
SELECT day, issues, qualifies, streak_id, CAST(count(*) OVER (PARTITION BY streak_id) AS INTEGER) AS streak_len FROM i"""

BUSY_DAY_ISLANDS_SQL = f"""WITH {DAYS_CTE},
q AS (SELECT * FROM busy WHERE qualifies),
g AS (SELECT *, date_diff('day', DATE '2000-01-01', day) - row_number() OVER (ORDER BY day) AS isl FROM q),
h AS (SELECT *, min(day) OVER (PARTITION BY isl) AS island_start,
             CAST(count(*) OVER (PARTITION BY isl) AS INTEGER) AS island_days FROM g)
SELECT day, issues, island_start, island_days FROM h WHERE island_days >= 3"""

ISSUE_CREATED_TIMESTAMPS_SQL = f"""
SELECT id, {ts('created_on')} AS created_at, {ts('updated_on')} AS updated_at, {ts('closed_on')} AS closed_at,
       {shown('created_on')} AS created_display, {shown('updated_on')} AS updated_display,
       {shown('closed_on')} AS closed_display,
       (epoch_us({ts('closed_on')}) - epoch_us({ts('created_on')})) / 3.6e9 AS open_hours
FROM {CUR}"""

ISSUE_BACKLOG_SQL = f"""
WITH i AS (SELECT project.id AS project_id, CAST({ts('created_on')} AS DATE) AS opened, CAST({ts('closed_on')} AS DATE) AS closed
           FROM {CUR} WHERE {ts('created_on')} IS NOT NULL),
f AS (SELECT project_id, date_trunc('month', min(opened)) AS lo FROM i GROUP BY 1),
m AS (SELECT project_id, CAST(unnest(generate_series(lo, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start FROM f)
SELECT m.project_id, m.month_start,
       count(*) FILTER (date_trunc('month', i.opened) = m.month_start) AS opened,
       count(*) FILTER (date_trunc('month', i.closed) = m.month_start) AS closed,
       count(*) FILTER (i.opened <= last_day(m.month_start) AND NOT coalesce(i.closed <= last_day(m.month_start), false))
         AS open_at_end
FROM m JOIN i USING (project_id) GROUP BY ALL"""
