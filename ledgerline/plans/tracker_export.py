"""Issue-tracker export: landed issue documents to flat reports.

Issues arrive as nested documents and the same issue can be fetched again; the fetch with the
highest ``fetch_seq`` is the current one. Reports flatten custom fields and journals with
``explode``/``transform`` over the nested arrays, so every step stays a column expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import display_time, iso_instant
from ledgerline.functions.text import clean_text, json_field_list, json_field_text
from ledgerline.operators.hierarchy import cut_lineage, cycle_members, levels, subtree_totals
from ledgerline.operators.relational import latest_per_key
from ledgerline.operators.streaks import label_global_streaks
from ledgerline.operators.timeseries import day_spine, month_spine
from ledgerline.session import job_folder
from ledgerline.sources.sinks import read_csv_version, write_csv_version
from ledgerline.sources.tables import Tables

EXPORT_ROOTS = (1000001, 1000002)


def _status_change():
    """A journal detail ``d`` that changes the status."""
    return (F.col("d.property") == "attr") & (F.col("d.name") == "status_id")
OPEN_UNTIL = "2025-01-01T00:00:00Z"


def latest_issues(issues: DataFrame) -> DataFrame:
    """One row per issue id: the fetch with the highest ``fetch_seq``, every column unchanged."""
    return latest_per_key(issues, ["id"], "fetch_seq")


def select_projects(projects: DataFrame, roots: Sequence[int] = EXPORT_ROOTS, depth: int | None = 1) -> DataFrame:
    """Root projects and their sub-projects down to ``depth`` levels (None: any depth), each once."""
    edges = projects.select(F.col("id").alias("child"), F.col("parent.id").alias("parent"))
    frontier = projects.where(F.col("id").isin(list(roots))).select("id", F.lit(0).alias("distance"))
    found = frontier
    d = 0
    while depth is None or d < depth:
        step = (edges.join(frontier, edges["parent"] == frontier["id"])
                .select(F.col("child").alias("id"), F.lit(d + 1).alias("distance"))
                .join(found.select("id"), "id", "left_anti").distinct())
        step = cut_lineage(step) if depth is None else step
        if depth is None and step.isEmpty():
            break
        found = found.unionByName(step)
        frontier = step
        d += 1
    best = found.groupBy("id").agg(F.min("distance").cast("int").alias("distance"))
    return projects.select("id", "identifier").join(best, "id")


def select_issues(issues: DataFrame, projects: DataFrame, roots: Sequence[int] = EXPORT_ROOTS,
                  depth: int | None = 1, created_from: dt.date = dt.date(2023, 1, 1),
                  created_to: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Current issues of the selected projects created in the date range, any status, no cap."""
    chosen = select_projects(projects, roots, depth).select(F.col("id").alias("project_id"))
    day = F.to_date(iso_instant(F.col("created_on")))
    cur = latest_issues(issues).select("id", F.col("project.id").alias("project_id"),
                                       F.col("status.name").alias("status_name"), "created_on", day.alias("_day"))
    return (cur.join(chosen, "project_id", "left_semi")
            .where(F.col("_day").between(F.lit(created_from), F.lit(created_to)))
            .select("id", "project_id", "status_name", "created_on"))


def enum_mapping(fields: DataFrame) -> DataFrame:
    """Value-to-label pairs of the first definition (lowest field_id) of each name with a value list."""
    with_values = fields.where(F.size("possible_values") > 0)
    first = latest_per_key(with_values, ["name"], -F.col("field_id"))
    pairs = first.select(F.col("name").alias("field_name"),
                         F.posexplode("possible_values").alias("pos", "pv"))
    last = latest_per_key(pairs, ["field_name", "pv.value"], F.col("pos"))
    return last.select("field_name", F.col("pv.value").alias("value"), F.col("pv.label").alias("label"))


def _field_elements(issues: DataFrame) -> DataFrame:
    cur = latest_issues(issues).select("id", F.posexplode("custom_fields").alias("pos", "cf"))
    return cur.select("id", "pos", F.col("cf.name").alias("field_name"), F.col("cf.value").alias("raw"))


def custom_field_map(issues: DataFrame) -> DataFrame:
    """One name-value pair per issue and field; list values joined by ', '; the last repeat wins."""
    last = latest_per_key(_field_elements(issues), ["id", "field_name"], "pos")
    return last.select("id", "field_name", json_field_text(F.col("raw")).alias("field_value"))


def custom_field_names(issues: DataFrame) -> DataFrame:
    e = _field_elements(issues).select("id", "field_name").distinct()
    return e.groupBy("field_name").agg(F.count(F.lit(1)).alias("issues"))


def custom_field_list_values(issues: DataFrame) -> DataFrame:
    """One row per element of each winning list-valued field, with its 1-based position."""
    last = latest_per_key(_field_elements(issues), ["id", "field_name"], "pos")
    lists = last.select("id", "field_name", json_field_list(F.col("raw")).alias("items"))
    return lists.select("id", "field_name", F.posexplode("items").alias("p", "element")).select(
        "id", "field_name", (F.col("p") + 1).cast("int").alias("position"), "element")


def last_journal(issues: DataFrame) -> DataFrame:
    """Author and cleaned note of the last journal element (array order, not time) per issue."""
    j = F.try_element_at(F.col("journals"), F.lit(-1))
    return latest_issues(issues).select(
        "id", j["id"].alias("journal_id"),
        F.coalesce(j["user"]["name"], F.lit("")).alias("last_updated_by"),
        clean_text(j["notes"]).alias("last_notes"))


def _status_names(statuses: DataFrame) -> DataFrame:
    return statuses.select(F.col("id").cast("string").alias("_sid"), F.col("name").alias("_sname"))


def _status_text(raw: str, statuses: DataFrame, df: DataFrame, out: str) -> DataFrame:
    names = _status_names(statuses).withColumnRenamed("_sid", f"_sid_{out}").withColumnRenamed("_sname", f"_sn_{out}")
    j = df.join(names, df[raw] == names[f"_sid_{out}"], "left")
    return j.withColumn(out, F.coalesce(F.col(f"_sn_{out}"), F.col(raw))).drop(f"_sid_{out}", f"_sn_{out}")


def journal_report(issues: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per status change; a journal without details gives one row with empty change fields.

    Journals with only other changes give no row. Details are exploded with ``explode_outer`` and
    filtered afterwards, so an empty detail list still yields its row.
    """
    cur = latest_issues(issues).select("id", "project", "subject", F.explode("journals").alias("j"))
    rows = cur.select("*", F.explode_outer("j.details").alias("d"))
    no_details = F.coalesce(F.size("j.details"), F.lit(0)) <= 0
    kept = rows.where(no_details | _status_change())
    base = kept.select(
        F.col("id").alias("issue_id"), F.col("j.id").alias("journal_id"), F.col("project.name").alias("project"),
        "subject", F.col("j.user.name").alias("author"), display_time(F.col("j.created_on")).alias("created_on"),
        clean_text(F.col("j.notes")).alias("notes"),
        F.when(no_details, F.lit("")).otherwise(F.lit("attr:status_id")).alias("changed_field"),
        F.when(no_details, F.lit(None)).otherwise(F.col("d.old_value")).alias("_old"),
        F.when(no_details, F.lit(None)).otherwise(F.col("d.new_value")).alias("_new"))
    base = _status_text("_old", statuses, base, "old_value")
    base = _status_text("_new", statuses, base, "new_value")
    return base.select("issue_id", "journal_id", "project", "subject", "author", "created_on", "notes",
                       "changed_field", F.coalesce("old_value", F.lit("")).alias("old_value"),
                       F.coalesce("new_value", F.lit("")).alias("new_value"))


def time_in_status(issues: DataFrame, statuses: DataFrame, open_until: str = OPEN_UNTIL) -> DataFrame:
    """Seconds each issue spent in each status, from creation and its status-change history.

    An issue's history stays an array in its own row: changes are sorted there, and each lasts until
    the next one or until the issue was closed. Only the finished spans become rows.
    """
    def changes(journal):
        placed = F.transform(F.coalesce(journal["details"], F.array()), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
        at = iso_instant(journal["created_on"])
        return F.transform(
            F.filter(placed, lambda p: (p["d"]["property"] == "attr") & (p["d"]["name"] == "status_id")),
            lambda p: F.struct(at.isNull().alias("undated"), at.alias("t"), journal["id"].alias("journal"),
                               p["i"].alias("place"), p["d"]["old_value"].alias("old"), p["d"]["new_value"].alias("new")))

    cur = latest_issues(issues).select(
        F.col("id").alias("issue_id"), F.col("status.id").cast("string").alias("current"),
        iso_instant(F.col("created_on")).alias("created"),
        F.coalesce(iso_instant(F.col("closed_on")), iso_instant(F.lit(open_until))).alias("until"),
        F.array_sort(F.flatten(F.transform(F.coalesce("journals", F.array()), changes))).alias("changes"))
    first = F.when(F.size("changes") > 0, F.get("changes", F.lit(0))["old"]).otherwise(F.col("current"))
    dated = F.transform(F.filter("changes", lambda c: ~c["undated"]), lambda c: F.struct(
        c["t"].alias("t"), F.lit(1).alias("kind"), c["journal"].alias("journal"), c["place"].alias("place"),
        c["new"].alias("status")))
    created = F.struct(F.col("created").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("journal"),
                       F.lit(None).cast("int").alias("place"), first.alias("status"))
    events = cur.where("created is not null").select(
        "issue_id", "until", F.array_sort(F.concat(F.array(created), dated)).alias("events"))
    spans = events.select("issue_id", F.explode(F.transform("events", lambda e, i: F.struct(
        e["status"].alias("status"),
        (F.unix_seconds(F.coalesce(F.get("events", i + 1)["t"], F.col("until"))) - F.unix_seconds(e["t"])).alias("seconds"))))
        .alias("span")).select("issue_id", "span.*")
    named = _status_text("status", statuses, spans, "status_name")
    return (named.groupBy("issue_id", F.col("status_name").alias("status"))
            .agg(F.sum("seconds").cast("bigint").alias("seconds")))


def _subtree_counts(nodes: DataFrame, own: DataFrame, rooted: DataFrame) -> DataFrame:
    """``n`` and ``n_open`` of ``own`` summed over each of ``nodes`` (id, parent_id) and all below it.

    The members of a cycle are all below each other, so they count as one node without a parent, and
    what remains is a forest.
    """
    cycles = cut_lineage(cycle_members(nodes, "id", "parent_id", rooted))
    of_parent = cycles.select(F.col("id").alias("parent_id"), F.col("cycle_id").alias("_parent_cycle"))
    placed = nodes.join(cycles, "id", "left").join(of_parent, "parent_id", "left").select(
        "id", F.coalesce("cycle_id", "id").alias("group"),
        F.when(F.col("cycle_id").isNull(), F.coalesce("_parent_cycle", "parent_id")).alias("up"))
    placed = cut_lineage(placed)
    forest = placed.join(own.withColumnRenamed("project", "id"), "id", "left").groupBy("group").agg(
        F.max("up").alias("up"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_open")])
    totals = subtree_totals(forest, "group", "up", ["n", "n_open"], placed.select("group").distinct())
    return placed.select("id", "group").join(totals, "group").drop("group")


def project_rollup_issue_counts(projects: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues per project and per project subtree (itself and everything below), with open counts."""
    cur = latest_issues(issues).select(F.col("project.id").alias("project"), F.col("closed_on").isNull().alias("open"))
    own = cut_lineage(cur.groupBy("project").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("open"), 1)).alias("n_open")))
    nodes = projects.select("id", F.col("parent.id").alias("parent_id")).distinct()
    lv = levels(nodes, "id", "parent_id").select("id", "level")
    sub = _subtree_counts(nodes, own, lv).select(
        "id", F.col("n").alias("subtree_issues"), F.col("n_open").alias("subtree_open"))
    out = (projects.select(F.col("id").alias("project_id"), "identifier")
           .join(lv.withColumnRenamed("id", "project_id"), "project_id", "left")
           .join(own.withColumnRenamed("project", "project_id"), "project_id", "left")
           .join(sub.withColumnRenamed("id", "project_id"), "project_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("project_id", "identifier", "level", F.coalesce("n", zero).alias("own_issues"),
                      F.coalesce("subtree_issues", zero).cast("bigint").alias("subtree_issues"),
                      F.coalesce("subtree_open", zero).cast("bigint").alias("subtree_open"))


def issue_backlog(issues: DataFrame, last_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Issues opened, closed and still open per project and month, up to ``last_month``.

    Every issue becomes up to three dated events, counted per project and month: opened, closed, and
    gone from the backlog, which is never before it was opened. Running sums then give what is open.
    """
    cur = latest_issues(issues).select(
        F.col("project.id").alias("project_id"), F.to_date(iso_instant(F.col("created_on"))).alias("opened"),
        F.to_date(iso_instant(F.col("closed_on"))).alias("closed")).where("opened is not null")
    gone = F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed"))
    events = cur.select("project_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.trunc(day, "month").alias("month_start"))
        for kind, day in (("opened", F.col("opened")), ("closed", F.col("closed")), ("gone", gone))])).alias("e"))
    counts = events.groupBy("project_id", "e.month_start").agg(
        *[F.count(F.when(F.col("e.kind") == kind, 1)).alias(kind) for kind in ("opened", "closed", "gone")])
    first = counts.where("opened > 0").groupBy("project_id").agg(F.min("month_start").alias("first"))
    months = month_spine(first, "first", F.lit(last_month), ["project_id"])
    # Issues without a project are a group of their own.
    of_month = counts.withColumnsRenamed({"project_id": "_project", "month_start": "_month"})
    months = months.join(of_month, F.col("project_id").eqNullSafe(F.col("_project")) & (F.col("month_start") == F.col("_month")), "left")
    months = months.na.fill(0, ["opened", "closed", "gone"])
    so_far = Window.partitionBy("project_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("project_id", "month_start", "opened", "closed",
                         F.sum(F.col("opened") - F.col("gone")).over(so_far).alias("open_at_end"))


def issue_days(issues: DataFrame) -> DataFrame:
    """Issue-creation series: one row per UTC day with at least one issue, and its count."""
    day = F.to_date(iso_instant(F.col("created_on")))
    return (latest_issues(issues).select(day.alias("day")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("issues")))


def _busy(days: DataFrame, factor_tenths: int = 12) -> DataFrame:
    """Flag days with issues >= factor × mean, compared exactly as integers."""
    totals = days.agg(F.sum("issues").alias("s"), F.count(F.lit(1)).alias("n"))
    s, n = totals.select("s").scalar(), totals.select("n").scalar()
    return days.withColumn("qualifies", F.col("issues") * 10 * n >= s * factor_tenths)


def busy_day_streak_labels(issues: DataFrame) -> DataFrame:
    """Every day of the global series with its busy streak id and length (adjacency by entry)."""
    busy = _busy(issue_days(issues))
    labelled = label_global_streaks(busy, "day", "qualifies", F.year("day"))
    return labelled.select("day", "issues", "qualifies", "streak_id", "streak_len")


def busy_day_islands(issues: DataFrame, min_len: int = 3) -> DataFrame:
    """Busy days in runs of at least ``min_len`` consecutive calendar dates."""
    busy = _busy(issue_days(issues))
    bounds = busy.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = day_spine(bounds, "lo", F.col("hi"), ["hi"], "day").drop("hi")
    full = calendar.join(busy, "day", "left").withColumn("qualifies", F.coalesce("qualifies", F.lit(False)))
    labelled = label_global_streaks(full, "day", "qualifies", F.year("day"))
    kept = labelled.where(F.col("qualifies") & (F.col("streak_len") >= min_len))
    starts = kept.groupBy("streak_id").agg(F.min("day").alias("island_start"))
    return kept.join(starts, "streak_id").select("day", "issues", "island_start",
                                                 F.col("streak_len").alias("island_days"))


def issue_created_timestamps(issues: DataFrame) -> DataFrame:
    cur = latest_issues(issues)
    c, u, x = (iso_instant(F.col(n)) for n in ("created_on", "updated_on", "closed_on"))
    return cur.select("id", c.alias("created_at"), u.alias("updated_at"), x.alias("closed_at"),
                      display_time(F.col("created_on")).alias("created_display"),
                      display_time(F.col("updated_on")).alias("updated_display"),
                      display_time(F.col("closed_on")).alias("closed_display"),
                      ((F.unix_micros(x) - F.unix_micros(c)) / F.lit(3.6e9)).alias("open_hours"))


# Custom fields with a column of their own in the issue report.
REPORT_FIELDS = ("Severity", "Channel", "Components", "Region code", "External ref")


def issue_report(issues: DataFrame, fields: DataFrame, report_fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """One flat row per current issue: what it is, where it belongs, how it went and who spoke last.

    Codes of custom fields are replaced by their labels, element by element in lists; text that is no
    known code stays as it is. The current issues are stored once; a parent's subject and the children
    are looked up among them, for the issues that have any.
    """
    cur = cut_lineage(latest_issues(issues))
    # One entry per configured value, gathered into a single lookup value for all issues.
    labels = enum_mapping(fields).select(F.struct(F.concat_ws("\u0001", "field_name", "value").alias("key"), "label").alias("e"))
    labels = labels.agg(F.map_from_entries(F.collect_list("e"))).scalar()

    def custom(name: str) -> F.Column:
        raw = F.try_element_at(F.filter("custom_fields", lambda f: f["name"] == name), F.lit(-1))["value"]

        def label(value: F.Column) -> F.Column:
            return F.coalesce(F.try_element_at(F.col("_labels"), F.concat_ws("\u0001", F.lit(name), value)), value)

        return F.coalesce(F.array_join(F.transform(json_field_list(raw), label), ", "), label(json_field_text(raw)))

    children = cur.where("parent.id is not null").groupBy(F.col("parent.id").alias("id")).agg(
        F.count("*").alias("child_issues"), F.sum("spent_hours").alias("child_hours"))
    subjects = cur.select(F.col("id").alias("_parent"), F.col("subject").alias("parent_subject"))
    parents = cur.where("parent.id is not null").select("id", F.col("parent.id").alias("_parent")).join(
        subjects, "_parent").drop("_parent")
    created, closed = iso_instant(F.col("created_on")), iso_instant(F.col("closed_on"))
    last = F.try_element_at(F.col("journals"), F.lit(-1))
    changes = F.flatten(F.transform("journals", lambda j: F.coalesce(j["details"], F.array())))
    flat = cur.withColumns({"_labels": labels, "parent_id": F.col("parent.id")}).select(
        "id", "parent_id", "subject", F.col("tracker.name").alias("tracker"), F.col("status.name").alias("status"),
        F.col("priority.name").alias("priority"), "done_ratio",
        F.col("project.id").alias("project_id"), F.col("project.name").alias("project"),
        F.col("category.name").alias("category"), F.col("fixed_version.name").alias("version"),
        F.col("author.name").alias("author"), F.col("assigned_to.name").alias("assignee"),
        F.to_date(created).alias("created"), F.to_date(closed).alias("closed"), F.datediff(closed, created).alias("days_open"),
        "start_date", "due_date", "estimated_hours", "spent_hours",
        *[custom(name).alias(name.lower().replace(" ", "_")) for name in report_fields],
        F.size("journals").alias("journal_entries"),
        F.size(F.filter(changes, lambda d: (d["property"] == "attr") & (d["name"] == "status_id"))).alias("status_changes"),
        display_time(last["created_on"]).alias("last_entry_on"), last["user"]["name"].alias("last_entry_by"),
        clean_text(last["notes"]).alias("last_note"), clean_text(F.col("description")).alias("description"))
    return flat.join(parents, "id", "left").join(children, "id", "left")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def load_tracker_issues_report(spark, tables_dir):
    return latest_issues(_t(spark, tables_dir).tracker_issues)


def select_projects_report(spark, tables_dir):
    return select_projects(_t(spark, tables_dir).tracker_projects)


def select_issues_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return select_issues(t.tracker_issues, t.tracker_projects)


def enum_mapping_report(spark, tables_dir):
    return enum_mapping(_t(spark, tables_dir).tracker_fields)


def custom_field_map_report(spark, tables_dir):
    return custom_field_map(_t(spark, tables_dir).tracker_issues)


def custom_field_names_report(spark, tables_dir):
    return custom_field_names(_t(spark, tables_dir).tracker_issues)


def custom_field_list_values_report(spark, tables_dir):
    return custom_field_list_values(_t(spark, tables_dir).tracker_issues)


def last_journal_report(spark, tables_dir):
    return last_journal(_t(spark, tables_dir).tracker_issues)


def journal_report_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return journal_report(t.tracker_issues, t.tracker_statuses)


def time_in_status_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return time_in_status(t.tracker_issues, t.tracker_statuses)


def project_rollup_issue_counts_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return project_rollup_issue_counts(t.tracker_projects, t.tracker_issues)


def busy_day_islands_report(spark, tables_dir):
    return busy_day_islands(_t(spark, tables_dir).tracker_issues)


def busy_day_streak_labels_report(spark, tables_dir):
    return busy_day_streak_labels(_t(spark, tables_dir).tracker_issues)


def issue_created_timestamps_report(spark, tables_dir):
    return issue_created_timestamps(_t(spark, tables_dir).tracker_issues)


def issue_report_report(spark, tables_dir):
    """Write the report as CSV and return it as read back from there."""
    t = _t(spark, tables_dir)
    report = issue_report(t.tracker_issues, t.tracker_fields)
    folder = job_folder(spark, "issue_report", tables_dir)
    write_csv_version(report, folder)
    return read_csv_version(spark, folder, report.schema)


def issue_backlog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issue_backlog(Tables(spark, tables_dir).tracker_issues)
