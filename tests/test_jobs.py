"""Jobs that write tables: reruns, stops and restarts, exports and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, reports, valuation
from ledgerline.sources.sinks import path_exists, read_table_version, write_table_version
from ledgerline.streaming import latest


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_valuation_resumes_without_gaps_or_repeats(spark, sf0001, scratch):
    whole = valuation.daily_valuation_report(spark, sf0001)
    partial = jobs.daily_valuation_incremental(spark, sf0001, scratch, batch_days=200, max_batches=2)
    first_stop = jobs.last_completed_day(spark, scratch)
    assert partial.count() > 0 and first_stop < dt.date(2024, 12, 31)
    jobs.daily_valuation_incremental(spark, sf0001, scratch, batch_days=200, max_batches=1)
    assert jobs.last_completed_day(spark, scratch) > first_stop
    final = jobs.daily_valuation_incremental(spark, sf0001, scratch, batch_days=200)
    again = jobs.daily_valuation_incremental(spark, sf0001, scratch, batch_days=200)
    assert jobs.last_completed_day(spark, scratch) == dt.date(2024, 12, 31)
    assert _same(final, whole) and _same(again, whole)
    key = ["portfolio", "ticker", "lot_date", "date"]
    assert final.groupBy(*key).count().where("count > 1").count() == 0


def _changed_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stored_valuations_follow_their_inputs_and_end_date(spark, sf0001, scratch):
    """The end date moves, early lots are withdrawn and come back, and a price is corrected."""
    quotes, dividends, lots = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("quotes", "dividends", "lots"))
    late = lots.where("lot_date >= '2023-01-01'")
    corrected = quotes.withColumn("close", F.when(F.col("trade_date") == "2024-06-03", F.col("close") + 1).otherwise(F.col("close")))
    steps = [("2023-12-31", quotes, late), ("2024-12-31", quotes, lots), ("2024-12-31", corrected, late)]
    for k, (end, q, held) in enumerate(steps):
        end = dt.date.fromisoformat(end)
        folder = _changed_tables(spark, os.path.join(scratch, f"in{k}"), quotes=q, dividends=dividends, lots=held)
        fresh = valuation.daily_valuation(q, dividends, held, end).cache()
        assert _same(jobs.daily_valuation_incremental(spark, folder, scratch, end=end), fresh)
        assert _same(jobs.daily_valuation_job(spark, folder, scratch, end), fresh)
        if k:
            jobs.nightly_portfolio_refresh_job(spark, folder, os.path.join(scratch, "nightly"), end=end)
            assert _same(jobs.read_valuation(spark, os.path.join(scratch, "nightly", "daily_valuation")), fresh)


def test_csv_versions_keep_empty_texts_nulls_and_line_breaks(spark, scratch):
    from ledgerline.sources.sinks import read_csv_version, write_csv_version
    df = spark.createDataFrame([("", None, 1), ('a "b", c\nd', " x ", None)], "a string, b string, c int")
    for _ in range(2):
        write_csv_version(df, os.path.join(scratch, "csv"))
        assert _same(read_csv_version(spark, os.path.join(scratch, "csv"), df.schema), df)


def test_issue_report_labels_values_but_not_plain_text(spark):
    from ledgerline.plans import tracker_export
    from ledgerline.sources import schemas
    # Made-up issues: a parent with a child, a list of codes, and plain text that looks like two codes.
    issue = {"id": 1, "fetch_seq": 1, "subject": "parent", "spent_hours": 1.0, "created_on": "2024-01-01T00:00:00Z", "journals": [],
             "custom_fields": [{"name": "Severity", "value": '"1, other"'}, {"name": "Components", "value": '["c1","zz"]'}]}
    child = {"id": 2, "fetch_seq": 1, "subject": "child", "spent_hours": 2.5, "parent": {"id": 1}, "journals": [
        {"id": 9, "notes": "a\nb", "details": [{"property": "attr", "name": "status_id"}]}], "custom_fields": [
        {"name": "Severity", "value": '"1"'}]}
    issues = spark.createDataFrame([issue, child], schemas.TRACKER_ISSUES)
    fields = spark.createDataFrame([(1, "Severity", [("1", "Blocker")]), (2, "Components", [("c1", "Core")])],
                                   "field_id int, name string, possible_values array<struct<value:string,label:string>>")
    report = tracker_export.issue_report(issues, fields)
    assert len(report.columns) == 34
    parent, own = report.orderBy("id").collect()
    assert (parent.severity, parent.components, parent.child_issues, parent.child_hours) == ("1, other", "Core, zz", 1, 2.5)
    assert (own.severity, own.parent_subject, own.status_changes, own.last_note) == ("Blocker", "parent", 1, "a b")


def test_valuation_table_is_partitioned_by_year_and_rerun_replaces_it(spark, sf0001, scratch):
    first = sorted(jobs.daily_valuation_job(spark, sf0001, scratch).collect())
    second = sorted(jobs.daily_valuation_job(spark, sf0001, scratch).collect())
    assert first == second
    assert os.path.isdir(os.path.join(scratch, "daily_valuation", "year=2024"))


def test_csv_export_round_trips(spark, sf0001, scratch):
    back = jobs.export_valuation_csv_job(spark, sf0001, scratch)
    assert _same(back, valuation.daily_valuation_report(spark, sf0001))
    header = open([os.path.join(root, f) for root, _, fs in os.walk(os.path.join(scratch, "daily_valuation_csv"))
                   for f in fs if f.endswith(".csv")][0], encoding="utf-8").readline().strip()
    assert header == ",".join(valuation.VALUATION_COLUMNS)
    before = sorted(back.collect())
    jobs.export_valuation_csv_job(spark, sf0001, scratch)
    assert sorted(jobs.read_valuation_csv(spark, os.path.join(scratch, "daily_valuation_csv")).collect()) == before


def test_a_table_stays_readable_when_its_next_version_fails(spark, scratch):
    table = os.path.join(scratch, "table")
    assert read_table_version(spark, table) is None
    write_table_version(spark.range(3), table)
    before = read_table_version(spark, table)
    with pytest.raises(Exception, match="made to fail"):
        write_table_version(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")))), table)
    assert read_table_version(spark, table).count() == 3
    write_table_version(spark.range(7), table)
    assert (before.count(), read_table_version(spark, table).count()) == (3, 7)


def test_refreshed_month_ends_equal_a_fresh_build(spark, sf0001, scratch):
    # The first night lacks the lots of the last half year, and ends earlier.
    quotes, dividends, lots = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("quotes", "dividends", "lots"))
    early = _changed_tables(spark, os.path.join(scratch, "in"), quotes=quotes, dividends=dividends, lots=lots.where("lot_date < '2024-07-01'"))
    out = os.path.join(scratch, "out")
    jobs.nightly_portfolio_refresh_job(spark, early, out, end=dt.date(2024, 6, 30))
    before = read_table_version(spark, f"{out}/month_end_value")
    jobs.nightly_portfolio_refresh_job(spark, sf0001, out)
    after = read_table_version(spark, f"{out}/month_end_value")
    assert _same(after, reports.month_end_value_report(spark, sf0001))
    key = ["portfolio", "year", "month"]
    old = {tuple(r[k] for k in key): r["month_end_value"] for r in before.collect()}
    new = {tuple(r[k] for k in key): r["month_end_value"] for r in after.collect()}
    restated = {tuple(r[k] for k in key): (r["previous_value"], r["month_end_value"])
                for r in reports.restated_month_ends(before, after).collect()}
    assert restated == {k: (old.get(k), v) for k, v in new.items() if k not in old or old[k] != v}
    assert restated


def test_nightly_refresh_resumes_after_a_stop(spark, sf0001, scratch):
    stopped = jobs.nightly_portfolio_refresh_job(spark, sf0001, scratch, stop_before="month_end_value")
    assert stopped.count() == 0
    assert path_exists(spark, os.path.join(scratch, "daily_valuation"))
    done = sorted(jobs.nightly_portfolio_refresh_job(spark, sf0001, scratch).collect())
    assert done == sorted(reports.year_end_value_report(spark, sf0001).collect())
    assert sorted(jobs.nightly_portfolio_refresh_job(spark, sf0001, scratch).collect()) == done


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double, received_at timestamp")


def test_price_stream_keeps_latest_delivery_across_a_restart(spark, scratch):
    d = dt.date(2024, 1, 2)
    t0 = dt.datetime(2024, 1, 2, 21, 0)
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    # First wave: a correction arrives before the original delivery, plus a repeated row.
    _quotes(spark, [("AA", d, 11.0, t0 + dt.timedelta(days=2)), ("AA", d, 10.0, t0), ("AA", d, 10.0, t0),
                    ("BB", d, None, t0)]).repartition(2).write.parquet(landing)
    latest.price_stream(spark, landing, table, ckpt).awaitTermination()
    # Second wave after a restart: an older delivery arrives late, and BB is corrected.
    _quotes(spark, [("AA", d, 9.0, t0 - dt.timedelta(hours=1)), ("BB", d, 5.0, t0 + dt.timedelta(hours=1))]) \
        .write.mode("append").parquet(landing)
    latest.price_stream(spark, landing, table, ckpt).awaitTermination()
    got = {r.ticker: (r.close, r.deliveries) for r in latest.current_closes(spark, table).collect()}
    assert got == {"AA": (11.0, 4), "BB": (5.0, 2)}
    latest.price_stream(spark, landing, table, ckpt).awaitTermination()
    again = {r.ticker: (r.close, r.deliveries) for r in latest.current_closes(spark, table).collect()}
    assert again == got


def test_compacted_closes_match_the_full_log(spark, scratch):
    d = dt.date(2024, 1, 2)
    t0 = dt.datetime(2024, 1, 2, 21, 0)
    landing, table, ckpt, snaps = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt", "snaps"))
    _quotes(spark, [("AA", d, 11.0, t0 + dt.timedelta(days=2)), ("AA", d, 10.0, t0), ("BB", d, None, t0),
                    (None, d, 3.0, t0)]).write.parquet(landing)
    latest.price_stream(spark, landing, table, ckpt).awaitTermination()
    first = latest.compact_closes(spark, table, snaps)
    assert first is not None
    # Compacting again with no new batch writes nothing new.
    assert latest.compact_closes(spark, table, snaps) == first
    assert len(os.listdir(snaps)) == 1
    # A snapshot folder whose write never finished (no _SUCCESS) must be ignored.
    os.makedirs(os.path.join(snaps, "upto-999-unfinished"))
    _quotes(spark, [("AA", d, 9.0, t0 - dt.timedelta(hours=1)), ("BB", d, 5.0, t0 + dt.timedelta(hours=1)),
                    ("CC", d, 7.0, t0)]).write.mode("append").parquet(landing)
    latest.price_stream(spark, landing, table, ckpt).awaitTermination()
    full = latest.current_closes(spark, table)
    with_snapshot = latest.current_closes(spark, table, snaps)
    assert _same(with_snapshot, full)
    plan = with_snapshot._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and f"> {first}" in plan
    second = latest.compact_closes(spark, table, snaps)
    assert second > first
    assert _same(latest.current_closes(spark, table, snaps), full)
    got = {r.ticker: (r.close, r.deliveries) for r in full.collect()}
    assert got == {"AA": (11.0, 3), "BB": (5.0, 2), "CC": (7.0, 1), None: (3.0, 1)}


def test_issue_table_loads_from_json_pages(spark, sf0001, scratch):
    src = os.path.join(sf0001, "tracker_issues.parquet")
    pages = os.path.join(scratch, "pages")
    spark.read.parquet(src).write.json(pages)
    from_json = jobs.load_tracker_issues_job(spark, pages, os.path.join(scratch, "a"), fmt="json")
    from_parquet = jobs.load_tracker_issues_job(spark, src, os.path.join(scratch, "b"))
    assert from_json.count() == from_parquet.count() == spark.read.parquet(src).select("id").distinct().count()
    assert _same(from_json.select("id", "fetch_seq", F.size("journals")), from_parquet.select("id", "fetch_seq",
                                                                                             F.size("journals")))


def test_a_stopped_refresh_takes_prices_that_were_corrected_since(spark, sf0001, scratch):
    quotes, dividends, lots = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("quotes", "dividends", "lots"))
    out = os.path.join(scratch, "out")
    jobs.nightly_portfolio_refresh_job(spark, sf0001, out, stop_before="holdings")
    corrected = quotes.withColumn("close", F.col("close") + 1)
    folder = _changed_tables(spark, os.path.join(scratch, "in"), quotes=corrected, dividends=dividends, lots=lots)
    assert _same(jobs.nightly_portfolio_refresh_job(spark, folder, out), reports.year_end_value_report(spark, folder))
    # All tables equal those of a fresh build, and a night without changes values no day again.
    jobs.nightly_portfolio_refresh_job(spark, folder, os.path.join(scratch, "fresh"))
    for table in ("prices", "holdings", "month_end_value", "year_end_value", "dividend_summary"):
        assert _same(read_table_version(spark, f"{out}/{table}"), read_table_version(spark, f"{scratch}/fresh/{table}"))
    batches = {name for name in os.listdir(f"{out}/daily_valuation") if name.startswith("days-")}
    jobs.nightly_portfolio_refresh_job(spark, folder, out)
    assert batches == {name for name in os.listdir(f"{out}/daily_valuation") if name.startswith("days-")}


def test_issues_without_a_project_are_in_the_backlog(spark):
    from ledgerline.plans import tracker_export
    from ledgerline.sources import schemas
    issues = spark.createDataFrame([{"id": 1, "fetch_seq": 1, "created_on": "2024-11-05T00:00:00Z"}], schemas.TRACKER_ISSUES)
    rows = tracker_export.issue_backlog(issues).orderBy("month_start").collect()
    assert [(r.project_id, r.opened, r.closed, r.open_at_end) for r in rows] == [(None, 1, 0, 1), (None, 0, 0, 1)]


def test_period_reports_rank_only_the_last_days_of_periods(spark, sf0001, scratch, monkeypatch):
    given, report = [], reports.period_end_value
    monkeypatch.setattr(reports, "period_end_value", lambda daily, grain: given.append(daily) or report(daily, grain))
    end = dt.date(2024, 5, 20)
    lots = spark.createDataFrame([(dt.date(2024, 3, 5), "AB", 2, "n", "p")], "lot_date date, ticker string, shares int, name string, portfolio_name string")
    quotes = spark.createDataFrame([("AB", dt.date(2024, 3, 6), 1.5, dt.datetime(2024, 3, 7))], "ticker string, trade_date date, close double, received_at timestamp")
    dividends = spark.createDataFrame([], "ticker string, ex_time timestamp, amount double")
    tables = _changed_tables(spark, f"{scratch}/in", lots=lots, quotes=quotes, dividends=dividends)
    jobs.nightly_portfolio_refresh_job(spark, tables, f"{scratch}/out", end=end)
    assert [sorted(r.date for r in daily.collect()) for daily in given] == [
        [dt.date(2024, 3, 31), dt.date(2024, 4, 30), end], [end]]
    months = read_table_version(spark, f"{scratch}/out/month_end_value").collect()
    assert {(r.month, str(r.month_end_value)) for r in months} == {(3, "3.00"), (4, "3.00"), (5, "3.00")}
