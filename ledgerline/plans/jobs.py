"""Batch jobs that write tables: price merge, holdings load, daily valuation (whole and
incremental), CSV export, the nightly refresh, the ledger load and the issue-table load.

Every job takes its input folder and output folder as arguments. Reruns replace their own output;
the incremental and multi-step jobs record completed work durably so that a stopped run resumes
where it left off without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import finance, holdings as holdings_plan, prices as prices_plan, reports, tracker_export
from ledgerline.plans.valuation import END_DATE, VALUATION_COLUMNS, filled_daily_closes, value_lots
from ledgerline.session import job_folder, prepare
from ledgerline.sources import schemas
from ledgerline.sources.files import read_holdings_csv
from ledgerline.sources.sinks import (publish, published, read_csv_version, read_table_version, write_csv_version,
                                      write_table, write_table_version)
from ledgerline.sources.tables import Tables


PRICES_SCHEMA = "date date, ticker string, closing_price decimal(10,2), dividend_amount decimal(10,2)"
VALUATION_SCHEMA = ("date date, ticker string, lot_date date, shares int, closing_price decimal(10,2), "
                    "portfolio_value decimal(21,2), received_dividends decimal(21,2), name string, portfolio string")


def merge_price_feed_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the prices table (replacing the earlier version) and the dividends that matched no quote."""
    t = Tables(spark, tables_dir)
    write_table(prices_plan.merge_price_feed(t.quotes, t.dividends), f"{out_dir}/prices")
    write_table(prices_plan.unmatched_dividends(t.quotes, t.dividends), f"{out_dir}/unmatched_dividends")
    return spark.read.schema(PRICES_SCHEMA).parquet(f"{out_dir}/prices")


def load_holdings_csv_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load the delivered holdings CSV into the holdings table and its quarantine."""
    return _load_lots(spark, read_holdings_csv(spark, csv_path), out_dir)


def load_holdings_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load the landed lots into the holdings table and its quarantine."""
    return _load_lots(spark, Tables(spark, tables_dir).lots, out_dir)


def _load_lots(spark: SparkSession, lots: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted lots to the holdings table and rejected ones, with reasons, to the quarantine."""
    write_table(holdings_plan.holdings(lots), f"{out_dir}/holdings")
    write_table(holdings_plan.holdings_violations(lots), f"{out_dir}/holdings_quarantine")
    return spark.read.schema(schemas.LOTS).parquet(f"{out_dir}/holdings")


def write_valuation(valuation: DataFrame, path: str) -> None:
    """Write the whole daily valuation, partitioned by year, in place of the earlier one."""
    write_table(valuation.withColumn("year", F.year("date")), path, partition_by=["year"])


def read_valuation(spark: SparkSession, path: str) -> DataFrame:
    """A stored valuation, whether written as a whole or extended in batches."""
    note = json.loads(published(spark, path) or "null")
    if note is None:
        return spark.read.parquet(path).select(*VALUATION_COLUMNS)
    if not note["batches"]:
        return spark.createDataFrame([], VALUATION_SCHEMA)
    stored = spark.read.schema(VALUATION_SCHEMA).parquet(*[f"{path}/{b['folder']}" for b in note["batches"]])
    return stored.where(F.col("date") <= F.lit(dt.date.fromisoformat(note["end"])))


def daily_valuation_job(spark: SparkSession, tables_dir: str, out_dir: str,
                        end: dt.date = END_DATE) -> DataFrame:
    """Build prices and holdings, then write the valuation table partitioned by year."""
    prices = merge_price_feed_job(spark, tables_dir, out_dir)
    hold = load_holdings_job(spark, tables_dir, out_dir)
    write_valuation(value_lots(filled_daily_closes(prices, hold, end), hold, end), f"{out_dir}/daily_valuation")
    return read_valuation(spark, f"{out_dir}/daily_valuation")


def _first_change(before: DataFrame, now: DataFrame, day: str) -> dt.date | None:
    """The earliest ``day`` of any row that was added, withdrawn or corrected."""
    return before.exceptAll(now).union(now.exceptAll(before)).agg(F.min(day)).first()[0]


def extend_valuation(spark: SparkSession, table: str, prices: DataFrame, hold: DataFrame, end: dt.date,
                     batch_days: int, max_batches: int | None = None) -> None:
    """Bring the valuation stored at ``table`` up to ``end``, one batch of days at a time.

    It continues on the day after the last completed one. The prices and holdings of the last run are kept
    beside it: where lots or prices were added, withdrawn or corrected since, every batch from the first
    such day on is valued again. Each batch is written to a folder of its own and published together
    with the list of those still valid, so no day is ever missing, stale or stored twice.
    ``max_batches`` stops early, as a stop would.
    """
    state = json.loads(published(spark, table) or '{"inputs": null, "batches": []}')
    inputs = f"inputs-{uuid.uuid4().hex[:12]}"
    write_table(prices, f"{table}/{inputs}/prices")
    write_table(hold, f"{table}/{inputs}/holdings")

    def kept(version: str, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{table}/{version}/{name}")

    def note() -> str:
        return json.dumps({"inputs": inputs, "end": end.isoformat(), "batches": batches})

    prices, hold = kept(inputs, "prices", PRICES_SCHEMA), kept(inputs, "holdings", schemas.LOTS)
    batches = state["batches"]
    if state["inputs"]:
        changes = [_first_change(kept(state["inputs"], "prices", PRICES_SCHEMA), prices, "date"),
                   _first_change(kept(state["inputs"], "holdings", schemas.LOTS), hold, "lot_date")]
        changed = min((day for day in changes if day), default=None)
        batches = [b for b in batches if changed is None or b["last"] < changed.isoformat()]
    first = hold.agg(F.min("lot_date")).first()[0]
    start = dt.date.fromisoformat(batches[-1]["last"]) + dt.timedelta(days=1) if batches else first
    publish(spark, table, note())
    if start is not None and start <= end:
        write_table(filled_daily_closes(prices, hold, end), f"{table}/{inputs}/closes")
        closes = spark.read.parquet(f"{table}/{inputs}/closes")
        done = 0
        while start <= end and (max_batches is None or done < max_batches):
            last = min(start + dt.timedelta(days=batch_days - 1), end)
            folder = f"days-{start.isoformat()}-{uuid.uuid4().hex[:12]}"
            days = closes.where(F.col("date").between(F.lit(start), F.lit(last)))
            write_table(value_lots(days, hold, last, start), f"{table}/{folder}")
            batches.append({"last": last.isoformat(), "folder": folder})
            publish(spark, table, note())
            start, done = last + dt.timedelta(days=1), done + 1


def daily_valuation_incremental(spark: SparkSession, tables_dir: str, out_dir: str, batch_days: int = 366,
                                end: dt.date = END_DATE, max_batches: int | None = None) -> DataFrame:
    """Extend the stored valuation up to ``end`` from the landed feeds, and resume after a stop."""
    t = Tables(spark, tables_dir)
    table = f"{out_dir}/daily_valuation_incremental"
    extend_valuation(spark, table, prices_plan.merge_price_feed(t.quotes, t.dividends), holdings_plan.holdings(t.lots),
                     end, batch_days, max_batches)
    return read_valuation(spark, table)


def last_completed_day(spark: SparkSession, out_dir: str) -> dt.date | None:
    """The last day the incremental valuation has durably completed, or None before the first batch."""
    note = published(spark, f"{out_dir}/daily_valuation_incremental")
    batches = json.loads(note)["batches"] if note else []
    return dt.date.fromisoformat(batches[-1]["last"]) if batches else None


def export_valuation_csv_job(spark: SparkSession, tables_dir: str, out_dir: str, end: dt.date = END_DATE) -> DataFrame:
    """Write the daily valuation as headed UTF-8 CSV; readers always find one complete version."""
    valuation = daily_valuation_job(spark, tables_dir, out_dir, end)
    write_csv_version(valuation, f"{out_dir}/daily_valuation_csv")
    return read_valuation_csv(spark, f"{out_dir}/daily_valuation_csv")


def read_valuation_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_version(spark, path, VALUATION_SCHEMA)


REFRESH_STEPS = ["prices", "holdings", "daily_valuation", "month_end_value", "year_end_value", "dividend_summary"]
ALL_DAYS = 100_000


def nightly_portfolio_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str,
                                  stop_before: str | None = None, end: dt.date = END_DATE) -> DataFrame:
    """Bring prices, holdings, the valuation up to ``end`` and the period reports in line with the feeds.

    The valuation is extended: only days from the first changed price or lot on are valued, on a night
    without changes none but new ones. A run after a stop does the same, whatever the feeds hold by then.
    Each table is published as a whole when it is complete and read with ``read_table_version``, so readers
    find last night's until then. ``stop_before`` ends the run before the named step, as a stop would.
    """
    t = Tables(spark, tables_dir)

    def valuation() -> DataFrame:
        return read_valuation(spark, f"{out_dir}/daily_valuation")

    def period_ends(grain: str) -> DataFrame:
        # The valuation has every day up to ``end``, so a period's last one is known and only its rows are ranked.
        last = F.last_day("date") if grain == "month" else F.make_date(F.year("date"), F.lit(12), F.lit(31))
        return reports.period_end_value(valuation().where(F.col("date") == F.least(last, F.lit(end))), grain)

    def store(name: str, table: DataFrame) -> None:
        write_table_version(table, f"{out_dir}/{name}")

    def stored(name: str) -> DataFrame | None:
        return read_table_version(spark, f"{out_dir}/{name}")

    steps = {
        "prices": lambda: store("prices", prices_plan.merge_price_feed(t.quotes, t.dividends)),
        "holdings": lambda: (store("holdings", holdings_plan.holdings(t.lots)),
                             store("holdings_quarantine", holdings_plan.holdings_violations(t.lots))),
        "daily_valuation": lambda: extend_valuation(spark, f"{out_dir}/daily_valuation", stored("prices"), stored("holdings"),
                                                    end, ALL_DAYS),
        "month_end_value": lambda: store("month_end_value", period_ends("month")),
        "year_end_value": lambda: store("year_end_value", period_ends("year")),
        "dividend_summary": lambda: store("dividend_summary", reports.dividend_summary(valuation())),
    }
    for name in REFRESH_STEPS:
        if name == stop_before:
            break
        steps[name]()
    values = stored("year_end_value")
    if values is None:
        return spark.createDataFrame([], "portfolio string, year int, year_end_value decimal(31,2)")
    return values


def load_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the deduplicated ledger table and its data-quality report."""
    ledger = Tables(spark, tables_dir).ledger
    write_table(finance.load_ledger(ledger), f"{out_dir}/ledger")
    write_table(finance.ledger_violations(ledger), f"{out_dir}/ledger_violations")
    return spark.read.parquet(f"{out_dir}/ledger")


def finance_dashboard_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Rebuild the ledger, its violations and every finance report, then the company overview.

    The reports read the ledger table just written, so all of them rest on the same figures.
    """
    ledger = load_ledger_job(spark, tables_dir, out_dir)
    targets = Tables(spark, tables_dir).revenue_targets
    reports_of_ledger = {
        "profit_and_loss": finance.profit_and_loss(ledger), "profit_margin": finance.profit_margin(ledger),
        "productivity": finance.productivity(ledger), "target_achievement": finance.target_achievement(ledger, targets),
        "cumulative_financials": finance.cumulative_financials(ledger),
        "division_scorecard": finance.division_scorecard(ledger)}
    for name, report in reports_of_ledger.items():
        write_table(report, f"{out_dir}/{name}")
    achievement = spark.read.parquet(f"{out_dir}/target_achievement")
    write_table(finance.company_overview(ledger, achievement), f"{out_dir}/company_overview")
    return spark.read.parquet(f"{out_dir}/company_overview")


def read_issue_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed issue documents with the declared nested schema; JSON pages are read the same way."""
    prepare(spark)
    reader = spark.read.schema(schemas.TRACKER_ISSUES)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def load_tracker_issues_job(spark: SparkSession, issues_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Keep the latest fetch of each issue and write the issue table, replacing the earlier version."""
    write_table(tracker_export.latest_issues(read_issue_documents(spark, issues_path, fmt)), f"{out_dir}/issues")
    return spark.read.schema(schemas.TRACKER_ISSUES).parquet(f"{out_dir}/issues")


def merge_price_feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_price_feed_job(spark, tables_dir, job_folder(spark, "merge_price_feed", tables_dir))


def daily_valuation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_valuation_job(spark, tables_dir, job_folder(spark, "daily_valuation", tables_dir))


def daily_valuation_restart_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the incremental valuation with a stop after two batches, then resumes it to the end."""
    out = job_folder(spark, "daily_valuation_restart", tables_dir)
    daily_valuation_incremental(spark, tables_dir, out, batch_days=190, max_batches=2)
    return daily_valuation_incremental(spark, tables_dir, out, batch_days=190)


def export_valuation_csv_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_valuation_csv_job(spark, tables_dir, job_folder(spark, "export_valuation_csv", tables_dir))


def nightly_portfolio_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_portfolio_refresh_job(spark, tables_dir, job_folder(spark, "nightly_portfolio_refresh", tables_dir))


def load_ledger_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ledger_job(spark, tables_dir, job_folder(spark, "load_ledger", tables_dir))


def finance_dashboard_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance_dashboard_job(spark, tables_dir, job_folder(spark, "finance_dashboard", tables_dir))


def load_tracker_issues_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerline.sources.tables import table_path
    return load_tracker_issues_job(spark, table_path(tables_dir, "tracker_issues"),
                                   job_folder(spark, "load_tracker_issues", tables_dir))
