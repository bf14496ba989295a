"""Issue lists for viewers: the whole list in pages, and how long issues take to be closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import iso_instant
from ledgerline.operators.ordering import exact_percentiles, with_sum_before
from ledgerline.plans.tracker_export import issue_created_timestamps, latest_issues
from ledgerline.session import job_folder
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import Tables

PAGE_ROWS = 100
PAGES_PER_FOLDER = 10_000


def issue_list(issues: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Current issues with the ``page`` and ``place`` that each has in the list, last updated first.

    Issues whose update time does not parse come last, and ties go by id, highest first.
    """
    cur = latest_issues(issues).select("id", "subject", F.col("status.name").alias("status_name"), "updated_on",
                                       iso_instant(F.col("updated_on")).alias("_updated"), F.lit(1).alias("_one"))
    placed = with_sum_before(cur, [F.col("_updated").desc_nulls_last(), F.col("id").desc()], "_one", "_before")
    return placed.select((F.floor(F.col("_before") / page_rows) + 1).alias("page"),
                         (F.col("_before") % page_rows + 1).cast("int").alias("place"),
                         "id", "subject", "status_name", "updated_on")


def write_issue_list(issues: DataFrame, path: str) -> None:
    """Write the list sorted by page, ``PAGES_PER_FOLDER`` pages to a folder, in place of the earlier one."""
    folder = F.floor((F.col("page") - 1) / PAGES_PER_FOLDER).alias("page_folder")
    rows = issue_list(issues).select("*", folder).sortWithinPartitions("page_folder", "page", "place")
    write_table(rows, path, partition_by=["page_folder"])


def read_issue_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page in order. Only its folder is opened, and only the blocks that can hold the page are read."""
    folder = (page - 1) // PAGES_PER_FOLDER
    rows = spark.read.parquet(path).where((F.col("page_folder") == folder) & (F.col("page") == page))
    return rows.drop("page_folder").orderBy("place")


def resolution_times(issues: DataFrame) -> DataFrame:
    """Hours from creation to closing: median, upper percentiles and maximum per project and for all issues."""
    closed = issue_created_timestamps(issues).select("id", "open_hours").where("open_hours is not null")
    projects = latest_issues(issues).select("id", F.col("project.id").alias("project_id"))
    scopes = F.explode(F.array(F.struct(F.lit("project").alias("scope"), F.col("project_id")),
                               F.struct(F.lit("all").alias("scope"), F.lit(None).cast("bigint").alias("project_id"))))
    rows = closed.join(projects, "id").select("open_hours", scopes.alias("s")).select("s.scope", "s.project_id", "open_hours")
    found = exact_percentiles(rows, ["scope", "project_id"], "open_hours", {"median_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99})
    return found.select("scope", "project_id", F.col("values").alias("resolved"), "median_hours", "p90_hours", "p99_hours",
                        F.col("largest").alias("longest_hours"))


def issue_list_pages_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the issue list and return all its pages."""
    path = job_folder(spark, "issue_list_pages", tables_dir)
    write_issue_list(Tables(spark, tables_dir).tracker_issues, path)
    return spark.read.parquet(path).drop("page_folder")


def resolution_times_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolution_times(Tables(spark, tables_dir).tracker_issues)
