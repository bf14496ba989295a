"""Sinks: tables written through Spark's commit protocol, published versions and step markers.

Overwrites go through Spark's own ``mode('overwrite')``. Output that must change in one step is written
as a new version and published by a marker; earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write Parquet, replacing the table, or with ``dynamic`` only the partitions present in ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Said for each write: with the session's dynamic mode a whole rebuild would keep stale partitions.
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def publish(spark: SparkSession, folder: str, note: str) -> None:
    """Make ``note`` the folder's current state in one step: readers see the old one or the new one."""
    states = f"{folder}/_published"
    number = 1 + max((int(name) for name in child_names(spark, states)), default=0)
    mark_done(spark, f"{states}/{number:010d}", note)


def published(spark: SparkSession, folder: str) -> str | None:
    """The latest completely published note, or None before the first."""
    states = f"{folder}/_published"
    for name in sorted(child_names(spark, states), reverse=True):
        if is_done(spark, f"{states}/{name}"):
            return spark.read.schema("note string").json(f"{states}/{name}").first()["note"]
    return None


def write_table_version(df: DataFrame, target: str) -> None:
    """Write Parquet into a new version folder below ``target``, then publish that version.

    A stop at any moment leaves the version published before it readable, unlike an overwrite in place.
    """
    version = f"version-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{target}/{version}")
    publish(df.sparkSession, target, version)


def read_table_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The published version of a table, or None before the first."""
    version = published(spark, target)
    return spark.read.parquet(f"{target}/{version}") if version else None


def write_csv_version(df: DataFrame, target: str) -> None:
    """Write headed UTF-8 CSV into a new version folder below ``target``, then publish that version."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(f"{target}/{version}")
    publish(df.sparkSession, target, version)


def read_csv_version(spark: SparkSession, target: str, schema) -> DataFrame:
    """The published version, with empty texts, NULLs and line breaks as they were written."""
    # Only an unquoted empty field is NULL. A text equal to this marker does not occur unquoted.
    options = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}
    del options["lineSep"]
    return spark.read.schema(schema).options(**options).csv(f"{target}/{published(spark, target)}")


def mark_done(spark: SparkSession, marker: str, note: str = "") -> None:
    """Record a completed step durably: a one-row table committed with Spark's ``_SUCCESS`` file."""
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("overwrite").json(marker)


def is_done(spark: SparkSession, marker: str) -> bool:
    return path_exists(spark, f"{marker}/_SUCCESS")
