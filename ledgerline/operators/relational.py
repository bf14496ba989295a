"""Row selection operators that Spark has no single keyword for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (PostgreSQL's ``DISTINCT ON``).

    Planned as ``row_number() = 1``, which Spark turns into a group limit applied on both sides of
    the shuffle, so only the surviving rows of each input partition are exchanged.
    """
    order = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
             rank_col: str | None = None) -> DataFrame:
    """Rows whose ``rank()`` within ``keys`` under ``order`` is at most ``k``; ties are all kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def rows_on_last_date(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """All rows of each group dated on the group's latest date (every tied row counts)."""
    return top_rank(df, keys, [F.col(date_col).desc()], 1)


def rows_on_first_date(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """All rows of each group dated on the group's earliest date."""
    return top_rank(df, keys, [F.col(date_col).asc()], 1)


def number_in_file_order(df: DataFrame, name: str = "seq") -> DataFrame:
    """Consecutive numbers 1, 2, ... in file order, for a DataFrame fresh from a file scan.

    Each row is tagged with its file, the byte offset of its split and its scan position
    (``monotonically_increasing_id``). A split's rows sit side by side in one scan partition, so a
    row's place inside its split is its position less the split's first position. A table with one
    row per split holds each split's row count; a running sum over it in (file, offset) order gives
    every split's first number. Nothing is sorted or gathered beyond that per-split table, and the
    numbers are the same when a task is run again.
    """
    cols = df.columns
    tagged = df.select(*cols, F.input_file_name().alias("_file"),
                       F.input_file_block_start().alias("_block"),
                       F.monotonically_increasing_id().alias("_pos"))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    starts = splits.select("_file", "_block", "_first",
                           (F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")).alias("_start"))
    out = tagged.join(starts, ["_file", "_block"])
    return out.select((F.col("_start") + F.col("_pos") - F.col("_first") + 1).alias(name), *cols)
