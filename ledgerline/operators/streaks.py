"""Streaks, runs and islands over ordered rows.

A row *continues* a streak when it and the row before it (in the same key and order) both
qualify; every other row starts a new streak, so a failing row is a streak of its own. Keyed
series are labelled with windows per key. One global series is labelled in ordered buckets of
its order key: each bucket is labelled on its own, a one-row-per-bucket summary carries the
streak numbering across bucket edges, and the result is joined back. No step puts the whole
series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_streaks(df: DataFrame, keys: Sequence[str], order: Sequence[str], qualifies: str,
                  id_col: str = "streak_id", len_col: str = "streak_len") -> DataFrame:
    """Number each key's streaks 1, 2, 3 in order and attach every streak's length."""
    w = Window.partitionBy(*keys).orderBy(*order)
    q = F.coalesce(F.col(qualifies), F.lit(False))
    starts = ~(q & F.coalesce(F.lag(q).over(w), F.lit(False)))
    out = df.withColumn(id_col, F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return out.withColumn(len_col, F.count(F.lit(1)).over(Window.partitionBy(*keys, id_col)).cast("int"))


def label_global_streaks(df: DataFrame, order: str, qualifies: str, bucket: Column,
                         id_col: str = "streak_id", len_col: str = "streak_len") -> DataFrame:
    """``label_streaks`` over one global ordered series, distributed by ordered buckets.

    ``bucket`` must be non-decreasing in ``order`` (for example the year of a date), so that
    every bucket holds a contiguous range of the series.
    """
    q = F.coalesce(F.col(qualifies), F.lit(False))
    b = df.withColumn("_b", bucket).withColumn("_q", q)
    w = Window.partitionBy("_b").orderBy(order)
    local = (b.withColumn("_start", ~(F.col("_q") & F.coalesce(F.lag("_q").over(w), F.lit(False))))
             .withColumn("_local", F.sum(F.col("_start").cast("int")).over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # One row per bucket: how many streaks it starts and how it begins and ends.
    summary = local.groupBy("_b").agg(F.max("_local").alias("_starts"),
                                      F.min_by("_q", F.col(order)).alias("_first_q"),
                                      F.max_by("_q", F.col(order)).alias("_last_q"))
    wb = Window.orderBy("_b")
    cont = (F.col("_first_q") & F.coalesce(F.lag("_last_q").over(wb), F.lit(False))).cast("int")
    summary = summary.withColumn("_cont", cont).withColumn("_new", F.col("_starts") - F.col("_cont"))
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_new").over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ids = local.join(summary.select("_b", "_cont", "_offset"), "_b")
    ids = ids.withColumn(id_col, (F.col("_offset") + F.col("_local") - F.col("_cont")).cast("int"))
    # Lengths: partial counts per bucket-local streak, summed per global streak.
    lengths = ids.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias(len_col))
    out = ids.join(lengths, id_col)
    return out.drop("_b", "_q", "_start", "_local", "_cont", "_offset")


def runs(df: DataFrame, keys: Sequence[str], order: str, qualifies: str) -> DataFrame:
    """Tag qualifying rows with ``run_id``, a maximal block of consecutive qualifying rows per key.

    Non-qualifying rows are dropped. Adjacency is by row, not by the order key's value.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    breaks = F.sum((~F.coalesce(F.col(qualifies), F.lit(False))).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn("run_id", breaks).where(F.coalesce(F.col(qualifies), F.lit(False)))


def sliding_all(df: DataFrame, keys: Sequence[str], order: str, qualifies: str, n: int) -> DataFrame:
    """Rows whose last ``n`` rows (itself included) all qualify."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, Window.currentRow)
    hits = F.sum(F.coalesce(F.col(qualifies), F.lit(False)).cast("int")).over(w)
    return df.withColumn("_hits", hits).where(F.col("_hits") == n).drop("_hits")


def consecutive_islands(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Tag rows with ``island``: rows whose integer ``position`` values are consecutive share it."""
    w = Window.partitionBy(*keys).orderBy(position)
    return df.withColumn("island", F.col(position) - F.row_number().over(w))
