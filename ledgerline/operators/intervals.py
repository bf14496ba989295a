"""Joins on time that meet in bins, so that one busy key is spread over all of its bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                 right_span: tuple[str, str]) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose spans of days, ends included, have a day in common.

    Both sides are dealt to the months that they touch and meet there. A pair is kept only in the month in
    which the common days begin, so it occurs once. Columns besides ``keys`` must have different names.
    """
    def months(first: str, last: str) -> Column:
        return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")))

    (a, b), (c, d) = left_span, right_span
    pairs = left.where(F.col(a) <= F.col(b)).withColumn("_month", months(a, b)).join(
        right.where(F.col(c) <= F.col(d)).withColumn("_month", months(c, d)), [*keys, "_month"])
    begins = F.greatest(a, c)
    return pairs.where((begins <= F.least(b, d)) & (F.trunc(begins, "month") == F.col("_month"))).drop("_month")


def greatest_valid(events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, value: str,
                   bin_days: int = 30) -> DataFrame:
    """``events`` with the greatest ``value`` among the versions that were valid at the instant ``at``.

    A version holds after ``valid_from`` up to and including ``valid_to``, or for good if that is NULL.
    Lasting versions are reduced to the greatest one of each bin, which is carried on from bin to bin; only
    those of an event's own bin are compared one by one. ``keys`` and ``at`` must tell the events apart.
    """
    def bin_of(instant: Column) -> Column:
        return F.floor(F.unix_seconds(instant) / F.lit(bin_days * 86400))

    events = events.withColumn("_bin", bin_of(F.col(at)))
    first, last = bin_of(F.col("valid_from")), bin_of(F.coalesce("valid_to", "valid_from"))
    near = versions.withColumn("_bin", F.explode(F.sequence(first, last)))
    lasting = versions.where("valid_to is null").select(*keys, first.alias("_bin"), F.col(value).alias("_own"))
    asked = events.select(*keys, "_bin", F.lit(None).cast(versions.schema[value].dataType).alias("_own"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lasting.unionByName(asked).groupBy(*keys, "_bin").agg(F.max("_own").alias("_own"))
               .select(*keys, "_bin", F.max("_own").over(earlier).alias("_carried")))
    valid = (F.col("valid_from") < F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) <= F.col("valid_to")))
    met = (events.select(*keys, at, "_bin").join(near, [*keys, "_bin"]).where(valid)
           .groupBy(*keys, at).agg(F.max(value).alias("_near")))
    return (events.join(carried, [*keys, "_bin"], "left").join(met, [*keys, at], "left")
            .withColumn(value, F.greatest("_carried", "_near")).drop("_bin", "_carried", "_near"))
