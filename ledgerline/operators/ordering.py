"""Running sums, places and exact percentiles in one order of a whole table, sorted by many tasks.

Rows are dealt to tasks by ranges of the order. Each task adds up its own range, and one row for each
range says what lies before it. So neither one task nor one group ever holds all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.hierarchy import cut_lineage


def with_sum_before(df: DataFrame, order: Sequence[Column | str], value: str, output: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows that come earlier in ``order``, 0 for the first.

    ``order`` must tell all rows apart. With a ``value`` of 1 the result is each row's place from 0.
    """
    ranges = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    own = F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*earlier))
    # One row for each range, of which there are no more than shuffle partitions.
    return (ranges.join(F.broadcast(offsets), "_range")
            .withColumn(output, F.col("_offset") + F.coalesce(own, F.lit(0))).drop("_range", "_offset"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Per group of ``keys`` the number of values, the largest one and the percentile for each of ``shares``.

    Percentiles lie between the closest ranks, linearly, like Spark's ``percentile``. Equal values are counted
    before they move, and a group is spread over as many tasks as its values need. NULL values are left out;
    NULL keys form a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_sum_before(counts, [*keys, value], "_n", "_before")
    groups = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min("_before").alias("_start"), F.sum("_n").alias("values"), F.max(value).alias("largest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    first = F.col("_before") - F.col("_start")

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < first + F.col("_n")), F.col(value)))

    found = []
    for name, share in shares.items():
        rank = F.lit(share) * (F.col("values") - 1)
        found += [at(F.floor(rank)).alias(f"_low_{name}"), at(F.ceil(rank)).alias(f"_high_{name}")]
    result = placed.join(groups, same).groupBy(*keys, "values", "largest").agg(*found)
    between = [(F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}"))
                * (F.lit(share) * (F.col("values") - 1) - F.floor(F.lit(share) * (F.col("values") - 1)))).alias(name)
               for name, share in shares.items()]
    return result.select(*keys, "values", "largest", *between)
