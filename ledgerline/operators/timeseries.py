"""Calendars, gap filling and as-of lookups over keyed daily series."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_TASK = 250_000


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def day_spine(starts: DataFrame, start_col: str, end: str | dt.date | Column, keys: Sequence[str],
              date_col: str = "date") -> DataFrame:
    """Every calendar day from each key's ``start_col`` to ``end``, both inclusive.

    Keys whose start lies after ``end`` get no days (``sequence`` would otherwise count down). The
    days are generated inside the task that holds the key, so the spine is never built on the driver.
    """
    end_c = as_date(end)
    return (starts.where(F.col(start_col) <= end_c)
            .select(*keys, F.explode(F.sequence(F.col(start_col), end_c)).alias(date_col)))


def dealt_day_spine(starts: DataFrame, start_col: str, end: str | dt.date | Column, keys: Sequence[str],
                    deal_by: Sequence[str], date_col: str = "date") -> DataFrame:
    """``day_spine`` dealt by ``deal_by`` over so many tasks that each has about ``DAYS_PER_TASK`` days.

    Rows that fit one small partition can stand for millions of days, and these compress so well that
    adaptive execution would leave them all to a few tasks. ``starts`` is read once more to count the days.
    """
    end_c = as_date(end)
    days = starts.where(F.col(start_col) <= end_c).agg(F.sum(F.datediff(end_c, start_col) + 1)).first()[0] or 0
    tasks = max(1, math.ceil(days / DAYS_PER_TASK))
    dealt = starts.repartition(tasks, start_col, *(k for k in keys if k != start_col))
    return day_spine(dealt, start_col, end, keys, date_col).repartition(tasks, *deal_by)


def month_spine(starts: DataFrame, start_col: str, end_col: str | Column, keys: Sequence[str],
                out_col: str = "month_start") -> DataFrame:
    """Every first day of a month from the month of ``start_col`` to that of ``end_col``."""
    end_c = F.col(end_col) if isinstance(end_col, str) else end_col
    first = F.trunc(F.col(start_col), "month")
    last = F.trunc(end_c, "month")
    return (starts.where(first <= last)
            .select(*keys, F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias(out_col)))


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                 suffix: str = "") -> DataFrame:
    """Carry each column's last non-NULL value forward within ``keys`` in ``order``.

    Leading NULLs stay NULL. The frame ends at the current row, so the window streams through each
    sorted partition without buffering it.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({f"{c}{suffix}": F.last(c, ignorenulls=True).over(w) for c in cols})


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_on: str, right_on: str,
                value_cols: Sequence[str], inclusive: bool = True) -> DataFrame:
    """For each left row, the right row with the latest ``right_on`` at or before ``left_on``.

    Both sides are unioned into one ordered stream per key and the right values are carried
    forward, so the join never compares every pair of a key. On equal times a right row sorts
    before the left row when ``inclusive`` (it counts) and after it otherwise. Right rows whose
    values are NULL still count; callers filter them beforehand when they must be skipped.
    """
    left_cols = left.columns
    tag_right = 0 if inclusive else 2
    l = left.select(*[F.col(c) for c in left_cols],
                    F.col(left_on).alias("_t"), F.lit(1).alias("_side"),
                    *[F.lit(None).cast(right.schema[c].dataType).alias(f"_r_{c}") for c in [right_on, *value_cols]])
    r = right.select(*[F.col(k) for k in keys],
                     *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols if c not in keys],
                     F.col(right_on).alias("_t"), F.lit(tag_right).alias("_side"),
                     *[F.col(c).alias(f"_r_{c}") for c in [right_on, *value_cols]])
    both = l.unionByName(r.select(l.columns))
    w = (Window.partitionBy(*keys).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    right_struct = F.struct(*[F.col(f"_r_{c}").alias(c) for c in [right_on, *value_cols]])
    carried = [F.last(F.when(F.col("_side") != 1, right_struct), ignorenulls=True).over(w).alias("_hit")]
    out = both.select("*", *carried).where(F.col("_side") == 1)
    return out.select(*left_cols, *[F.col(f"_hit.{c}").alias(c) for c in [right_on, *value_cols]])
