"""Calendars anchored on a date per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_starts(anchors: DataFrame, as_of: str, periods: Mapping[str, int], keys: Sequence[str] = ()) -> DataFrame:
    """The first days of the latest periods before or on each anchor date.

    ``periods`` says how many starts are wanted per unit, for example ``{"month": 12, "year": 3}``; units
    are those of ``date_trunc`` that have an interval. Returned are ``keys``, ``period`` and ``start_date``.
    """
    def starts(unit: str, count: int):
        latest = F.date_trunc(unit, F.col(as_of)).cast("date")
        back = {"quarter": ("month", 3)}.get(unit, (unit, 1))
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.struct(
            F.lit(unit).alias("period"),
            F.date_trunc(unit, F.timestamp_add(back[0].upper(), -k * back[1], latest)).cast("date").alias("start_date")))

    return anchors.select(*keys, F.inline(F.concat(*[starts(unit, count) for unit, count in periods.items()])))
