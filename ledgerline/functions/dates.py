"""Date and time expressions: calendar ages, strict ISO instants, day-first dates and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
DAY_FIRST = r"^\d{1,2}\.\d{1,2}\.\d{4}$"


def calendar_age(later: Column, earlier: Column) -> Column:
    """Calendar difference by field, as a struct of ``years``, ``months`` (0-11) and ``days``.

    Months are ``12·Δyear + Δmonth``, less one when the later day of month is below the earlier
    one; the borrowed days are the length of the earlier date's month. 2020-06-01 to 2021-07-30
    is 1 year, 1 month, 29 days.
    """
    dm = (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    borrow = F.dayofmonth(later) < F.dayofmonth(earlier)
    total = F.when(borrow, dm - 1).otherwise(dm)
    days = F.when(borrow, F.dayofmonth(later) - F.dayofmonth(earlier) + F.dayofmonth(F.last_day(earlier)))\
        .otherwise(F.dayofmonth(later) - F.dayofmonth(earlier))
    return F.struct(F.floor(total / 12).cast("int").alias("years"),
                    F.pmod(total, F.lit(12)).cast("int").alias("months"),
                    days.cast("int").alias("days"))


def iso_instant(text: Column) -> Column:
    """Parse exact ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC instant; anything else, or an impossible
    calendar date such as 30 February, gives NULL."""
    ok = text.rlike(ISO_INSTANT)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(ok, parsed)


def display_time(text: Column) -> Column:
    """``dd.MM.yyyy HH:mm`` of an ISO instant's own wall time (no zone shift); empty text if invalid."""
    ok = iso_instant(text).isNotNull()
    shown = F.concat(F.substring(text, 9, 2), F.lit("."), F.substring(text, 6, 2), F.lit("."),
                     F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 5))
    return F.when(ok, shown).otherwise(F.lit(""))


def day_first_date(text: Column) -> Column:
    """Parse ``d.M.yyyy`` (one or two digits for day and month); invalid dates such as 31.02.2024,
    ISO dates and words give NULL."""
    ok = text.rlike(DAY_FIRST)
    return F.when(ok, F.try_to_date(text, "d.M.yyyy"))
