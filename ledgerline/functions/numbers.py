"""Exact money and percentage arithmetic.

Ratios are rounded half away from zero in integer arithmetic on unscaled values, so exact halves
never depend on binary floating point or on an intermediate decimal scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column | str, precision: int = 10) -> Column:
    """A feed double as cents: read through its shortest decimal text, then half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(f"decimal({precision},2)")


def _unscaled(c: Column, scale: int) -> Column:
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)") if scale else c.cast("decimal(38,0)")


def ratio(numer: Column, denom: Column, factor: int = 100, places: int = 2,
          scale: int = 0, precision: int = 12) -> Column:
    """``numer / denom × factor`` rounded half away from zero to ``places``; NULL for a 0 or NULL divisor.

    ``scale`` is the number of decimals both inputs carry (2 for money, 0 for counts).
    """
    n = _unscaled(numer, scale)
    d = _unscaled(denom, scale)
    unit = factor * 10 ** places
    top = F.abs(n) * F.lit(2 * unit) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    out = (signed / F.lit(10 ** places)).cast(f"decimal({precision},{places})")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(f"decimal({precision},{places})")).otherwise(out)


def pct(numer: Column, denom: Column, scale: int = 0, places: int = 2, precision: int = 12) -> Column:
    """Percentage ``numer / denom × 100`` to ``places`` decimals, half away from zero."""
    return ratio(numer, denom, factor=100, places=places, scale=scale, precision=precision)


def div_round(numer: Column, denom: Column, places: int = 2, scale: int = 0, precision: int = 20) -> Column:
    """``numer / denom`` to ``places`` decimals, half away from zero; NULL for a 0 or NULL divisor."""
    return ratio(numer, denom, factor=1, places=places, scale=scale, precision=precision)
