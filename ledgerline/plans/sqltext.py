"""Helpers that write the exact rounding rules as portable SQL text for the reference queries."""

from __future__ import annotations


def pct_sql(numer: str, denom: str, places: int = 2, scale: int = 0, precision: int = 12,
            factor: int = 100) -> str:
    """SQL for ``numer / denom × factor`` rounded half away from zero in integer arithmetic."""
    n = f"CAST(({numer}) * {10 ** scale} AS HUGEINT)" if scale else f"CAST(({numer}) AS HUGEINT)"
    d = f"CAST(({denom}) * {10 ** scale} AS HUGEINT)" if scale else f"CAST(({denom}) AS HUGEINT)"
    unit = factor * 10 ** places
    return (f"CASE WHEN ({denom}) IS NULL OR ({denom}) = 0 OR ({numer}) IS NULL THEN NULL "
            f"ELSE CAST(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {unit} + abs({d})) // (2 * abs({d})))"
            f" AS DOUBLE) / {10 ** places} AS DECIMAL({precision},{places})) END")
