"""Table rules as data: NOT NULL, maximum text length and key uniqueness, checked in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_constraints(rows: DataFrame, key: Sequence[str], not_null: Sequence[str],
                     max_len: Mapping[str, int]) -> DataFrame:
    """Distinct rows with ``key_rows`` (distinct rows sharing the key; NULL key parts compare equal)
    and a boolean per rule: ``_null``, ``_length`` and ``_key``.

    Key counts are a partial aggregate joined back on the key, so a key shared by many rows is
    counted map-side first.
    """
    rows = rows.distinct()
    cols = rows.columns
    counts = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows"))
              .select(*[F.col(c).alias(f"_k_{c}") for c in key], "key_rows"))
    cond = [rows[c].eqNullSafe(counts[f"_k_{c}"]) for c in key]
    out = rows.join(counts, cond).select(*cols, "key_rows")
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in max_len.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    return out.select(*cols, "key_rows", any_null.alias("_null"), too_long.alias("_length"),
                      (F.col("key_rows") > 1).alias("_key"))


def passing_rows(flagged: DataFrame) -> DataFrame:
    """Rows that break no rule."""
    ok = ~(F.col("_null") | F.col("_length") | F.col("_key"))
    return flagged.where(ok).drop("key_rows", "_null", "_length", "_key")


def violations(flagged: DataFrame) -> DataFrame:
    """One row per row and broken rule ('null', 'length', 'key'), with ``key_rows``."""
    cols = [c for c in flagged.columns if c not in ("key_rows", "_null", "_length", "_key")]
    rules = F.filter(F.array(F.when(F.col("_null"), F.lit("null")), F.when(F.col("_length"), F.lit("length")),
                             F.when(F.col("_key"), F.lit("key"))), lambda r: r.isNotNull())
    return flagged.select(*cols, F.explode(rules).alias("rule"), "key_rows")


def check_constraints(df: DataFrame, key: Sequence[str], not_null: Sequence[str],
                      max_len: Mapping[str, int]) -> DataFrame:
    """The violation report of a table under its rules."""
    return violations(flag_constraints(df, key, not_null, max_len))
