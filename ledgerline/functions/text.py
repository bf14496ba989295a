"""Text expressions: title case by word runs, export-safe note text and JSON field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
WORD = r"^[\p{L}\p{N}]"
TYPOGRAPHIC_APOSTROPHE = "’"


def title_case(text: Column) -> Column:
    """Capitalise every maximal run of Unicode letters and digits and lower-case the rest of it.

    Every other character is kept as it is, so 'web-based front-end' becomes 'Web-Based Front-End'
    and 'kalo’s trust' becomes 'Kalo’S Trust'. Unlike ``initcap`` it breaks words at any
    non-alphanumeric character, not only at spaces.
    """
    runs = F.regexp_extract_all(text, F.lit(WORD_OR_GAP), 0)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(WORD), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def clean_text(text: Column, limit: int = 500) -> Column:
    """NULL as empty text, each CR and each LF as one space, then the first ``limit`` characters."""
    return F.substring(F.translate(F.coalesce(text, F.lit("")), "\r\n", "  "), 1, limit)


def json_field_text(value: Column) -> Column:
    """Text of a JSON field value: a string's content, a list's elements joined by ', ', else NULL."""
    items = F.from_json(value, "array<string>")
    scalar = F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v")
    return F.when(F.ltrim(value).startswith("["), F.array_join(items, ", ")).otherwise(scalar)


def json_field_list(value: Column) -> Column:
    """Elements of a JSON list value, or NULL when the value is not a list."""
    return F.when(F.ltrim(value).startswith("["), F.from_json(value, "array<string>"))
