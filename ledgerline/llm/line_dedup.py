"""Removing passages of three or more lines that occurred earlier in the corpus.

A line ends at a line break or after a sentence, so prose whose paragraphs are single long lines is
covered as well. Lines are compared without the white space around them. Every three consecutive lines
are a window, windows overlap, and all occurrences of a window but the first are removed by merging the
positions that they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import DOCUMENT_KEY, join_documents, keyed, read_corpus_table, staged

WINDOW = 3
LINE_STARTS = r"(?<=\n)(?=[^\S\n]*\S)|(?<=[.!?] )(?=\S)"
WHITE_SPACE = " \t\r\n\f\x0b"


def lines(text: str = "text") -> Column:
    """The lines of a text with all that follows them, so that joining them gives the text again."""
    return F.split(F.coalesce(F.col(text), F.lit("")), LINE_STARTS)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Positions, per document key, where a window starts that occurred before.

    The first occurrence is the one with the least doc_id, text and position. One that overlaps the
    first is part of it, so a line repeated over and over is cut down to its first three or more.
    """
    split = docs.select(*DOCUMENT_KEY, lines().alias("lines"))
    hashed = split.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))))

    def window(line: Column, i: Column) -> Column:
        second, third = (F.get("hashes", i + F.lit(k)) for k in (1, 2))
        return F.when(third.isNotNull(), F.xxhash64(line, second, third))

    # The outer form keeps the optimizer from copying the array's expression into a filter.
    windows = hashed.select(*DOCUMENT_KEY, F.posexplode_outer(F.transform("hashes", window)).alias("position", "window"))
    windows = staged(windows.where("window is not null"), "line-windows")
    place = F.struct(*DOCUMENT_KEY, "position")
    # Written first, so that the join below can split the rows of a very common window over several tasks.
    first = staged(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where(~F.col("first").eqNullSafe(F.col("last"))).select("window", "first"), "first-windows")
    apart = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_text_key") == F.col("first._text_key"))
              & (F.col("position") < F.col("first.position") + WINDOW))
    return windows.join(first, "window").where(apart).select(*DOCUMENT_KEY, "position")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; columns and rows stay as they are.

    ``n_chars``, where it exists, follows the new text. A text that is wholly a repeat becomes empty.
    Null and empty texts and texts of fewer than three lines are unchanged, and rows that repeat both
    doc_id and text are one document: they all get the same text.
    """
    rows = keyed(docs)
    starts = staged(repeated_windows(rows.select(*DOCUMENT_KEY, "text")).groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("position").alias("_starts")), "repeated-lines")
    marked = join_documents(rows, starts, "left").withColumn("_lines", F.when(F.col("_starts").isNotNull(), lines()))
    covered = F.flatten(F.transform("_starts", lambda i: F.sequence(i, i + F.lit(WINDOW - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), covered)
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "")
    result = marked.withColumn("text", F.when(F.col("_starts").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.col("_starts").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return result.select(*docs.columns)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return dedup_lines(read_corpus_table(spark, tables_dir, "documents"))
