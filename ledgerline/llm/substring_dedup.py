"""Removing passages that an earlier document holds, word by word, wherever they start.

Every 13 consecutive words of a document are a window. Most windows occur once in a corpus, so they are
counted roughly first: each task adds its windows to a count-min sketch of a fixed size, and the sketches
of all tasks are merged. A sketch never counts too little. Only windows that it takes for repeated are
then shuffled and grouped exactly, so none is lost.

The sketch holds about ``2 ** CELL_BITS`` different windows well. In a much larger corpus it takes more
and more windows for repeated: results stay right, and the shuffle nears that of all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_words import bounded_slices, byte_class, mixed, words_of
from ledgerline.llm.staging import read_corpus_table, staged

WINDOW = 13
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROWS = 2
CELL_BITS = 28
PART_BYTES = 1 << 18
DOCUMENT = ["doc_id", "text_hash"]


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every text: the text's row, the first word's position, and two 64-bit hashes."""
    words = words_of(texts, byte_class(WHITE_SPACE))
    n = max(0, len(words.hash) - WINDOW + 1)
    hashes = np.zeros((ROWS, n), dtype=np.uint64)
    for own, values, factor in zip(hashes, (words.hash, mixed(words.hash)), (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
        for i in range(WINDOW):
            own *= np.uint64(factor)
            own += values[i:i + n]
    counts = np.bincount(words.row, minlength=len(texts))
    position = np.arange(n) - (np.cumsum(counts) - counts)[words.row[:n]]
    whole = words.row[:n] == words.row[WINDOW - 1:]
    return words.row[:n][whole], position[whole], mixed(hashes[:, whole])


class Sketch:
    """A count-min sketch whose cells count to two: a bit for each cell that was met, one if met again."""

    def __init__(self, cell_bits: int):
        self.shift = np.uint64(64 - cell_bits)
        self.met = np.zeros((ROWS, max(1, 1 << cell_bits >> 3)), dtype=np.uint8)
        self.again = np.zeros_like(self.met)

    def add(self, hashes: np.ndarray) -> None:
        for met, again, own in zip(self.met, self.again, hashes):
            cells = np.sort(own >> self.shift)
            new = np.ones(len(cells), dtype=bool)
            new[1:] = cells[1:] != cells[:-1]
            once = cells[new]
            for repeated in (cells[~new], once[has_bit(met, once)]):
                set_bits(again, repeated)
            set_bits(met, once)


def has_bit(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    np.bitwise_or.at(bits, cells >> np.uint64(3), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8))


def repeated_cells(docs: DataFrame, cell_bits: int = CELL_BITS) -> np.ndarray:
    """Cells of the merged sketch that were met more than once, as bits: ``ROWS`` times 2 ** cell_bits of them.

    There are as many tasks as the cluster runs at a time, so that few sketches are shuffled, and they are
    merged in parts.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(cell_bits)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                sketch.add(windows_of(part.column("text"))[2])
        met, again = sketch.met.reshape(-1), sketch.again.reshape(-1)
        for part, start in enumerate(range(0, len(met), PART_BYTES)):
            own = met[start:start + PART_BYTES]
            if own.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "met": [own.tobytes()],
                                                  "again": [again[start:start + PART_BYTES].tobytes()]})

    def merged(sketches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met = again = np.uint8(0)
        for batch in sketches:
            for part, own_met, own_again in batch.itertuples(index=False):
                own_met = np.frombuffer(own_met, np.uint8)
                again = again | np.frombuffer(own_again, np.uint8) | (met & own_met)
                met = met | own_met
        yield pd.DataFrame({"part": [part], "again": [again.tobytes()]})

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    parts = (docs.select("text").coalesce(tasks).mapInArrow(sketched, "part int, met binary, again binary")
             .groupBy("part").applyInPandas(merged, "part int, again binary"))
    cells = np.zeros(ROWS * max(1, 1 << cell_bits >> 3), dtype=np.uint8)
    for part, again in parts.toPandas().itertuples(index=False):
        cells[part * PART_BYTES:part * PART_BYTES + len(again)] = np.frombuffer(again, np.uint8)
    return cells.reshape(ROWS, -1)


def windows_taken_for_repeated(docs: DataFrame, cells: np.ndarray) -> DataFrame:
    """The windows of ``docs`` whose cells were all met more than once: document, position and a 96-bit key."""
    sent = docs.sparkSession.sparkContext.broadcast(cells)
    shift = np.uint64(64 - (cells.shape[1] * 8).bit_length() + 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                row, position, hashes = windows_of(part.column("text"))
                found = np.logical_and.reduce([has_bit(own, h >> shift) for own, h in zip(sent.value, hashes)])
                row, (key, more) = pa.array(row[found]), hashes[:, found]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(row) for c in DOCUMENT), pa.array(position[found].astype(np.int32)),
                     pa.array(key.view(np.int64)), pa.array(more.astype(np.uint32).view(np.int32))],
                    names=[*DOCUMENT, "position", "key", "more_key"])

    return docs.select(*DOCUMENT, "text").mapInArrow(
        windows, f"doc_id {id_type}, text_hash int, position int, key long, more_key int")


def repeated_spans(docs: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """Per document the spans of words, as ``first`` and ``last`` position, that repeat an earlier document.

    ``docs`` has the columns of ``DOCUMENT`` and ``text``, and no null in them.
    """
    # A whole text that occurred before needs no windows, and those of its first copy stand for it.
    digest = docs.select(*DOCUMENT, F.md5("text").alias("digest"))
    first_copy = digest.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = staged(digest.join(first_copy, "digest").where("doc_id > first").select(*DOCUMENT).distinct(), "copied-texts")
    others = docs.join(copies, DOCUMENT, "left_anti")

    rows = windows_taken_for_repeated(others, repeated_cells(others, cell_bits))
    window = ["key", "more_key"]
    # Written first, so that the join below can split the rows of a very common window over several tasks.
    earlier = staged(rows.groupBy(*window).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first < last").select(*window, "first"), "repeated-windows")
    at = (rows.join(earlier, window).where("doc_id > first").groupBy(*DOCUMENT)
          .agg(F.array_sort(F.collect_set("position")).alias("at")))

    def edges(step: int) -> Column:
        """Positions whose neighbour on one side starts no window that touches theirs."""
        def is_edge(x: Column, i: Column) -> Column:
            other = F.when(i + step >= 0, F.get("at", i + step))
            return other.isNull() | (F.abs(x - other) > WINDOW)
        return F.filter("at", is_edge)

    found = at.select(*DOCUMENT, F.arrays_zip(edges(-1).alias("first"), F.transform(edges(1), lambda x: x + (WINDOW - 1)).alias("last")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("last")))
    return found.unionByName(copies.select(*DOCUMENT, whole.alias("spans")))


def without_repeated_passages(docs: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """``docs`` with ``kept_text``, the words that no earlier document holds in a passage of 13 or more.

    Words end at white space and are compared unchanged; the kept ones are joined by single spaces. Earlier
    is a smaller ``doc_id``, whatever is removed from that document itself. ``n_words`` and ``n_removed``
    count words before and taken away.

    A null text has no words. Without a doc_id a document keeps all words and takes none from others.
    Passages repeated within one document stay, and so do those that only rows of the same doc_id share.
    Other columns are kept; columns already named like one of the three are replaced.
    """
    rows = docs.withColumn("_text_hash", F.hash("text"))
    named = rows.where("doc_id is not null and text is not null").select("doc_id", F.col("_text_hash").alias("text_hash"), "text")
    spans = staged(repeated_spans(named, cell_bits), "repeated-spans").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_span_hash"), F.col("spans").alias("_spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        def parts(text: str | None, own: list | None) -> tuple[int, int, str]:
            words = (text or "").encode().split()
            n = len(words)
            if own is not None and n >= WINDOW:
                for span in reversed(own):
                    del words[span["first"]:span["last"] + 1]
            return n, n - len(words), b" ".join(words).decode()

        return pd.DataFrame([parts(*row) for row in zip(texts, spans)], columns=["n_words", "n_removed", "kept_text"])

    same = (F.col("doc_id") == F.col("_doc_id")) & (F.col("_text_hash") == F.col("_span_hash"))
    result = rows.join(spans, same, "left").withColumn("_kept", kept("text", "_spans"))
    own = ["n_words", "n_removed", "kept_text"]
    return result.select(*(c for c in docs.columns if c not in own), *(F.col(f"_kept.{c}").alias(c) for c in own))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of what is left."""
    kept = without_repeated_passages(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
