"""Ranked search for texts, one term at a time with a limited number of accumulators.

Each task holds a block of documents and goes through a query's terms from the rarest on. A document gets
an accumulator when a term first meets it. Once all remaining terms together cannot lift a new document to
the score of the present k-th one, no more accumulators are made; those there are go on to their exact
scores. So the best documents and their scores are the same as if every document had been scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerline.llm.byte_words import bounded_slices, byte_class, words_of
from ledgerline.llm.staging import read_corpus_table, staged

# ASCII characters other than letters and digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
BLOCK_POSTINGS = 4_000_000
QUERY_BYTES = 4 << 20


def weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass(frozen=True)
class Query:
    """One query: its distinct terms as numbers, rarest first, and how often it has each."""

    item: int
    terms: np.ndarray
    times: np.ndarray


@dataclass
class Best:
    """The k best documents found so far, best first, ties by document."""

    k: int
    docs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs]), np.concatenate([self.scores, scores])
        order = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[order], scores[order]

    @property
    def least(self) -> int:
        """The score below which a document has no chance."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 0


class Block:
    """An inverted index of some documents: for every term who has it and what it adds to their scores."""

    def __init__(self, docs: np.ndarray, holder: np.ndarray, terms: np.ndarray, gains: np.ndarray, vocabulary: int):
        order = np.argsort(terms, kind="stable")
        self.docs, self.holder, self.gains = docs, holder[order], gains[order]
        self.ends = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[term], self.ends[term + 1])
        return self.holder[own], self.gains[own]

    def search(self, query: Query, best: Best) -> None:
        """Add this block's best documents for ``query`` to ``best``."""
        lists = [self.postings(term) for term in query.terms]
        bounds = [int(gains.max()) * int(times) if len(gains) else 0 for (_, gains), times in zip(lists, query.times)]
        left = sum(bounds)
        scores = np.zeros(len(self.docs), dtype=np.int64)
        held = np.zeros(len(self.docs), dtype=bool)
        creating = True
        for (holder, gains), times, bound in zip(lists, query.times, bounds):
            if creating:
                partial = scores[held]
                kth = int(np.partition(partial, -best.k)[-best.k]) if len(partial) >= best.k else 0
                creating = left >= max(kth, best.least)
            if not creating:
                known = held[holder]
                holder, gains = holder[known], gains[known]
            held[holder] = True
            scores[holder] += gains * times
            left -= bound
        found = np.flatnonzero(scores > 0)
        if len(found) > best.k:
            found = found[scores[found] >= np.partition(scores[found], -best.k)[-best.k]]
        best.add(self.docs[found], scores[found])


def indexed(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, how many terms it has, and which of ``vocabulary`` how often.

    ``vocabulary`` holds the sorted hashes of the terms that are asked for.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    is_word = byte_class(SEPARATORS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                words = words_of(part.column("text"), is_word, lower=True)
                lengths = np.bincount(words.row, minlength=part.num_rows)
                place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
                asked = terms[place] == words.hash
                pairs, times = np.unique(words.row[asked] * len(terms) + place[asked], return_counts=True)
                some = np.flatnonzero(lengths)
                ends = np.searchsorted(pairs, np.append(some, part.num_rows) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(some)), pa.array(lengths[some]),
                     pa.ListArray.from_arrays(ends, pa.array((pairs % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                    names=["doc_id", "length", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id long, length long, terms array<int>, times array<int>")


def documents_holding(index: DataFrame, vocabulary: int) -> np.ndarray:
    """For each term the number of documents that have it. A task sends one count for each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=vocabulary)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": pa.array(term.astype(np.int32)), "holding": counts[term]})

    holding = np.zeros(vocabulary, dtype=np.int64)
    counted = index.select("terms").mapInArrow(count, "term int, holding long").groupBy("term").agg(F.sum("holding")).toPandas()
    holding[counted.iloc[:, 0]] = counted.iloc[:, 1]
    return holding


def _search_some(docs: DataFrame, items: list, items_type: DataType, k: int) -> DataFrame:
    """The k best documents for each of a few (item_id, text) rows."""
    spark = docs.sparkSession
    words = words_of(pa.array([row.text for row in items], pa.string()), byte_class(SEPARATORS), lower=True)
    vocabulary, term = np.unique(words.hash, return_inverse=True)
    id_type = items_type.simpleString()
    if not len(vocabulary):
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    index = staged(indexed(docs, vocabulary), "indexed-terms")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = documents_holding(index, len(vocabulary))
    queries = []
    for item in np.unique(words.row):
        own, times = np.unique(term[words.row == item], return_counts=True)
        rarest = np.argsort(holding[own], kind="stable")
        queries.append(Query(int(item), own[rarest], times[rarest]))
    sent = spark.sparkContext.broadcast((queries, np.array([weight(documents, int(h)) for h in holding], dtype=np.int64)))

    def blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[Block]:
        parts, size = [], 0

        def block() -> Block:
            rows = pa.Table.from_batches(parts).combine_chunks()
            lists, counts = (rows.column(c).combine_chunks() for c in ("terms", "times"))
            terms, times = lists.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            holder = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            relative = 25 + 75 * rows.column("length").to_numpy() * documents // length
            gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * relative[holder]))
            return Block(rows.column("doc_id").to_numpy(), holder, terms, gains, len(weights))

        for batch in batches:
            parts.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                yield block()
                parts, size = [], 0
        if parts:
            yield block()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best = [Best(k) for _ in queries]
        for block in blocks(batches, weights):
            for query, own in zip(queries, best):
                block.search(query, own)
        for query, own in zip(queries, best):
            yield pa.RecordBatch.from_pydict({"item": pa.array([query.item] * len(own.docs), pa.int32()),
                                              "doc_id": pa.array(own.docs, pa.int64()), "score": pa.array(own.scores, pa.int64())})

    found = index.mapInArrow(search, "item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], f"item int, item_id {id_type}")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For every text of ``items`` (item_id, text) its k best documents: item_id, rank from 1, doc_id, score.

    Terms are runs of letters and digits, and of all characters beyond ASCII; only A-Z are folded. Ties go to
    the smaller doc_id, and documents that score 0 are left out, so an item may have fewer than k rows.

    Null and empty texts match nothing. Rows of ``docs`` without a doc_id take no part, repeated ones count
    each time. Items that repeat id and text are one; those that share only the id are ranked each for itself.
    Items are searched in groups of about ``QUERY_BYTES`` of text, so what each task is sent stays small.
    """
    docs = docs.where("doc_id is not null")
    items = items.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // QUERY_BYTES))
    result = None
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        found = _search_some(docs, own, items.schema["item_id"].dataType, k)
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return best_documents(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))
