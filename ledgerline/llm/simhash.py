"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are divided into shards so that any two within the radius meet in at least one, and every
shard searches its own BK-tree: a node's children are keyed by their Hamming distance to it, and only
edges within the radius of the searched distance are followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import DOCUMENT_KEY, join_documents, keyed, read_corpus_table, staged

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
COUNTED_AT_ONCE = 1 << 18
# Five blocks of bits: fingerprints that differ in three bits agree on two blocks at least.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased and words end at ASCII white space, which is what ``bytes`` methods do.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text; null and empty texts have 0."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint).astype("int64")

    return docs.withColumn(output, fingerprints(F.coalesce(F.col(text), F.lit(""))))


class LinkingTree:
    """A BK-tree that also tracks which of its values are linked, directly or through others."""

    def __init__(self, radius: int = RADIUS):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []

    def group(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, value: int) -> list[int]:
        """Put a new value in; return one value within the radius for each group that it joins.

        What hangs below an edge no longer than the radius is linked to the node above it. Once the new
        value is in that node's group, nothing below such an edge can add a link.
        """
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        self.parent.append(new)
        linked = []
        search = [0] if new else []
        while search:
            node = search.pop()
            distance = (self.values[node] ^ value).bit_count()
            together = self.group(node) == self.group(new)
            if distance <= self.radius and not together:
                self.parent[self.group(new)] = self.group(node)
                linked.append(self.values[node])
                together = True
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= self.radius and not (together and edge <= self.radius):
                    search.append(child)
        node = 0
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)
        return linked


def _shard_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each shard. Batches are sorted by shard, which may continue in the next batch."""
    mask = (1 << 64) - 1
    current, tree = None, LinkingTree()
    for batch in batches:
        shards, values = batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()
        alone = np.ones(len(shards), dtype=bool)
        alone[1:] &= shards[1:] != shards[:-1]
        alone[:-1] &= shards[:-1] != shards[1:]
        alone[[0, -1]] = False  # their neighbours may be in other batches
        links = []
        for shard, value in zip(shards[~alone].tolist(), values[~alone].tolist()):
            if shard != current:
                current, tree = shard, LinkingTree()
            links += [(value, other - (1 << 64) if other >> 63 else other) for other in tree.add(value & mask)]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the radius of each other."""
    def block(start: int, bits: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << bits) - 1)

    shards = F.array(*[F.shiftleft(block(*BLOCKS[i]), 17).bitwiseOR(F.shiftleft(block(*BLOCKS[j]), 4)).bitwiseOR(F.lit(k))
                       for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))])
    sharded = fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
    return sharded.repartition("shard").sortWithinPartitions("shard").mapInPandas(_shard_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its key, ``fingerprint``, and ``component_id``.

    Documents are linked if their fingerprints differ in at most three bits; component_id is the least
    doc_id that can be reached, or null if none of those documents has one. Texts that are null or
    without words share fingerprint 0. ``root`` names the component even where component_id is null.
    """
    prints = staged(with_fingerprint(keyed(docs.select("doc_id", "text"))).drop("text"), "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-simhash")
    roots = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = staged(named, "simhash-roots")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "root").drop("least"), "fingerprint")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the least doc_id."""
    found = staged(near_duplicates(docs), "near-duplicates")
    # Nulls come first in an order, so a document without an id stays only if its group has no other.
    rank = F.struct(F.col("doc_id").isNull(), *DOCUMENT_KEY)
    chosen = found.groupBy("root").agg(F.min(rank).alias("first")).select("first.doc_id", "first._text_key")
    repeated = staged(found.groupBy(*DOCUMENT_KEY).count().where("count > 1").select(*DOCUMENT_KEY), "repeated-rows")
    kept = join_documents(keyed(docs), staged(chosen, "chosen"), "left_semi")
    single = join_documents(kept, repeated, "left_anti")
    return single.union(join_documents(kept, repeated, "left_semi").dropDuplicates(DOCUMENT_KEY)).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
