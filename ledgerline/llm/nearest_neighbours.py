"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) turns a unit vector,
and its hash is the signed axis nearest to it. Vectors are kept in several tables of such buckets. A
query visits buckets in the order of its nearness to their axes until it has met enough vectors, and all
vectors met are ranked by their exact inner product.

Every query first visits its nearest part of each table. The last of the neighbours found there is a score to
beat, which goes with the query to all other parts, so each returns only the few vectors that can still count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_corpus_table, staged


@dataclass(frozen=True)
class Search:
    """A query meets at least ``visited`` vectors in each table, if there are as many, and at least
    ``share`` of all: in a growing table the nearest ones spread over more vectors.

    ``block`` is the number of vectors that one task compares at a time.
    """

    neighbours: int = 20
    tables: int = 8
    visited: int = 4000
    share: float = 0.05
    block: int = 8000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors of a power-of-two length, turned by the pseudo-rotation of a table."""
    random = np.random.default_rng(table)
    n, size = vectors.shape
    for _ in range(3):
        vectors = vectors * random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        vectors /= np.sqrt(size)
    return vectors


def _unit(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Unit vectors whose inner products rank like those of the originals.

    Stored vectors are scaled by the longest one and filled up to length 1 in a coordinate of their own,
    where queries (``longest`` None) are 0.
    """
    size = 1 << vectors.shape[1].bit_length()
    out = np.zeros((len(vectors), size))
    if longest is None:
        out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    else:
        out[:, :vectors.shape[1]] = vectors / longest
        out[:, -1] = np.sqrt(np.maximum(0, 1 - (out ** 2).sum(axis=1)))
    return out


def _axis_scores(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([vectors, -vectors], axis=1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) without nulls, zero vectors and components that are no finite number."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return (embeddings.where("vec_id is not null and embedding is not null").where(~bad & some)
            .select("vec_id", F.col("embedding").alias("vector")).distinct())


def nearest(vectors: DataFrame, is_query: Column, search: Search = Search()) -> DataFrame:
    """For each query its nearest vectors by inner product: query_id, rank, vec_id and score.

    ``vectors`` comes from ``usable_vectors`` and has vectors of one length. Ties go to the smaller
    vec_id, and a query never finds its own id. There are fewer rows than ``search.neighbours`` only if
    there are fewer other vectors. No rows give no rows.
    """
    vectors = staged(vectors, "vectors")
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)))).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if longest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    # More copies of a vector than can be answers never matter: the smallest ids win.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    base = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= search.neighbours + 1).drop("copy")

    @F.pandas_udf("array<int>")
    def buckets(column: pd.Series) -> pd.Series:
        unit = _unit(np.stack(column.to_numpy()).astype(float), longest)
        return pd.Series(list(np.stack([_axis_scores(rotated(unit, t)).argmax(axis=1) for t in range(search.tables)], axis=1)))

    hashed = staged(base.withColumn("buckets", buckets("vector")), "hashed-vectors")
    placed = hashed.select("vec_id", "vector", F.posexplode("buckets").alias("table", "bucket"))
    # One row for each bucket of each table, whatever the number of vectors.
    sizes = placed.groupBy("table", "bucket").count().toPandas()
    width = 2 << len(hashed.select("vector").first()[0]).bit_length()
    counts = np.zeros((search.tables, width), dtype=np.int64)
    counts[sizes["table"], sizes["bucket"]] = sizes["count"]
    # Small buckets of a table share a block, large ones are dealt over several.
    first_block = np.cumsum(counts, axis=1) // search.block
    parts = np.maximum(1, -(-counts // search.block))
    sent = vectors.sparkSession.sparkContext.broadcast((counts, first_block, parts))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, first, parts = sent.value
        for batch in batches:
            table, bucket = batch["table"].to_numpy(), batch["bucket"].to_numpy()
            part = batch["vec_id"].to_numpy() % parts[table, bucket]
            yield batch.assign(block=first[table, bucket], part=part)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, first, parts = sent.value
        for batch in batches:
            if batch.empty:
                continue
            unit = _unit(np.stack(batch["vector"].to_numpy()).astype(float), None)
            rows = []
            for table in range(search.tables):
                order = np.argsort(-_axis_scores(rotated(unit, table)), axis=1, kind="stable")
                met = np.cumsum(counts[table][order], axis=1)
                least = max(search.visited, search.share * counts[table].sum())
                needed = (met < least).sum(axis=1) + 1
                for query, vector, beat, near, n in zip(batch["vec_id"], batch["vector"], batch["beat"], order, needed):
                    wanted = near[:n][counts[table][near[:n]] > 0]
                    shared: dict[tuple[int, int], list[int]] = {}
                    for bucket in wanted.tolist():
                        for part in range(parts[table, bucket]):
                            shared.setdefault((int(first[table, bucket]), part), []).append(bucket)
                    rows += [(query, vector, beat, i == 0, table, block, part, own)
                             for i, ((block, part), own) in enumerate(shared.items())]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "beat", "is_first", "table", "block", "part", "wanted"])

    kind = vectors.schema["vector"].dataType.simpleString()
    stored = placed.mapInPandas(blocks, f"vec_id long, vector {kind}, table int, bucket int, block long, part long")

    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            ids, own = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
            bucket = rows["bucket"].to_numpy()
            for start in range(0, len(queries), 256):
                some = queries.iloc[start:start + 256]
                asking = np.stack(some["vector"].to_numpy()).astype(float)
                allowed = np.zeros((len(some), width), dtype=bool)
                for i, wanted in enumerate(some["wanted"]):
                    allowed[i, wanted] = True
                rough = np.where(allowed[:, bucket] & (ids != some["query_id"].to_numpy()[:, None]), asking @ own.T, -np.inf)
                last = min(search.neighbours, len(ids)) - 1
                bound = np.maximum(-np.partition(-rough, last, axis=1)[:, last], some["beat"].to_numpy())
                for i, query in enumerate(some["query_id"]):
                    near = np.flatnonzero((rough[i] >= bound[i] - 1e-9 * longest ** 2) & np.isfinite(rough[i]))
                    exact = (own[near] * asking[i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:search.neighbours]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def met(queries: DataFrame, first_only: bool) -> DataFrame:
        keys = ["table", "block", "part"]
        asked = queries.select("vec_id", "vector", "beat").mapInPandas(
            visits, f"query_id long, vector {kind}, beat double, is_first boolean, table int, block long, part long, wanted array<int>")
        asked = asked.where("is_first") if first_only else asked
        return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score double")

    queries = vectors.where(is_query)
    nothing = F.lit(float("-inf"))
    # At most ``neighbours`` scores from each table.
    scores = F.sort_array(F.collect_list("score"), asc=False)
    first_met = met(queries.withColumn("beat", nothing), True).dropDuplicates(["query_id", "vec_id"])
    to_beat = staged(first_met.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.get(scores, F.lit(search.neighbours - 1)).alias("least")), "scores-to-beat")
    found = met(queries.join(to_beat, "vec_id", "left").withColumn("beat", F.coalesce("least", nothing)), False)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= search.neighbours).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = usable_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
