"""Ranked search, clusters and repeated passages against brute-force versions on made-up rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import byte_words, centroid_clustering, lexical_search, substring_dedup

SCHEMA = "doc_id long, text string, score string, kept_text string"


def test_words_are_those_of_the_pattern():
    texts = [None, "", "a", " b  c", "É\tde f", "x" * 70, "a", "日本 語"] * 3
    words = byte_words.words_of(pa.array(texts)[1:], byte_words.byte_class(" \t\n"))
    own = [(i, w) for i, t in enumerate(texts[1:]) for w in re.findall(r"[^ \t\n]+", t or "")]
    assert words.row.tolist() == [i for i, _ in own]
    assert len(set(words.hash.tolist())) == len({w for _, w in own}) == len(set(zip(words.hash.tolist(), (w for _, w in own))))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a passage in many places, copies, repeats within one text, odd white space, odd rows."""
    passage = [f"p{i}" for i in range(40)]
    own = lambda i, n: [f"w{i}x{k}" for k in range(n)]
    texts = {i: " ".join(own(i, i % 7) + passage[i % 5:13 + i % 20] + own(-i, i % 3)) for i in range(1, 40)}
    texts |= {50: texts[9], 51: texts[9], 52: "\n".join(texts[9].split()), 53: " ".join(own(53, 15) * 3), 54: " ".join(passage[:12]),
              55: "The same, " * 3000, 56: "the SAME " * 20, 57: None, 58: "", 59: " \t\r\n ", 60: "É,é! " * 20, 61: "é É",
              62: "x" * 70_000, 63: f" {texts[9]} "}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[8], (None, texts[9], None, None), (9, "another text of this id", None, None)], SCHEMA)


@pytest.mark.parametrize("cell_bits", [4, 24])
def test_passages_of_earlier_documents_go(docs, cell_bits):
    """With 16 cells all windows share theirs, which must not change any result."""
    rows = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for k in range(len(words) - 12 if i is not None else 0):
            first[tuple(words[k:k + 13])] = min(i, first.get(tuple(words[k:k + 13]), i))
    want = []
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 12) for j in range(13) if i is not None and first[tuple(words[k:k + 13])] < i}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    result = substring_dedup.without_repeated_passages(docs, cell_bits)
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in result.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for *_, n, _ in got) > 300
    assert result.columns == ["doc_id", "text", "score", "n_words", "n_removed", "kept_text"]


def test_no_documents_have_no_passages(docs):
    assert substring_dedup.without_repeated_passages(docs.limit(0), 8).count() == 0


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores_of_all(rows, text):
    """The score of every document that has a term of ``text``, by going through all of them."""
    counts = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, own in counts:
        m = 25 + 75 * sum(own.values()) * n // length
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for _, c in counts) + 1))) for w in set(terms(text)) & set(own)}
        scores.append((sum(weights[w] * (10 ** 9 * own[w] // (1000 * own[w] + 8 * m)) for w in terms(text) if w in own), i))
    return scores


def test_best_documents_equal_scoring_all(spark, docs, monkeypatch):
    items = [(1, "p3 p4 the SAME p3"), (2, "É w9x1"), (3, None), (4, "?!"), (5, "p1 p2 p3 p20 w5x1"), (5, "p1 p2 p3 p20 w5x1"),
             (None, "nowhere same"), (6, "nowhere")]
    rows = [(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()]
    want = []
    for item, text in set(items):
        best = sorted((-score, i) for score, i in scores_of_all(rows, text) if score > 0)[:10]
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.best_documents(docs, asked).collect()), key=str) == sorted(want, key=str)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 30)
    assert sorted(map(tuple, lexical_search.best_documents(docs, asked).collect()), key=str) == sorted(want, key=str)
    assert lexical_search.best_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.best_documents(docs, asked.limit(0)).count() == 0


def test_limited_accumulators_change_no_result():
    """Blocks that come later meet a score to beat, and still give the same best documents."""
    chance = np.random.default_rng(4)
    holder, term = np.nonzero(chance.random((3000, 30)) < np.linspace(0.01, 0.9, 30))
    gains = chance.integers(1, 50, len(term)) * (31 - term)
    docs = chance.permutation(3000)
    for size in (3000, 500):
        best, times = lexical_search.Best(10), chance.integers(1, 3, 30)
        for start in range(0, 3000, size):
            own = (holder >= start) & (holder < start + size)
            block = lexical_search.Block(docs[start:start + size], holder[own] - start, term[own], gains[own], 30)
            block.search(lexical_search.Query(0, np.arange(30), times), best)
        total = np.bincount(holder, gains * times[term], minlength=3000).astype(int)
        order = np.lexsort((docs, -total))[:10]
        assert (best.docs.tolist(), best.scores.tolist()) == (docs[order].tolist(), total[order].tolist())


def clustered_by_comparing_all(vectors, settings):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    rows = np.array([[math.floor(settings.scale * x) for x in vectors[i]] for i in ids])
    centroids = rows[:settings.clusters]
    for left in range(settings.rounds, -1, -1):
        distance = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if left:
            centroids = np.array([rows[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any() else own
                                  for c, own in enumerate(centroids)])
    nearest = distance.min(axis=1)
    return {i: (c, d, nearest[cluster == c].sum(), nearest.sum(), centroids[c].tolist()) for i, c, d in zip(ids, cluster, nearest)}


@pytest.mark.parametrize("clusters", [1, 7, 60])
def test_clusters_equal_comparing_all(spark, clusters):
    """Many equal vectors, so that centroids coincide, clusters stay empty and distances tie."""
    settings = centroid_clustering.Clustering(clusters=clusters, dimensions=5, scale=4)
    chance = np.random.default_rng(clusters)
    vectors = {i: [float(x) for x in chance.integers(-3, 4, 5) / (2 if i % 3 else 8)] for i in range(300)} | {500: [0.1, -0.1, 0.0, 0.0, 0.0]}
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("nan")] * 5),
           (905, [float("-inf")] * 5), (None, [1.0] * 5)]
    rows = [(i, v, "clash") for i, v in [*vectors.items(), *odd]]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    got = {r["vec_id"]: tuple(r)[1:] for r in centroid_clustering.cluster_vectors(embeddings, settings).collect()}
    assert got == clustered_by_comparing_all(vectors, settings)
    assert centroid_clustering.cluster_vectors(embeddings.limit(0), settings).count() == 0
    repeated = embeddings.where("vec_id < 3").union(embeddings.where("vec_id = 0"))
    assert centroid_clustering.cluster_vectors(repeated, settings).count() == 4
