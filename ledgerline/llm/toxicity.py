"""Toxicity scores from a logistic regression fitted with FTRL-proximal updates.

A text is the set of its hashed words, word pairs and pairs that skip one word. Every coordinate has
its own learning rate, and the L1 penalty keeps all but the telling coordinates at exactly zero, so
the fitted weights are small enough to send to every task.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.labelled_sample import fit_on_sample, with_labels
from ledgerline.llm.staging import read_corpus_table

WORD = re.compile(r"[^\W_]+")
DIMENSIONS = 1 << 20
CACHED_WORDS = 100_000


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the sample that one task fits; a coordinate needs ``min_rows`` of them to take part.

    ``rate``, ``smoothing``, ``l1`` and ``l2`` are FTRL's alpha, beta, lambda-1 and lambda-2. A text
    whose error is below ``tolerance`` changes nothing.
    """

    max_rows: int = 8_000
    min_rows: int = 6
    epochs: int = 4
    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    tolerance: float = 0.01


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return ((values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44)


def text_features(text: str, hashes: WordHashes) -> np.ndarray:
    """Coordinates, below ``DIMENSIONS``, of a text's words, word pairs and skip pairs; 0 is the intercept."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    shifted = h << np.uint64(31)
    return np.concatenate([np.zeros(1, np.uint64), _mixed(h, 1), _mixed(shifted[:-1] + h[1:], 2),
                           _mixed(shifted[:-2] + h[2:], 3)]).astype(np.int64)


def fit_ftrl(texts: list[str], labels: np.ndarray, training: Training) -> np.ndarray:
    """Weights after ``epochs`` passes over the texts, in an order that is the same every time."""
    hashes = WordHashes()
    features = [np.unique(text_features(t, hashes)).astype(np.int32) for t in texts]
    rows = np.zeros(DIMENSIONS, dtype=np.int32)
    for at in features:
        rows[at] += 1
    taking_part = np.flatnonzero(rows >= training.min_rows)
    place = np.full(DIMENSIONS, -1, dtype=np.int32)
    place[taking_part] = np.arange(len(taking_part))
    features = [(own := place[at])[own >= 0] for at in features]
    z, n = np.zeros(len(taking_part)), np.zeros(len(taking_part))
    # The intercept is not penalised: a text without telling words is as likely toxic as texts are in general.
    l1 = np.where(taking_part == 0, 0.0, training.l1)

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        beyond = np.maximum(np.abs(z) - l1, 0.0)
        return -np.sign(z) * beyond / ((training.smoothing + np.sqrt(n)) / training.rate + training.l2)

    random = np.random.default_rng(0)
    for _ in range(training.epochs):
        for i in random.permutation(len(texts)):
            at = features[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni, l1[at])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            if abs(gradient) < training.tolerance:
                continue
            grown = ni + gradient * gradient
            z[at] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / training.rate * w
            n[at] = grown
    result = np.zeros(DIMENSIONS)
    result[taking_part] = weights(z, n, l1)
    return result


def fit_toxicity(labelled: DataFrame, training: Training = Training(), text: str = "text",
                 label: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Non-zero coordinates and their weights, fitted on about ``training.max_rows`` of ``labelled``.

    Rows without text or label are passed over; without any labelled row there are no weights and
    every text scores 0.5.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("double").alias("label"))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["text", "label"])
        weights = fit_ftrl(sample["text"].tolist(), sample["label"].to_numpy(), training)
        at = np.flatnonzero(weights)
        return pd.DataFrame({"coordinate": at, "weight": weights[at]})

    # No more rows than coordinates, and in practice about a thousand.
    fitted = fit_on_sample(rows, training.max_rows, fit, "coordinate int, weight double").toPandas()
    return fitted["coordinate"].to_numpy(), fitted["weight"].to_numpy()


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text",
                   output: str = "score") -> DataFrame:
    """``docs`` with the probability, between 0 and 1, that each whole text is toxic.

    Null and empty texts get the score of a text without words. Repeated rows score alike, other
    columns are kept, and a column already named ``output`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    state = []

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if not state:
            weights = np.zeros(DIMENSIONS, dtype=np.float64)
            weights[sent.value[0]] = sent.value[1]
            state.extend([weights, WordHashes()])
        weights, hashes = state

        def score(value: str) -> float:
            at = text_features(value, hashes)
            at = np.unique(at[weights[at] != 0])
            return 1 / (1 + np.exp(-np.clip(weights[at].sum(), -35, 35)))

        return texts.map(score).astype("float64")

    return docs.withColumn(output, scored(F.coalesce(F.col(text), F.lit(""))))


def is_held_out() -> F.Column:
    """Documents kept apart from training: a fifth, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_toxicity(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> tuple[np.ndarray, np.ndarray]:
    """The model that ``labels`` (doc_id, toxic) teach about ``docs``, from documents that are not held out.

    Of several labels for one document the highest counts.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = with_labels(docs.where(~is_held_out()).select("doc_id", "text"), known, training.max_rows)
    return fit_toxicity(labelled, training)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic by what ``labels`` teach, unchanged.

    Null and empty texts stay, and so do all rows if there is nothing to learn from.
    """
    model = learned_toxicity(docs, labels)
    if not len(model[0]):
        return docs
    return score_toxicity(docs, model, output="_toxicity").where("_toxicity < 0.5 or coalesce(text, '') = ''").drop("_toxicity")


def scored_documents(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from 0.5) and ``held_out``, learned from ``labels``.

    Without a doc_id a document has no label and is not held out. Columns already named like the three
    are replaced.
    """
    scored = score_toxicity(docs, learned_toxicity(docs, labels, training))
    return scored.withColumns({"predicted": (F.col("score") >= 0.5).cast("int"), "held_out": is_held_out()})


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, as the labelled documents mark it."""
    scored = scored_documents(read_corpus_table(spark, tables_dir, "documents"),
                              read_corpus_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")
