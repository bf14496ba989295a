"""Language identification, word by word, with a linear-chain conditional random field.

A word is described by its affixes, its character n-grams and itself as a lexicon entry; transitions
between the languages of neighbouring words are learned too. The forward-backward algorithm gives
every word of a text the probability of each language, so a text that switches languages is read
correctly on both sides of a switch. Its own language is the one with most words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.labelled_sample import fit_on_sample
from ledgerline.llm.staging import read_corpus_table

# Scripts without spaces have runs of letters of any length: longer ones are several words.
WORD = regex.compile(r"\p{L}{1,1000}")
DIMENSIONS = 1 << 17
UNKNOWN = "und"
BATCH_WORDS = 500_000
KNOWN_WORDS = 400_000


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled texts of each language in the sample that one task fits."""

    max_rows: int = 400
    epochs: int = 3
    texts_per_step: int = 50
    texts_per_sequence: int = 5
    rate: float = 0.5


def word_features(word: str) -> list[int]:
    """Hashed prefixes and suffixes up to three letters, trigrams with the word's ends, and the word."""
    framed = f"<{word}>"
    named = [f"p{word[:k]}" for k in (1, 2, 3)] + [f"s{word[-k:]}" for k in (1, 2, 3)]
    named += [f"g{framed[i:i + 3]}" for i in range(len(framed) - 2)]
    named.append(f"w{word}")
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % DIMENSIONS for name in named]


class Packed:
    """Sequences of different lengths laid out step by step, so one array operation takes a step in all.

    ``place`` holds, for each word in the order given, its position in the layout.
    """

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        ending = np.bincount(lengths, minlength=longest + 1)
        self.active = len(lengths) - np.cumsum(ending)[:longest]  # sequences longer than each step
        self.start = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[order] = np.arange(len(lengths))
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        step = np.arange(int(lengths.sum())) - first
        self.place = self.start[step] + np.repeat(rank, lengths)

    def steps(self) -> Iterator[tuple[slice, int]]:
        for t, size in enumerate(self.active):
            yield slice(self.start[t], self.start[t] + size), size


def forward_backward(scores: np.ndarray, transitions: np.ndarray, packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each word (in the packed layout), and expected transition counts."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    forward = np.empty_like(local)
    backward = np.ones_like(local)
    steps = list(packed.steps())
    before = None
    for at, size in steps:
        reached = local[at] if before is None else (before[:size] @ moves) * local[at]
        before = forward[at] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    for (at, _), (after, size) in zip(reversed(steps[:-1]), reversed(steps[1:])):
        ahead = local[after] * backward[after]
        behind = ahead @ moves.T
        continuing = slice(at.start, at.start + size)
        backward[continuing] = behind / behind.sum(axis=1, keepdims=True)
        # Every continuing sequence adds one expected transition, spread over the pairs of labels.
        share = forward[continuing] / (forward[continuing] * behind).sum(axis=1, keepdims=True)
        expected += (share.T @ ahead) * moves
    marginal = forward * backward
    return marginal / marginal.sum(axis=1, keepdims=True), expected


def fit_crf(texts: Sequence[str], labels: np.ndarray, n_labels: int, training: Training) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions that maximise the likelihood of the labels, by adaptive steps.

    A text gives all its words its label. Several texts are chained into one sequence, so that changes
    of language occur in the training data as well.
    """
    weights = np.zeros((DIMENSIONS, n_labels), dtype=np.float32)
    squares = np.full((DIMENSIONS, n_labels), 1e-6, dtype=np.float32)
    transitions, transition_squares = np.zeros((n_labels, n_labels)), np.full((n_labels, n_labels), 1e-6)
    known: dict[str, list[int]] = {}
    words = [WORD.findall(t.lower()) for t in texts]
    random = np.random.default_rng(0)
    for _ in range(training.epochs):
        order = [i for i in random.permutation(len(texts)) if words[i]]
        for step in range(0, len(order), training.texts_per_step):
            chosen = order[step:step + training.texts_per_step]
            codes, distinct = pd.factorize(np.concatenate([np.array(words[i], dtype=object) for i in chosen]))
            truth = np.repeat(labels[chosen], [len(words[i]) for i in chosen])
            lengths = np.array([sum(len(words[i]) for i in chosen[k:k + training.texts_per_sequence])
                                for k in range(0, len(chosen), training.texts_per_sequence)])
            features = [known.get(w) or known.setdefault(w, word_features(w)) for w in distinct]
            sizes = np.array([len(f) for f in features])
            flat = np.concatenate([np.array(f) for f in features])
            starts = np.cumsum(sizes) - sizes
            scores = np.add.reduceat(weights[flat], starts, axis=0)
            packed = Packed(lengths)
            arranged = np.empty((len(codes), n_labels))
            arranged[packed.place] = scores[codes]
            marginal, expected = forward_backward(arranged, transitions, packed)
            error = marginal[packed.place]
            error[np.arange(len(truth)), truth] -= 1
            by_word = np.stack([np.bincount(codes, error[:, k], len(distinct)) for k in range(n_labels)], axis=1)
            spread = np.repeat(by_word, sizes, axis=0) / len(truth)
            touched, where = np.unique(flat, return_inverse=True)
            gradient = np.stack([np.bincount(where, spread[:, k], len(touched)) for k in range(n_labels)], axis=1)
            squares[touched] += gradient ** 2
            weights[touched] -= training.rate * gradient / np.sqrt(squares[touched])
            inner = np.ones(len(truth), dtype=bool)
            inner[np.cumsum(lengths) - 1] = False
            seen = np.zeros_like(transitions)
            np.add.at(seen, (truth[:-1][inner[:-1]], truth[1:][inner[:-1]]), 1)
            move = (expected - seen) / len(truth)
            transition_squares += move ** 2
            transitions -= training.rate * move / np.sqrt(transition_squares)
    return weights, transitions


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit_languages(labelled: DataFrame, training: Training = Training(), text: str = "text",
                  lang: str = "lang") -> LanguageModel:
    """A model fitted on about ``training.max_rows`` texts of each language, from rows that have both."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["text", "lang"])
        languages, codes = np.unique(sample["lang"].to_numpy(dtype=object).astype(str), return_inverse=True)
        weights, transitions = fit_crf(sample["text"].tolist(), codes, len(languages), training)
        return pd.DataFrame({"lang": languages, "weights": [w.astype("<f4").tobytes() for w in weights.T],
                             "transitions": [t.tobytes() for t in transitions]})

    # One row for each language: half a megabyte of weights.
    fitted = fit_on_sample(rows, training.max_rows, fit, "lang string, weights binary, transitions binary", "lang")
    parts = fitted.toPandas().sort_values("lang")
    if parts.empty:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros((0, 0)))
    return LanguageModel(parts["lang"].tolist(), np.stack([np.frombuffer(w, "<f4") for w in parts["weights"]], axis=1),
                         np.stack([np.frombuffer(t) for t in parts["transitions"]]))


class WordScores(dict):
    """Row numbers of words in ``table``, which holds their scores for each language."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights
        self.table = np.empty((1024, weights.shape[1]), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[row] = self.weights[word_features(word)].sum(axis=0)
        self[word] = row
        return row


def word_languages(texts: Sequence[str], model: LanguageModel, scores: WordScores) -> Iterator[np.ndarray]:
    """For each text an array with a row for each of its words: the probability of every language.

    Texts are taken together up to ``BATCH_WORDS`` words, which bounds the memory in use.
    """
    batch: list[np.ndarray] = []
    size = 0

    def read(batch: list[np.ndarray]) -> Iterator[np.ndarray]:
        packed = Packed(np.array([len(rows) for rows in batch]))
        arranged = np.empty((len(packed.place), len(model.languages)))
        arranged[packed.place] = scores.table[np.concatenate(batch)]
        marginal, _ = forward_backward(arranged, model.transitions, packed)
        yield from np.split(marginal[packed.place], np.cumsum([len(rows) for rows in batch])[:-1])

    for text in texts:
        words = WORD.findall(text.lower())
        batch.append(np.fromiter(map(scores.__getitem__, words), dtype=np.int64, count=len(words)))
        size += len(words)
        if size >= BATCH_WORDS:
            yield from read(batch)
            batch, size = [], 0
            if len(scores) > KNOWN_WORDS:
                scores.clear()
    if batch:
        yield from read(batch)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``, the mean probability over the whole text's words.

    Texts that are null or hold no letter, and all texts when nothing was learned, get ``und`` with
    score 0. Ties go to the first language by name. Repeated rows get the same answer, other columns
    are kept, and columns already named like the two results are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    state = []

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        if not state:
            state.append(WordScores(sent.value.weights))
        model = sent.value
        answers = []
        for words in word_languages(texts.tolist(), model, state[0]) if model.languages else [()] * len(texts):
            if len(words):
                mean = words.mean(axis=0)
                answers.append((model.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
            else:
                answers.append((UNKNOWN, 0.0))
        return pd.DataFrame(answers, columns=["lang", "score"])

    result = docs.withColumn("_language", identified(F.coalesce(F.col(text), F.lit(""))))
    return result.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def is_held_out() -> F.Column:
    """Documents kept apart from training: a quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text", is_held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
