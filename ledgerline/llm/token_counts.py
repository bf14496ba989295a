"""Token counts of texts under a SentencePiece BPE model, without producing identifiers.

Byte-pair merging keeps the symbols of a word in a linked list and the adjacent pairs that the
vocabulary knows in a heap. The best-ranked pair is popped and merged until none is left, so the
count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_corpus_table, tokenizer_file

SPACE = "▁"  # how SentencePiece writes a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 800_000
CACHED_WORD_LENGTH = 60


def merge_pairs(symbols: Sequence, ranks: Mapping) -> list:
    """The symbols left when no adjacent pair is in ``ranks``; lowest rank first, then leftmost."""
    symbols = list(symbols)
    end = len(symbols)
    following = list(range(1, end + 1))
    preceding = list(range(-1, end - 1))
    heap = []
    for i in range(end - 1):
        pair = symbols[i] + symbols[i + 1]
        rank = ranks.get(pair)
        if rank is not None:
            heap.append((rank, i, len(pair)))
    heapq.heapify(heap)
    while heap:
        _, i, length = heapq.heappop(heap)
        j = following[i]
        if symbols[i] is None or j == end or len(symbols[i]) + len(symbols[j]) != length:
            continue  # one of the two was merged into another symbol since
        symbols[i] += symbols[j]
        symbols[j] = None
        after = following[i] = following[j]
        before = preceding[i]
        if after < end:
            preceding[after] = i
            pair = symbols[i] + symbols[after]
            rank = ranks.get(pair)
            if rank is not None:
                heapq.heappush(heap, (rank, i, len(pair)))
        if before >= 0:
            pair = symbols[before] + symbols[i]
            rank = ranks.get(pair)
            if rank is not None:
                heapq.heappush(heap, (rank, before, len(pair)))
    return [s for s in symbols if s is not None]


class WordCounts(dict):
    """Tokens of each word seen so far; a word that is missing is merged and kept, up to a bound."""

    def __init__(self, ranks: Mapping[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        # A character that is no piece never merges and is written as one token for each of its bytes.
        count = sum(1 if s in self.ranks else len(s.encode("utf-8")) for s in merge_pairs(word, self.ranks))
        if len(word) <= CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def text_counter(model: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of one text under a serialised BPE model."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks = {processor.id_to_piece(i): -processor.get_score(i) for i in range(processor.get_piece_size())
             if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
                     or processor.is_unused(i))}
    counts = WordCounts(ranks)
    # No merge crosses the start of a word unless the vocabulary has a piece that does.
    words_apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks)

    def count(text: str) -> int:
        plain = processor.normalize(text) if text else ""
        return sum(map(counts.__getitem__, WORD.findall(plain) if words_apart else [plain] if plain else []))

    return count


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every whole text in column ``output``.

    Null and empty texts have 0 tokens. Repeated rows are counted alike, all other columns are kept,
    and a column already named ``output`` is replaced. The model file (under 1 MB for a vocabulary of
    32,000 pieces) is read by the driver and sent to the executors.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    counter = []

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        if not counter:
            counter.append(text_counter(model.value))
        return texts.map(counter[0]).astype("int64")

    return docs.withColumn(output, counted(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    counted = count_tokens(docs, model_path or tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

