"""Byte-level BPE: texts to token identifiers with the tiktoken library, and back to their bytes.

Identifiers are stored as little-endian unsigned 32-bit integers in a binary column, the layout that
training jobs map into memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_corpus_table, tokenizer_file

# How texts are divided before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_LENGTH = 50_000
# A match never runs from a character that is no white space into a space or line end after it.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


def text_parts(text: str, length: int = PART_LENGTH) -> Iterator[str]:
    """``text`` cut at safe boundaries into parts of about ``length`` characters, longer without one."""
    start = 0
    while len(text) - start > length:
        boundary = SAFE_BOUNDARY.search(text, start + length)
        if boundary is None:
            break
        yield text[start:boundary.start()]
        start = boundary.start()
    yield text[start:]


def load_encoding(ranks_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_encoder(encoding) -> Callable[[str], bytes]:
    """A function from one text to its packed identifiers."""
    import regex

    # The library's pattern engine fails on very long runs of white space, so parts that hold an
    # unbroken run are divided here and merged match by match.
    matches = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode(text: str) -> bytes:
        packed = []
        for part in text_parts(text):
            if len(part) <= 2 * PART_LENGTH:
                packed.append(encoding.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes())
            else:
                for match in matches.finditer(part):
                    ids = encoding._encode_single_piece(match.group())
                    packed.append(np.asarray(ids, dtype="<u4").tobytes())
        return b"".join(packed)

    return encode


def _shared_ranks(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the identifiers of every whole text, packed in column ``output``.

    Null and empty texts have no identifiers (an empty value). Strings that look like special tokens
    are ordinary text. Repeated rows are encoded alike, other columns are kept, and a column already
    named ``output`` is replaced. The rank file (under 1 MB for 50,000 tokens) goes to the executors.
    """
    ranks = _shared_ranks(docs.sparkSession, rank_file)
    encoder = []

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        if not encoder:
            encoder.append(text_encoder(load_encoding(ranks.value)))
        return texts.map(encoder[0])

    return docs.withColumn(output, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed identifiers in ``ids`` stand for; null gives no bytes.

    The result is binary: single tokens may end inside a character, so bytes are joined first and
    left to the caller to read as text.
    """
    ranks = _shared_ranks(docs.sparkSession, rank_file)
    encoding = []

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        if not encoding:
            encoding.append(load_encoding(ranks.value))
        return packed.map(lambda x: encoding[0].decode_bytes(np.frombuffer(x, dtype="<u4").tolist()))

    return docs.withColumn(output, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's identifiers and of the bytes they decode to."""
    return token_digests(read_corpus_table(spark, tables_dir, "documents"), rank_file)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode ``docs``; the second digest equals that of the text when nothing was lost."""
    rank_file = rank_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = decode_ids(encode_texts(docs.select("doc_id", "text"), rank_file), rank_file)
    return tokens.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
