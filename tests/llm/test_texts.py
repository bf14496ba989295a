"""Tokens, fingerprints and passages against brute-force versions on small made-up texts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, line_dedup, simhash, token_counts
from ledgerline.llm.staging import tokenizer_file

SCHEMA = "doc_id long, text string, count string"
# Made up for the tests: control strings, long runs, other scripts, repeated rows, nulls.
TEXTS = [None, "", " ", "a  b\n c ", "<s> </s><unk> <0x0A>", "日本語 テスト ÉCOLE", "é́🎉👩‍👧", "x" * 5000, " " * 3000,
         "It's 12 o'clock,\r\n\tsaid they.", "▁▁a ▁"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[3], (None, "a b c", "clash"), (3, "other text", "clash")], SCHEMA)


def test_token_counts_equal_the_library(spark, odd_docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(odd_docs, path, output="count").collect()
    assert len(got) == len(TEXTS) + 3
    assert all(r["count"] == len(processor.encode(r["text"] or "")) for r in got)


def test_identifiers_equal_the_library_and_decode_to_the_text(spark, odd_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoding = byte_bpe.load_encoding(file.read())
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, path), path).collect()
    for r in got:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == encoding.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_parts_join_to_the_same_tokens():
    text = "ab c\n\n d  é's,\t 12 　x " * 40
    assert "".join(byte_bpe.text_parts(text, 7)) == text
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = byte_bpe.load_encoding(file.read())
    assert sum((encoding.encode_ordinary(p) for p in byte_bpe.text_parts(text, 7)), []) == encoding.encode_ordinary(text)


def test_near_duplicate_groups_equal_all_pairs(spark, odd_docs):
    words = [f"w{i}" for i in range(300)]
    copies = [(100 + k, " ".join(words[:299 - k] + ["changed"] * (k % 2)), None) for k in range(12)]
    docs = odd_docs.union(spark.createDataFrame(copies, SCHEMA))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    prints = [r["fingerprint"] & (1 << 64) - 1 for r in got]
    group = list(range(len(got)))
    for i in range(len(got)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    for i, r in enumerate(got):
        ids = [x["doc_id"] for x, g in zip(got, group) if g == group[i] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    assert simhash.one_of_each_group(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def overlap(text, items):
    """Words hit and items found, by comparing every window of every item at every position."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_benchmark_overlap_equals_comparing_everything(spark, odd_docs):
    passage = " ".join(f"Word{i}" for i in range(20))
    items = [(1, passage), (2, "ÉCOLE"), (3, None), (4, "..."), (5, "a b"), (6, "same " * 15), (1, passage)]
    docs = [(200, f"x {passage.upper()}! y {passage}", None), (201, " ".join(passage.split()[:12]), None),
            (202, "same " * 40, None), (203, f"{passage[:90]} cut {passage[90:]}", None), (None, passage, None)]
    docs = odd_docs.union(spark.createDataFrame(docs, SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap(docs, benchmark).collect()
    want = [(r["doc_id"], *overlap(r["text"], items)) for r in docs.collect()]
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=str) == sorted(want, key=str)
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages_stay_once(spark, odd_docs):
    passage = "".join(f"This is sentence number {i} of a passage.\n" for i in range(4))
    own = "An opening line that only one of the documents has, number {}.\n"
    docs = [(300, own.format(1) + passage + "End.", None), (301, own.format(2) + passage + "Another end.", None),
            (302, passage, None), (None, own.format(3) + passage, None)]
    docs = odd_docs.union(spark.createDataFrame(docs, SCHEMA))
    got = {(r["doc_id"], r["text"]) for r in line_dedup.dedup_lines(docs).collect()}
    # A document without an id comes first in order, so the passage stays there.
    assert {(None, own.format(3) + passage), (300, own.format(1) + "End."), (301, own.format(2) + "Another end."),
            (302, "")} <= got
    assert set(map(tuple, odd_docs.select("doc_id", "text").collect())) <= got
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_lines_stay_once(spark):
    passage = "".join(f"No {i}! " for i in range(40))
    docs = spark.createDataFrame([(1, f"One. {passage}Two."), (2, f"Three. {passage}Four.")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {1: f"One. {passage}Two.", 2: "Three. Four."}


def test_passages_repeat_whatever_their_line_breaks(spark):
    lines = [f"Line {i} of a passage that several texts share" for i in range(3)]
    texts = ["Start\n" + "\n".join(lines), "\n".join(["A", *lines, "B"]), "\n\n".join(["C", *lines, "D"]),
             "\r\n\r\n".join(["E", *lines, "F"]), "\n \n".join(["G", *lines, "H"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in line_dedup.dedup_lines(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], "A\nB", "C\n\nD", "E\r\n\r\nF", "G\n \nH"]
