"""Whole results of line dedup, archives and conversations against plain Python on small made-up tables."""

import hashlib
import os
import random
import re

from ledgerline.llm import chat_format, line_dedup, warc


def without_repeats(docs):
    """Texts without the lines of any window of three that began earlier, found by comparing all windows."""
    split = {i: text.splitlines(keepends=True) for i, text in docs}
    first, covered = {}, {i: set() for i in split}
    for i in sorted(split):
        lines = [line.strip() for line in split[i]]
        for p in range(len(lines) - 2):
            doc, place = first.setdefault(tuple(lines[p:p + 3]), (i, p))
            if doc != i or p >= place + 3:
                covered[i].update(range(p, p + 3))
    return {i: "".join(line for p, line in enumerate(lines) if p not in covered[i]) for i, lines in split.items()}


def test_line_dedup_equals_comparing_all_windows(spark):
    chance = random.Random(4)
    docs = [(i, "\n".join(chance.choices("abcd", k=chance.randrange(1, 30)))) for i in range(60)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()}
    want = without_repeats(docs)
    assert got == want
    assert sum(text != want[i] for i, text in docs) > 30


def test_every_archived_page_is_reported_as_it_was(spark, scratch):
    shared = "é" * 500  # exactly the size from which repeats are referred to
    texts = [None, "", "x" * 999, "x" * 999, shared, shared, shared, "y" * 1000, "WARC/1.1\r\n" * 200, "WARC/1.1\r\n" * 200]
    pages = [(i, f"http://host/{i}", html, "clash") for i, html in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string, record_type string").repartition(3).write.parquet(
        os.path.join(scratch, "pages.parquet"))
    want = set()
    for i, html in enumerate(texts):
        payload = (html or "").encode()
        last = max(j for j, other in enumerate(texts) if (other or "") == (html or ""))
        revisit = len(payload) >= 1000 and last != i
        want.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    got = warc.archived_pages(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(pages) and set(rows) == want


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up turns that hold control strings and lines like those of the template.
    texts = [None, "", "<|end|>\n", "a <\\|user|> b", "<|assistant|>\nok<|end|>\n", "é\n\n日本", "\\", "<"]
    chance = random.Random(8)
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", chance.choice(texts)) for c in range(25) for t in range(chance.randrange(1, 9))]
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)).collect()}
    assert set(got) == set(range(25))
    for c, r in got.items():
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        formatted = "".join(f"<|{role}|>\n" + re.sub(r"<(\\*)\|", r"<\\\1|", text) + "<|end|>\n" for role, text in own)
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r["formatted_chars"] == len(formatted)
