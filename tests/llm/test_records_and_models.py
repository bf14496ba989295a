"""Archives, conversations, neighbours and classifiers on small made-up inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, language_id, nearest_neighbours, toxicity, warc
from ledgerline.llm.staging import new_folder

# A made-up page that holds a whole record, which must not be taken for one.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nHTTP\n\r\n\r\n"


def test_archives_give_back_pages_that_hold_records(spark):
    pages = [(1, "http://a/\r\n", INNER * 30), (2, None, "WARC/1.1\r\n"), (3, "u", None), (4, "u", ""),
             (5, "u", "é" * 700 + INNER), (6, "u", "é" * 700 + INNER), (None, "u", "no id")]
    path = new_folder(spark, "test-warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        record = got[f"<urn:page:{'' if page_id is None else page_id}>"]
        assert record["payload_bytes"] == len((html or "").encode())
        if page_id == 5:
            assert (record["record_type"], record["refers_to"]) == ("revisit", "<urn:page:6>")
        else:
            assert bytes(record["payload"]).decode() == (html or "")


def test_reply_trees_give_their_best_branch(spark):
    # Made-up messages: two branches below one question, a cycle, and a reply to a missing message.
    rows = [("t", 1, None, "user", "hi <|end|>\n <\\|", 0.0), ("t", 2, 1, "assistant", "low", 0.1),
            ("t", 3, 1, "assistant", "high <|user|>", 0.9), ("t", 4, 3, "user", None, None),
            ("c", 1, 2, "user", "x", 1.0), ("c", 2, 1, "user", "y", 1.0), ("c", 3, 2, "user", "z", 1.0),
            ("o", 5, 77, "assistant", "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    got = {r["tree"]: r for r in chat_format.format_conversations(messages).select(
        "tree", chat_format.turns_of().alias("turns"), chat_format.learned_text().alias("learned")).collect()}
    assert set(got) == {"t", "o"}
    assert [tuple(t) for t in got["t"]["turns"]] == [("user", "hi <|end|>\n <\\|"), ("assistant", "high <|user|>"), ("user", "")]
    assert got["t"]["learned"] == "high <|user|>"
    assert chat_format.format_conversations(messages.limit(0)).count() == 0


def test_long_conversations_keep_every_turn(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(70)] + [(None, 0, None, None)]
    digests = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r["conv_id"], r["n_turns"]) for r in digests.collect()} == {(1, 70), (None, 1)}


def test_neighbours_against_all_vectors(spark):
    random_state = np.random.default_rng(5)
    vectors = random_state.normal(size=(6000, 24)) * random_state.uniform(0.5, 2, size=(6000, 1))
    vectors[:40] = vectors[0]  # ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(7000, None), (7020, [0.0] * 24), (7040, [float("nan")] * 24), (7060, [None] + [1.0] * 23)]
    embeddings = spark.createDataFrame(rows + bad + rows[:1], "vec_id long, embedding array<double>")
    search = nearest_neighbours.Search(visited=1500, block=700)
    usable = nearest_neighbours.usable_vectors(embeddings)
    got = {}
    for r in nearest_neighbours.nearest(usable, F.col("vec_id") % 100 == 0, search).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    found = 0
    for q in range(0, 6000, 100):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        found += len(set(got[q]) & set(np.lexsort((np.arange(6000), -scores))[:20].tolist()))
    assert len(got) == 60 and all(len(v) == 20 for v in got.values())
    assert found >= 0.9 * 60 * 20
    assert nearest_neighbours.nearest(usable.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_however_large_the_table(spark):
    vectors = np.random.default_rng(6).normal(size=(20000, 31))
    embeddings = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    search = nearest_neighbours.Search(visited=100)
    rows = nearest_neighbours.nearest(nearest_neighbours.usable_vectors(embeddings), F.col("vec_id") % 200 == 0, search).collect()
    found = {(r["query_id"], r["vec_id"]) for r in rows}
    scores = vectors[::200] @ vectors.T
    scores[np.arange(100), np.arange(0, 20000, 200)] = -np.inf
    true = {(200 * q, int(i)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in best}
    assert len(found & true) >= 0.9 * len(true)


def test_rare_languages_are_learned(spark):
    # Made-up texts: one in a thousand is in the rare language.
    rows = [(i, f"kari miro {i} rokami", "xx") for i in range(5000)] + [(5000 + i, f"üselt ongelt {i}", "yy") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, language_id.Training(max_rows=50))
    assert model.languages == ["xx", "yy"]


def test_long_runs_of_letters_count_as_a_whole():
    inner = set(language_id.word_features("xyz")) & set(language_id.word_features("axyza"))
    assert inner and inner <= set(language_id.word_features("a" * 60 + "xyz" + "a" * 60))
    assert "".join(language_id.WORD.findall("語" * 2500)) == "語" * 2500


def test_languages_and_toxicity_are_learned(spark):
    # Made-up words: two languages of their own syllables, and one insult.
    chance = random.Random(3)
    sounds = {"xx": ["ka", "ro", "mi"], "yy": ["üs", "elt", "ong"]}

    def text(lang, n=30):
        return " ".join("".join(chance.choices(sounds[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang := "xx" if i % 2 else "yy") + (" dolt" if i % 5 == 0 else ""), lang, int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", None, None), (902, "12 !", None, None)],
                                 "doc_id long, text string, lang string, toxic int")
    model = language_id.fit_languages(docs)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, _ in rows]) > 0.98
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    switched = next(language_id.word_languages([text("xx", 20) + " " + text("yy", 20)], model, language_id.WordScores(model.weights)))
    assert (switched[:18].argmax(axis=1) == 0).all() and (switched[22:].argmax(axis=1) == 1).all()

    scored = toxicity.scored_documents(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    assert len(scored) == 403 and all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([r["predicted"] == int(r["doc_id"] % 5 == 0) for r in scored if r["held_out"] and r["doc_id"] < 400]) > 0.95
    nothing = toxicity.scored_documents(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in nothing.collect()} == {0.5}
    unknown = language_id.identify_languages(docs, language_id.fit_languages(docs.limit(0)))
    assert unknown.where("lang_pred <> 'und'").count() == 0
