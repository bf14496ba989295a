"""Every stage of a corpus pipeline keeps the columns it is given, whatever their names."""

import pytest

from ledgerline.llm import decontamination, line_dedup, simhash, toxicity

# Made-up texts; the columns after ``text`` are named like results and helpers of the operators.
SCHEMA = "doc_id long, text string, score double, predicted int, held_out string, text_key string, n_hit int, items string, root long"
CLASH = (7.5, 3, "mine", "key", -1, "own", 42)
PASSAGE = "".join(f"Sentence {i} of a passage that two texts share.\n" for i in range(4))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: "One text of its own. " + PASSAGE, 2: "Another. " + PASSAGE + "It ends here.", 3: None, 4: "", 5: "you a dolt " * 9, 6: "a kind word " * 9}
    texts |= {i: f"text {i} calls {'you a dolt' if i % 4 == 1 else f'a{i} b{i} c{i}'} today" for i in range(20, 80)}
    return spark.createDataFrame([(i, t, *CLASH) for i, t in texts.items()] + [(1, texts[1], *CLASH), (None, "no id", *CLASH)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(20, 80)] + [(21, None), (900, 1)], "doc_id long, toxic int")


def unchanged(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(r)[2:] == CLASH for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}, len(rows)


def test_toxic_documents_go(docs, labels):
    kept, _ = unchanged(toxicity.without_toxic(docs, labels), docs)
    assert {1, 2, 3, 4, 6, None} | {i for i in range(20, 80) if i % 4 != 1} == set(kept)


def test_without_labels_every_document_stays(docs, labels):
    assert unchanged(toxicity.without_toxic(docs, labels.limit(0)), docs)[1] == docs.count()
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_other_stages_keep_given_columns(spark, docs):
    texts, n = unchanged(line_dedup.dedup_lines(docs), docs)
    assert n == docs.count() and texts[2] == "Another. It ends here." and texts[1].endswith(PASSAGE)
    texts, n = unchanged(simhash.one_of_each_group(docs), docs)
    assert n < docs.count()
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string")
    texts, n = unchanged(decontamination.decontaminated(docs, benchmark), docs)
    assert n == docs.count() - 3 and not {1, 2} & set(texts)


def test_sample_is_drawn_before_texts_are_joined(docs, labels):
    from ledgerline.llm.labelled_sample import with_labels

    known = labels.where("toxic is not null")
    assert with_labels(docs.select("doc_id", "text"), known, 1000).count() == 60
    assert 5 <= with_labels(docs.select("doc_id", "text"), known, 20).count() <= 40


def test_number_signs_are_no_letters(spark):
    from ledgerline.llm import language_id

    docs = spark.createDataFrame([(1, "½ 12 ² Ⅷ"), (2, "one")], "doc_id long, text string")
    model = language_id.fit_languages(spark.createDataFrame([("one two", "xx"), ("drei vier", "yy")], "text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()} == {1: "und", 2: "xx"}


def test_texts_reach_python_in_small_batches(spark, tmp_path):
    import pyarrow as pa

    from ledgerline.llm.staging import read_corpus_table

    spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('a', 4000) as text").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    found = read_corpus_table(spark, str(tmp_path), "documents").mapInArrow(sizes, "size long").collect()
    assert sum(r.size for r in found) > 12_000_000 and max(r.size for r in found) < 3_000_000
