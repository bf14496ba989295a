"""From raw documents to training tokens: filter toxic documents, remove repeated passages, keep one of
each group of near-duplicates, drop what the benchmark contains, and encode the rest.

Each stage takes the session, the documents that its predecessor kept and the folder of the landed
tables. All stages but the last return the rows they keep with all given columns, whatever their names;
only line dedup changes ``text``, and ``n_chars`` with it. Rows repeated in id and text are near-duplicates,
of which one stays. Null and empty texts pass all filters, and empty tables give no rows and no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.byte_bpe import token_digests
from ledgerline.llm.decontamination import decontaminated
from ledgerline.llm.line_dedup import dedup_lines
from ledgerline.llm.simhash import one_of_each_group
from ledgerline.llm.staging import read_corpus_table, staged
from ledgerline.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_corpus_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return dedup_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
