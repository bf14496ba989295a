"""Tables in, and intermediate results on, storage that every executor reaches."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import prepare, shared_folder


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of a folder, for example ``documents``."""
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own for one run, below the folder that ``spark.checkpoint.dir`` names."""
    return f"{shared_folder(spark)}/ledgerline-llm/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage, so a lost executor costs no more than the tasks it ran, expensive columns
    are computed once, and later joins are planned from the table's real size.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Two columns that name a document's row: rows with the same id and text are one document.
DOCUMENT_KEY = ["doc_id", "_text_key"]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text_key``, which tells rows apart that share a doc_id but differ in text."""
    return docs.withColumn("_text_key", F.xxhash64("text"))


def join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY``, where a null doc_id equals another; the left side's key columns stay."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in DOCUMENT_KEY})
    same = F.col("doc_id").eqNullSafe(F.col("_right_doc_id")) & (F.col("_text_key") == F.col("_right__text_key"))
    return left.join(renamed, same, how).drop("_right_doc_id", "_right__text_key")
