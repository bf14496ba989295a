"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import prepare
from ledgerline.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read lazily with its declared schema so that scans prune columns."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, path).quotes``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
