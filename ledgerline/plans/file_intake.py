"""Intake of delivered task files: whole CSV texts, one per row, to one staging table for the import.

Files differ in column order, header spelling and line ends. Each text is divided into records and fields
by patterns that know quoted fields, and every field is found by its file's own header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.hierarchy import cut_lineage
from ledgerline.plans.tracker_import import HEADER_VARIANTS
from ledgerline.session import job_folder
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import Tables

# A quoted field runs to its closing quote; any other one ends at a semicolon or line end.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^;\r\n]*+|[^;\r\n]*+(?:\r(?!\n)[^;\r\n]*+)*+)'
RECORD = rf"{FIELD}(?:;{FIELD})*+(?:\r?\n|\z)"


def _fields(record: Column) -> Column:
    """The texts of a record's fields, without enclosing quotes; empty ones are NULL."""
    body = F.concat(F.lit(";"), F.regexp_replace(record, r"\r?\n\z", ""))

    def text(field: Column) -> Column:
        quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(body, F.lit(f";({FIELD})"), F.lit(1)), text)


def file_records(files: DataFrame, variants: Mapping[str, Sequence[str]] = HEADER_VARIANTS) -> DataFrame:
    """One row per record after the header of each file (file_id, content), with the columns of ``variants``.

    ``record_no`` counts a file's records from 1. Absent columns, missing trailing fields and empty
    fields are NULL. ``surplus`` tells records with more fields than the header, whose fields cannot be
    trusted. Blank lines are no records; null, empty and header-only files give no rows.
    """
    lines = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)), lambda r: ~r.isin("", "\n", "\r\n"))
    split = files.select("file_id", lines.alias("records")).select(
        "file_id", _fields(F.get("records", F.lit(0))).alias("header"), F.posexplode("records").alias("record_no", "record"))
    rows = split.where("record_no > 0").withColumn("fields", _fields(F.col("record")))

    def named(column: str) -> Column:
        known = F.transform("header", lambda h: F.coalesce(F.trim(h).isin(column, *variants[column]), F.lit(False)))
        return F.get("fields", F.array_position(known, True).cast("int") - 1).alias(column)

    return rows.select("file_id", F.col("record_no").cast("bigint").alias("record_no"), *[named(c) for c in variants],
                       (F.size("fields") > F.size("header")).alias("surplus"), "record")


def load_import_files_job(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted records to the staging table and those with surplus fields, as text, to the quarantine.

    Both tables are replaced as a whole, so loading a file again changes nothing.
    """
    records = cut_lineage(file_records(files))
    write_table(records.where("not surplus").drop("surplus", "record"), f"{out_dir}/import_staging")
    write_table(records.where("surplus").select("file_id", "record_no", "record"), f"{out_dir}/import_quarantine")
    return spark.read.parquet(f"{out_dir}/import_staging")


def load_import_files_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_import_files_job(spark, Tables(spark, tables_dir).import_files,
                                 job_folder(spark, "load_import_files", tables_dir))
