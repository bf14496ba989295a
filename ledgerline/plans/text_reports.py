"""Text reports over the securities reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import TYPOGRAPHIC_APOSTROPHE, title_case
from ledgerline.sources.tables import Tables


def title_case_names(securities: DataFrame) -> DataFrame:
    return securities.select("ticker", "company_name", title_case(F.col("company_name")).alias("title_name"))


def company_name_text_profile(securities: DataFrame) -> DataFrame:
    """Length, ends, first space, case forms and a cleaned form of each company name (code points)."""
    n = F.col("company_name")
    return securities.select(
        "ticker",
        F.length(n).cast("int").alias("name_length"),
        F.substring(n, 1, 3).alias("first3"),
        F.when(n.isNotNull(), F.expr("substring(company_name, greatest(length(company_name) - 2, 1))"))
         .alias("last3"),
        F.instr(n, " ").cast("int").alias("space_at"),
        F.upper(n).alias("upper_name"),
        F.lower(n).alias("lower_name"),
        F.trim(F.replace(n, F.lit(TYPOGRAPHIC_APOSTROPHE), F.lit("'"))).alias("clean_name"))


def title_case_names_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_case_names(Tables(spark, tables_dir).securities)


def company_name_text_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_name_text_profile(Tables(spark, tables_dir).securities)
