"""A stored prices table of which one window, some tickers over one period, can be fetched again and replaced.

Every year of prices is a folder of its own. A reload writes new folders for the years that it touches and
publishes the new list of folders in one step, so readers find either the old prices or the new ones.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.jobs import PRICES_SCHEMA
from ledgerline.sources.sinks import child_names, publish, published, write_table

STORED_SCHEMA = f"{PRICES_SCHEMA}, reloaded boolean"


def _write_years(spark: SparkSession, table: str, prices: DataFrame) -> dict[str, str]:
    """Write ``prices`` to new folders; return the folder of each year that has rows."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    write_table(prices.withColumn("year", F.year("date")), f"{table}/{version}", partition_by=["year"])
    return {name.removeprefix("year="): f"{version}/{name}"
            for name in child_names(spark, f"{table}/{version}") if name.startswith("year=")}


def _read_years(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*[f"{table}/{folder}" for folder in folders])


def store_prices(spark: SparkSession, table: str, prices: DataFrame) -> None:
    """Replace the whole table by ``prices``, rows as ``merge_price_feed`` gives them."""
    publish(spark, table, json.dumps(_write_years(spark, table, prices.withColumn("reloaded", F.lit(False)))))


def stored_prices(spark: SparkSession, table: str) -> DataFrame:
    """The published prices; ``reloaded`` marks rows that a reload put there."""
    return _read_years(spark, table, list(json.loads(published(spark, table) or "{}").values()))


def reload_price_window(spark: SparkSession, table: str, fresh: DataFrame, tickers: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Replace the stored rows of ``tickers`` from ``start`` to ``end`` by those of ``fresh``.

    All other rows stay as stored, and only the years of the period are written again. Stored rows that
    ``fresh`` no longer has are gone afterwards. Repeating a reload gives the same table.
    """
    chosen = tickers.select("ticker").where("ticker is not null").distinct()
    inside = F.col("date").between(F.lit(start), F.lit(end))
    folders = json.loads(published(spark, table) or "{}")
    touched = {str(year) for year in range(start.year, end.year + 1)}
    stored = _read_years(spark, table, [folder for year, folder in folders.items() if year in touched])
    other = stored.join(chosen.withColumn("_chosen", F.lit(True)), "ticker", "left").where(
        F.col("_chosen").isNull() | ~inside).drop("_chosen")
    window = fresh.where(inside).join(chosen, "ticker", "left_semi").withColumn("reloaded", F.lit(True))
    kept = {year: folder for year, folder in folders.items() if year not in touched}
    publish(spark, table, json.dumps(kept | _write_years(spark, table, other.unionByName(window))))
    return stored_prices(spark, table)
