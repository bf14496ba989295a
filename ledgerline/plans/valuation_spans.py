"""Valuation history in spans: per lot the periods in which its price stayed the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.intervals import overlap_join
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.plans.valuation import END_DATE, filled_daily_closes
from ledgerline.sources.tables import Tables


def price_spans(filled: DataFrame) -> DataFrame:
    """Longest runs of days on which a ticker's filled close is the same, NULL being equal to NULL.

    ``paid_before`` and ``paid`` are the dividends of one share up to the span, without it and with it.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    same = F.col("closing_price").eqNullSafe(F.lag("closing_price").over(w)) & (F.row_number().over(w) > 1)
    days = filled.withColumns({"_starts": (~same).cast("int"), "_paid": F.sum("dividend_amount").over(w)})
    days = days.withColumn("_span", F.sum("_starts").over(w))
    return days.groupBy("ticker", "_span").agg(
        F.min("date").alias("span_from"), F.max("date").alias("span_to"), F.max("closing_price").alias("closing_price"),
        F.min_by(F.col("_paid") - F.col("dividend_amount"), "date").alias("paid_before"),
        F.max_by("_paid", "date").alias("paid")).drop("_span")


def valuation_spans(prices: DataFrame, lots: DataFrame, end: dt.date = END_DATE) -> DataFrame:
    """The daily valuation with one row for each lot and span of equal price, in place of one for each day.

    Lots meet their ticker's spans without being laid out in days. The first span of a lot begins on its
    lot date, and only dividends from then on count.
    """
    filled = filled_daily_closes(prices, lots, end).select(
        "ticker", "date", "closing_price", F.coalesce("dividend_amount", F.lit(0).cast("decimal(10,2)")).alias("dividend_amount"))
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    paid_by_then = filled.select("ticker", F.col("date").alias("lot_date"),
                                 F.coalesce(F.sum("dividend_amount").over(w), F.lit(0)).alias("paid_by_then"))
    held = lots.join(paid_by_then, ["ticker", "lot_date"]).withColumn("held_to", F.lit(end))
    spans = overlap_join(held, price_spans(filled), ["ticker"], ("lot_date", "held_to"), ("span_from", "span_to"))
    before = F.when(F.col("span_from") < F.col("lot_date"), F.col("paid_by_then")).otherwise(F.col("paid_before"))
    return spans.select(
        F.col("portfolio_name").alias("portfolio"), "ticker", "lot_date", F.greatest("lot_date", "span_from").alias("valid_from"),
        F.col("span_to").alias("valid_to"), "shares", "closing_price",
        (F.col("shares") * F.col("closing_price")).cast("decimal(21,2)").alias("portfolio_value"),
        (F.col("shares") * (F.col("paid") - before)).cast("decimal(31,2)").alias("received_dividends"))


def valuation_spans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return valuation_spans(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))
