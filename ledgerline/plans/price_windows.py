"""Prices around a date: the last month's range, what followed a purchase, and what was known at an ex-date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import div_round, pct
from ledgerline.operators.intervals import greatest_valid
from ledgerline.operators.timeseries import asof_latest
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.plans.valuation import lot_entry_price
from ledgerline.sources.tables import Tables


def trailing_price_range(prices: DataFrame, days: int = 30) -> DataFrame:
    """Number, highest, lowest and mean of a ticker's closes in the ``days`` calendar days up to each price.

    The frame goes by date, not by row, so gaps in the series make it hold fewer prices.
    """
    w = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    count = F.count("closing_price").over(w)
    return prices.where("closing_price is not null").select(
        "ticker", "date", "closing_price", count.alias("prices"), F.max("closing_price").over(w).alias("high_close"),
        F.min("closing_price").over(w).alias("low_close"),
        div_round(F.sum("closing_price").over(w), count, places=4, scale=2, precision=14).alias("mean_close"))


def purchase_timing(prices: DataFrame, lots: DataFrame, days: int = 20) -> DataFrame:
    """Best and worst close in the ``days`` trading days after each purchase, against the price paid.

    Every price looks ahead once, however many lots follow. The dates on which lots were bought then find
    the first price after them, and the lots join their date: a widely held ticker is spread over its dates.
    """
    ahead = Window.partitionBy("ticker").orderBy("date").rowsBetween(0, days - 1)
    day = -F.unix_date("date")
    windows = prices.where("closing_price is not null").select(
        "ticker", day.alias("back"), F.count("date").over(ahead).cast("int").alias("prices"),
        F.max(F.struct("closing_price", day.alias("day"))).over(ahead).alias("best"),
        F.min(F.struct("closing_price", "date")).over(ahead).alias("worst"))
    # Counted backwards in time, the latest price strictly before a purchase is the first one after it.
    bought = lots.select("ticker", "lot_date", (-F.unix_date("lot_date")).alias("bought")).distinct()
    after = asof_latest(bought, windows, ["ticker"], "bought", "back", ["prices", "best", "worst"], inclusive=False)
    entry = lot_entry_price(prices, lots).select("portfolio_name", "ticker", "lot_date", "entry_price")
    best, worst = F.col("best.closing_price"), F.col("worst.closing_price")
    paid = F.col("entry_price")
    return entry.join(after, ["ticker", "lot_date"], "left").select(
        "portfolio_name", "ticker", "lot_date", "entry_price", F.coalesce("prices", F.lit(0)).alias("prices"),
        best.alias("best_close"), F.date_from_unix_date(-F.col("best.day")).alias("best_date"),
        worst.alias("worst_close"), F.col("worst.date").alias("worst_date"),
        pct(best - paid, paid, scale=2, precision=16).alias("best_pct"),
        pct(worst - paid, paid, scale=2, precision=16).alias("worst_pct"))


def dividend_event_yields(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every dividend over the last close that had been delivered before its ex-time.

    A delivery holds for its trading day until the next one for that day. Of the days with a close at that
    time the latest counts, so corrections that came later change nothing.
    """
    events = dividends.dropDuplicates(["ticker", "ex_time"])
    per_day = Window.partitionBy("ticker", "trade_date").orderBy("received_at")
    versions = quotes.dropDuplicates(["ticker", "trade_date", "received_at"]).select(
        "ticker", F.col("received_at").alias("valid_from"), F.lead("received_at").over(per_day).alias("valid_to"),
        F.struct("trade_date", "close").alias("price")).where("price.close is not null")
    price = F.col("price.close")
    return greatest_valid(events, versions, ["ticker"], "ex_time", "price").select(
        "ticker", "ex_time", "amount", F.col("price.trade_date").alias("price_date"), price.alias("last_close"),
        F.when(price != 0, F.col("amount") / price * 100).alias("yield_pct"))


def trailing_price_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trailing_price_range(merge_price_feed(t.quotes, t.dividends))


def purchase_timing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return purchase_timing(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))


def dividend_event_yields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dividend_event_yields(t.quotes, t.dividends)
