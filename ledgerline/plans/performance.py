"""What portfolios earned: the profit of every position and monthly returns without purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct
from ledgerline.operators.timeseries import as_date, dealt_day_spine
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.plans.valuation import END_DATE, filled_daily_closes, lot_entry_price
from ledgerline.sources.tables import Tables


def position_gains(prices: DataFrame, lots: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """Cost, value on ``end``, received dividends and gain of every portfolio's position in a ticker.

    Lots are never expanded to days: each ticker brings its last close and its few dividend days, and
    a lot counts the dividends from its own date on. Cost is NULL if any lot of the position has no
    entry price, value if the ticker has no close since it was first held.
    """
    held = lots.where(F.col("lot_date") <= as_date(end))
    since = held.groupBy("ticker").agg(F.min("lot_date").alias("start"))
    known = prices.join(since, "ticker").where(F.col("date").between(F.col("start"), as_date(end)))
    close, paid = F.col("closing_price").isNotNull(), F.col("dividend_amount") != 0
    tickers = known.groupBy("ticker").agg(
        F.max_by("closing_price", F.when(close, F.col("date"))).alias("last_close"),
        F.collect_list(F.when(paid, F.struct("date", "dividend_amount"))).alias("paid"))
    received = F.aggregate(F.filter("paid", lambda p: p["date"] >= F.col("lot_date")),
                           F.lit(0).cast("decimal(20,2)"),
                           lambda total, p: (total + p["dividend_amount"]).cast("decimal(20,2)"))
    entries = lot_entry_price(prices, held).join(tickers, "ticker", "left").select(
        F.col("portfolio_name").alias("portfolio"), "ticker", "shares", "entry_value",
        (F.col("shares") * F.col("last_close")).cast("decimal(21,2)").alias("value"),
        F.coalesce(F.col("shares") * received, F.lit(0)).cast("decimal(21,2)").alias("dividends"))
    positions = entries.groupBy("portfolio", "ticker").agg(
        F.sum("shares").alias("shares"),
        F.when(F.count("entry_value") == F.count("*"), F.sum("entry_value")).alias("cost"),
        F.sum("value").alias("value"), F.sum("dividends").alias("dividends"))
    gain = (F.col("value") + F.col("dividends") - F.col("cost")).cast("decimal(33,2)")
    return positions.withColumn("gain", gain).withColumn(
        "gain_pct", pct(F.col("gain"), F.col("cost"), scale=2, precision=16))


def time_weighted_returns(prices: DataFrame, lots: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """Monthly return of each portfolio and its index since the start, unmoved by purchases.

    A day's factor compares the lots that already had a value the day before with their own value and
    dividends today, so a new lot counts only from its second day. The previous close is looked up once
    per ticker and day, before lots multiply the rows.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    closes = filled_daily_closes(prices, lots, end).select(
        "ticker", "date", "closing_price", "dividend_amount", F.lag("closing_price").over(by_day).alias("before"))
    days = dealt_day_spine(lots, "lot_date", end, ["ticker", "lot_date", "shares", "portfolio_name"], ["ticker", "date"])
    counted = (F.col("date") > F.col("lot_date")) & F.col("before").isNotNull()
    daily = days.join(closes, ["ticker", "date"], "left").groupBy(F.col("portfolio_name").alias("portfolio"), "date").agg(
        F.sum(F.when(counted, F.col("shares") * F.col("before"))).alias("base"),
        F.sum(F.when(counted, F.col("shares") * (F.col("closing_price") + F.col("dividend_amount")))).alias("now"))
    factor = F.when((F.col("base") > 0) & (F.col("now") > 0),
                    F.col("now").cast("double") / F.col("base").cast("double")).otherwise(1.0)
    months = daily.groupBy("portfolio", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.product(factor).alias("growth"))
    so_far = Window.partitionBy("portfolio").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("portfolio", "year", "month", F.round((F.col("growth") - 1) * 100, 6).alias("return_pct"),
                         (F.product("growth").over(so_far) * 100).alias("index_value"))


def position_gains_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return position_gains(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))


def time_weighted_returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return time_weighted_returns(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))
