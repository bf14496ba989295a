"""Daily valuation: the value and received dividends of every holding lot on every calendar day.

Plan, per held ticker:
1. a calendar spine from the ticker's earliest lot date to the end date (bounded by the calendar,
   so no ticker can make a partition larger than the number of days);
2. prices left-joined onto the spine on (ticker, date) and the close carried forward once per
   ticker, before lots multiply the rows;
3. each lot exploded into its own days and equi-joined to the filled spine on (ticker, date).
   Joining on the day, not on the ticker with a range condition, spreads a widely held ticker
   over all of its days instead of one task. The number of tasks follows the number of lot days,
   so that none has more of them as holdings grow, and the filled side is broadcast by adaptive
   execution whenever its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.timeseries import as_date, day_spine, dealt_day_spine, forward_fill
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.sources.tables import Tables

END_DATE = dt.date(2024, 12, 31)

VALUATION_COLUMNS = ["date", "ticker", "lot_date", "shares", "closing_price", "portfolio_value",
                     "received_dividends", "name", "portfolio"]


def filled_daily_closes(prices: DataFrame, lots: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """Gap-free daily close per held ticker from its first purchase to ``end``.

    ``filled`` is false for a day's own price, true for a carried one and NULL when there is none;
    ``dividend_amount`` is the day's own dividend and is never carried.
    """
    starts = lots.groupBy("ticker").agg(F.min("lot_date").alias("start"))
    spine = day_spine(starts, "start", end, ["ticker"])
    day_prices = prices.where(F.col("date") <= as_date(end)).select(
        "ticker", "date", F.col("closing_price").alias("own_close"), "dividend_amount")
    joined = spine.join(day_prices, ["ticker", "date"], "left")
    filled = forward_fill(joined, ["ticker"], "date", ["own_close"], suffix="_filled")
    return filled.select(
        "ticker", "date",
        F.col("own_close_filled").alias("closing_price"),
        F.when(F.col("own_close").isNotNull(), F.lit(False))
         .when(F.col("own_close_filled").isNotNull(), F.lit(True)).alias("filled"),
        F.coalesce("dividend_amount", F.lit(0).cast("decimal(10,2)")).alias("dividend_amount"))


def value_lots(filled: DataFrame, lots: DataFrame, end: dt.date | str = END_DATE,
               start: dt.date | None = None) -> DataFrame:
    """Rows per lot and day from the lot date, or from ``start`` if that is later, to ``end``,
    valued with the filled close."""
    lots = lots.withColumn("_from", F.greatest("lot_date", F.lit(start).cast("date")))
    lot_days = dealt_day_spine(lots, "_from", end, ["ticker", "lot_date", "shares", "name", "portfolio_name"],
                               ["ticker", "date"])
    joined = lot_days.join(filled.select("ticker", "date", "closing_price", "dividend_amount"),
                           ["ticker", "date"], "left")
    return joined.select(
        "date", "ticker", "lot_date", "shares", "closing_price",
        (F.col("shares") * F.col("closing_price")).cast("decimal(21,2)").alias("portfolio_value"),
        F.coalesce(F.col("shares") * F.col("dividend_amount"), F.lit(0))
         .cast("decimal(21,2)").alias("received_dividends"),
        "name", F.col("portfolio_name").alias("portfolio"))


def daily_valuation(quotes: DataFrame, dividends: DataFrame, lots: DataFrame,
                    end: dt.date | str = END_DATE) -> DataFrame:
    """The whole valuation from the raw feeds: holdings rules, price merge, fill and lot join."""
    h = holdings(lots)
    prices = merge_price_feed(quotes, dividends)
    return value_lots(filled_daily_closes(prices, h, end), h, end)


def valuation_on_day(quotes: DataFrame, dividends: DataFrame, lots: DataFrame, day: dt.date,
                     end: dt.date = END_DATE) -> DataFrame:
    """The daily valuation rows of one day: every lot dated on or before it, valued that day.

    Closes are filled over each ticker's whole spine as in the full valuation; lots are not
    expanded to days at all.
    """
    h = holdings(lots)
    filled = filled_daily_closes(merge_price_feed(quotes, dividends), h, end).where(F.col("date") == F.lit(day))
    lots_then = h.where(F.col("lot_date") <= F.lit(day)).withColumn("date", F.lit(day))
    joined = lots_then.join(filled.select("ticker", "date", "closing_price", "dividend_amount"),
                            ["ticker", "date"], "left")
    return joined.select(
        "date", "ticker", "lot_date", "shares", "closing_price",
        (F.col("shares") * F.col("closing_price")).cast("decimal(21,2)").alias("portfolio_value"),
        F.coalesce(F.col("shares") * F.col("dividend_amount"), F.lit(0)).cast("decimal(21,2)")
         .alias("received_dividends"),
        "name", F.col("portfolio_name").alias("portfolio"))


def lot_entry_price(prices: DataFrame, lots: DataFrame) -> DataFrame:
    """The latest non-NULL close on or before each lot's date, and the lot's cost at that price.

    An as-of join written as an equi-join: each ticker's priced days are filled forward over a
    spine that ends at its last lot date, then each lot looks up its own day.
    """
    priced = prices.where(F.col("closing_price").isNotNull())
    first_price = priced.groupBy("ticker").agg(F.min("date").alias("start"))
    last_lot = lots.groupBy("ticker").agg(F.max("lot_date").alias("stop"))
    bounds = first_price.join(last_lot, "ticker")
    spine = (bounds.where(F.col("start") <= F.col("stop"))
             .select("ticker", F.explode(F.sequence("start", "stop")).alias("date")))
    day = spine.join(priced.select("ticker", "date", "closing_price",
                                   F.col("date").alias("price_date")), ["ticker", "date"], "left")
    filled = forward_fill(day, ["ticker"], "date", ["closing_price", "price_date"])
    out = lots.join(filled.withColumnRenamed("date", "lot_date"), ["ticker", "lot_date"], "left")
    return out.select("portfolio_name", "ticker", "lot_date", "shares", "price_date",
                      F.col("closing_price").alias("entry_price"),
                      (F.col("shares") * F.col("closing_price")).cast("decimal(21,2)").alias("entry_value"))


def unpriced_holdings(prices: DataFrame, quotes: DataFrame, lots: DataFrame,
                      end: dt.date | str = END_DATE) -> DataFrame:
    """Lots whose ticker has no non-NULL price from the lot date to ``end``."""
    last_price = (prices.where(F.col("closing_price").isNotNull() & (F.col("date") <= as_date(end)))
                  .groupBy("ticker").agg(F.max("date").alias("last_priced")))
    quoted = quotes.select(F.col("ticker")).distinct().withColumn("ever_quoted", F.lit(True))
    out = (lots.join(last_price, "ticker", "left")
           .where(F.col("last_priced").isNull() | (F.col("last_priced") < F.col("lot_date")))
           .join(quoted, "ticker", "left"))
    return out.select("portfolio_name", "ticker", "lot_date", "shares",
                      F.coalesce("ever_quoted", F.lit(False)).alias("ever_quoted"))


def daily_valuation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_valuation(t.quotes, t.dividends, t.lots)


def filled_daily_closes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return filled_daily_closes(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))


def lot_entry_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lot_entry_price(merge_price_feed(t.quotes, t.dividends), holdings(t.lots))


def unpriced_holdings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unpriced_holdings(merge_price_feed(t.quotes, t.dividends), t.quotes, holdings(t.lots))
