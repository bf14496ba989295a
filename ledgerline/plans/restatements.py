"""Days on which late price deliveries changed what a portfolio was first reported to be worth."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import money
from ledgerline.operators.intervals import overlap_join
from ledgerline.operators.timeseries import DAYS_PER_TASK, as_date, day_spine, dealt_day_spine
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import latest_quotes
from ledgerline.plans.valuation import END_DATE, filled_daily_closes
from ledgerline.sources.tables import Tables


def closes_as_known(quotes: DataFrame, starts: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """The filled close of each ticker and day from only the quotes received by the end of that day (UTC).

    Each delivery of a trade date's price holds from the day it arrived until the next delivery. It can be
    the filled close only until a later trade date has a price for good, so it is laid over just those few
    days, and the latest trade date wins on each. ``starts`` has the day each ticker is filled from.
    """
    received = F.to_date("received_at")
    # All that follows is done ticker by ticker, so quotes are dealt once, over as many tasks as they need.
    tasks = max(1, math.ceil(quotes.count() / DAYS_PER_TASK))
    deliveries = (quotes.join(starts, "ticker").where(F.col("trade_date").between(F.col("start"), as_date(end)))
                  .repartition(tasks, "ticker").groupBy("ticker", "trade_date", received.alias("received"))
                  .agg(money(F.max_by("close", "received_at")).alias("close")))
    of_date = Window.partitionBy("ticker", "trade_date")
    following = F.lead("received").over(of_date.orderBy("received"))
    never = F.lit(dt.date(9999, 12, 31))
    held = deliveries.select(
        "ticker", "trade_date", "close", F.greatest("received", "trade_date").alias("from"),
        F.when(following.isNull(), never).otherwise(F.greatest(following, "trade_date")).alias("next"))
    for_good = held.withColumn("for_good", F.greatest(
        F.min("from").over(of_date), F.max(F.when(F.col("close").isNull(), F.col("next"))).over(of_date)))
    # Latest date first, as a frame that ends before the current row is kept up, while one after it is computed anew for each.
    later = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date").cast("bigint").desc()).rangeBetween(Window.unboundedPreceding, -1)
    replaced = for_good.withColumn("replaced", F.coalesce(F.min("for_good").over(later), never))
    spans = replaced.where("close is not null").withColumn(
        "until", F.least(F.date_sub("next", 1), F.date_sub("replaced", 1), as_date(end)))
    days = day_spine(spans, "from", F.col("until"), ["ticker", "trade_date", "close"])
    return days.groupBy("ticker", "date").agg(F.max_by("close", "trade_date").alias("first_close"))


def position_spans(lots: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """The shares a portfolio holds of a ticker, one row for each period (``from``, ``until``) between its purchases."""
    bought = (lots.where(F.col("lot_date") <= as_date(end)).groupBy("portfolio_name", "ticker", F.col("lot_date").alias("from"))
              .agg(F.sum("shares").alias("bought")))
    in_order = Window.partitionBy("portfolio_name", "ticker").orderBy("from")
    return bought.select("portfolio_name", "ticker", "from", F.sum("bought").over(in_order).alias("shares"),
                         F.coalesce(F.date_sub(F.lead("from").over(in_order), 1), as_date(end)).alias("until"))


def valuation_restatements(quotes: DataFrame, lots: DataFrame, end: dt.date | str = END_DATE) -> DataFrame:
    """Portfolio days whose value by today's prices differs from the value known on the day itself.

    ``tickers`` counts the portfolio's tickers whose filled close changed. A value is NULL if none of
    its lots had a close, and NULL differs from any number.
    """
    prices = latest_quotes(quotes).select(F.col("trade_date").alias("date"), "ticker", money("close").alias("closing_price"),
                                          F.lit(0).cast("decimal(10,2)").alias("dividend_amount"))
    starts = lots.groupBy("ticker").agg(F.min("lot_date").alias("start"))
    spans = position_spans(lots, end)
    # Merge joins, as days look no larger than the few rows they come from and would be broadcast.
    final_closes = filled_daily_closes(prices, lots, end).select("ticker", "date", F.col("closing_price").alias("final_close"))
    closes = final_closes.hint("merge").join(closes_as_known(quotes, starts, end).hint("merge"), ["ticker", "date"], "left")
    changed = closes.where(~F.col("first_close").eqNullSafe(F.col("final_close"))).select("ticker", "date")
    # A value can differ only on days on which the portfolio held a ticker whose close changed; the others need no closes.
    in_doubt = (overlap_join(spans, changed.hint("merge"), ["ticker"], ("from", "until"), ("date", "date"))
                .select("portfolio_name", "date").distinct().withColumn("in_doubt", F.lit(True)))
    days = dealt_day_spine(spans, "from", F.col("until"), ["ticker", "shares", "portfolio_name"], ["portfolio_name", "date"])
    # Positions without a portfolio name meet no row here and are all kept.
    positions = (days.join(in_doubt, ["portfolio_name", "date"], "left").where("in_doubt or portfolio_name is null")
                 .join(closes.hint("merge"), ["ticker", "date"]))
    totals = positions.groupBy(F.col("portfolio_name").alias("portfolio"), "date").agg(
        F.sum(F.col("shares") * F.col("first_close")).cast("decimal(31,2)").alias("first_value"),
        F.sum(F.col("shares") * F.col("final_close")).cast("decimal(31,2)").alias("final_value"),
        F.count_if(~F.col("first_close").eqNullSafe(F.col("final_close"))).alias("tickers"))
    return totals.where(~F.col("first_value").eqNullSafe(F.col("final_value"))).select(
        "portfolio", "date", "first_value", "final_value",
        (F.col("final_value") - F.col("first_value")).cast("decimal(32,2)").alias("difference"), "tickers")


def valuation_restatements_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return valuation_restatements(t.quotes, holdings(t.lots))
