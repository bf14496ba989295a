"""Market reports from daily prices: monthly bars, moving averages, returns, rankings and streaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct
from ledgerline.operators.streaks import consecutive_islands, runs, sliding_all
from ledgerline.operators.timeseries import month_spine
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.sources.tables import Tables

LAST_MONTH = dt.date(2024, 12, 1)


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Per ticker and month with a price: last priced day and its close, high, low and dividends.

    One hash aggregate with ``max_by``; partial aggregation keeps one candidate per group and task.
    """
    priced_day = F.when(F.col("closing_price").isNotNull(), F.col("date"))
    bars = (prices.groupBy("ticker", F.trunc("date", "month").alias("month_start"))
            .agg(F.max(priced_day).alias("last_day"),
                 F.max_by("closing_price", priced_day).alias("month_close"),
                 F.max("closing_price").alias("high_close"),
                 F.min("closing_price").alias("low_close"),
                 F.sum("dividend_amount").cast("decimal(20,2)").alias("dividends")))
    return bars.where(F.col("last_day").isNotNull())


def moving_close(bars: DataFrame, n: int = 2) -> DataFrame:
    """Mean of the month close over this and up to ``n - 1`` preceding bars, to cents."""
    w = Window.partitionBy("ticker").orderBy("month_start").rowsBetween(1 - n, Window.currentRow)
    return bars.select("ticker", "month_start", "month_close",
                       F.round(F.avg("month_close").over(w), 2).cast("decimal(12,2)").alias("moving_avg"))


def centred_moving_close(prices: DataFrame) -> DataFrame:
    """Mean of the close over the previous, current and next priced rows of a ticker, to 4 places."""
    p = prices.where(F.col("closing_price").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-1, 1)
    return p.select("ticker", "date", "closing_price",
                    F.round(F.avg("closing_price").over(w), 4).cast("decimal(14,4)").alias("centred_avg"))


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Change of the month close from the ticker's previous bar, and its percentage."""
    w = Window.partitionBy("ticker").orderBy("month_start")
    r = bars.withColumn("previous_close", F.lag("month_close").over(w))
    change = (F.col("month_close") - F.col("previous_close")).cast("decimal(11,2)")
    return r.select("ticker", "month_start", "month_close", "previous_close", change.alias("change"),
                    pct(change, F.col("previous_close"), scale=2).alias("return_pct"))


def _cents(amount: str | F.Column) -> F.Column:
    """Whole cents as a double: exact, so equal ratios of amounts are equal quotients."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint").cast("double")


def _with_raw_return(returns: DataFrame) -> DataFrame:
    return returns.withColumn("_ret", F.try_divide(_cents("change"), _cents("previous_close")))


def best_worst_performers(returns: DataFrame, year: int = 2022, k: int = 3) -> DataFrame:
    """Per month of ``year``: the ``k`` best and worst tickers by unrounded return, labelled.

    NULL returns rank as the best; ties share a rank. The previous close comes from before the
    year filter, so January compares with December of the year before.
    """
    r = _with_raw_return(returns).where(F.year("month_start") == year)
    best = F.rank().over(Window.partitionBy("month_start").orderBy(F.col("_ret").desc_nulls_first()))
    worst = F.rank().over(Window.partitionBy("month_start").orderBy(F.col("_ret").asc_nulls_last()))
    ranked = (r.withColumn("best_rank", best.cast("int")).withColumn("worst_rank", worst.cast("int"))
              .where((F.col("best_rank") <= k) | (F.col("worst_rank") <= k))
              .withColumn("label", F.when(F.col("best_rank") <= k, "top").otherwise("bottom")))
    per_ticker = Window.partitionBy("ticker")
    return ranked.select("month_start", "ticker", "return_pct", "best_rank", "worst_rank", "label",
                         F.count(F.when(F.col("label") == "top", 1)).over(per_ticker).alias("top_count"),
                         F.count(F.when(F.col("label") == "bottom", 1)).over(per_ticker).alias("bottom_count"))


def yearly_return_ranks(bars: DataFrame) -> DataFrame:
    """Yearly return per ticker from its last bar of each year, ranked within the year."""
    y = (bars.groupBy("ticker", F.year("month_start").cast("int").alias("year"))
         .agg(F.max_by("month_close", "month_start").alias("close")))
    w = Window.partitionBy("ticker").orderBy("year")
    y = y.withColumn("prev", F.lag("close").over(w))
    y = y.where(F.col("prev").isNotNull() & (F.col("prev") != 0)).withColumn(
        "yearly_return", _cents(F.col("close") - F.col("prev")) / _cents("prev"))
    wy = Window.partitionBy("year").orderBy(F.col("yearly_return").desc())
    return y.select("year", "ticker", "yearly_return",
                    F.dense_rank().over(wy).cast("int").alias("dense_rank"),
                    F.ntile(4).over(wy).cast("int").alias("quartile"),
                    F.percent_rank().over(wy).alias("percent_rank"))


def runner_up_streak(returns: DataFrame, place: int = 2, min_months: int = 3) -> DataFrame:
    """Tickers holding ``place`` in monthly return for at least ``min_months`` ranked months running."""
    r = _with_raw_return(returns).where(F.col("_ret").isNotNull())
    ranked = r.withColumn("_rank", F.rank().over(
        Window.partitionBy("month_start").orderBy(F.col("_ret").desc())))
    # The ranked months form a calendar-bounded table; numbering them needs one tiny ordered pass.
    months = ranked.select("month_start").distinct().withColumn(
        "_month_no", F.row_number().over(Window.orderBy("month_start")))
    held = ranked.where(F.col("_rank") == place).join(months, "month_start")
    isl = consecutive_islands(held, ["ticker"], "_month_no")
    return (isl.groupBy("ticker", "island")
            .agg(F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .where(F.col("months") >= min_months).drop("island"))


def _rising(prices: DataFrame) -> DataFrame:
    p = prices.where(F.col("closing_price").isNotNull()).select("ticker", "date", "closing_price")
    w = Window.partitionBy("ticker").orderBy("date")
    return p.withColumn("rising", F.coalesce(F.col("closing_price") > F.lag("closing_price").over(w),
                                             F.lit(False)))


def rising_close_streaks(prices: DataFrame, min_len: int = 10) -> DataFrame:
    """Runs of at least ``min_len`` consecutive rising closes per ticker, with span and range."""
    r = runs(_rising(prices), ["ticker"], "date", "rising")
    return (r.groupBy("ticker", "run_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.min("closing_price").alias("min_close"), F.max("closing_price").alias("max_close"))
            .where(F.col("days") >= min_len)
            .select("ticker", "first_date", "last_date", "days",
                    F.datediff("last_date", "first_date").cast("int").alias("span_days"),
                    "min_close", "max_close"))


def sliding_up_streak(prices: DataFrame, n: int = 10) -> DataFrame:
    """Per ticker, the days ending ``n`` rising closes in a row, summarised."""
    kept = sliding_all(_rising(prices), ["ticker"], "date", "rising", n)
    return kept.groupBy("ticker").agg(F.count(F.lit(1)).alias("kept_days"), F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date"),
                                      F.max("closing_price").alias("max_close"))


def monthly_positions(bars: DataFrame, hold: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Per lot and month from its purchase month: closing, high and low value and dividends."""
    months = month_spine(hold, "lot_date", F.lit(last_month),
                         ["portfolio_name", "ticker", "lot_date", "shares"])
    j = months.join(bars, ["ticker", "month_start"], "left")
    s = F.col("shares")
    return j.select("portfolio_name", "ticker", "lot_date", "month_start", "shares",
                    (s * F.col("month_close")).cast("decimal(21,2)").alias("closing_value"),
                    (s * F.col("high_close")).cast("decimal(21,2)").alias("high_value"),
                    (s * F.col("low_close")).cast("decimal(21,2)").alias("low_value"),
                    (s * F.col("dividends")).cast("decimal(31,2)").alias("dividends"))


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge_price_feed(t.quotes, t.dividends)


def monthly_bars_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_bars(_prices(spark, tables_dir))


def moving_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moving_close(monthly_bars(_prices(spark, tables_dir)))


def centred_moving_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centred_moving_close(_prices(spark, tables_dir))


def monthly_returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_returns(monthly_bars(_prices(spark, tables_dir)))


def best_worst_performers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_worst_performers(monthly_returns(monthly_bars(_prices(spark, tables_dir))))


def yearly_return_ranks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_return_ranks(monthly_bars(_prices(spark, tables_dir)))


def runner_up_streak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_up_streak(monthly_returns(monthly_bars(_prices(spark, tables_dir))))


def rising_close_streaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rising_close_streaks(_prices(spark, tables_dir))


def sliding_up_streak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_up_streak(_prices(spark, tables_dir))


def monthly_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_positions(monthly_bars(merge_price_feed(t.quotes, t.dividends)), holdings(t.lots))
