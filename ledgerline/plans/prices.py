"""Price feed jobs: clean daily prices from raw quote deliveries and dividend events.

A quote feed delivers one row per ticker and day, but repeats deliveries and sends late
corrections; the latest delivery wins. Dividends are dated by their ex-date in New York.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import money
from ledgerline.sources.tables import Tables

DIVIDEND_ZONE = "America/New_York"


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the close of the latest delivery, NULL if that close is NULL.

    A hash aggregate with ``max_by``: each task keeps one candidate per key before the shuffle.
    """
    return (quotes.groupBy("ticker", "trade_date")
            .agg(F.max_by("close", "received_at").alias("close"),
                 F.max("received_at").alias("received_at")))


def dividend_days(dividends: DataFrame) -> DataFrame:
    """Dividends per ticker and New York ex-date, rounded to cents; repeated deliveries count once."""
    events = dividends.dropDuplicates(["ticker", "ex_time"])
    local_day = F.to_date(F.from_utc_timestamp(F.col("ex_time"), DIVIDEND_ZONE))
    return (events.select("ticker", local_day.alias("date"), money("amount").alias("amount"))
            .groupBy("ticker", "date").agg(F.sum("amount").cast("decimal(10,2)").alias("dividend_amount")))


def merge_price_feed(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Daily prices: latest close per ticker and day, with that day's dividend or 0.00."""
    q = latest_quotes(quotes).select(F.col("trade_date").alias("date"), "ticker",
                                     money("close").alias("closing_price"))
    d = dividend_days(dividends)
    return (q.join(d, ["ticker", "date"], "left")
            .select("date", "ticker", "closing_price",
                    F.coalesce("dividend_amount", F.lit(0).cast("decimal(10,2)")).alias("dividend_amount")))


def unmatched_dividends(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Dividends whose New York ex-date has no quote row for the ticker; they reach no price row."""
    days = quotes.select("ticker", F.col("trade_date").alias("date")).distinct()
    return dividend_days(dividends).join(days, ["ticker", "date"], "left_anti")


def quote_duplicates(quotes: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once, with delivery counts and distinct closes."""
    return (quotes.groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("close").alias("distinct_closes"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.max_by("close", "received_at").alias("latest_close"))
            .where(F.col("deliveries") > 1))


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Runs of weekdays with no quote at all strictly inside each ticker's quoted range.

    Works from the distinct quoted days only: the gap between two consecutive quoted days is
    measured in weekdays, so no calendar is materialised and a ticker's work is its own rows.
    """
    days = quotes.select("ticker", "trade_date").distinct()
    # Quotes on weekends end no gap; they count only where they begin or end the quoted range.
    whole = Window.partitionBy("ticker")
    edge = F.col("trade_date").isin(F.min("trade_date").over(whole), F.max("trade_date").over(whole))
    days = days.withColumn("_edge", edge).where(F.col("_edge") | ~F.dayofweek("trade_date").isin(1, 7)).drop("_edge")
    w = Window.partitionBy("ticker").orderBy("trade_date")
    nxt = days.withColumn("next_date", F.lead("trade_date").over(w)).where(F.col("next_date").isNotNull())
    def weekdays_before(c):
        # Weekdays from Monday 1970-01-05 up to, not including, the date.
        n = F.datediff(c, F.lit("1970-01-05").cast("date"))
        weeks = F.floor(n / 7)
        rem = n - weeks * 7
        return weeks * 5 + F.least(rem, F.lit(5))
    start = F.date_add("trade_date", 1)
    gap_start = (F.when(F.dayofweek(start) == 7, F.date_add(start, 2))
                 .when(F.dayofweek(start) == 1, F.date_add(start, 1)).otherwise(start))
    end = F.date_sub("next_date", 1)
    gap_end = (F.when(F.dayofweek(end) == 7, F.date_sub(end, 1))
               .when(F.dayofweek(end) == 1, F.date_sub(end, 2)).otherwise(end))
    missing = (weekdays_before(F.col("next_date")) - weekdays_before(start)).cast("int")
    return (nxt.select("ticker", gap_start.alias("gap_start"), gap_end.alias("gap_end"),
                       missing.alias("missing_days"))
            .where(F.col("missing_days") > 0))


def merge_price_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge_price_feed(t.quotes, t.dividends)


def quote_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_duplicates(Tables(spark, tables_dir).quotes)


def quote_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_gaps(Tables(spark, tables_dir).quotes)


def unmatched_dividends_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unmatched_dividends(t.quotes, t.dividends)
