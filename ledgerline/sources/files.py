"""Readers for delivered files: the prices CSV, the holdings CSV and landed market feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import money
from ledgerline.session import prepare
from ledgerline.sources import schemas

# Header of the prices CSV, matched by position: Date, Ticker, Closing Price, Dividend Amount.
PRICES_CSV_SCHEMA = "date date, ticker string, closing_price double, dividend_amount double"
HOLDINGS_CSV_SCHEMA = "lot_date date, ticker string, shares int, name string, portfolio_name string"


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed prices CSV read by position with a declared schema; money rounded to cents."""
    prepare(spark)
    raw = spark.read.schema(PRICES_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
    return raw.select("date", "ticker", money("closing_price").alias("closing_price"),
                      F.coalesce(money("dividend_amount"), F.lit(0).cast("decimal(10,2)")).alias("dividend_amount"))


def read_holdings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The five-column holdings CSV as delivered; a malformed row fails the read."""
    prepare(spark)
    return (spark.read.schema(HOLDINGS_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_market_feed(spark: SparkSession, quotes_path: str, dividends_path: str, tickers: Sequence[str] | None,
                     start: dt.date, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """Quotes and dividends of a ticker set and period; both filters reach the Parquet scans."""
    prepare(spark)
    q = spark.read.schema(schemas.QUOTES).parquet(quotes_path).where(
        F.col("trade_date").between(F.lit(start), F.lit(end)))
    d = spark.read.schema(schemas.DIVIDENDS).parquet(dividends_path).where(
        (F.col("ex_time") >= F.lit(dt.datetime.combine(start, dt.time()) - dt.timedelta(days=1)))
        & (F.col("ex_time") < F.lit(dt.datetime.combine(end, dt.time()) + dt.timedelta(days=2))))
    if tickers is not None:
        q = q.where(F.col("ticker").isin(list(tickers)))
        d = d.where(F.col("ticker").isin(list(tickers)))
    return q, d
