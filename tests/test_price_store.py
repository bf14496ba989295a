"""Reloading a window of the stored prices."""

import datetime as dt
import os

from ledgerline.plans.price_store import reload_price_window, store_prices, stored_prices


def _prices(spark, rows):
    return spark.createDataFrame(rows, "date string, ticker string, close double").selectExpr(
        "cast(date as date) date", "ticker", "cast(close as decimal(10,2)) closing_price",
        "cast(0 as decimal(10,2)) dividend_amount")


def _rows(df):
    return sorted((str(r.date), r.ticker, float(r.closing_price), r.reloaded) for r in df.collect())


def test_a_reload_replaces_only_its_tickers_and_dates(spark, scratch):
    table = os.path.join(scratch, "prices")
    assert stored_prices(spark, table).count() == 0
    store_prices(spark, table, _prices(spark, [
        ("2019-12-31", "A", 1.0), ("2020-01-02", "A", 2.0), ("2020-01-03", "A", 3.0), ("2020-01-02", "B", 4.0),
        ("2021-01-04", "A", 5.0), ("2022-01-03", "A", 6.0)]))
    fresh = _prices(spark, [("2019-12-31", "A", 9.0), ("2020-01-02", "A", 2.5), ("2020-01-02", "B", 9.0),
                            ("2021-01-04", "A", 5.5), ("2021-06-01", "A", 9.0)])
    tickers = spark.createDataFrame([("A",), ("A",), (None,)], "ticker string")
    for _ in range(2):
        got = reload_price_window(spark, table, fresh, tickers, dt.date(2020, 1, 1), dt.date(2021, 2, 1))
        assert _rows(got) == [
            ("2019-12-31", "A", 1.0, False), ("2020-01-02", "A", 2.5, True), ("2020-01-02", "B", 4.0, False),
            ("2021-01-04", "A", 5.5, True), ("2022-01-03", "A", 6.0, False)]
