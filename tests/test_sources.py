"""Delivered-file readers and the generic table-rule check, on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.constraints import check_constraints
from ledgerline.plans import prices
from ledgerline.sources.files import read_holdings_csv, read_market_feed, read_prices_csv


def test_prices_csv_rounds_money_and_keeps_rows(spark, scratch):
    path = os.path.join(scratch, "prices.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date,Ticker,Closing Price,Dividend Amount\n2024-01-02,AA,24.495,0.0049\n2024-01-03,AA,0,\n")
    rows = read_prices_csv(spark, path).orderBy("date").collect()
    assert [(str(r.closing_price), str(r.dividend_amount)) for r in rows] == [("24.50", "0.00"), ("0.00", "0.00")]


def test_holdings_csv_fails_on_a_malformed_row(spark, scratch):
    path = os.path.join(scratch, "lots.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date,Ticker,Shares,Name,Portfolio\n2024-01-02, aa ,10,Kalo’s Trust,P1\n2024-01-02,BB,ten,X,P1\n")
    with pytest.raises(Exception):
        read_holdings_csv(spark, path).collect()


def test_holdings_csv_keeps_spaces_for_normalisation(spark, scratch):
    path = os.path.join(scratch, "lots_ok.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date,Ticker,Shares,Name,Portfolio\n2024-01-02, aa ,10,Kalo’s Trust,P1\n")
    row = read_holdings_csv(spark, path).first()
    assert row.ticker == " aa " and row.name == "Kalo’s Trust" and row.shares == 10


def test_market_feed_filters_reach_the_scan(spark, sf0001):
    q, d = read_market_feed(spark, f"{sf0001}/quotes.parquet", f"{sf0001}/dividends.parquet", ["HXQ"],
                            dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trade_date" in plan
    assert {r.ticker for r in q.select("ticker").distinct().collect()} <= {"HXQ"}
    merged = prices.merge_price_feed(q, d)
    assert merged.where(F.year("date") != 2020).count() == 0


def test_check_constraints_reports_each_broken_rule(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, None, "z"), (3, "toolongvalue", None), (None, "b", "w")]
    df = spark.createDataFrame(rows, "k int, code string, label string")
    got = sorted(repr((r.k, r.code, r.rule, r.key_rows)) for r in
                 check_constraints(df, ["k"], ["k", "code", "label"], {"code": 5}).collect())
    want = [(1, "a", "key", 2), (1, "a", "key", 2), (2, None, "null", 1), (3, "toolongvalue", "null", 1),
            (3, "toolongvalue", "length", 1), (None, "b", "null", 1)]
    assert got == sorted(repr(w) for w in want)
