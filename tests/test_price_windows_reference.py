"""Price windows, valuation spans and the joins they rest on."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.intervals import greatest_valid, overlap_join
from ledgerline.plans import price_windows, price_windows_sql, valuation_spans
from tests.compare import assert_same_rows

CASES = [
    (valuation_spans.valuation_spans_report, price_windows_sql.VALUATION_SPANS_SQL),
    (price_windows.trailing_price_range_report, price_windows_sql.TRAILING_PRICE_RANGE_SQL),
    (price_windows.purchase_timing_report, price_windows_sql.PURCHASE_TIMING_SQL),
    (price_windows.dividend_event_yields_report, price_windows_sql.DIVIDEND_EVENT_YIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_overlapping_spans_meet_once(spark):
    chance = random.Random(1)

    def spans(n):
        starts = [dt.date(2023, 12, 1) + dt.timedelta(days=chance.randrange(120)) for _ in range(n)]
        return [(chance.choice("ab"), i, d, d + dt.timedelta(days=chance.randrange(-1, 70))) for i, d in enumerate(starts)]

    left, right = spans(60), spans(60)
    want = {(k, i, j) for k, i, a, b in left for m, j, c, d in right if k == m and a <= b and c <= d and max(a, c) <= min(b, d)}
    got = overlap_join(spark.createDataFrame(left, "k string, i int, a date, b date"),
                       spark.createDataFrame(right, "k string, j int, c date, d date"), ["k"], ("a", "b"), ("c", "d"))
    rows = [(r.k, r.i, r.j) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_greatest_valid_version_at_each_instant(spark):
    chance = random.Random(2)
    instant = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * chance.randrange(400))
    versions = [(chance.choice("ab"), a := instant(), a + dt.timedelta(days=chance.randrange(1, 60)) if chance.random() < 0.5 else None, i)
                for i in chance.sample(range(100), 50)]
    events = sorted({(chance.choice("abc"), instant()) for _ in range(80)})
    want = {(k, t): max((v for m, a, b, v in versions if m == k and a < t and (b is None or t <= b)), default=None) for k, t in events}
    got = greatest_valid(spark.createDataFrame(events, "k string, at timestamp"),
                         spark.createDataFrame(versions, "k string, valid_from timestamp, valid_to timestamp, v int"), ["k"], "at", "v", bin_days=7)
    assert {(r.k, r.at): r.v for r in got.collect()} == want
