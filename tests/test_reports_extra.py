"""Reports without a fixed SQL form, checked against brute-force Python over the same inputs."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from ledgerline.plans import market, reports


def test_yearly_return_ranks_against_brute_force(spark, sf001):
    bars = market.monthly_bars_report(spark, sf001).collect()
    last = {}
    for b in bars:
        key = (b.ticker, b.month_start.year)
        if key not in last or b.month_start > last[key][0]:
            last[key] = (b.month_start, b.month_close)
    by_ticker = defaultdict(list)
    for (t, y), (_, close) in last.items():
        by_ticker[t].append((y, close))
    want = defaultdict(dict)
    for t, ys in by_ticker.items():
        ys.sort()
        for (y0, c0), (y1, c1) in zip(ys, ys[1:]):
            if c0 != 0:
                want[y1][t] = float(c1 - c0) / float(c0)
    got = market.yearly_return_ranks_report(spark, sf001).collect()
    assert len(got) == sum(len(v) for v in want.values())
    for r in got:
        rets = want[r.year]
        assert math.isclose(r.yearly_return, rets[r.ticker], rel_tol=1e-12)
        distinct = sorted(set(rets.values()), reverse=True)
        assert r.dense_rank == distinct.index(rets[r.ticker]) + 1
        n = len(rets)
        rank = 1 + sum(1 for v in rets.values() if v > rets[r.ticker])
        assert r.percent_rank == (0.0 if n == 1 else (rank - 1) / (n - 1))
        assert 1 <= r.quartile <= 4


def test_approximate_quantiles_stay_within_rank_bounds(spark, odd):
    daily = reports._daily(spark, odd)
    totals = defaultdict(list)
    for r in reports.daily_totals(daily).collect():
        if r.total is not None:
            totals[(r.portfolio, r.date.year)].append(float(r.total))
    got = reports.portfolio_value_quantiles_approx(daily).collect()
    assert len(got) == len({(r.portfolio, r.date.year) for r in reports.daily_totals(daily).collect()})
    for r in got:
        values = sorted(totals.get((r.portfolio, r.year), []))
        assert r.days == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            if not values:
                assert q is None
                continue
            n = len(values)
            exact = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = max(1, exact - slack), min(n, exact + slack)
            assert values[lo - 1] <= q <= values[hi - 1]


def test_projection_grows_by_growth_and_reinvested_dividends(spark):
    year_end = spark.createDataFrame([("A", 2023, 100), ("A", 2024, 110), ("B", 2024, None)],
                                     "portfolio string, year int, year_end_value long")
    yearly = spark.createDataFrame([("A", 2023, 3), ("A", 2024, 11)], "portfolio string, year int, dividends long")
    rows = reports.value_projection(year_end, yearly, years=2).where("step > 0").orderBy("step").collect()
    assert [(r.portfolio, r.year, r.projected_value, r.projected_dividends) for r in rows] == [
        ("A", 2025, 132.0, 11.0), ("A", 2026, 158.4, 13.2)]


def test_daily_totals_value_lots_once_and_keep_rows_without_portfolio_or_value(spark, capsys):
    day, next_day = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    rows = [("p", day, "A", 30, 1), ("p", day, "A", None, 0), ("p", day, "B", 10, 0), (None, day, "A", 40, 0), ("q", day, "B", None, 0),
            ("p", next_day, "A", None, 0), ("q", None, "A", 5, 0)]
    daily = spark.createDataFrame([(p, d, t, None if v is None else Decimal(v), Decimal(paid)) for p, d, t, v, paid in rows],
                                  "portfolio string, date date, ticker string, portfolio_value decimal(21,2), received_dividends decimal(21,2)")
    totals = reports.portfolio_daily_totals(daily)
    assert {tuple(None if v is None else str(v) for v in r) for r in totals.collect()} == {
        ("p", "2024-05-02", "40.00", "1.00", "2", "50.0000"), (None, "2024-05-02", "40.00", "0.00", "1", "50.0000"),
        ("q", "2024-05-02", None, "0.00", "1", None), ("p", "2024-05-03", None, "0.00", "1", None)}
    totals.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "ticker" not in plan
