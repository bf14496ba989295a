"""Restated portfolio values against a plain day-by-day computation."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from ledgerline.plans.restatements import valuation_restatements

FIRST, END = dt.date(2024, 1, 1), dt.date(2024, 1, 30)
DAYS = [FIRST + dt.timedelta(i) for i in range((END - FIRST).days + 1)]


def _made_up(seed):
    """Random quotes, many of them late, corrected or without a price, and repeated purchases."""
    rnd = random.Random(seed)
    quotes = []
    for ticker in ("AA", "BB", "CC"):
        for day in DAYS:
            for _ in range(rnd.choice([0, 1, 1, 1, 2, 3])):
                at = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(rnd.choice([0, 0, 1, 4, 9]), rnd.randrange(80_000))
                quotes.append((ticker, day, rnd.choice([None, 1.5, 2.25, 3.0]), at))
    lots = {(rnd.choice(DAYS), rnd.choice(["AA", "BB", "CC", "DD"]), p) for p in ("one", "two") for _ in range(7)}
    return quotes, [(day, ticker, rnd.randrange(1, 9), "n", p) for day, ticker, p in sorted(lots)]


def _close(quotes, ticker, start, day, known_by):
    latest = {}
    for t, trade_date, close, at in sorted(quotes, key=lambda q: q[3]):
        if t == ticker and start <= trade_date <= day and at.date() <= known_by:
            latest[trade_date] = close
    priced = [d for d, close in latest.items() if close is not None]
    return Decimal(latest[max(priced)]).quantize(Decimal("0.01"), ROUND_HALF_UP) if priced else None


def _expected(quotes, lots):
    starts = {t: min(lot[0] for lot in lots if lot[1] == t) for _, t, *_ in lots}
    rows = set()
    for portfolio in ("one", "two"):
        for day in DAYS:
            first, final, changed = [], [], set()
            for _, ticker, shares, _, _ in (lot for lot in lots if lot[4] == portfolio and lot[0] <= day):
                then, now = (_close(quotes, ticker, starts[ticker], day, by) for by in (day, dt.date.max))
                first += [shares * then] if then is not None else []
                final += [shares * now] if now is not None else []
                changed |= {ticker} if then != now else set()
            values = [sum(v) if v else None for v in (first, final)]
            if values[0] != values[1]:
                rows.add((portfolio, day, *values, None if None in values else values[1] - values[0], len(changed)))
    return rows


def _restated(spark, quotes, lots):
    return valuation_restatements(
        spark.createDataFrame(quotes, "ticker string, trade_date date, close double, received_at timestamp"),
        spark.createDataFrame(lots, "lot_date date, ticker string, shares int, name string, portfolio_name string"), END)


def test_restated_values_equal_a_day_by_day_computation(spark):
    for seed in range(3):
        quotes, lots = _made_up(seed)
        found = [tuple(r) for r in _restated(spark, quotes, lots).collect()]
        assert len(found) == len(set(found)) > 5
        assert set(found) == _expected(quotes, lots)


def test_days_of_few_lots_are_dealt_out_and_never_broadcast(spark, capsys):
    _restated(spark, *_made_up(0)).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and plan.count("SortMergeJoin") >= 2


def test_only_days_that_can_differ_are_valued(spark, capsys):
    _restated(spark, *_made_up(0)).explain()
    # Portfolio days are matched with those in doubt before any of them gets its closes.
    assert re.search(r"Join \[portfolio_name#\w+, date#\w+\]", capsys.readouterr().out)


def test_repeated_lots_add_up_and_those_without_a_portfolio_are_valued_too(spark):
    quotes, lots = _made_up(1)
    own = [lot for lot in lots if lot[4] == "one"]
    unnamed = [(*lot[:4], None) for lot in own]
    rows = [tuple(r) for r in _restated(spark, quotes, [*own, *own, *unnamed, *unnamed, (FIRST, None, 5, "n", "one")]).collect()]
    assert sorted(r[1:] for r in rows if r[0] is None) == sorted(r[1:] for r in rows if r[0] == "one") != []
    once = {r[1]: r for r in map(tuple, _restated(spark, quotes, own).collect())}
    assert all(r[3] == (once[r[1]][3] and 2 * once[r[1]][3]) for r in rows)
    assert _restated(spark, quotes, [(END + dt.timedelta(1), "AA", 1, "n", "one")]).collect() == []
