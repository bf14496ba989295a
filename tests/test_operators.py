"""Operators on small rows built here, including odd ones, checked against brute-force Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_age, day_first_date, display_time, iso_instant
from ledgerline.functions.numbers import pct
from ledgerline.operators.hierarchy import closure, levels, subtree_totals, unplaced
from ledgerline.operators.recurrence import iterate_states
from ledgerline.operators.streaks import label_global_streaks, label_streaks
from ledgerline.operators import timeseries
from ledgerline.operators.timeseries import asof_latest, forward_fill
from ledgerline.plans.performance import time_weighted_returns
from ledgerline.plans.valuation import value_lots


def _labels(flags):
    ids, lens, cur, prev = [], [], 0, False
    for q in flags:
        if not (q and prev):
            cur += 1
        ids.append(cur)
        prev = q
    for i in ids:
        lens.append(ids.count(i))
    return ids, lens


def test_global_streaks_match_a_single_ordered_pass(spark):
    rnd = random.Random(3)
    start = dt.date(2019, 12, 20)
    rows = []
    day = start
    for _ in range(900):
        day += dt.timedelta(days=rnd.choice([1, 1, 1, 2, 5]))
        rows.append((day, rnd.random() < 0.6 if rnd.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "day date, q boolean")
    got = (label_global_streaks(df, "day", "q", F.year("day")).orderBy("day")
           .select("streak_id", "streak_len").collect())
    ids, lens = _labels([bool(q) for _, q in rows])
    assert [r.streak_id for r in got] == ids
    assert [r.streak_len for r in got] == lens


def test_keyed_streaks_match_brute_force(spark):
    rows = [("a", i, v) for i, v in enumerate([1, 1, 0, 1, 1, 1, None, 1])] + [("b", 0, 1), ("b", 1, 0)]
    df = spark.createDataFrame(rows, "k string, t int, v int").withColumn("q", F.col("v") == 1)
    got = label_streaks(df, ["k"], ["t"], "q").orderBy("k", "t").collect()
    ids_a, lens_a = _labels([v == 1 for _, _, v in rows[:8]])
    ids_b, lens_b = _labels([True, False])
    assert [r.streak_id for r in got] == ids_a + ids_b
    assert [r.streak_len for r in got] == lens_a + lens_b


def test_forward_fill_keeps_leading_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 2, 5.0), ("x", 3, None), ("x", 4, 7.0), ("y", 1, None)],
                               "k string, t int, v double")
    once = forward_fill(df, ["k"], "t", ["v"])
    twice = forward_fill(once, ["k"], "t", ["v"])
    assert [r.v for r in once.orderBy("k", "t").collect()] == [None, 5.0, 5.0, 7.0, None]
    assert once.exceptAll(twice).count() == 0


def test_asof_latest_matches_brute_force(spark):
    rnd = random.Random(5)
    left = [("k%d" % rnd.randint(0, 3), rnd.randint(0, 50)) for _ in range(60)]
    right = [("k%d" % rnd.randint(0, 3), rnd.randint(0, 50), float(i)) for i in range(40)]
    right = list({(k, t): (k, t, v) for k, t, v in right}.values())
    l_df = spark.createDataFrame(left, "k string, t int").dropDuplicates()
    r_df = spark.createDataFrame(right, "k string, rt int, v double")
    got = {(r.k, r.t): (r.rt, r.v) for r in asof_latest(l_df, r_df, ["k"], "t", "rt", ["v"]).collect()}
    for k, t in set(left):
        cands = [(rt, v) for kk, rt, v in right if kk == k and rt <= t]
        want = max(cands) if cands else (None, None)
        assert got[(k, t)] == want


def _forest(spark):
    # A two-root forest, an orphan subtree under missing id 99, and a three-node cycle with a tail.
    rows = [(1, None, 100), (2, 1, 50), (3, 1, None), (4, 2, 10), (5, 4, 5), (10, None, 7),
            (20, 99, 1), (21, 20, 1), (30, 32, 1), (31, 30, 1), (32, 31, 1), (33, 31, 1)]
    return spark.createDataFrame(rows, "id bigint, parent bigint, salary int")


def test_levels_and_closure_on_a_forest(spark):
    nodes = _forest(spark)
    lv = {r.id: (r.root_id, r.level) for r in levels(nodes, "id", "parent").collect()}
    assert lv == {1: (1, 1), 2: (1, 2), 3: (1, 2), 4: (1, 3), 5: (1, 4), 10: (10, 1)}
    pairs = {(r.ancestor_id, r.descendant_id, r.distance) for r in closure(nodes, "id", "parent").collect()}
    assert pairs == {(1, 2, 1), (1, 3, 1), (2, 4, 1), (1, 4, 2), (4, 5, 1), (2, 5, 2), (1, 5, 3)}
    assert len(pairs) == sum(level - 1 for _, level in lv.values())


def test_unplaced_nodes_are_orphans_or_cycles(spark):
    got = {r.id: (r.problem, r.blocking_id) for r in unplaced(_forest(spark), "id", "parent").collect()}
    assert got == {20: ("orphan", 99), 21: ("orphan", 99), 30: ("cycle", 30), 31: ("cycle", 30),
                   32: ("cycle", 30), 33: ("cycle", 30)}


def test_tree_work_on_a_long_chain(spark):
    """A chain of 3,000 nodes below a root, and an orphaned one of the same length."""
    n = 3000
    rooted = spark.range(1, n + 1).selectExpr("id", "IF(id = 1, NULL, id - 1) AS parent", "id AS amount")
    orphaned = spark.range(n + 2, 2 * n + 2).selectExpr("id", "id - 1 AS parent", "id AS amount")
    nodes = rooted.union(orphaned)
    got = {r.id: r.amount for r in subtree_totals(nodes, "id", "parent", ["amount"]).collect()}
    assert got == {i: (n + i) * (n - i + 1) // 2 for i in range(1, n + 1)}
    reasons = {(r.problem, r.blocking_id) for r in unplaced(nodes, "id", "parent").collect()}
    assert reasons == {("orphan", n + 1)}


def test_recurrence_reproduces_a_seeded_sequence(spark):
    seeds = spark.createDataFrame([(1, 0, 1)], "k int, a long, b long")
    out = iterate_states(seeds, ["k"], {"a": F.col("a"), "b": F.col("b")},
                         lambda s: {"a": s["b"], "b": s["a"] + s["b"]}, 6)
    assert [r.a for r in out.orderBy("step").collect()] == [0, 1, 1, 2, 3, 5, 8]


def test_calendar_age_by_field(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 30), dt.date(2020, 6, 1)), (dt.date(2021, 3, 1), dt.date(2021, 1, 31)),
                                (dt.date(2024, 12, 31), dt.date(2024, 12, 31))], "a date, b date")
    got = [tuple(r[0]) for r in df.select(calendar_age(F.col("a"), F.col("b"))).collect()]
    assert got == [(1, 1, 29), (0, 1, 1), (0, 0, 0)]


def test_time_text_parsing_is_strict(spark):
    # Made-up timestamps, some deliberately invalid.
    texts = ["2023-05-06T07:08:09Z", "2023-02-30T01:00:00Z", "", "soon", None, "2023-05-06 07:08:09"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(iso_instant(F.col("s")).isNotNull().alias("ok"), display_time(F.col("s")).alias("d")).collect()
    assert [r.ok for r in got] == [True, False, False, False, False, False]
    assert [r.d for r in got] == ["06.05.2023 07:08", "", "", "", "", ""]


def test_day_first_dates(spark):
    texts = ["9.9.2022", "31.02.2024", "2024-01-02", "05.11.2023", "word", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(day_first_date(F.col("s"))).collect()]
    assert got == [dt.date(2022, 9, 9), None, None, dt.date(2023, 11, 5), None, None]


def test_percentages_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (5, 0), (None, 2), (12345, 100000)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["12.50", "-12.50", "33.33", None, None, "12.35"]


def test_period_starts_reach_back_from_the_anchor(spark):
    from ledgerline.operators.calendars import period_starts
    anchors = spark.createDataFrame([("a", dt.date(2024, 12, 31)), ("b", dt.date(2023, 3, 1))], "k string, d date")
    rows = period_starts(anchors, "d", {"month": 4, "quarter": 2, "week": 1}, ["k"]).collect()
    got = {k: [(r.period, r.start_date.isoformat()) for r in rows if r.k == k] for k in "ab"}
    assert got["a"] == [("month", "2024-12-01"), ("month", "2024-11-01"), ("month", "2024-10-01"), ("month", "2024-09-01"),
                        ("quarter", "2024-10-01"), ("quarter", "2024-07-01"), ("week", "2024-12-30")]
    assert got["b"][:2] == [("month", "2023-03-01"), ("month", "2023-02-01")] and got["b"][4] == ("quarter", "2023-01-01")


def test_file_order_numbers_span_splits_and_files(spark, scratch):
    import os
    from ledgerline.operators.relational import number_in_file_order
    folder = os.path.join(scratch, "numbered")
    os.makedirs(folder)
    # Two text files, the first large enough to be cut into several scan splits.
    expected = []
    for name, count in [("a.txt", 20000), ("b.txt", 7)]:
        lines = [f"{name}-{i:06d}" for i in range(count)]
        expected += lines
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        raw = spark.read.text(folder)
        assert raw.rdd.getNumPartitions() > 2
        rows = number_in_file_order(raw, "seq").orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.seq for r in rows] == list(range(1, len(expected) + 1))
    assert [r.value for r in rows] == expected


def test_money_is_rounded_once(spark):
    from ledgerline.functions.numbers import money
    df = spark.createDataFrame([(1.004999999999,), (1.005,), (-2.675,), (None,)], "x double")
    assert [None if r[0] is None else str(r[0]) for r in df.select(money("x")).collect()] == ["1.00", "1.01", "-2.68", None]


def test_equal_returns_share_a_rank(spark):
    from decimal import Decimal as D
    from ledgerline.plans import market
    # 0.30 / 3.00 and 0.10 / 1.00 are equal, though not as quotients of doubles.
    bars = [(t, dt.date(y, 12, 1), D(c)) for t, c0, c1 in (("A", "3.00", "3.30"), ("B", "1.00", "1.10"), ("C", "1.00", "1.50"))
            for y, c in ((2021, c0), (2022, c1))]
    bars = spark.createDataFrame(bars, "ticker string, month_start date, month_close decimal(10,2)")
    assert {r.ticker: r.dense_rank for r in market.yearly_return_ranks(bars).collect()} == {"A": 2, "B": 2, "C": 1}
    best = market.best_worst_performers(market.monthly_returns(bars)).collect()
    assert {r.ticker: r.best_rank for r in best} == {"A": 2, "B": 2, "C": 1}


def test_weekend_quotes_do_not_divide_a_gap(spark):
    from ledgerline.plans.prices import quote_gaps
    days = [dt.date(2024, 3, d) for d in (7, 9, 12)]  # Thursday, Saturday, Tuesday
    quotes = spark.createDataFrame([("A", d) for d in days], "ticker string, trade_date date")
    assert [tuple(r) for r in quote_gaps(quotes).collect()] == [("A", dt.date(2024, 3, 8), dt.date(2024, 3, 11), 2)]


def test_no_task_values_many_more_lot_days_than_others(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "DAYS_PER_TASK", 500)
    lots = spark.createDataFrame([(dt.date(2023, 1, 1), f"T{i}", 2, "n", "p") for i in range(10)],
                                 "lot_date date, ticker string, shares int, name string, portfolio_name string")
    closes = spark.createDataFrame([("T1", dt.date(2023, 1, 2), 1.5, 0.0)], "ticker string, date date, closing_price double, dividend_amount double")
    valued = value_lots(closes.selectExpr("ticker", "date", "cast(closing_price as decimal(10,2)) closing_price",
                                          "cast(dividend_amount as decimal(10,2)) dividend_amount"), lots, dt.date(2023, 12, 31))
    tasks = [r[1] for r in valued.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 3650 and len(tasks) == 8 and max(tasks) < 1000


def test_monthly_returns_deal_lot_days_out(spark, capsys):
    lots = spark.createDataFrame([(dt.date(2023, 1, 1), "T1", 2, "n", "p")], "lot_date date, ticker string, shares int, name string, portfolio_name string")
    prices = spark.createDataFrame([], "date date, ticker string, closing_price decimal(10,2), dividend_amount decimal(10,2)")
    time_weighted_returns(prices, lots).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
