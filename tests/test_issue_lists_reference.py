"""Issue lists, closing times, mentioned ids and tree ranges, and the ordering they rest on."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ordering import exact_percentiles, with_sum_before
from ledgerline.plans import issue_lists, org


def test_one_page_is_read_alone(spark, sf0001, scratch):
    issues = spark.read.parquet(f"{sf0001}/tracker_issues.parquet")
    issue_lists.write_issue_list(issues, f"{scratch}/pages")
    page = issue_lists.read_issue_page(spark, f"{scratch}/pages", 2)
    assert [r.place for r in page.collect()] == list(range(1, min(100, issues.select("id").distinct().count() - 100) + 1))


def test_ranges_equal_the_closure(spark, sf0001):
    employees = spark.read.parquet(f"{sf0001}/employees.parquet")
    rows = org.org_ranges(employees).collect()
    below = {(a.employee_id, b.employee_id) for a in rows for b in rows if a.first_no < b.first_no <= a.last_no}
    assert below == {(r.ancestor_id, r.descendant_id) for r in org.org_closure(employees).collect()}
    assert sorted(r.first_no for r in rows) == list(range(1, len(rows) + 1))


def test_percentiles_of_a_group_spread_over_tasks(spark):
    chance = random.Random(3)
    rows = [(chance.choice(["a", None]), float(chance.choice([5, chance.randrange(1000)]))) for _ in range(4000)] + [("one", 2.0), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r for r in exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p93": 0.93}).collect()}
    for r in df.groupBy("k").agg(F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.93).alias("p93"), F.count("v").alias("n")).collect():
        assert (got[r.k].p50, got[r.k].p93, got[r.k]["values"]) == pytest.approx((r.p50, r.p93, r.n))
    assert got["a"].p50 == statistics.median(v for k, v in rows if k == "a" and v is not None)


def test_sums_before_follow_the_order(spark):
    rows = [(i, (i * 37) % 11) for i in random.Random(4).sample(range(5000), 3000)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(5)
    total = 0
    for r in with_sum_before(df, [F.col("k").desc()], "n", "before").orderBy(F.desc("k")).collect():
        assert r.before == total
        total += r.n
    assert with_sum_before(df.limit(0), ["k"], "n", "before").count() == 0
