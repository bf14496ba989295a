"""Divisional finance metrics over the monthly ledger (one row per month and division).

The ledger export repeats rows; rows equal in (period, division) are the same figures delivered
again and count once. Profit is always recomputed as revenue − cost; the delivered ``profitloss``
is kept but only checked. Every ratio is rounded half away from zero in exact arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import div_round, pct
from ledgerline.operators.streaks import label_streaks
from ledgerline.operators.timeseries import month_spine
from ledgerline.sources.tables import Tables

PERIOD = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
LEDGER_COLUMNS = ["period", "division", "cost", "revenue", "profitloss", "fte", "billable", "nonbillable",
                  "away", "year"]


def month_start(period: str = "period"):
    """First day of a ``yyyy-MM`` period; NULL for any other text."""
    return F.when(F.col(period).rlike(PERIOD), F.to_date(F.concat(F.col(period), F.lit("-01"))))


def unique_ledger(ledger: DataFrame) -> DataFrame:
    """One row per (period, division); repeated deliveries count once."""
    return ledger.dropDuplicates(["period", "division"])


def load_ledger(ledger: DataFrame) -> DataFrame:
    return unique_ledger(ledger).select(*LEDGER_COLUMNS, month_start().alias("month_start"),
                                        (F.col("revenue") - F.col("cost")).alias("profit"))


def ledger_violations(ledger: DataFrame) -> DataFrame:
    """Per distinct (period, division) and rule: repeats, profitloss mismatch, missing FTE, year mismatch."""
    counted = ledger.groupBy("period", "division").agg(
        F.count(F.lit(1)).alias("occurrences"),
        *[F.first(c).alias(c) for c in ["cost", "revenue", "profitloss", "fte", "year"]])
    period_year = F.when(F.col("period").rlike(PERIOD), F.substring("period", 1, 4).cast("int"))
    rules = F.array(
        F.when(F.col("occurrences") > 1, F.struct(F.lit("repeated").alias("rule"),
                                                  F.col("occurrences").cast("bigint").alias("detail"))),
        F.when(F.col("profitloss") != F.col("revenue") - F.col("cost"),
               F.struct(F.lit("profitloss").alias("rule"),
                        (F.col("profitloss") - (F.col("revenue") - F.col("cost"))).alias("detail"))),
        F.when(F.col("fte").isNull(), F.struct(F.lit("null_fte").alias("rule"),
                                               F.lit(None).cast("bigint").alias("detail"))),
        F.when(period_year.isNull() | (period_year != F.col("year")),
               F.struct(F.lit("year").alias("rule"), F.col("year").cast("bigint").alias("detail"))),
    )
    return (counted.select("period", "division", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("v"))
            .select("period", "division", "v.rule", "v.detail"))


def profit_and_loss(ledger: DataFrame) -> DataFrame:
    """Revenue, cost and profit per division and year, plus one all-divisions row per year."""
    g = (unique_ledger(ledger).rollup("year", "division")
         .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
              F.count_distinct("period").alias("months"), F.grouping_id().alias("_g")))
    return g.where(F.col("_g") < 3).select(
        "year", "division", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("profit"), "months")


def profit_margin(ledger: DataFrame) -> DataFrame:
    """Margin per division by month (the ledger period) and by year (four-digit year)."""
    u = unique_ledger(ledger)
    month = u.groupBy("division", F.col("period")).agg(F.sum("revenue").alias("revenue"),
                                                       F.sum("cost").alias("cost"))
    month = month.select("division", F.lit("month").alias("grain"), "period", "revenue", "cost")
    year = (u.groupBy("division", F.format_string("%04d", F.col("year")).alias("period"))
            .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
            .select("division", F.lit("year").alias("grain"), "period", "revenue", "cost"))
    both = month.unionByName(year)
    return both.withColumn("margin_pct", pct(F.col("revenue") - F.col("cost"), F.col("revenue")))


def productivity(ledger: DataFrame) -> DataFrame:
    """Hour shares and revenue per FTE-month per division and year."""
    u = unique_ledger(ledger)
    with_fte = F.col("fte").isNotNull()
    g = u.groupBy("division", "year").agg(
        F.sum(F.col("billable") + F.col("nonbillable") + F.col("away")).cast("bigint").alias("hours"),
        F.sum("billable").alias("_b"), F.sum("nonbillable").alias("_n"), F.sum("away").alias("_a"),
        F.sum(F.when(with_fte, F.col("fte"))).cast("bigint").alias("fte_months"),
        F.sum(F.when(with_fte, F.col("revenue"))).alias("_rev"))
    return g.select("division", "year", "hours",
                    pct(F.col("_b"), F.col("hours")).alias("billable_pct"),
                    pct(F.col("_n"), F.col("hours")).alias("nonbillable_pct"),
                    pct(F.col("_a"), F.col("hours")).alias("away_pct"),
                    F.coalesce("fte_months", F.lit(0).cast("bigint")).alias("fte_months"),
                    div_round(F.col("_rev"), F.col("fte_months"), 2).alias("revenue_per_fte"))


def target_achievement(ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """Revenue against the month's target per division; targets without ledger rows are ignored."""
    t = targets.dropDuplicates(["period", "division"]).select("period", "division", "target")
    j = unique_ledger(ledger).select("period", "division", "revenue").join(t, ["period", "division"], "left")
    return j.select("period", "division", "revenue", "target",
                    pct(F.col("revenue"), F.col("target")).alias("achievement_pct"),
                    (F.col("revenue") >= F.col("target")).alias("met"))


def cumulative_financials(ledger: DataFrame) -> DataFrame:
    """Monthly figures with year-to-date totals per division."""
    u = unique_ledger(ledger).withColumn("profit", F.col("revenue") - F.col("cost"))
    w = (Window.partitionBy("division", "year").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return u.select("period", "division", "year", "revenue", "cost", "profit",
                    F.sum("revenue").over(w).alias("ytd_revenue"), F.sum("cost").over(w).alias("ytd_cost"),
                    F.sum("profit").over(w).alias("ytd_profit"))


def division_scorecard(ledger: DataFrame) -> DataFrame:
    """Per year, divisions ranked on revenue, profit, margin, billable share and revenue per FTE-month."""
    with_fte = F.col("fte").isNotNull()
    sums = unique_ledger(ledger).where(F.col("division").isNotNull()).groupBy("year", "division").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("_cost"), F.sum("billable").alias("_billable"),
        F.sum(F.col("billable") + F.col("nonbillable") + F.col("away")).cast("bigint").alias("_hours"),
        F.sum("fte").cast("bigint").alias("_fte"), F.sum(F.when(with_fte, F.col("revenue"))).alias("_staffed"))
    profit = F.col("revenue") - F.col("_cost")
    wide = sums.select("year", "division", "revenue", profit.alias("profit"), pct(profit, F.col("revenue")).alias("margin_pct"),
                       pct(F.col("_billable"), F.col("_hours")).alias("billable_pct"),
                       div_round(F.col("_staffed"), F.coalesce("_fte", F.lit(0).cast("bigint")), 2).alias("revenue_per_fte"))
    metrics = ["revenue", "profit", "margin_pct", "billable_pct", "revenue_per_fte"]
    long = wide.select("year", "division", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"))
    long = long.select("year", "division", "m.metric", "m.value")
    w = Window.partitionBy("year", "metric").orderBy(F.col("value").desc_nulls_last())
    return long.withColumn("rank", F.when(F.col("value").isNotNull(), F.rank().over(w)).cast("int"))


def company_overview(ledger: DataFrame, achievement: DataFrame) -> DataFrame:
    """All divisions together per period, from the loaded ledger and ``target_achievement`` rows.

    Revenue counts towards the achieved share only where the division has a target.
    """
    targets = achievement.select("period", "division", "target")
    joined = ledger.join(targets, ["period", "division"], "left")
    hours = F.col("billable") + F.col("nonbillable") + F.col("away")
    sums = joined.groupBy("period").agg(
        F.count("*").alias("divisions"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.sum("billable").alias("_billable"), F.sum(hours).alias("_hours"), F.sum("target").alias("target"),
        F.sum(F.when(F.col("target").isNotNull(), F.col("revenue"))).alias("_aimed"))
    profit = F.col("revenue") - F.col("cost")
    return sums.select("period", "divisions", "revenue", "cost", profit.alias("profit"),
                       pct(profit, F.col("revenue")).alias("margin_pct"),
                       pct(F.col("_billable"), F.col("_hours")).alias("billable_pct"), "target",
                       pct(F.col("_aimed"), F.col("target")).alias("achievement_pct"))


def division_profit_streak_labels(ledger: DataFrame) -> DataFrame:
    """Every division month labelled with its profitable streak and the streak's length."""
    u = unique_ledger(ledger).withColumn("qualifies", (F.col("revenue") - F.col("cost")) > 0)
    return label_streaks(u, ["division"], ["period"], "qualifies").select(
        "division", "period", "qualifies", "streak_id", "streak_len")


def division_month_grid(ledger: DataFrame) -> DataFrame:
    """Every month between a division's first and last valid period, flagging months without figures."""
    u = unique_ledger(ledger).withColumn("month_start", month_start()).where(F.col("month_start").isNotNull())
    bounds = u.groupBy("division").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    grid = month_spine(bounds, "lo", "hi", ["division"])
    j = grid.join(u.select("division", "month_start", "revenue", "cost"), ["division", "month_start"], "left")
    return j.select("division", "month_start", "revenue", "cost", F.col("revenue").isNotNull().alias("present"))


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).ledger


def load_ledger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ledger(_ledger(spark, tables_dir))


def ledger_violations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_violations(_ledger(spark, tables_dir))


def profit_and_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_and_loss(_ledger(spark, tables_dir))


def profit_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_margin(_ledger(spark, tables_dir))


def productivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return productivity(_ledger(spark, tables_dir))


def target_achievement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return target_achievement(t.ledger, t.revenue_targets)


def cumulative_financials_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_financials(_ledger(spark, tables_dir))


def division_scorecard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return division_scorecard(_ledger(spark, tables_dir))


def division_profit_streak_labels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return division_profit_streak_labels(_ledger(spark, tables_dir))


def division_month_grid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return division_month_grid(_ledger(spark, tables_dir))
