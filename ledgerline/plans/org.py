"""Org-tree reports over the employee adjacency list (``employee_id``, ``manager_id``).

An employee is rooted when the manager chain reaches an employee with no manager. Orphans (the
chain reaches a missing manager) and employees on or below a reporting cycle are reported by
``hierarchy_violations`` and left out of every other report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct
from ledgerline.operators.hierarchy import closure, cut_lineage, levels, path_sums, subtree_totals, unplaced
from ledgerline.operators.ordering import with_sum_before
from ledgerline.sources.tables import Tables

ID, PARENT = "employee_id", "manager_id"


def org_walk(employees: DataFrame) -> DataFrame:
    """Rooted employees with their root and level (materialised in the checkpoint folder)."""
    return levels(employees, ID, PARENT)


def org_levels(employees: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    w = walk if walk is not None else org_walk(employees)
    return w.select(ID, "root_id", "level")


def org_closure(employees: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    return closure(employees, ID, PARENT, rooted=walk)


def ancestor_chain(employees: DataFrame) -> DataFrame:
    """Per rooted employee, every manager above with its hop count, closed by a row holding the depth."""
    walk = org_walk(employees)
    pairs = org_closure(employees, walk).select(F.col("descendant_id").alias(ID), "ancestor_id",
                                               F.col("distance").alias("hops"))
    closing = org_levels(employees, walk).select(ID, F.lit(None).cast("bigint").alias("ancestor_id"),
                                           F.col("level").alias("hops"))
    return pairs.unionByName(closing)


def _budgets(employees: DataFrame, walk: DataFrame) -> DataFrame:
    """Head count and salaries of each rooted employee's subtree, the employee included."""
    measured = employees.select(ID, PARENT, F.lit(1).cast("bigint").alias("people"),
                                F.coalesce("salary", F.lit(0)).cast("bigint").alias("budget"))
    return subtree_totals(measured, ID, PARENT, ["people", "budget"], walk)


def subtree_rollup(employees: DataFrame) -> DataFrame:
    """Level, team size below and salary budget of the whole subtree including the employee."""
    walk = org_walk(employees)
    out = org_levels(employees, walk).join(employees.select(ID, "employee_name"), ID).join(_budgets(employees, walk), ID)
    return out.select(ID, "employee_name", "level", (F.col("people") - 1).alias("team_size"), "budget")


def subordinate_detail(employees: DataFrame) -> DataFrame:
    """Every manager-subordinate pair with the manager's team size and budget, manager excluded."""
    walk = org_walk(employees)
    own = employees.select(ID, F.coalesce("salary", F.lit(0)).alias("_own"))
    team = _budgets(employees, walk).join(own, ID).select(
        F.col(ID).alias("ancestor_id"), (F.col("people") - 1).alias("team_size"),
        (F.col("budget") - F.col("_own")).alias("team_budget"))
    sal = employees.select(F.col(ID).alias("descendant_id"), F.col("salary").alias("subordinate_salary"))
    out = org_closure(employees, walk).join(sal, "descendant_id").join(team, "ancestor_id")
    return out.select(F.col("ancestor_id").alias("manager_id"), F.col("descendant_id").alias("subordinate_id"),
                      "distance", "subordinate_salary", "team_size", "team_budget")


def org_ranges(employees: DataFrame) -> DataFrame:
    """Numbers by which everybody below an employee is one range: ``first_no`` is their own, ``last_no`` the last below.

    An employee's number is their manager's, plus one, plus the people in the teams of colleagues with a
    smaller id. Those steps are added up along the path to the root, so no ancestor pairs are built, and a
    manager's reports are numbered by many tasks.
    """
    walk = org_walk(employees)
    sizes = subtree_totals(employees.select(ID, PARENT, F.lit(1).cast("bigint").alias("people")), ID, PARENT, ["people"], walk)
    placed = with_sum_before(employees.select(ID, PARENT).join(sizes, ID), [F.col(PARENT).asc_nulls_first(), ID], "people", "_before")
    first = placed.groupBy(F.col(PARENT).alias("_manager")).agg(F.min("_before").alias("_first"))
    steps = placed.join(first, F.col(PARENT).eqNullSafe(F.col("_manager"))).select(
        ID, PARENT, "people", (F.col("_before") - F.col("_first") + 1).alias("first_no"))
    steps = cut_lineage(steps)
    numbers = path_sums(steps, ID, PARENT, "first_no")
    return numbers.join(steps.select(ID, PARENT, "people"), ID).join(walk, ID).select(
        ID, PARENT, "level", "first_no", (F.col("first_no") + F.col("people") - 1).alias("last_no"))


def org_ranges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_ranges(Tables(spark, tables_dir).employees)


def hierarchy_violations(employees: DataFrame) -> DataFrame:
    return unplaced(employees, ID, PARENT).select(ID, "problem", "blocking_id")


def department_salary_stats(employees: DataFrame) -> DataFrame:
    """Headcount, payroll, median and spread of salary per department, and its share of all payroll."""
    d = (employees.groupBy("department")
         .agg(F.count(F.lit(1)).alias("employees"), F.count("salary").alias("paid"),
              F.sum("salary").cast("bigint").alias("total_salary"),
              F.percentile(F.col("salary").cast("double"), 0.5).alias("median_salary"),
              F.stddev_pop(F.col("salary").cast("double")).alias("stddev_pop"),
              F.stddev_samp(F.col("salary").cast("double")).alias("stddev_samp")))
    everyone = F.sum("total_salary").over(Window.partitionBy())
    return d.withColumn("payroll_share_pct", pct(F.col("total_salary"), everyone))


def org_levels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_levels(Tables(spark, tables_dir).employees)


def org_closure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_closure(Tables(spark, tables_dir).employees)


def ancestor_chain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ancestor_chain(Tables(spark, tables_dir).employees)


def subtree_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtree_rollup(Tables(spark, tables_dir).employees)


def subordinate_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subordinate_detail(Tables(spark, tables_dir).employees)


def hierarchy_violations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_violations(Tables(spark, tables_dir).employees)


def department_salary_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_salary_stats(Tables(spark, tables_dir).employees)
