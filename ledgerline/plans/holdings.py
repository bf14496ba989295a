"""Holdings load: lots as delivered in the holdings CSV, checked against the table's rules.

Rules: every column NOT NULL; ticker at most 10 and names at most 50 characters (code points);
the key (lot_date, ticker, portfolio_name) unique. Tickers are trimmed and upper-cased first and
exact repeats count once. Rows breaking a rule are quarantined with the rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import flag_constraints, passing_rows, violations
from ledgerline.sources.tables import Tables

LOT_COLUMNS = ["lot_date", "ticker", "shares", "name", "portfolio_name"]
LOT_KEY = ["lot_date", "ticker", "portfolio_name"]
MAX_TICKER = 10
MAX_NAME = 50


def normalise_lots(lots: DataFrame) -> DataFrame:
    """Distinct lot rows with the ticker trimmed and upper-cased."""
    return lots.select("lot_date", F.upper(F.trim("ticker")).alias("ticker"), "shares", "name",
                       "portfolio_name").distinct()


def checked_lots(lots: DataFrame) -> DataFrame:
    """Distinct normalised lots with ``key_rows`` and one boolean per rule."""
    return flag_constraints(normalise_lots(lots), LOT_KEY, LOT_COLUMNS,
                            {"ticker": MAX_TICKER, "name": MAX_NAME, "portfolio_name": MAX_NAME})


def holdings(lots: DataFrame) -> DataFrame:
    """Accepted holdings: distinct normalised lots that break no rule; the key is unique."""
    return passing_rows(checked_lots(lots)).select(*LOT_COLUMNS)


def holdings_violations(lots: DataFrame) -> DataFrame:
    """One row per distinct lot row and rule it breaks ('null', 'length', 'key')."""
    return violations(checked_lots(lots)).select(*LOT_COLUMNS, "rule", "key_rows")


def load_holdings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings(Tables(spark, tables_dir).lots)


def holdings_violations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_violations(Tables(spark, tables_dir).lots)
