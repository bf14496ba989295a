"""Each portfolio job against its independent reference SQL at two scales and over odd rows."""

import datetime as dt

import pytest

from ledgerline.plans import holdings, portfolio_sql as S, prices, reports, valuation
from tests.compare import assert_same_rows

CASES = [
    (holdings.load_holdings_report, S.LOAD_HOLDINGS_SQL),
    (holdings.holdings_violations_report, S.HOLDINGS_VIOLATIONS_SQL),
    (prices.merge_price_feed_report, S.MERGE_PRICE_FEED_SQL),
    (prices.unmatched_dividends_report, S.UNMATCHED_DIVIDENDS_SQL),
    (prices.quote_duplicates_report, S.QUOTE_DUPLICATES_SQL),
    (prices.quote_gaps_report, S.QUOTE_GAPS_SQL),
    (valuation.filled_daily_closes_report, S.FILLED_DAILY_CLOSES_SQL),
    (valuation.daily_valuation_report, S.DAILY_VALUATION_SQL),
    (valuation.lot_entry_price_report, S.LOT_ENTRY_PRICE_SQL),
    (valuation.unpriced_holdings_report, S.UNPRICED_HOLDINGS_SQL),
    (reports.year_end_value_report, S.YEAR_END_VALUE_SQL),
    (reports.month_end_value_report, S.MONTH_END_VALUE_SQL),
    (reports.rolling_month_end_value_report, S.ROLLING_MONTH_END_VALUE_SQL),
    (reports.dividend_summary_report, S.DIVIDEND_SUMMARY_SQL),
    (reports.ticker_dividend_summary_report, S.TICKER_DIVIDEND_SUMMARY_SQL),
    (reports.quarterly_returns_report, S.QUARTERLY_RETURNS_SQL),
    (reports.value_change_report, S.VALUE_CHANGE_SQL),
    (reports.dividend_yield_report, S.DIVIDEND_YIELD_SQL),
    (reports.sector_allocation_report, S.SECTOR_ALLOCATION_SQL),
    (reports.largest_positions_report, S.LARGEST_POSITIONS_SQL),
    (reports.portfolio_daily_totals_report, S.PORTFOLIO_DAILY_TOTALS_SQL),
    (reports.portfolio_value_stats_report, S.PORTFOLIO_VALUE_STATS_SQL),
    (reports.portfolio_ticker_list_report, S.PORTFOLIO_TICKER_LIST_SQL),
    (reports.security_coverage_report, S.SECURITY_COVERAGE_SQL),
    (reports.lot_holding_age_report, S.LOT_HOLDING_AGE_SQL),
    (reports.period_start_values_report, S.PERIOD_START_VALUES_SQL),
    (reports.sector_value_history_report, S.SECTOR_VALUE_HISTORY_SQL),
    (reports.ticker_contribution_report, S.TICKER_CONTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("grain", ["year", "month"])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_period_ends_from_feeds_equal_those_of_the_full_valuation(spark, request, folder, grain):
    from ledgerline.sources.tables import Tables
    t = Tables(spark, request.getfixturevalue(folder))
    full = reports.period_end_value(valuation.daily_valuation(t.quotes, t.dividends, t.lots), grain)
    fast = reports.period_end_value_from_feeds(t.quotes, t.dividends, t.lots, grain)
    assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


@pytest.mark.parametrize("by", ["portfolio", "ticker"])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dividends_from_feeds_equal_those_of_the_full_valuation(spark, request, folder, by):
    from ledgerline.sources.tables import Tables
    t = Tables(spark, request.getfixturevalue(folder))
    full = reports.yearly_dividends(valuation.daily_valuation(t.quotes, t.dividends, t.lots), by)
    fast = reports.yearly_dividends_from_feeds(t.quotes, t.dividends, t.lots, by)
    assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quarter_starts_from_feeds_equal_those_of_the_full_valuation(spark, request, folder):
    from ledgerline.sources.tables import Tables
    t = Tables(spark, request.getfixturevalue(folder))
    full = reports.quarter_start_values(valuation.daily_valuation(t.quotes, t.dividends, t.lots))
    fast = reports.quarter_start_values_from_feeds(t.quotes, t.dividends, t.lots)
    assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


@pytest.mark.parametrize("day", [dt.date(2024, 12, 31), dt.date(2021, 2, 28), dt.date(2018, 6, 1)])
def test_one_day_valuation_equals_that_day_of_the_full_valuation(spark, odd, day):
    from ledgerline.sources.tables import Tables
    t = Tables(spark, odd)
    full = valuation.daily_valuation(t.quotes, t.dividends, t.lots).where(f"date = DATE'{day.isoformat()}'")
    one = valuation.valuation_on_day(t.quotes, t.dividends, t.lots, day)
    assert full.exceptAll(one).count() == 0 and one.exceptAll(full).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ticker_changes_add_up_to_the_year_end_change(spark, request, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from ledgerline.sources.tables import Tables
    t = Tables(spark, request.getfixturevalue(folder))
    contrib = reports.ticker_contribution(reports.period_end_lot_values(t.quotes, t.dividends, t.lots, "year"))
    summed = contrib.groupBy("portfolio", "year").agg(F.sum("change").alias("summed"))
    year_end = reports.period_end_value_from_feeds(t.quotes, t.dividends, t.lots, "year")
    w = Window.partitionBy("portfolio").orderBy("year")
    change = year_end.withColumn("expected", F.col("year_end_value") - F.lag("year_end_value").over(w))
    rows = summed.join(change, ["portfolio", "year"]).where(F.col("expected").isNotNull()).collect()
    assert rows and all(r.summed == r.expected for r in rows)
