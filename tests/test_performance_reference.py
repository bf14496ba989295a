"""Gains, returns, backlog and company overview against their independent reference SQL."""

import pytest

from ledgerline.plans import finance_sql, jobs, performance, performance_sql, restatements, tracker_export, tracker_sql
from tests.compare import assert_same_rows

CASES = [
    (performance.position_gains_report, performance_sql.POSITION_GAINS_SQL),
    (performance.time_weighted_returns_report, performance_sql.TIME_WEIGHTED_RETURNS_SQL),
    (tracker_export.issue_backlog_report, tracker_sql.ISSUE_BACKLOG_SQL),
    (jobs.finance_dashboard_run, finance_sql.COMPANY_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restatements_match_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(restatements.valuation_restatements_report(spark, tables_dir), tables_dir,
                     performance_sql.VALUATION_RESTATEMENTS_SQL)
