"""Finance and org-tree reports against their independent reference SQL."""

import pytest

from ledgerline.plans import finance, finance_sql as FS, org, org_sql as OS
from tests.compare import assert_same_rows

CASES = [
    (finance.load_ledger_report, FS.LOAD_LEDGER_SQL),
    (finance.ledger_violations_report, FS.LEDGER_VIOLATIONS_SQL),
    (finance.profit_and_loss_report, FS.PROFIT_AND_LOSS_SQL),
    (finance.profit_margin_report, FS.PROFIT_MARGIN_SQL),
    (finance.productivity_report, FS.PRODUCTIVITY_SQL),
    (finance.target_achievement_report, FS.TARGET_ACHIEVEMENT_SQL),
    (finance.cumulative_financials_report, FS.CUMULATIVE_FINANCIALS_SQL),
    (finance.division_scorecard_report, FS.DIVISION_SCORECARD_SQL),
    (finance.division_profit_streak_labels_report, FS.DIVISION_PROFIT_STREAK_LABELS_SQL),
    (finance.division_month_grid_report, FS.DIVISION_MONTH_GRID_SQL),
    (org.org_levels_report, OS.ORG_LEVELS_SQL),
    (org.org_closure_report, OS.ORG_CLOSURE_SQL),
    (org.ancestor_chain_report, OS.ANCESTOR_CHAIN_SQL),
    (org.subtree_rollup_report, OS.SUBTREE_ROLLUP_SQL),
    (org.subordinate_detail_report, OS.SUBORDINATE_DETAIL_SQL),
    (org.hierarchy_violations_report, OS.HIERARCHY_VIOLATIONS_SQL),
    (org.department_salary_stats_report, OS.DEPARTMENT_SALARY_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
