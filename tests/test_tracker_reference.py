"""Tracker export reports against their independent reference SQL."""

import pytest

from ledgerline.plans import tracker_export as T, tracker_sql as S
from tests.compare import assert_same_rows

CASES = [
    (T.load_tracker_issues_report, S.LOAD_TRACKER_ISSUES_SQL),
    (T.select_projects_report, S.SELECT_PROJECTS_SQL),
    (T.select_issues_report, S.SELECT_ISSUES_SQL),
    (T.enum_mapping_report, S.ENUM_MAPPING_SQL),
    (T.custom_field_map_report, S.CUSTOM_FIELD_MAP_SQL),
    (T.custom_field_names_report, S.CUSTOM_FIELD_NAMES_SQL),
    (T.custom_field_list_values_report, S.CUSTOM_FIELD_LIST_VALUES_SQL),
    (T.last_journal_report, S.LAST_JOURNAL_SQL),
    (T.journal_report_report, S.JOURNAL_REPORT_SQL),
    (T.time_in_status_report, S.TIME_IN_STATUS_SQL),
    (T.project_rollup_issue_counts_report, S.PROJECT_ROLLUP_ISSUE_COUNTS_SQL),
    (T.busy_day_streak_labels_report, S.BUSY_DAY_STREAK_LABELS_SQL),
    (T.busy_day_islands_report, S.BUSY_DAY_ISLANDS_SQL),
    (T.issue_created_timestamps_report, S.ISSUE_CREATED_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
