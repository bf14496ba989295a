"""Market reports against their independent reference SQL."""

import pytest

from ledgerline.plans import market, market_sql as S
from tests.compare import assert_same_rows

CASES = [
    (market.monthly_bars_report, S.MONTHLY_BARS_SQL),
    (market.moving_close_report, S.MOVING_CLOSE_SQL),
    (market.centred_moving_close_report, S.CENTRED_MOVING_CLOSE_SQL),
    (market.monthly_returns_report, S.MONTHLY_RETURNS_SQL),
    (market.best_worst_performers_report, S.BEST_WORST_PERFORMERS_SQL),
    (market.runner_up_streak_report, S.RUNNER_UP_STREAK_SQL),
    (market.rising_close_streaks_report, S.RISING_CLOSE_STREAKS_SQL),
    (market.sliding_up_streak_report, S.SLIDING_UP_STREAK_SQL),
    (market.monthly_positions_report, S.MONTHLY_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
