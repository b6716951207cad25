import pytest

from hitparade import jobs
from hitparade.plans import charts_sql
from tests.rows import assert_same

CASES = [
    ("chart_report_all_weeks", charts_sql.CHART_REPORT_ALL_WEEKS),
    ("chart_report_nine_columns", charts_sql.CHART_REPORT_NINE_COLUMNS),
    ("chart_report_for_week", charts_sql.CHART_REPORT_FOR_WEEK),
    ("chart_report_nine_for_week", charts_sql.CHART_REPORT_NINE_FOR_WEEK),
    ("weekly_chart_all_weeks", charts_sql.WEEKLY_CHART_ALL_WEEKS),
    ("weekly_chart_for_week", charts_sql.WEEKLY_CHART_FOR_WEEK),
    ("artist_credits", charts_sql.ARTIST_CREDITS),
    ("previous_ranks", charts_sql.PREVIOUS_RANKS),
    ("previous_ranks_inclusive", charts_sql.PREVIOUS_RANKS_INCLUSIVE),
    ("best_rank_before_week", charts_sql.BEST_RANK_BEFORE_WEEK),
    ("peak_through_week", charts_sql.PEAK_THROUGH_WEEK),
    ("rank_movement", charts_sql.RANK_MOVEMENT),
    ("classify_movement", charts_sql.CLASSIFY_MOVEMENT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_chart_job_matches_expected_sql(spark, duck, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), duck, sql)
