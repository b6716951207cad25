import pytest

from hitparade import jobs
from hitparade.plans import analytics_sql, charts_sql
from tests.rows import assert_same

CASES = [
    ("label_week_presence", analytics_sql.LABEL_WEEK_PRESENCE),
    ("artist_week_presence", analytics_sql.ARTIST_WEEK_PRESENCE),
    ("weekly_chart_summary", analytics_sql.WEEKLY_CHART_SUMMARY),
    ("movement_counts_per_week", analytics_sql.MOVEMENT_COUNTS_PER_WEEK),
    ("weekly_top_10", analytics_sql.WEEKLY_TOP_10),
    ("longest_chart_runs", analytics_sql.LONGEST_CHART_RUNS),
    ("reentry_gaps", analytics_sql.REENTRY_GAPS),
    ("song_chart_runs", analytics_sql.SONG_CHART_RUNS),
    ("number_one_songs", analytics_sql.NUMBER_ONE_SONGS),
    ("label_weekly_stream_share", analytics_sql.LABEL_WEEKLY_STREAM_SHARE),
    ("artist_chart_runs", analytics_sql.ARTIST_CHART_RUNS),
    ("song_streams_growth", analytics_sql.SONG_STREAMS_GROWTH),
    ("year_end_charts", analytics_sql.YEAR_END_CHARTS),
    ("debut_cohort_retention", analytics_sql.DEBUT_COHORT_RETENTION),
    ("uncharted_songs", analytics_sql.UNCHARTED_SONGS),
    ("missing_weeks", analytics_sql.MISSING_WEEKS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_expected_sql(spark, duck, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), duck, sql)


def test_approximate_distinct_artists_within_five_percent(spark, duck, small_dir):
    exact = dict(
        duck.execute(
            analytics_sql.ARTIST_WEEK_PRESENCE.replace(
                "SELECT r.end_date, c.artist_id, (SELECT min(a.name) FROM artists a WHERE a.id = c.artist_id) AS artist_name,\n       count(*) AS songs, min(r.rank) AS best_rank",
                "SELECT r.end_date, count(DISTINCT c.artist_id)",
            ).replace("GROUP BY r.end_date, c.artist_id", "GROUP BY r.end_date")
        ).fetchall()
    )
    rows = dict(duck.execute(f"SELECT end_date, count(*) FROM ({charts_sql.CHART_REPORT_ALL_WEEKS}) GROUP BY 1").fetchall())
    got = jobs.approx_weekly_distinct_artists(spark, small_dir).collect()
    assert {r.end_date for r in got} == set(rows)
    for r in got:
        assert r.exact_rows == rows[r.end_date]
        assert abs(r.approx_artists - exact[r.end_date]) <= 0.05 * exact[r.end_date]


def test_approximate_stream_quantiles_within_one_percent(spark, duck, small_dir):
    values = {}
    for end, streams in duck.execute(
        f"SELECT end_date, streams FROM ({charts_sql.CHART_REPORT_ALL_WEEKS}) WHERE streams IS NOT NULL"
    ).fetchall():
        values.setdefault(end, []).append(streams)
    got = {r.end_date: r for r in jobs.approx_weekly_stream_quantiles(spark, small_dir).collect()}
    assert set(got) == set(values)
    for end, vs in values.items():
        vs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = next(v for i, v in enumerate(vs) if i + 1 >= q * len(vs))
            assert abs(getattr(got[end], col) - exact) <= 0.01 * exact


def test_rolling_distinct_artists_within_five_percent(spark, duck, small_dir):
    charted = {}
    for end, artist in duck.execute(f"SELECT end_date, artist_id FROM ({analytics_sql.ARTIST_WEEK_PRESENCE})").fetchall():
        charted.setdefault(end, set()).add(artist)
    rows = dict(duck.execute(f"SELECT end_date, count(*) FROM ({charts_sql.CHART_REPORT_ALL_WEEKS}) GROUP BY 1").fetchall())
    got = {(r.end_date, r.window_weeks): r for r in jobs.rolling_distinct_artists(spark, small_dir).collect()}
    assert set(got) == {(end, weeks) for end in rows for weeks in (4, 13, 52)}
    for (end, weeks), row in got.items():
        inside = [e for e in rows if 0 <= (end - e).days < 7 * weeks]
        exact = len(set().union(*(charted.get(e, set()) for e in inside)))
        assert row.chart_rows == sum(rows[e] for e in inside)
        assert abs(row.approx_artists - exact) <= 0.05 * exact
