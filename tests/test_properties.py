"""Properties of the report, the repair and the upserts on the small tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from hitparade import jobs
from hitparade.operators import repair
from hitparade.plans import charts
from hitparade.sources.warehouse import read_tables


def _report_rows(spark, small_dir):
    return jobs.chart_report_all_weeks(spark, small_dir).collect()


def test_report_ranks_moves_and_peaks(spark, small_dir):
    rows = _report_rows(spark, small_dir)
    assert rows
    by_week = defaultdict(list)
    by_song = defaultdict(list)
    for r in rows:
        by_week[r.end_date].append(r.rank)
        by_song[r.song_id].append(r)
    for ranks in by_week.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    for history in by_song.values():
        history.sort(key=lambda r: r.end_date)
        assert history[0].type_move == "NEW"
        assert all(r.type_move != "NEW" for r in history[1:])
        best = None
        for r in history:
            best = r.rank if best is None else min(best, r.rank)
            assert r.peak == best and r.peak <= r.rank
        for earlier, later in zip(history, history[1:]):
            assert later.peak <= earlier.peak


def test_report_does_not_depend_on_partitioning(spark, small_dir):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        few = sorted(tuple(r) for r in _report_rows(spark, small_dir))
        spark.conf.set(key, "13")
        many = sorted(tuple(r) for r in _report_rows(spark, small_dir))
    finally:
        spark.conf.set(key, before)
    assert few == many


def test_repair_keeps_streams_and_is_idempotent(spark, small_dir):
    tables = read_tables(spark, small_dir)
    once = repair.repair_duplicate_songs(tables)
    twice = repair.repair_duplicate_songs(once)

    def total(facts):
        return facts.where(F.col("song_id").isNotNull()).agg(F.sum("streams")).first()[0]

    assert total(once.weeks_songs) == total(tables.weeks_songs)
    for name in ["songs", "song_artist", "weeks_songs"]:
        a = sorted(tuple(r) for r in getattr(once, name).collect())
        b = sorted(tuple(r) for r in getattr(twice, name).collect())
        assert a == b, name
    assert repair.count_duplicate_songs(once.songs).first()[0] == 0


def test_week_report_equals_its_week_of_the_all_weeks_report(spark, small_dir):
    tables = repair.repair_duplicate_songs(read_tables(spark, small_dir))
    start, end = jobs.REPORT_WEEK
    one = sorted(tuple(r) for r in charts.chart_report_for_week(tables, start, end).collect())
    everything = charts.chart_report(tables).where(F.col("end_date") == F.lit(end)).select(*charts.FULL_COLUMNS)
    assert one and one == sorted(tuple(r) for r in everything.collect())
