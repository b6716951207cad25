"""The refresh pipeline against expected SQL, resumption and the SQL entry points."""

import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from hitparade import jobs
from hitparade.plans import charts, charts_sql, pipeline, pipeline_sql, sql_functions
from hitparade.operators import integrity, repair
from hitparade.schemas import WAREHOUSE_SCHEMAS
from hitparade.sources import exports
from hitparade.sources.warehouse import current_snapshot, read_snapshot, read_table, read_tables, snapshot_weeks
from tests.conftest import TABLES
from tests.rows import assert_same


def _duck_with_staging(small_dir, staging_arrow):
    con = duckdb.connect()
    for t in TABLES:
        if t != "weekly_tops":
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    con.register("weekly_tops", staging_arrow)
    return con


def test_publish_matches_expected_sql_and_resumes(spark, small_dir):
    tables = read_tables(spark, small_dir)
    staging = read_table(spark, small_dir, "weekly_tops")
    files = read_table(spark, small_dir, "weekly_files")
    root = tempfile.mkdtemp(prefix="publish-")
    published = pipeline.publish_warehouse(spark, tables, staging, root, "r1", files=files)
    combined = staging.unionByName(exports.load_weekly_exports(files, staging))
    con = _duck_with_staging(small_dir, combined.toArrow())
    facts = published.tables.weeks_songs.withColumnRenamed("id", "fact_id")
    n = assert_same(facts, con, pipeline_sql.PUBLISHED_FACTS)
    assert n > staging.count()
    assert current_snapshot(spark, root) == "r1"
    # A second run of the same refresh finds every step written and adds nothing.
    again = pipeline.publish_warehouse(spark, tables, staging, root, "r1", files=files)
    assert again.tables.weeks_songs.count() == published.tables.weeks_songs.count()
    rejected = published.exports.quarantine.count()
    assert rejected == published.exports.status.where("status = 'rejected'").count()
    # The published tables are already repaired: a second repair changes nothing.
    snap = read_snapshot(spark, root)
    assert repair.count_duplicate_songs(snap.songs).first()[0] == 0
    assert repair.count_facts_on_duplicates(snap.songs, snap.weeks_songs).first()[0] == 0


def test_report_after_refresh_equals_report_over_published(spark, small_dir):
    got = jobs.chart_report_after_refresh(spark, small_dir)
    root, _ = jobs._run_location(spark, small_dir)
    published = read_snapshot(spark, root)
    con = duckdb.connect()
    for name in ["artists", "record_companies", "songs", "song_artist", "weeks_songs"]:
        con.register(name, getattr(published, name).toArrow())
    assert_same(got, con, charts_sql.CHART_REPORT_ALL_WEEKS)


def test_sql_functions_equal_jobs(spark, small_dir):
    tables = repair.repair_duplicate_songs(read_tables(spark, small_dir))
    sql_functions.register(spark, tables)
    week = "DATE '2023-06-02', DATE '2023-06-08'"

    def same(a, b):
        return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

    assert same(spark.sql(f"SELECT * FROM chart_report_full({week})"), jobs.chart_report_for_week(spark, small_dir))
    assert same(spark.sql(f"SELECT * FROM chart_report_nine({week})"), jobs.chart_report_nine_for_week(spark, small_dir))
    assert same(spark.sql(f"SELECT * FROM weekly_chart({week})"), jobs.weekly_chart_for_week(spark, small_dir))
    assert same(spark.sql("SELECT * FROM previous_ranks(DATE '2023-06-08')"), jobs.previous_ranks(spark, small_dir))
    assert same(
        spark.sql("SELECT * FROM previous_ranks(DATE '2023-06-08', true)"),
        jobs.previous_ranks_inclusive(spark, small_dir),
    )
    assert spark.sql("SELECT count(*) FROM chart_weeks").first()[0] == 261
    assert spark.sql("SELECT * FROM chart_report_full(DATE '2023-06-03', DATE '2023-06-09')").count() == 0
    assert charts.chart_report_for_week(tables, *jobs.REPORT_WEEK).count() > 0


def test_find_week_in_sql(spark, small_dir):
    sql_functions.register(spark, read_tables(spark, small_dir))
    rows = spark.sql("SELECT * FROM find_week(DATE '2023-06-05')").collect()
    assert [tuple(r) for r in rows] == [jobs.REPORT_WEEK]


def _recent(spark, small_dir):
    """The tables and staging with the facts of a few weeks, to keep repeated publishing short."""
    tables, staging = read_tables(spark, small_dir), read_table(spark, small_dir, "weekly_tops")
    recent = "end_date BETWEEN '2023-05-25' AND '2023-06-08'"
    return tables.with_(weeks_songs=tables.weeks_songs.where(recent)), staging.where(recent)


def _totals(tables):
    """Facts by what they say, whatever their ids."""
    return sorted(map(tuple, pipeline.named_facts(tables).collect()), key=str)


def test_updates_add_only_new_files(spark, small_dir, tmp_path):
    tables, staging = _recent(spark, small_dir)
    files = read_table(spark, small_dir, "weekly_files")
    early = files.where("crc32(file_name) % 2 = 0")
    whole = pipeline.publish_warehouse(spark, tables, staging, f"{tmp_path}/whole", "r", files)
    root = f"{tmp_path}/steps"
    first = pipeline.update_warehouse(spark, tables, staging, early, root, "r1")
    second = pipeline.update_warehouse(spark, tables, staging, files, root, "r2")
    assert 0 < first.exports.accepted.count() < whole.exports.accepted.count()
    assert first.exports.accepted.count() + second.exports.accepted.count() == whole.exports.accepted.count()
    assert _totals(second.tables) == _totals(whole.tables)
    ids = first.exports.accepted.select("id").unionByName(second.exports.accepted.select("id"))
    assert ids.distinct().count() == whole.exports.accepted.count()
    third = pipeline.update_warehouse(spark, tables, staging, files, root, "r3")
    assert third.snapshot_id == current_snapshot(spark, root) == "r2"


def test_updates_take_in_new_staging_rows_and_keep_other_weeks(spark, small_dir, tmp_path):
    tables, staging = _recent(spark, small_dir)
    files = read_table(spark, small_dir, "weekly_files")
    last = "end_date = '2023-06-08'"
    root = str(tmp_path / "steps")
    # The first refresh has no exports at all.
    pipeline.publish_warehouse(spark, tables, staging.where(f"NOT {last}"), root, "r1")
    before = {end for end, _ in snapshot_weeks(spark, root, "r1")}
    second = pipeline.update_warehouse(spark, tables, staging, files, root, "r2")
    whole = pipeline.publish_warehouse(spark, tables, staging, f"{tmp_path}/whole", "r", files)
    assert _totals(second.tables) == _totals(whole.tables)
    touched = {r.end_date for r in staging.where(last).unionByName(second.exports.accepted).select("end_date").distinct().collect()}
    versions = dict(snapshot_weeks(spark, root, "r2"))
    assert before - touched and versions == {end: "r2" if end in touched else "r1" for end in before | touched}


def test_a_stopped_publish_ends_with_the_same_tables(spark, small_dir, tmp_path, monkeypatch):
    tables, staging = _recent(spark, small_dir)
    whole = pipeline.publish_warehouse(spark, tables, staging, f"{tmp_path}/whole", "r")
    root = f"{tmp_path}/stopped"

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(pipeline.repair, "merge_songs", stop)
        with pytest.raises(KeyboardInterrupt):
            pipeline.publish_warehouse(spark, tables, staging, root, "r")
    assert current_snapshot(spark, root) is None
    again = pipeline.publish_warehouse(spark, tables, staging, root, "r")
    for name, df in whole.tables.as_dict().items():
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, again.tables.as_dict()[name].collect()), key=str)


def test_only_clean_tables_replace_the_current_snapshot(spark, small_dir, tmp_path):
    (tables, staging), root = _recent(spark, small_dir), str(tmp_path)
    songs = tables.songs.join(tables.record_companies.select(F.col("id").alias("record_company_id")), "record_company_id", "left_semi")
    credits = tables.song_artist.join(songs.select(F.col("id").alias("song_id")), "song_id", "left_semi").join(
        tables.artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi"
    )
    facts = tables.weeks_songs.join(songs.select(F.col("id").alias("song_id")), "song_id", "left_semi")
    clean = tables.with_(songs=songs, song_artist=credits, weeks_songs=facts)
    assert integrity.blocking_violations(pipeline.publish_if_clean(spark, clean, root, "clean")).isEmpty()
    assert current_snapshot(spark, root) == "clean"
    orphaned = clean.with_(songs=songs.where("id > 3"))
    audit = pipeline.publish_if_clean(spark, orphaned, root, "orphaned")
    assert not integrity.blocking_violations(audit).isEmpty()
    with pytest.raises(ValueError):
        pipeline.publish_warehouse(spark, orphaned, staging, root, "next", require_clean=True)
    assert current_snapshot(spark, root) == "clean"
    assert spark.read.parquet(f"{root}/runs/orphaned/audit").count() == audit.count()


def test_jobs_leave_their_tables(spark, small_dir):
    rows = jobs.normalise_staging(spark, small_dir)
    root, run_id = jobs._run_location(spark, small_dir, "normalised", ["weekly_tops", *WAREHOUSE_SCHEMAS])
    assert current_snapshot(spark, root) == run_id
    before = read_tables(spark, small_dir)
    assert read_snapshot(spark, root).songs.count() == before.songs.count() + rows.count()
    facts = jobs.repair_duplicate_songs(spark, small_dir)
    root, _ = jobs._run_location(spark, small_dir, "repaired", list(WAREHOUSE_SCHEMAS))
    repaired = read_snapshot(spark, root)
    assert repaired.weeks_songs.count() == facts.count()
    assert repair.count_facts_on_duplicates(before.songs, repaired.weeks_songs).first()[0] == 0


def test_a_refresh_sees_files_added_since(spark, small_dir, tmp_path):
    for name in TABLES:
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / "part-0.parquet")
    files = read_table(spark, small_dir, "weekly_files").toPandas().sort_values("file_id")
    target = tmp_path / "weekly_files.parquet"
    files[:2].to_parquet(target / "part-0.parquet", coerce_timestamps="us", index=False)
    data_dir = str(tmp_path)
    first = jobs.load_weekly_exports(spark, data_dir).count()
    streamed = jobs.streaming_weekly_ingest(spark, data_dir).count()
    assert first == streamed < jobs.load_weekly_exports(spark, small_dir).count()
    files[2:].to_parquet(target / "part-1.parquet", coerce_timestamps="us", index=False)
    whole = sorted(map(tuple, jobs.load_weekly_exports(spark, small_dir).collect()), key=str)
    assert sorted(map(tuple, jobs.load_weekly_exports(spark, data_dir).collect()), key=str) == whole
    assert sorted(map(tuple, jobs.streaming_weekly_ingest(spark, data_dir).collect()), key=str) == whole


def test_finished_steps_are_not_computed_again(spark, tmp_path):
    keep = pipeline.materializer(spark, str(tmp_path))
    assert keep("step", lambda: spark.range(3)).count() == 3
    assert keep("step", lambda: 1 / 0).count() == 3
