"""Warehouses built from exports: first loads, re-sent files, revisions and the history of copies."""

from datetime import date, datetime, timedelta

from hitparade import jobs
from hitparade.plans import analytics, pipeline
from hitparade.schemas import EXPORT_COLUMNS, STAGING, WAREHOUSE_SCHEMAS, WEEKLY_FILES, Tables
from hitparade.sources import exports
from hitparade.sources.warehouse import current_snapshot, read_table
from tests.test_exports import HEADER

WEEKS = [date(2022, 1, 6) + timedelta(days=7 * k) for k in range(261)]


def _file(file_id, name, day, *songs):
    """A made-up export: songs are (title, label, artists, streams, week end)."""
    lines = [f'1,track:{t},"{a}",{t},{label},1,,1,{n},{end}' for t, label, a, n, end in songs]
    return file_id, name, datetime(2022, 2, day), "\n".join([HEADER, *lines]) + "\n"


# Made-up exports: b is corrected, c is replaced by a malformed copy, d repaired after a malformed one.
FIRST = [
    _file(1, "a", 1, ("Alpha", "North", "Ana", 500, "2022-01-06"), ("Beta", "North", "Bo", 400, "2022-01-06")),
    _file(2, "b", 1, ("Gamma", "South", "Cai, Bo", 450, "2022-01-06"), ("Alpha", "North", "Ana", 90, "2022-01-13")),
    _file(3, "c", 1, ("Delta", "East", "Dee", 300, "2022-01-06"), ("Alpha", "North", "Ana", 10, "2022-01-06")),
    _file(4, "d", 1, ("Echo", "South", "Eli", "many", "2022-01-13")),
]
LATER = [
    _file(5, "b", 2, ("Gamma", "South", "Cai, Bo", 900, "2022-01-06"), ("Alpha", "North", "Ana", "", "2022-01-13")),
    _file(6, "c", 2, ("Delta", "East", "Dee", "few", "2022-01-06")),
    _file(7, "d", 2, ("Echo", "South", "Eli", 70, "2022-01-13")),
    _file(8, "e", 2, ("Beta", "North", "Bo", 20, "2022-01-06")),
]
LAST = [_file(9, "b", 3, ("Gamma", "South", "Cai, Bo", 1, "2022-01-06")), _file(10, "d", 1, ("Old", "South", "Eli", 1, "2022-01-13"))]


def _empty(spark):
    tables = Tables(**{name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()})
    return tables, spark.createDataFrame([], STAGING)


def _facts(published):
    return sorted(map(tuple, pipeline.named_facts(published.tables).collect()), key=str)


def test_later_copies_replace_published_rows(spark, tmp_path):
    tables, staging = _empty(spark)
    received = []
    for number, batch in enumerate([FIRST, LATER, LAST]):
        received += batch
        # File 10 arrives last but is older than the copy of d that is already loaded.
        files = spark.createDataFrame(received, WEEKLY_FILES)
        step = pipeline.update_warehouse(spark, tables, staging, files, f"{tmp_path}/steps", f"r{number}")
        whole = pipeline.publish_warehouse(spark, tables, staging, f"{tmp_path}/whole", f"r{number}", files)
        assert _facts(step) == _facts(whole)
        logs = [spark.read.parquet(f"{tmp_path}/{root}/snapshots/r{number}/load_log") for root in ("steps", "whole")]
        steps, wholes = [{r.file_id: r.status for r in log.collect()} for log in logs]
        assert steps == wholes and len(steps) == len(received)
    again = pipeline.update_warehouse(spark, tables, staging, files, f"{tmp_path}/steps", "r3")
    assert again.snapshot_id == current_snapshot(spark, f"{tmp_path}/steps") == "r2"
    facts = {(r[0], str(r[3])): r[4] for r in _facts(again)}
    assert facts == {
        ("Alpha", "2022-01-06"): 500,
        ("Beta", "2022-01-06"): 420,
        ("Gamma", "2022-01-06"): 1,
        ("Echo", "2022-01-13"): 70,
    }


def test_two_refreshes_equal_one(spark, small_dir, tmp_path):
    got = sorted(map(tuple, jobs.incremental_refresh(spark, small_dir).collect()), key=str)
    jobs.publish_warehouse(spark, small_dir)
    root, run_id = jobs._run_location(spark, small_dir)
    assert got == sorted(map(tuple, pipeline.named_facts(pipeline.read_snapshot(spark, root, run_id)).collect()), key=str)


def _modelled_report(rows):
    """The report of accepted export rows, worked out song by song in Python."""
    songs, chart = {}, {}
    for number, r in enumerate(rows, start=1):
        credits = ", ".join(a.strip(" ") for a in (r["artist_names"] or "").split(",")) if r["artist_names"] else None
        song = songs.setdefault((r["track_name"], r["source"]), (number, credits))
        if r["source"] is None or song[1] is None or r["end_date"] not in WEEKS:
            continue
        week = chart.setdefault(r["end_date"], {})
        known, streams = week.get(song[0]), r["streams"]
        week[song[0]] = known if streams is None else streams + (known or 0)
    title = {number: key for key, (number, _) in songs.items()}
    names = {number: credits for number, credits in songs.values()}
    ranks, report = {}, set()
    for end in sorted(chart):
        order = sorted(chart[end].items(), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        for rank, (song, streams) in enumerate(order, start=1):
            past = ranks.setdefault(song, {})
            previous = past.get(end - timedelta(days=7))
            if previous is None:
                kind = "RE-ENTRY" if past else "NEW"
            else:
                kind = "UP" if previous > rank else "DOWN" if previous < rank else "STOP"
            past[end] = rank
            move = None if previous is None else abs(previous - rank)
            track, label = title[song]
            report.add(
                (end - timedelta(days=6), end, song, rank, track, names[song], label, streams, previous, move, kind, min(past.values()))
            )
    return report


def _accepted(spark, files):
    rows = exports.load_weekly_exports(files, spark.createDataFrame([], STAGING)).orderBy("id")
    return [r.asDict() for r in rows.select(*EXPORT_COLUMNS).collect()]


def test_initial_load_and_revisions_match_model(spark, small_dir):
    archive = read_table(spark, small_dir, "export_archive")
    new = _modelled_report(_accepted(spark, archive))
    assert set(map(tuple, jobs.initial_load_report(spark, small_dir).collect())) == new
    old = _modelled_report(_accepted(spark, exports.first_copies(archive)))
    before, after = [{(r[1], r[4], r[6]): (r[3], r[7]) for r in report} for report in (old, new)]
    want = set()
    for key in before.keys() | after.keys():
        (old_rank, old_streams), (new_rank, new_streams) = before.get(key, (None, None)), after.get(key, (None, None))
        if (old_rank, old_streams) != (new_rank, new_streams):
            want.add((*key, old_rank, new_rank, old_streams, new_streams))
    assert want and set(map(tuple, jobs.chart_revisions(spark, small_dir).collect())) == want


def test_equal_reports_hold_no_revisions(spark, tmp_path):
    files = spark.createDataFrame(FIRST, WEEKLY_FILES)
    report = pipeline.initial_load_report(spark, files, str(tmp_path), "r")
    assert report.count() == 5 and analytics.chart_revisions(report, report).isEmpty()


def test_history_of_copies(spark, small_dir):
    files = spark.createDataFrame(FIRST + LATER + LAST, WEEKLY_FILES)
    got = {(r.file_name, r["copy"]): r for r in exports.export_load_history(files).collect()}
    assert [got["b", k].status for k in (1, 2, 3)] == ["superseded", "superseded", "loaded"]
    assert [(got["d", k].file_id, got["d", k].malformed, got["d", k].changed) for k in (1, 2, 3)] == [
        (4, True, None),
        (10, False, True),
        (7, False, True),
    ]
    assert got["c", 2].status == "rejected" and got["c", 1].superseded_at == datetime(2022, 2, 2)
    assert got["a", 1].superseded_at is None
    same = files.unionByName(files.selectExpr("file_id + 20 AS file_id", "file_name", "received_at", "content"))
    assert {r.changed for r in exports.export_load_history(same).where("file_name = 'a'").collect()} == {None, False}
    history = jobs.export_load_history(spark, small_dir)
    received = sum(read_table(spark, small_dir, name).count() for name in ("export_archive", "weekly_files"))
    assert history.count() == history.select("file_name", "copy").distinct().count() == received
