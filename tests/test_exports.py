"""Export parsing against a brute-force model built on Python's csv module."""

import csv
import io
from datetime import date, datetime

from pyspark.sql import types as T

from hitparade.schemas import EXPORT_COLUMNS, WEEKLY_FILES
from hitparade.sources import exports

HEADER = ",".join(EXPORT_COLUMNS)
INTS = {"rank", "peak_rank", "previous_rank", "weeks_on_chart", "streams"}


def model(files):
    """Expected (status rows, accepted rows) computed row by row in Python."""
    latest = {}
    for f in files:
        key = (f["received_at"], f["file_id"])
        if f["file_name"] not in latest or key > latest[f["file_name"]]:
            latest[f["file_name"]] = key
    status, accepted = [], []
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        records = list(csv.reader(io.StringIO(f["content"], newline="")))[1:]
        first_bad, rows = None, []
        for i, rec in enumerate(records, start=1):
            problem = None
            if len(rec) != 10:
                problem = "field_count"
            else:
                values = {}
                for name, raw in zip(EXPORT_COLUMNS, rec):
                    v = raw if raw != "" else None
                    if v is not None and name in INTS:
                        try:
                            v = int(v.strip())
                        except ValueError:
                            problem = "bad_value"
                    if v is not None and name == "end_date":
                        try:
                            v = date.fromisoformat(v) if len(v) == 10 else None
                            if v is None:
                                problem = "bad_value"
                        except ValueError:
                            problem = "bad_value"
                    values[name] = v
                rows.append(values)
            if problem and first_bad is None:
                first_bad = (i, problem)
        is_latest = latest[f["file_name"]] == (f["received_at"], f["file_id"])
        if not is_latest:
            st = ("superseded", None, None)
        elif first_bad:
            st = ("rejected", first_bad[1], first_bad[0])
        else:
            st = ("loaded", None, None)
            accepted.extend(rows)
        status.append((f["file_id"], f["file_name"], st[0], len(records), st[1], st[2]))
    return status, accepted


def _rows_of(spark, files):
    return spark.createDataFrame(
        [(f["file_id"], f["file_name"], f["received_at"], f["content"]) for f in files], WEEKLY_FILES
    )


def _check(spark, files, staging_max=0):
    df = _rows_of(spark, files)
    want_status, want_rows = model(files)
    got_status = sorted(tuple(r) for r in exports.export_file_status(df).collect())
    assert got_status == sorted(want_status)
    staging = spark.createDataFrame([(staging_max,)], T.StructType([T.StructField("id", T.LongType())]))
    got = exports.load_weekly_exports(df, staging).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(staging_max + 1, staging_max + 1 + len(want_rows)))
    assert [tuple(r[c] for c in EXPORT_COLUMNS) for r in got] == [
        tuple(w[c] for c in EXPORT_COLUMNS) for w in want_rows
    ]


def test_received_exports_match_model(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/weekly_files.parquet").collect()
    files = [r.asDict() for r in raw]
    _check(spark, files, staging_max=10**12)


def test_quoting_resends_and_malformed_files(spark):
    # Invented files for the test: quoting edge cases, a re-sent file, bad values and a short line.
    t0 = datetime(2026, 10, 2, 8, 0, 0)
    good = HEADER + "\n" + "\n".join(
        [
            '1,track:a,"Ana, Bo","He said ""hi""",North,1,,1,900,2026-10-01',
            '2,track:b,Cai,"two\nlines",South,2,1,3,800,2026-10-01',
            '3,track:c,"",Zoë 😀,"",3,,1,,2026-10-01',
            "4,track:d,Dee ,Delta,  Spaced ,4,,1,700,",
        ]
    ) + "\n"
    resent_old = HEADER + "\n5,track:e,Eli,Echo,North,5,,1,100,2026-10-08\n"
    resent_new = HEADER + "\n5,track:e,Eli,Echo,North,5,,1,150,2026-10-08\n"
    bad_value = HEADER + "\n1,track:f,Fay,Fox,North,1,,1,120,2026-10-15\n2,track:g,Gus,Golf,North,2,,1,1.2M,2026-10-15\n"
    short_line = HEADER + "\n1,track:h,Hal,Hotel,North,1,,1,2026-10-15\n"
    bad_resent = HEADER + "\n1,track:i,Ivy,India,North,1,,1,'123',2026-10-22\n"
    ok_before_bad = HEADER + "\n1,track:i,Ivy,India,North,1,,1,123,2026-10-22\n"
    no_final_newline = HEADER + "\n1,track:j,Jo,Juliet,North,1,,1,50,2026-10-29"
    files = [
        dict(file_id=1, file_name="w1/part-0.csv", received_at=t0, content=good),
        dict(file_id=2, file_name="w2/part-0.csv", received_at=t0, content=resent_old),
        dict(file_id=7, file_name="w2/part-0.csv", received_at=datetime(2026, 10, 9), content=resent_new),
        dict(file_id=3, file_name="w3/part-0.csv", received_at=t0, content=bad_value),
        dict(file_id=4, file_name="w3/part-1.csv", received_at=t0, content=short_line),
        dict(file_id=5, file_name="w4/part-0.csv", received_at=t0, content=ok_before_bad),
        dict(file_id=8, file_name="w4/part-0.csv", received_at=datetime(2026, 10, 23), content=bad_resent),
        dict(file_id=6, file_name="w5/part-0.csv", received_at=t0, content=no_final_newline),
    ]
    _check(spark, files, staging_max=41)
    status = {r["file_id"]: r for r in exports.export_file_status(_rows_of(spark, files)).collect()}
    assert status[3]["reason"] == "bad_value" and status[3]["bad_line"] == 2
    assert status[4]["reason"] == "field_count" and status[4]["bad_line"] == 1
    assert status[2]["status"] == "superseded" and status[5]["status"] == "superseded"
    assert status[8]["status"] == "rejected"
    rows = exports.load_weekly_exports(_rows_of(spark, files), spark.range(0).toDF("id")).collect()
    titles = {r["track_name"] for r in rows}
    assert {'He said "hi"', "two\nlines", "Zoë 😀"} <= titles
    assert any(r["source"] == "  Spaced " for r in rows)
    assert all(r["streams"] != 100 for r in rows)


def test_export_files_read_from_storage(spark, tmp_path):
    # Invented export files for the test: one good file with a quoted line break, one malformed.
    good = HEADER + '\n1,track:a,"Ana, Bo","two\nlines",North,1,,1,900,2026-10-01\n2,track:b,Cai,Beta,South,2,1,3,800,2026-10-01\n'
    bad = HEADER + "\n1,track:c,Cy,Gamma,North,1,,1,lots,2026-10-08\n"
    (tmp_path / "w1.csv").write_text(good, encoding="utf-8")
    (tmp_path / "w2.csv").write_text(bad, encoding="utf-8")
    files = exports.read_export_files(spark, str(tmp_path), first_id=10)
    assert sorted(r.file_id for r in files.collect()) == [10, 11]
    status = {r.file_name.rsplit("/", 1)[-1]: r for r in exports.export_file_status(files).collect()}
    assert status["w1.csv"].status == "loaded" and status["w1.csv"].data_lines == 2
    assert status["w2.csv"].status == "rejected" and status["w2.csv"].reason == "bad_value"
    rows = exports.load_weekly_exports(files, spark.range(0).toDF("id")).orderBy("id").collect()
    assert [r.track_name for r in rows] == ["two\nlines", "Beta"]
    assert rows[0].artist_names == "Ana, Bo" and rows[0].id == 1


def test_malformed_lines_reject_the_file(spark):
    # Deliberately corrupted lines, made up for the test; the last file only lacks a rank.
    fine = "1,track:a,Ana,Alpha,North,1,,1,900,2026-10-01"
    bad = [
        [fine.replace("Ana", '"Ana"x'), fine],
        [fine, '"' + fine],
        [fine, "", fine],
        [fine, "", "1,2,3"],
        [fine, fine.replace("North", '"North')],
        [fine, ""],
    ]
    lines = [*bad, [fine[1:], fine]]
    files = [
        dict(file_id=k, file_name=f"f{k}.csv", received_at=datetime(2026, 10, 2), content="\n".join([HEADER, *rows]) + "\n")
        for k, rows in enumerate(lines)
    ]
    status = {r.file_id: r for r in exports.export_file_status(_rows_of(spark, files)).collect()}
    got = [(status[k].status, status[k].reason, status[k].bad_line, status[k].data_lines) for k in range(len(lines))]
    assert got == [
        ("rejected", "field_count", 1, 2),
        ("rejected", "field_count", 2, 2),
        ("rejected", "field_count", 2, 3),
        ("rejected", "field_count", 2, 3),
        ("rejected", "field_count", 2, 2),
        ("rejected", "field_count", 2, 2),
        ("loaded", None, None, 2),
    ]
    loaded = exports.load_weekly_exports(_rows_of(spark, files), spark.range(0).toDF("id")).orderBy("id").collect()
    assert [r["rank"] for r in loaded] == [None, 1]


def test_both_line_ends_load_alike(spark):
    # Made-up rows with a line break inside quotes, which stays as it is.
    lines = [HEADER, '1,u,"Ana, Bo","Two\nlines",North,1,,1,5,2022-01-06', "2,u,Cai,Song,South,1,,1,,2022-01-06"]
    for end in ("\n", "\r\n"):
        for last in ("", end):
            files = spark.createDataFrame([(1, "a", datetime(2022, 2, 1), end.join(lines) + last)], WEEKLY_FILES)
            rows = exports.load_weekly_exports(files, spark.range(0).toDF("id")).orderBy("id").collect()
            assert [(r.track_name, r.source, r.streams, str(r.end_date)) for r in rows] == [
                ("Two\nlines", "North", 5, "2022-01-06"),
                ("Song", "South", None, "2022-01-06"),
            ]
