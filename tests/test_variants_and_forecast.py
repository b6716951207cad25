import os
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from hitparade import jobs
from hitparade.plans import forecast


def test_label_name_variants_match_casefold(spark, small_dir, duck):
    names = {r[0] for r in duck.execute(
        "SELECT name FROM record_companies WHERE name IS NOT NULL UNION SELECT source FROM weekly_tops WHERE source IS NOT NULL"
    ).fetchall()}
    groups = defaultdict(set)
    for n in names:
        groups[n.strip().casefold()].add(n)
    want = {k: sorted(v, key=lambda s: [ord(c) for c in s]) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_name: (r.variants, r.n) for r in jobs.label_name_variants(spark, small_dir).collect()}
    assert got == {k: (v, len(v)) for k, v in want.items()}
    assert got, "the tables plant label names differing in case or spaces"


def test_song_title_variants_match_casefold(spark, small_dir, duck):
    rows = duck.execute(
        "SELECT DISTINCT record_company_id, track_name FROM songs "
        "WHERE record_company_id IS NOT NULL AND track_name IS NOT NULL"
    ).fetchall()
    groups = defaultdict(set)
    for label, title in rows:
        groups[(label, title.strip().casefold())].add(title)
    want = {k: sorted(v, key=lambda s: [ord(c) for c in s]) for k, v in groups.items() if len(v) >= 2}
    got = {(r.record_company_id, r.norm_title): r.titles for r in jobs.song_title_variants(spark, small_dir).collect()}
    assert got == want


def test_casefold_handles_unicode(spark):
    from hitparade.functions.text import casefold_trimmed

    # Invented names whose case folding differs from plain lower-casing.
    df = spark.createDataFrame([(" Straße ",), ("STRASSE",), ("ΣΊΣΥΦΟΣ",), ("σίσυφος",)], "name string")
    got = [r[0] for r in df.select(casefold_trimmed(F.col("name"))).collect()]
    assert got[0] == got[1] == "strasse" and got[2] == got[3]


def test_forecast_beats_persistence_on_held_out_weeks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = jobs.chart_report_all_weeks(spark, data_dir)
    cut = date(2023, 7, 1)
    out = forecast.next_week_rank_forecast(report, until=cut)
    held_out = out.where((F.col("end_date") >= F.lit(cut)) & F.col("next_rank").isNotNull())
    r = held_out.agg(
        F.avg(F.abs(F.col("predicted_next_rank") - F.col("next_rank"))).alias("model"),
        F.avg(F.abs(F.col("rank") - F.col("next_rank"))).alias("persistence"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 1000
    assert r.model < r.persistence
    assert out.count() == report.count()
