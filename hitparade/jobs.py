"""Runnable jobs: one function per report or maintenance task.

Every job takes a Spark session and the folder holding the input tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Parameters default to the
values of the standard weekly run and can be overridden by keyword.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.calendar import Calendar
from hitparade.operators import integrity, misspellings, normalize, repair
from hitparade.operators import staging as staging_checks
from hitparade.plans import analytics, charts, collaborations, forecast, levels, pipeline, sql_functions
from hitparade.schemas import WAREHOUSE_SCHEMAS
from hitparade.session import work_path
from hitparade.streaming import chart_report as chart_report_stream
from hitparade.streaming import staging_validation, weekly_ingest
from hitparade.sources import exports
from hitparade.sources.warehouse import files_digest, read_table, read_tables

REPORT_WEEK = (date(2023, 6, 2), date(2023, 6, 8))
HISTORY_END = date(2023, 6, 8)


def _repaired(spark: SparkSession, data_dir: str):
    return repair.repair_duplicate_songs(read_tables(spark, data_dir))


# Reports -------------------------------------------------------------------


def chart_report_all_weeks(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """The ten-column report of every calendar week, after duplicate repair."""
    return charts.chart_report(_repaired(spark, data_dir), calendar)


def chart_report_nine_columns(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """The nine-column report (no peak) of every calendar week."""
    return charts.chart_report(_repaired(spark, data_dir), calendar, peak=False)


def chart_report_for_week(
    spark: SparkSession, data_dir: str, week: tuple[date, date] = REPORT_WEEK, calendar: Calendar = Calendar()
) -> DataFrame:
    """The ten-column report of one calendar week, ordered by rank."""
    return charts.chart_report_for_week(_repaired(spark, data_dir), week[0], week[1], calendar)


def chart_report_nine_for_week(
    spark: SparkSession, data_dir: str, week: tuple[date, date] = REPORT_WEEK, calendar: Calendar = Calendar()
) -> DataFrame:
    """The nine-column report of one calendar week, ordered by rank (= by streams)."""
    return charts.chart_report_for_week(_repaired(spark, data_dir), week[0], week[1], calendar, peak=False)


def weekly_chart_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart of every distinct week pair in the facts, calendar or not."""
    return charts.weekly_chart(_repaired(spark, data_dir))


def weekly_chart_for_week(spark: SparkSession, data_dir: str, week: tuple[date, date] = REPORT_WEEK) -> DataFrame:
    """The six-column chart of one date pair."""
    return charts.weekly_chart(_repaired(spark, data_dir), week)


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's credit line."""
    return charts.artist_credits(read_table(spark, data_dir, "song_artist"), read_table(spark, data_dir, "artists"))


def previous_ranks(
    spark: SparkSession, data_dir: str, end: date = HISTORY_END, calendar: Calendar = Calendar()
) -> DataFrame:
    """Every rank each song held in calendar weeks ending before ``end`` (one row per song-week)."""
    return charts.previous_ranks(_repaired(spark, data_dir), end, False, calendar)


def previous_ranks_inclusive(
    spark: SparkSession, data_dir: str, end: date = HISTORY_END, calendar: Calendar = Calendar()
) -> DataFrame:
    """Every rank each song held in calendar weeks up to and including ``end``."""
    return charts.previous_ranks(_repaired(spark, data_dir), end, True, calendar)


def best_rank_before_week(
    spark: SparkSession, data_dir: str, end: date = HISTORY_END, calendar: Calendar = Calendar()
) -> DataFrame:
    """Each song's best rank before ``end``; a song with one is a re-entry, not new."""
    return charts.best_rank(_repaired(spark, data_dir), end, False, calendar)


def peak_through_week(
    spark: SparkSession, data_dir: str, end: date = HISTORY_END, calendar: Calendar = Calendar()
) -> DataFrame:
    """Each song's peak: its best rank in calendar weeks up to and including ``end``."""
    return charts.best_rank(_repaired(spark, data_dir), end, True, calendar)


def rank_movement(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Every calendar chart row with last week's rank and the unsigned size of the move."""
    return charts.rank_movement(_repaired(spark, data_dir), calendar)


def classify_movement(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Every calendar chart row labelled UP, DOWN, STOP, RE-ENTRY or NEW."""
    return charts.classify_movement(_repaired(spark, data_dir), calendar)


# Duplicate repair -------------------------------------------------------------


def duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs sharing title and label with a song of lower id (the non-survivors)."""
    return repair.duplicate_songs(read_table(spark, data_dir, "songs"))


def count_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many songs repair will remove (one row)."""
    return repair.count_duplicate_songs(read_table(spark, data_dir, "songs"))


def canonical_song_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song id with the surviving id of its title-and-label group."""
    return repair.canonical_song_map(read_table(spark, data_dir, "songs"))


def repoint_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly facts with duplicates' facts moved to the survivor, before collisions are merged."""
    return repair.repoint_facts(read_table(spark, data_dir, "songs"), read_table(spark, data_dir, "weeks_songs"))


def colliding_song_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-weeks that would hold two facts once duplicates point at their survivor."""
    return repair.colliding_song_weeks(
        read_table(spark, data_dir, "songs"), read_table(spark, data_dir, "weeks_songs")
    )


def count_facts_on_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts still attached to a non-surviving song (one row; zero after repair)."""
    return repair.count_facts_on_duplicates(
        read_table(spark, data_dir, "songs"), read_table(spark, data_dir, "weeks_songs")
    )


def delete_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that survive deleting non-surviving songs with their credits and facts."""
    kept = repair.delete_duplicate_songs(
        read_table(spark, data_dir, "songs"),
        read_table(spark, data_dir, "song_artist"),
        read_table(spark, data_dir, "weeks_songs"),
    )
    return repair.surviving_rows(kept)


def repair_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables without duplicate songs as a snapshot; returns its facts."""
    root, run_id = _run_location(spark, data_dir, "repaired", list(WAREHOUSE_SCHEMAS))
    repaired = pipeline.publish_tables(spark, _repaired(spark, data_dir), root, run_id)
    return repaired.weeks_songs.withColumnRenamed("id", "fact_id")


# Normalisation ---------------------------------------------------------------


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_tops")


def split_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staging row's credit text as ordered, trimmed artist tokens."""
    return normalize.split_artist_names(_staging(spark, data_dir))


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist table with every name first seen in staging appended (existing ids kept)."""
    return normalize.upsert_artists(_staging(spark, data_dir), read_table(spark, data_dir, "artists"))


def upsert_record_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table with every label first seen in staging appended (existing ids kept)."""
    return normalize.upsert_record_companies(_staging(spark, data_dir), read_table(spark, data_dir, "record_companies"))


def extract_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One new song per staging row, its label found by exact name."""
    return normalize.extract_songs(
        _staging(spark, data_dir), read_table(spark, data_dir, "record_companies"), read_table(spark, data_dir, "songs")
    )


def link_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One credit row per artist token of each new song, in credit order."""
    return normalize.link_song_artists(
        _staging(spark, data_dir),
        read_table(spark, data_dir, "artists"),
        read_table(spark, data_dir, "songs"),
        read_table(spark, data_dir, "song_artist"),
    )


def load_weekly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekly play-count fact per staging row, pointing at the row's new song."""
    return normalize.load_weekly_facts(
        _staging(spark, data_dir), read_table(spark, data_dir, "songs"), read_table(spark, data_dir, "weeks_songs")
    )


def backfill_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with every week start set to six days before the week end."""
    return normalize.backfill_week_start(read_table(spark, data_dir, "weeks_songs"))


def staging_week_lookup(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Staging rows with the calendar week that contains their date."""
    return staging_checks.staging_week_lookup(_staging(spark, data_dir), calendar)


# Staging checks --------------------------------------------------------------


def validate_staging(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """The quarantine table of staging rows: unchartable, over declared limits, or repeats of earlier rows."""
    root, run_id = _run_location(spark, data_dir, "staging_checks", ["weekly_tops"], calendar)
    keep = pipeline.materializer(spark, f"{root}/runs/{run_id}")
    return keep("quarantine", lambda: staging_checks.validate_staging(_staging(spark, data_dir), calendar))


def repeated_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows equal to an earlier row in every column but the id."""
    return staging_checks.repeated_staging_rows(_staging(spark, data_dir))


def late_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that arrived after rows of a later week, forcing earlier reports to be revised."""
    return staging_checks.late_staging_rows(_staging(spark, data_dir))


def provider_rank_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose provider rank differs from their position by streams in the week."""
    return staging_checks.provider_rank_disagreements(_staging(spark, data_dir))


def track_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging tracks where the provider's track id disagrees with title and label."""
    return staging_checks.track_identity_conflicts(_staging(spark, data_dir))


def credit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose credit text differs between staging rows (repair keeps the first row's)."""
    return staging_checks.credit_variants(_staging(spark, data_dir))


def label_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label names differing only in case or surrounding white space."""
    return staging_checks.label_name_variants(read_table(spark, data_dir, "record_companies"), _staging(spark, data_dir))


def song_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs of one label whose titles differ only in case or surrounding white space."""
    return staging_checks.song_title_variants(read_table(spark, data_dir, "songs"))


def misspelt_song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of one label that are a letter or two apart, with whether one artist has songs under both."""
    tables = read_tables(spark, data_dir)
    return misspellings.misspelt_song_titles(tables.songs, analytics.song_artist_ids(tables))


# Integrity -------------------------------------------------------------------


def _all_tables(spark: SparkSession, data_dir: str, with_staging: bool = False) -> dict[str, DataFrame]:
    t = read_tables(spark, data_dir).as_dict()
    if with_staging:
        t["weekly_tops"] = _staging(spark, data_dir)
    return t


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated ids in the primary keys of all six tables."""
    return integrity.primary_key_violations(_all_tables(spark, data_dir, with_staging=True))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the unique keys: artist names, label names and song-weeks."""
    return integrity.unique_key_violations(_all_tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose foreign key points to no parent row."""
    return integrity.orphan_references(_all_tables(spark, data_dir))


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared column length (nothing is truncated)."""
    return integrity.overlong_values(_all_tables(spark, data_dir, with_staging=True))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit table of every key, reference and length violation; clean tables are published."""
    root, run_id = _run_location(spark, data_dir, "audited", list(WAREHOUSE_SCHEMAS))
    return pipeline.publish_if_clean(spark, read_tables(spark, data_dir), root, run_id)


def delete_label_cascade(spark: SparkSession, data_dir: str, label_id: int = 1) -> DataFrame:
    """The row ids left after deleting a label with its songs, their credits and facts."""
    return integrity.surviving_row_ids(integrity.delete_label_cascade(read_tables(spark, data_dir), label_id))


def delete_artist_cascade(spark: SparkSession, data_dir: str, artist_id: int = 1) -> DataFrame:
    """The row ids left after deleting an artist and its credits (songs and facts stay)."""
    return integrity.surviving_row_ids(integrity.delete_artist_cascade(read_tables(spark, data_dir), artist_id))


# Exports ---------------------------------------------------------------------


def export_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log: what loading does with every received file (loaded, superseded, or rejected and why)."""
    root, run_id = _run_location(spark, data_dir, "export_checks", ["weekly_files"])
    keep = pipeline.materializer(spark, f"{root}/runs/{run_id}")
    return keep("load_log", lambda: exports.export_file_status(read_table(spark, data_dir, "weekly_files")))


def export_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of every archived or newly received export, with its status at the end."""
    archive = read_table(spark, data_dir, "export_archive").withColumn("source_order", F.lit(1))
    recent = read_table(spark, data_dir, "weekly_files").withColumn("source_order", F.lit(2))
    return exports.export_load_history(archive.unionByName(recent), ["received_at", "file_id", "source_order"])


def normalise_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables with all that staging adds; returns each staging row's song, fact, label and artist ids."""
    root, run_id = _run_location(spark, data_dir, "normalised", ["weekly_tops", *WAREHOUSE_SCHEMAS])
    return pipeline.publish_normalised(spark, read_tables(spark, data_dir), _staging(spark, data_dir), root, run_id)


# Refresh pipeline and SQL ----------------------------------------------------


ALL_INPUTS = ["weekly_tops", "weekly_files", *WAREHOUSE_SCHEMAS]


def _run_location(
    spark: SparkSession, data_dir: str, job: str = "warehouse", inputs: list[str] = ALL_INPUTS, *parameters: object
) -> tuple[str, str]:
    """Work folder and run id of a job that writes tables from ``inputs`` in ``data_dir``.

    The folder derives from the input location and the run id from the input
    files themselves and the job's parameters: rerunning a job resumes it, and
    changed or added files start a new run.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    state = files_digest([read_table(spark, data_dir, name) for name in inputs], *parameters)
    return work_path(spark, job, digest), f"run-{state}"


def load_weekly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export rows appended to staging; rejected files go to quarantine."""
    root, run_id = _run_location(spark, data_dir)
    load = pipeline.load_exports(
        spark, read_table(spark, data_dir, "weekly_files"), _staging(spark, data_dir), root, run_id
    )
    return load.accepted


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse from staging and exports; returns the published facts."""
    root, run_id = _run_location(spark, data_dir)
    published = pipeline.publish_warehouse(
        spark,
        read_tables(spark, data_dir),
        _staging(spark, data_dir),
        root,
        run_id,
        files=read_table(spark, data_dir, "weekly_files"),
    )
    return published.tables.weeks_songs.withColumnRenamed("id", "fact_id")


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exports received since the last refresh to the published tables; returns the published facts."""
    root, run_id = _run_location(spark, data_dir)
    published = pipeline.update_warehouse(
        spark,
        read_tables(spark, data_dir),
        _staging(spark, data_dir),
        read_table(spark, data_dir, "weekly_files"),
        root,
        f"update-{run_id}",
    )
    return published.tables.weeks_songs.withColumnRenamed("id", "fact_id")


def incremental_refresh(
    spark: SparkSession, data_dir: str, first_until: datetime = datetime(2026, 11, 15)
) -> DataFrame:
    """Publish with the exports received before ``first_until``, then add the others in a second refresh.

    Returns the facts published last, with titles and label names for ids: the
    same rows as after one refresh with all files.
    """
    base, run_id = _run_location(spark, data_dir, "incremental", ALL_INPUTS, first_until)
    root = f"{base}/{run_id}"  # the second refresh continues the first of these inputs only
    tables, staging = read_tables(spark, data_dir), _staging(spark, data_dir)
    files = read_table(spark, data_dir, "weekly_files")
    early = files.where(F.col("received_at") < F.lit(first_until).cast("timestamp_ntz"))
    pipeline.update_warehouse(spark, tables, staging, early, root, "first")
    return pipeline.named_facts(pipeline.update_warehouse(spark, tables, staging, files, root, "second").tables)


def initial_load_report(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Build a warehouse from the archived exports alone, then report every calendar week."""
    root, run_id = _run_location(spark, data_dir, "initial_load", ["export_archive"])
    return pipeline.initial_load_report(spark, read_table(spark, data_dir, "export_archive"), root, run_id, calendar)


def chart_revisions(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Chart rows that re-sent exports changed, added or removed since the first copies were published."""
    root, run_id = _run_location(spark, data_dir, "first_copies", ["export_archive"])
    first = exports.first_copies(read_table(spark, data_dir, "export_archive"))
    old = pipeline.initial_load_report(spark, first, root, run_id, calendar)
    return analytics.chart_revisions(old, initial_load_report(spark, data_dir, calendar))


def chart_report_after_refresh(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Publish all new data, then the ten-column report of every calendar week."""
    root, run_id = _run_location(spark, data_dir)
    return pipeline.chart_report_after_refresh(
        spark,
        read_tables(spark, data_dir),
        _staging(spark, data_dir),
        read_table(spark, data_dir, "weekly_files"),
        root,
        run_id,
        calendar,
    )


def sql_entry_points(
    spark: SparkSession, data_dir: str, week: tuple[date, date] = REPORT_WEEK, calendar: Calendar = Calendar()
) -> DataFrame:
    """Register the SQL view and table functions, then call the full report function for ``week``."""
    sql_functions.register(spark, _repaired(spark, data_dir), calendar)
    return spark.sql(
        f"SELECT * FROM chart_report_full(DATE '{week[0].isoformat()}', DATE '{week[1].isoformat()}')"
    )


def find_week_by_date(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Register the SQL week lookup, then call it for the day each export was received."""
    sql_functions.register_week_lookup(spark, calendar)
    return spark.sql(
        """SELECT file_id, received_date, week.start_date AS found_start_date, week.end_date AS found_end_date
        FROM (SELECT file_id, received_date, find_week_by_date(received_date) AS week
              FROM (SELECT file_id, CAST(received_at AS DATE) AS received_date FROM {files}))""",
        files=read_table(spark, data_dir, "weekly_files"),
    )


# Report analytics --------------------------------------------------------------


def _report(spark: SparkSession, data_dir: str, calendar: Calendar):
    tables = _repaired(spark, data_dir)
    return charts.chart_report(tables, calendar), tables


def label_week_presence(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per calendar week and label: charted songs, best rank and streams."""
    return analytics.label_week_presence(_report(spark, data_dir, calendar)[0])


def artist_week_presence(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per calendar week and credited artist: charted songs and best rank."""
    report, tables = _report(spark, data_dir, calendar)
    return analytics.artist_week_presence(report, tables)


def weekly_chart_summary(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per calendar week: chart size, total and missing streams and the number one song."""
    return analytics.weekly_chart_summary(_report(spark, data_dir, calendar)[0])


def movement_counts_per_week(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per calendar week: how many songs went up, down, stayed, re-entered or were new."""
    return analytics.movement_counts_per_week(_report(spark, data_dir, calendar)[0])


def weekly_top_10(spark: SparkSession, data_dir: str, k: int = 10, calendar: Calendar = Calendar()) -> DataFrame:
    """The first ``k`` rows of every calendar week's report."""
    return analytics.weekly_top(_report(spark, data_dir, calendar)[0], k)


def longest_chart_runs(spark: SparkSession, data_dir: str, top: int = 100, calendar: Calendar = Calendar()) -> DataFrame:
    """The ``top`` songs with the longest unbroken runs of consecutive calendar weeks."""
    return analytics.longest_chart_runs(_report(spark, data_dir, calendar)[0], top, calendar)


def reentry_gaps(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """For every re-entry, how many weeks the song had been off the chart."""
    return analytics.reentry_gaps(_report(spark, data_dir, calendar)[0])


def song_chart_runs(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Each song's chart life: first and last week, weeks charted, best rank and re-entries."""
    return analytics.song_chart_runs(_report(spark, data_dir, calendar)[0])


def number_one_songs(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Songs that reached rank 1, with weeks held and the first week they did."""
    return analytics.number_one_songs(_report(spark, data_dir, calendar)[0])


def label_weekly_stream_share(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Each label's share of its week's charted streams, its rank among labels and last week's share."""
    return analytics.label_weekly_stream_share(_report(spark, data_dir, calendar)[0], calendar)


def artist_chart_runs(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per credited artist: charted songs, weeks on the chart, best rank, weeks at one, first and last week."""
    report, tables = _report(spark, data_dir, calendar)
    return analytics.artist_chart_runs(report, tables)


def song_streams_growth(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Week-over-week stream change of every song that charted in consecutive calendar weeks."""
    return analytics.song_streams_growth(_report(spark, data_dir, calendar)[0], calendar)


def stream_level_changes(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """The weeks in which a song's streams jump to a new lasting level."""
    return levels.stream_level_changes(_report(spark, data_dir, calendar)[0])


def year_end_charts(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Each year's songs, artists and labels ranked by their charted streams."""
    report, tables = _report(spark, data_dir, calendar)
    return analytics.year_end_charts(report, tables)


def debut_cohort_retention(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Per debut week, how many of its new songs still chart each number of weeks later."""
    return analytics.debut_cohort_retention(_report(spark, data_dir, calendar)[0])


def approx_weekly_distinct_artists(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Approximate distinct credited artists per calendar week (HyperLogLog++ sketch)."""
    report, tables = _report(spark, data_dir, calendar)
    return analytics.approx_weekly_distinct_artists(report, tables)


def rolling_distinct_artists(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Approximate distinct credited artists over the last 4, 13 and 52 weeks, merged from stored weekly summaries."""
    root, run_id = _run_location(spark, data_dir, "week_artists", list(WAREHOUSE_SCHEMAS), calendar)
    keep = pipeline.materializer(spark, f"{root}/runs/{run_id}")
    summaries = keep("week_artists", lambda: analytics.summarise_week_artists(*_report(spark, data_dir, calendar)))
    return analytics.rolling_distinct_artists(summaries)


def approx_weekly_stream_quantiles(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Approximate median and 90th percentile of streams per calendar week."""
    return analytics.approx_weekly_stream_quantiles(_report(spark, data_dir, calendar)[0])


def uncharted_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with facts that can never chart: no known label or no known artist."""
    return analytics.uncharted_songs(_repaired(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Calendar weeks with no fact at all, after which every returning song re-enters."""
    return analytics.missing_weeks(read_table(spark, data_dir, "weeks_songs"), _staging(spark, data_dir), calendar)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of artists credited on the same song, with how many songs they share."""
    return collaborations.artist_collaborations(_repaired(spark, data_dir))


def artist_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three artists who have all worked with each other, with the songs that credit all of them."""
    return collaborations.artist_trios(_repaired(spark, data_dir))


def artist_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All artists ranked by whom they share songs with."""
    return collaborations.artist_importance(_repaired(spark, data_dir))


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists grouped into clusters linked through chains of shared songs."""
    return collaborations.artist_collaboration_components(_repaired(spark, data_dir))


# Streaming -------------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "streams", name, digest)


def streaming_staging_validation(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Validate staging as a stream of its files; returns the quarantine table."""
    return staging_validation.validate_staging_stream(
        spark, data_dir, "weekly_tops.parquet", _stream_root(spark, "staging_validation", data_dir), calendar
    )


def streaming_weekly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as a stream; returns the staging rows they contribute."""
    return weekly_ingest.ingest_exports_stream(
        spark, data_dir, "weekly_files.parquet", _stream_root(spark, "weekly_ingest", data_dir), _staging(spark, data_dir)
    )


def streaming_chart_report(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Keep the report current while staging files stream in; returns the report table."""
    return chart_report_stream.chart_report_stream(
        spark,
        read_tables(spark, data_dir),
        data_dir,
        "weekly_tops.parquet",
        _stream_root(spark, "chart_report", data_dir),
        calendar,
    )


def next_week_rank_forecast(spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Predicted next-week rank of every report row, with the actual one where known."""
    return forecast.next_week_rank_forecast(_report(spark, data_dir, calendar)[0], calendar)
