"""The weekly refresh: load exports, normalise, repair and publish one snapshot.

Every step writes its result once under ``<root>/runs/<run_id>/`` (skipped when
a complete copy is already there), so a stopped run restarts where it was and
never appends a row twice. The final tables are written once, directly as
snapshot ``<run_id>``; ``CURRENT`` moves to it only after all five are written
and audited, so readers never see a partial one.

Beside the five tables, a snapshot holds ``weekly_tops`` (the staging rows that
its exports appended, with their file), ``load_log`` (every file received so
far), ``staged`` (the ids of the staging rows that it took in) and ``runs`` (all
refreshes up to it). A fact of ``weeks_songs`` that an export had a share in also
holds ``loads``, the share of each file, so that a re-sent file's can be taken back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.functions.calendar import Calendar
from hitparade.operators import integrity, normalize, repair
from hitparade.plans import charts
from hitparade.schemas import SONG_ARTIST, SONGS, STAGING, WAREHOUSE_SCHEMAS, WEEKS_SONGS, Tables
from hitparade.sources import exports
from hitparade.sources.warehouse import (
    Week,
    current_snapshot,
    make_current,
    path_exists,
    publish_snapshot,
    read_snapshot,
    read_weeks,
    snapshot_weeks,
    write_snapshot,
    write_table_once,
)

#: What each export file (null for other sources) brought to a fact; null for a fact without exports.
LOADS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("file_id", "id", "streams")]))
STORED_FACTS = T.StructType([*WEEKS_SONGS.fields, T.StructField("loads", LOADS)])
#: Every file received up to a snapshot, with the run that examined it.
LOAD_LOG = "file_id long, file_name string, received_at timestamp_ntz, status string, run_id string"


def materializer(spark: SparkSession, base: str) -> Callable[[str, Callable[[], DataFrame]], DataFrame]:
    """A function writing a step's DataFrame once to ``base/<name>`` and reading it back.

    The step is given as a function, which is not called when its table is complete.
    """

    def materialize(name: str, step: Callable[[], DataFrame]) -> DataFrame:
        path = f"{base}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table_once(step(), path)
        return spark.read.parquet(path)

    return materialize


@dataclass(frozen=True)
class ExportLoad:
    accepted: DataFrame  # staging rows from accepted files
    status: DataFrame  # one row per received file
    quarantine: DataFrame  # rejected files with their reason


def load_exports(spark: SparkSession, files: DataFrame, staging: DataFrame, root: str, run_id: str) -> ExportLoad:
    """Parse received exports, keep latest copies, quarantine rejected files.

    The parsed files, the load log (file statuses), the quarantine table and the
    accepted rows are written once per run, so no file is parsed twice and a
    rerun after a stop loads none twice.
    """
    keep = materializer(spark, f"{root}/runs/{run_id}")
    parsed = keep("parsed_exports", lambda: exports.parsed_files(files))
    status = keep("load_log", lambda: exports.parsed_status(parsed))
    rejected = status.where(F.col("status") == "rejected")
    quarantine = keep(
        "quarantine",
        lambda: files.join(rejected.select("file_id", "reason", "bad_line"), "file_id", "inner").select(
            "file_id", "file_name", "received_at", "reason", "bad_line", "content"
        ),
    )
    append = materializer(spark, f"{root}/snapshots/{run_id}")
    accepted = append("weekly_tops", lambda: exports.numbered_rows(parsed, staging)).select(*STAGING.fieldNames())
    return ExportLoad(accepted=accepted, status=status, quarantine=quarantine)


def normalise_persisted(staging: DataFrame, tables: Tables, keep) -> tuple[DataFrame, Tables]:
    """``normalize.normalise_staging`` with its shared intermediate results written once."""
    labels = keep("record_companies", lambda: normalize.upsert_record_companies(staging, tables.record_companies))
    artists = keep("artists", lambda: normalize.upsert_artists(staging, tables.artists))
    rows = keep("normalised_rows", lambda: normalize.normalised_rows(staging, tables, labels, artists))
    credits = keep("new_credits", lambda: normalize.new_credits(rows, tables.song_artist))
    return rows, normalize.with_new_rows(tables, rows, credits, labels, artists)


def publish_tables(spark: SparkSession, tables: Tables, root: str, run_id: str) -> Tables:
    """Write ``tables`` as snapshot ``run_id`` and make it current."""
    return publish_snapshot(spark, root, run_id, tables.as_dict())


def publish_normalised(spark: SparkSession, tables: Tables, staging: DataFrame, root: str, run_id: str) -> DataFrame:
    """Publish ``tables`` with everything that ``staging`` adds; returns one row per staging row."""
    rows, combined = normalise_persisted(staging, tables, materializer(spark, f"{root}/runs/{run_id}"))
    publish_tables(spark, combined, root, run_id)
    return rows


def publish_if_clean(spark: SparkSession, tables: Tables, root: str, run_id: str) -> DataFrame:
    """Write the audit of ``tables`` and publish them unless a key violation remains; returns the audit."""
    audit = materializer(spark, f"{root}/runs/{run_id}")("audit", lambda: integrity.warehouse_integrity_audit(tables))
    if integrity.blocking_violations(audit).isEmpty():
        publish_tables(spark, tables, root, run_id)
    return audit


@dataclass(frozen=True)
class Published:
    tables: Tables
    exports: ExportLoad | None
    snapshot_id: str


def publish_warehouse(
    spark: SparkSession,
    tables: Tables,
    staging: DataFrame,
    root: str,
    run_id: str,
    files: DataFrame | None = None,
    require_clean: bool = False,
) -> Published:
    """Load exports (if any), normalise all staging against ``tables``, backfill week
    starts, repair duplicates and publish the result as snapshot ``run_id``.

    With ``require_clean``, nothing is published while the repaired tables have
    primary- or foreign-key violations (the audit is written either way).
    """
    load, log = None, spark.createDataFrame([], LOAD_LOG)
    if files is not None:
        load = load_exports(spark, files, staging, root, run_id)
        log = extend_log(log, files, load, run_id)
    return _publish(spark, tables, staging.select(*STAGING.fieldNames()), load, log, root, run_id, require_clean)


def extend_log(log: DataFrame, files: DataFrame, load: ExportLoad, run_id: str) -> DataFrame:
    """``log`` with ``files`` as ``load`` judged them; a later copy supersedes every earlier one."""
    judged = files.select("file_id", "file_name", "received_at").join(
        load.status.select("file_id", "status"), "file_id", "left"
    )
    entries = log.unionByName(judged.withColumn("run_id", F.lit(run_id)))
    status = F.when(F.col("is_latest"), F.col("status")).otherwise("superseded")
    return entries.join(exports.latest_copies(entries), "file_id").withColumn("status", status).select(log.columns)


def update_warehouse(
    spark: SparkSession, tables: Tables, staging: DataFrame, files: DataFrame, root: str, run_id: str
) -> Published:
    """Add the exports and staging rows that came since the last refresh to the current snapshot.

    Only these rows are parsed and normalised, and only the weeks that they
    touch are written. Staging rows are told apart by id; those without one are
    taken in by the first refresh only. Of a file, the latest copy counts: the
    facts of an earlier one are taken back, even if the later copy is malformed
    (songs, artists and labels first named there stay). Without a snapshot this
    is a first ``publish_warehouse``, and without new rows or files the current
    one stays.
    """
    current = current_snapshot(spark, root)
    if current is None:
        return publish_warehouse(spark, tables, staging, root, run_id, files)
    published = read_snapshot(spark, root, current)
    base = f"{root}/snapshots"
    log = spark.read.schema(LOAD_LOG).parquet(f"{base}/{current}/load_log")
    runs = [r.run_id for r in spark.read.parquet(f"{base}/{current}/runs").collect()]  # one for each refresh
    staged = spark.read.schema("id long").parquet(*[f"{base}/{run}/staged" for run in runs])
    added = staging.where("id IS NOT NULL").join(staged, "id", "left_anti").select(*STAGING.fieldNames())
    new = files.join(log.select("file_id"), "file_id", "left_anti")
    load, changed = None, []
    facts = facts_by_file(read_weeks(spark, root, "weeks_songs", STORED_FACTS, snapshot_weeks(spark, root, current)))
    if not new.isEmpty():
        copies = log.select("file_id", "file_name", "received_at")
        latest = exports.latest_copies(copies.unionByName(new.select(copies.columns))).where("is_latest").select("file_id")
        replaced = log.where("status = 'loaded'").join(latest, "file_id", "left_anti").select("file_id")
        changed.append(facts.join(replaced, "file_id", "left_semi").select("end_date"))
        facts = facts.join(replaced, "file_id", "left_anti")
        loads = [r.run_id for r in log.select("run_id").distinct().collect()]
        ids = [staging.select("id"), *([spark.read.parquet(*[f"{base}/{run}/weekly_tops" for run in loads]).select("id")] if loads else [])]
        load = load_exports(spark, new.join(latest, "file_id", "left_semi"), reduce(DataFrame.unionByName, ids), root, run_id)
        log = extend_log(log, new, load, run_id)
    elif added.isEmpty():
        return Published(tables=published, exports=None, snapshot_id=current)
    rows = added if load is None else added.unionByName(load.accepted)
    touched = reduce(DataFrame.unionByName, [rows.select("end_date"), *changed]).distinct()
    weeks = {r.end_date for r in touched.collect()}
    earlier = Earlier(runs, snapshot_weeks(spark, root, current), weeks)
    return _publish(spark, published.with_(weeks_songs=facts), added, load, log, root, run_id, earlier=earlier)


@dataclass(frozen=True)
class Earlier:
    """What a refresh builds on: the refreshes before it, their weeks and which of these it changes."""

    runs: list[str]
    weeks: list[Week]
    changed: set[date | None]

    def in_changed_weeks(self, facts: DataFrame) -> DataFrame:
        ends = [end for end in self.changed if end is not None]
        wanted = F.col("end_date").isin(ends)
        return facts.where(wanted | F.col("end_date").isNull() if None in self.changed else wanted)


def _publish(
    spark: SparkSession,
    tables: Tables,
    staging: DataFrame,
    load: ExportLoad | None,
    log: DataFrame,
    root: str,
    run_id: str,
    require_clean: bool = False,
    earlier: Earlier | None = None,
) -> Published:
    """Publish ``tables`` with the rows of ``staging`` and ``load``, and ``log`` as the snapshot's load log."""
    keep = materializer(spark, f"{root}/runs/{run_id}")
    # The audit is written last: once it is there, so is the whole snapshot.
    if not path_exists(spark, f"{root}/runs/{run_id}/audit/_SUCCESS"):
        beside = materializer(spark, f"{root}/snapshots/{run_id}")
        beside("staged", lambda: staging.select("id"))
        beside("runs", lambda: spark.createDataFrame([(run,) for run in [*(earlier.runs if earlier else []), run_id]], "run_id string").coalesce(1))
        beside("load_log", lambda: log)
        # Every fact keeps its export file from the staging row on.
        rows = staging.withColumn("file_id", F.lit(None).cast("long"))
        if load is not None:
            rows = rows.unionByName(spark.read.parquet(f"{root}/snapshots/{run_id}/weekly_tops").select(rows.columns))
        labels = keep("record_companies", lambda: normalize.upsert_record_companies(rows, tables.record_companies))
        artists = keep("artists", lambda: normalize.upsert_artists(rows, tables.artists))
        # Every staging row's fact stays with its song until the song's survivor is known.
        new = normalize.songs_with_facts(rows, tables, labels)
        songs = tables.songs.select(*SONGS.fieldNames()).unionByName(new, allowMissingColumns=True)
        found = repair.find_survivors(songs)
        known = tables.weeks_songs
        if "file_id" not in known.columns:
            known = known.withColumn("file_id", F.lit(None).cast("long"))
        # Facts of other weeks stay where they are.
        known = normalize.backfill_week_start(earlier.in_changed_weeks(known) if earlier else known)
        merged = repair.merge_songs(Tables(artists, labels, songs, tables.song_artist, known), found)
        added = found.where("fact_id IS NOT NULL").select(
            F.col("fact_id").alias("id"), F.col("first_id").alias("song_id"), "end_date", "streams", "file_id"
        )
        facts = merged.weeks_songs.unionByName(normalize.backfill_week_start(added))
        credits = normalize.credits_of_survivors(found, rows, tables.song_artist, artists)
        # The repaired tables are written once, straight into the (not yet current)
        # snapshot; the audit reads them there and CURRENT moves only afterwards.
        written = merged.with_(
            song_artist=merged.song_artist.select(*SONG_ARTIST.fieldNames()).unionByName(credits), weeks_songs=merge_by_file(facts)
        )
        unchanged = [week for week in earlier.weeks if week[0] not in earlier.changed] if earlier else []
        write_snapshot(spark, root, run_id, written.as_dict(), unchanged, clustered=True)
    final = read_snapshot(spark, root, run_id)
    audit = keep("audit", lambda: integrity.warehouse_integrity_audit(final))
    if require_clean and not integrity.blocking_violations(audit).isEmpty():
        raise ValueError(f"publish blocked: key violations recorded in {root}/runs/{run_id}/audit")
    make_current(spark, root, run_id)
    return Published(tables=final, exports=load, snapshot_id=run_id)


def merge_by_file(facts: DataFrame) -> DataFrame:
    """``repair.merge_facts`` with ``loads``, clustered by week for the write.

    A song's facts of one week lie in one range of week and song, so they are
    shuffled once for both the sums and the write.
    """
    key = ["song_id", "start_date", "end_date"]
    by_file = facts.repartitionByRange("end_date", "song_id").groupBy(*key, "file_id").agg(
        F.min("id").alias("id"), F.sum("streams").alias("streams")
    )
    loads = F.when(F.count("file_id") > 0, F.collect_list(F.struct("file_id", "id", "streams")))
    return repair.merge_facts(by_file, loads.cast(LOADS).alias("loads"))


def facts_by_file(facts: DataFrame) -> DataFrame:
    """Stored facts taken apart again: one row for each export file that had a share, with its ``file_id``."""
    whole = F.array(F.struct(F.lit(None).cast("long").alias("file_id"), "id", "streams"))
    parts = facts.select("song_id", "start_date", "end_date", F.explode(F.coalesce("loads", whole)).alias("_load"))
    return parts.select("_load.id", "song_id", "start_date", "end_date", "_load.streams", "_load.file_id")


def named_facts(tables: Tables) -> DataFrame:
    """Every fact with its song's title and label name in place of ids (null where nothing matches)."""
    labels = tables.record_companies.select(F.col("id").alias("record_company_id"), F.col("name").alias("record_company_name"))
    songs = tables.songs.withColumnRenamed("id", "song_id").join(labels, "record_company_id", "left")
    return tables.weeks_songs.join(songs, "song_id", "left").select(
        "track_name", "record_company_name", "start_date", "end_date", "streams"
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report partitioned by week (once) and read it back."""
    spark = report.sparkSession
    write_table_once(report, path, ["end_date"])
    return spark.read.parquet(path).select(*report.columns)


def chart_report_after_refresh(
    spark: SparkSession,
    tables: Tables,
    staging: DataFrame,
    files: DataFrame,
    root: str,
    run_id: str,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Publish all new data, then report every calendar week, written partitioned by week."""
    published = publish_warehouse(spark, tables, staging, root, run_id, files)
    path = f"{root}/reports/{run_id}/chart_report-{calendar.anchor}-{calendar.last}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).select("start_date", "end_date", *charts.FULL_COLUMNS)
    return write_report(charts.chart_report(published.tables, calendar), path)


def initial_load_report(
    spark: SparkSession, files: DataFrame, root: str, run_id: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the warehouse from exports alone, then report every calendar week.

    All tables start empty, so ids count from 1 in the order in which the
    exports were received.
    """
    empty = Tables(**{name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()})
    staging = spark.createDataFrame([], STAGING)
    return chart_report_after_refresh(spark, empty, staging, files, root, run_id, calendar)
