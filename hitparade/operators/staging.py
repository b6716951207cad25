"""Checks on staging rows before they are normalised.

Staging rows arrive in id order. These jobs flag rows that cannot chart, break
declared lengths, repeat an earlier row, arrive late, or disagree with our
ranking; and they surface name variants the exact-match upserts keep apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.calendar import Calendar, find_week_by_date
from hitparade.functions.text import casefold_trimmed, null_safe_on
from hitparade.operators.numbering import number_rows, range_tagged
from hitparade.schemas import EXPORT_COLUMNS, LENGTH_LIMITS

STAGING_VALUE_COLUMNS = EXPORT_COLUMNS  # every staging column but id


def repeated_staging_rows(staging: DataFrame) -> DataFrame:
    """Rows equal to a lower-id row in every column but id: ``(id, first_id, copies)``.

    Groups are a partially aggregated ``groupBy`` joined back on the null-safe
    row value, so a row repeated millions of times does not sit in one task.
    """
    cols = STAGING_VALUE_COLUMNS
    groups = (
        staging.groupBy(*cols)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    s, g = staging.alias("s"), groups.alias("g")
    joined = s.join(g, null_safe_on(s, g, cols), "inner")
    return joined.where(F.col("s.id") != F.col("g.first_id")).select(
        F.col("s.id").alias("id"), F.col("g.first_id").alias("first_id"), F.col("g.copies").alias("copies")
    )


def _overlong_reason(column: str, limit: int):
    return F.when(F.length(column) > limit, F.lit(f"too_long_{column}"))


def row_rule_violations(staging: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """``(id, reason)`` for the rules a row fails on its own (all but 'repeated')."""
    limits = LENGTH_LIMITS["weekly_tops"]
    reasons = F.array_compact(
        F.array(
            F.when(F.col("artist_names").isNull() | (F.col("artist_names") == ""), F.lit("no_artists")),
            F.when(F.col("source").isNull(), F.lit("no_label")),
            F.when(F.col("streams").isNull(), F.lit("no_streams")),
            F.when(F.col("end_date").isNull(), F.lit("no_date")),
            F.when(F.col("end_date").isNotNull() & ~calendar.is_week_end("end_date"), F.lit("off_calendar")),
            *[_overlong_reason(c, n) for c, n in limits.items()],
        )
    )
    return staging.select("id", F.explode(reasons).alias("reason"))


def validate_staging(staging: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """``(id, reason)`` for each staging row and rule it fails."""
    repeated = repeated_staging_rows(staging).select("id", F.lit("repeated").alias("reason"))
    return row_rule_violations(staging, calendar).unionByName(repeated)


def staging_week_lookup(staging: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Each staging row with the calendar week that contains its ``end_date``."""
    return find_week_by_date(staging.select("id", "end_date"), "end_date", calendar).select(
        "id", "end_date", "found_start_date", "found_end_date"
    )


def late_staging_rows(staging: DataFrame) -> DataFrame:
    """Rows whose ``end_date`` is earlier than one of a lower-id row: ``(id, end_date, latest_seen)``.

    ``latest_seen`` is a running maximum in id order. Rows are range-partitioned
    by id; each task takes the maximum of all earlier tasks from a broadcast
    table (one row per task) and a running maximum within its own rows.
    """
    spark = staging.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = range_tagged(staging.select("id", "end_date"), [F.col("id").asc()], n, task="_task")
    per_task = tagged.groupBy("_task").agg(F.max("end_date").alias("_task_max"))
    earlier_tasks = per_task.select(
        F.col("_task").alias("_o_task"),
        F.max("_task_max").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_task").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumn("_within", F.max("end_date").over(within))
    joined = rows.join(F.broadcast(earlier_tasks), rows["_task"] == earlier_tasks["_o_task"], "inner")
    latest = F.greatest("_within", "_before")
    return (
        joined.withColumn("latest_seen", latest)
        .where(F.col("end_date").isNotNull() & (F.col("latest_seen") > F.col("end_date")))
        .select("id", "end_date", "latest_seen")
    )


def provider_rank_disagreements(staging: DataFrame) -> DataFrame:
    """Rows whose provider rank differs from their position by streams within the week."""
    dated = staging.where(F.col("end_date").isNotNull()).select("id", "end_date", "rank", "streams")
    positioned = number_rows(
        dated, [F.col("streams").desc_nulls_last(), F.col("id").asc()], partition_by=["end_date"], name="position"
    )
    return positioned.where(F.col("rank") != F.col("position")).select("id", "end_date", "rank", "position")


def credit_variants(staging: DataFrame) -> DataFrame:
    """Title-and-label groups whose credit text varies between rows."""
    key = ["track_name", "source"]
    values = staging.where(F.col("artist_names").isNotNull()).select(*key, "artist_names").distinct()
    varied = (
        values.groupBy(*key)
        .agg(F.array_sort(F.collect_list("artist_names")).alias("variants"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
    )
    firsts = staging.groupBy(*key).agg(F.min_by("artist_names", "id").alias("first_credit"))
    v, f = varied.alias("v"), firsts.alias("f")
    return v.join(f, null_safe_on(v, f, key), "inner").select(
        F.col("v.track_name").alias("track_name"), F.col("v.source").alias("source"), "variants", "first_credit"
    )


def _variant_groups(names: DataFrame, key: list[str], value: str, out_value: str, out_list: str) -> DataFrame:
    """Group distinct ``value`` strings by ``key`` plus their trimmed, case-folded form."""
    distinct = names.distinct()
    normed = distinct.withColumn("_norm", casefold_trimmed(F.col(value)))
    return (
        normed.groupBy(*key, "_norm")
        .agg(F.array_sort(F.collect_list(value)).alias(out_list), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(*key, F.col("_norm").alias(out_value), out_list, "n")
    )


def label_name_variants(labels: DataFrame, staging: DataFrame) -> DataFrame:
    """Label names (from the label table and staging sources) equal up to case and outer white space."""
    names = (
        labels.select(F.col("name"))
        .unionByName(staging.select(F.col("source").alias("name")))
        .where(F.col("name").isNotNull())
    )
    return _variant_groups(names, [], "name", "norm_name", "variants")


def song_title_variants(songs: DataFrame) -> DataFrame:
    """Titles of one label equal up to case and outer white space, which repair keeps apart."""
    titles = songs.where(F.col("record_company_id").isNotNull() & F.col("track_name").isNotNull()).select(
        "record_company_id", "track_name"
    )
    return _variant_groups(titles, ["record_company_id"], "track_name", "norm_title", "titles")


def track_identity_conflicts(staging: DataFrame) -> DataFrame:
    """Where the provider's track id and the song key (title and label) disagree.

    ``song_uris`` counts the tracks that repair merges into one song,
    ``uri_songs`` the songs that one track is split into; rows where both are 1
    agree and are left out. Both counts are grouped apart and joined back, so
    a title or track on very many rows is never one task's group.
    """
    held = (
        staging.where(F.col("uri").isNotNull())
        .groupBy("uri", "track_name", "source")
        .agg(F.count(F.lit(1)).alias("staging_rows"))
    )
    song_uris = held.groupBy("track_name", "source").agg(F.count(F.lit(1)).alias("song_uris"))
    uri_songs = held.groupBy("uri").agg(F.count(F.lit(1)).alias("uri_songs"))
    h, s, u = held.alias("h"), song_uris.alias("s"), uri_songs.alias("u")
    joined = h.join(s, null_safe_on(h, s, ["track_name", "source"]), "inner").join(u, F.col("h.uri") == F.col("u.uri"))
    return joined.where("song_uris > 1 OR uri_songs > 1").select(
        "h.uri", "h.track_name", "h.source", "song_uris", "uri_songs", "staging_rows"
    )
