"""Duplicate-song repair.

Songs equal in ``track_name`` and ``record_company_id`` (nulls equal to nulls,
text compared exactly) are duplicates; the lowest id of each group survives.
Survivors come from a grouped ``min`` (partially aggregated before the shuffle)
joined back on the null-safe key, never from a window over the group, so a
title held by millions of rows does not land in one task; AQE splits the hot
join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import null_safe_on
from hitparade.schemas import SONGS, WEEKS_SONGS, Tables, further_columns

SONG_KEY = ["track_name", "record_company_id"]


def songs_with_survivor(songs: DataFrame) -> DataFrame:
    """Every song with ``first_id``, the lowest id of its title-and-label group; further columns are kept."""
    firsts = songs.groupBy(*SONG_KEY).agg(F.min("id").alias("first_id"))
    s, f = songs.alias("s"), firsts.alias("f")
    return s.join(f, null_safe_on(s, f, SONG_KEY), "inner").select(
        F.col("s.id").alias("id"), F.col("s.track_name"), F.col("s.record_company_id"), F.col("f.first_id"),
        *[F.col(f"s.{c}") for c in further_columns(songs, SONGS)],
    )


def canonical_song_map(songs: DataFrame) -> DataFrame:
    """``(song_id, first_id)`` for every song; survivors map to themselves."""
    return songs_with_survivor(songs).select(F.col("id").alias("song_id"), "first_id")


def duplicate_songs(songs: DataFrame) -> DataFrame:
    """The songs that are not their group's survivor, with the survivor's id."""
    return songs_with_survivor(songs).where(F.col("id") != F.col("first_id"))


def count_duplicate_songs(songs: DataFrame) -> DataFrame:
    """One row: ``n``, the number of non-surviving songs."""
    return duplicate_songs(songs).agg(F.count(F.lit(1)).alias("n"))


def non_survivor_ids(songs: DataFrame) -> DataFrame:
    return duplicate_songs(songs).select("id")


def repoint_facts(songs: DataFrame, facts: DataFrame) -> DataFrame:
    """Every fact with ``song_id`` moved to its song's survivor; no merging, no dropping."""
    return _repoint(facts, duplicate_songs(songs))


def _repoint(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    f, m = facts.alias("f"), duplicates.select("id", "first_id").alias("m")
    return f.join(m, F.col("f.song_id") == F.col("m.id"), "left").select(
        F.col("f.id").alias("fact_id"),
        F.col("f.song_id").alias("original_song_id"),
        F.coalesce(F.col("m.first_id"), F.col("f.song_id")).alias("song_id"),
        F.col("f.start_date"),
        F.col("f.end_date"),
        F.col("f.streams"),
        *[F.col(f"f.{c}") for c in further_columns(facts, WEEKS_SONGS)],
    )


def colliding_song_weeks(songs: DataFrame, facts: DataFrame) -> DataFrame:
    """Song-weeks held by two or more facts once duplicates point at their survivor."""
    repointed = repoint_facts(songs, facts).where(
        F.col("song_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    return (
        repointed.groupBy("song_id", "start_date", "end_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("streams").alias("total_streams"),
            F.array_sort(F.collect_list("fact_id")).alias("fact_ids"),
        )
        .where(F.col("n") >= 2)
    )


def merge_facts(facts: DataFrame, *more: Column) -> DataFrame:
    """Collapse facts equal in song and week into the lowest id, summing streams; ``more`` are further aggregates."""
    merged = facts.groupBy("song_id", "start_date", "end_date").agg(
        F.min("id").alias("id"), F.sum("streams").alias("streams"), *more
    )
    return merged.select(*WEEKS_SONGS.fieldNames(), *further_columns(merged, WEEKS_SONGS))


def count_facts_on_duplicates(songs: DataFrame, facts: DataFrame) -> DataFrame:
    """One row: ``n``, facts whose song is a non-survivor (0 after repair)."""
    dup = non_survivor_ids(songs)
    return facts.join(dup, facts["song_id"] == dup["id"], "left_semi").agg(F.count(F.lit(1)).alias("n"))


def delete_duplicate_songs(songs: DataFrame, song_artist: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """Remove non-survivors and, by cascade, their credits and facts (facts are not repointed)."""
    dup = non_survivor_ids(songs).withColumnRenamed("id", "dup_id")
    return {
        "songs": songs.join(dup, songs["id"] == dup["dup_id"], "left_anti"),
        "song_artist": song_artist.join(dup, song_artist["song_id"] == dup["dup_id"], "left_anti"),
        "weeks_songs": facts.join(dup, facts["song_id"] == dup["dup_id"], "left_anti"),
    }


def surviving_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id)`` of every row left in ``tables``."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"))
        out = part if out is None else out.unionByName(part)
    return out


def _moved() -> Column:
    return F.coalesce(F.col("id") != F.col("first_id"), F.lit(False))


def find_survivors(songs: DataFrame) -> DataFrame:
    """``songs_with_survivor``, checkpointed, with the title and label of the songs that stay only."""
    kept = [F.when(~_moved(), F.col(c)).alias(c) for c in SONG_KEY]
    return songs_with_survivor(songs).select("id", *kept, "first_id", *further_columns(songs, SONGS)).checkpoint()


def merge_songs(tables: Tables, found: DataFrame | None = None) -> Tables:
    """Remove duplicate songs and their credits and move their facts to the survivor, merging no facts.

    All three tables need the survivors and every report starts here, so they are
    checkpointed; ``found`` are those of ``tables.songs`` if they are there already.
    """
    found = find_survivors(tables.songs) if found is None else found
    duplicates = found.where(_moved()).select("id", "first_id")
    dup = duplicates.select(F.col("id").alias("dup_id"))
    stay = found.where(~_moved()).select(*SONGS.fieldNames())
    songs = stay.join(dup, stay["id"] == dup["dup_id"], "left_anti")
    credits = tables.song_artist.join(dup, tables.song_artist["song_id"] == dup["dup_id"], "left_anti")
    facts = _repoint(tables.weeks_songs, duplicates).withColumnRenamed("fact_id", "id").drop("original_song_id")
    return tables.with_(songs=songs, song_artist=credits, weeks_songs=facts)


def repair_duplicate_songs(tables: Tables) -> Tables:
    """Merge duplicate songs into their survivor.

    Facts move to the survivor and facts then equal in song and week merge
    (lowest id, summed streams); non-survivors and their credits are removed.
    Idempotent: repairing the result changes nothing.
    """
    merged = merge_songs(tables)
    return merged.with_(weeks_songs=merge_facts(merged.weeks_songs))
