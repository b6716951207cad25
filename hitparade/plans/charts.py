"""Weekly charts and the weekly report.

A week's chart ranks the week's facts by streams (descending, nulls last, then
song id) among songs that have a known label and at least one credit naming a
known artist. The report adds, for calendar weeks, the song's rank in the week
ending exactly 7 days earlier (``previous``), the size of the move, its type
(UP, DOWN, STOP, RE-ENTRY, NEW) and the best rank so far (``peak``).

Plan shape for the all-weeks report:

1. the chartable song ids (label join + credit aggregation, keyed by song);
2. facts semi-joined to them, then ranked per week by ``number_rows`` -- the
   range shuffle splits a large week over many tasks;
3. one window pass per song over its calendar weeks (a song has at most one
   row per week after repair, so groups stay small) for previous, type and peak;
4. the text columns (title, label name, credit line) joined last, so they are
   shuffled once, not through the week and song shuffles.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.calendar import Calendar
from hitparade.operators.numbering import number_rows
from hitparade.schemas import Tables

CHART_COLUMNS = ["song_id", "rank", "track_name", "artist_names", "record_company_name", "streams"]
NINE_COLUMNS = CHART_COLUMNS + ["previous", "move", "type_move"]
FULL_COLUMNS = NINE_COLUMNS + ["peak"]


def artist_credits(song_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """``(song_id, artist_names)``: known artists' names joined by ', ' in credit order.

    Repeated credits repeat the name; null names add nothing; a song whose
    matched names are all null gets an empty string.
    """
    sa = song_artist.select(F.col("id").alias("credit_id"), "song_id", "artist_id")
    a = artists.select(F.col("id").alias("a_id"), F.col("name"))
    joined = sa.join(a, sa["artist_id"] == a["a_id"], "inner")
    return joined.groupBy("song_id").agg(
        F.coalesce(
            F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY credit_id, name)"), F.lit("")
        ).alias("artist_names")
    )


def chartable_songs(tables: Tables) -> DataFrame:
    """Songs that can chart, with ``track_name``, ``record_company_name`` and ``artist_names``."""
    rc = tables.record_companies.select(F.col("id").alias("rc_id"), F.col("name").alias("record_company_name"))
    s = tables.songs.select(F.col("id").alias("song_id"), "track_name", "record_company_id")
    labelled = s.join(rc, s["record_company_id"] == rc["rc_id"], "inner").select(
        "song_id", "track_name", "record_company_name"
    )
    return labelled.join(artist_credits(tables.song_artist, tables.artists), "song_id", "inner")


def chart_facts(facts: DataFrame) -> DataFrame:
    """Facts with both dates set, one row per song, week and streams value."""
    return (
        facts.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("song_id", "start_date", "end_date", "streams")
        .distinct()
    )


def rank_weeks(facts: DataFrame, chartable: DataFrame) -> DataFrame:
    """Rank ``facts`` among chartable songs within each ``(start_date, end_date)``."""
    charted = facts.join(chartable.select("song_id"), "song_id", "left_semi")
    return number_rows(
        charted,
        order_by=[F.col("streams").desc_nulls_last(), F.col("song_id").asc()],
        partition_by=["start_date", "end_date"],
        name="rank",
    )


def _with_details(rows: DataFrame, chartable: DataFrame, columns: list[str]) -> DataFrame:
    return rows.join(chartable, "song_id", "inner").select(*columns)


def weekly_chart(tables: Tables, week: tuple[date, date] | None = None) -> DataFrame:
    """The chart of every distinct ``(start_date, end_date)`` of the facts, or of one pair.

    With ``week`` the result has the six chart columns, ordered by rank;
    without it, ``start_date`` and ``end_date`` lead.
    """
    facts = chart_facts(tables.weeks_songs)
    if week is not None:
        facts = facts.where((F.col("start_date") == F.lit(week[0])) & (F.col("end_date") == F.lit(week[1])))
    chartable = chartable_songs(tables).checkpoint()
    ranked = rank_weeks(facts, chartable)
    if week is not None:
        return _with_details(ranked, chartable, CHART_COLUMNS).orderBy("rank")
    return _with_details(ranked, chartable, ["start_date", "end_date"] + CHART_COLUMNS)


def calendar_facts(tables: Tables, calendar: Calendar = Calendar(), through: date | None = None) -> DataFrame:
    """Facts of calendar weeks ending on or before ``through``; the date filters reach the scan."""
    facts = chart_facts(tables.weeks_songs)
    if through is not None:
        facts = facts.where(F.col("end_date") <= F.lit(through))
    return facts.where(calendar.is_week("start_date", "end_date"))


def calendar_chart_rows(
    tables: Tables, calendar: Calendar = Calendar(), through: date | None = None, chartable: DataFrame | None = None
) -> DataFrame:
    """Ranked chart rows of calendar weeks (ending on or before ``through``).

    Callers that join the songs' details afterwards pass the checkpointed
    ``chartable`` songs, so that these are worked out once.
    """
    return rank_weeks(calendar_facts(tables, calendar, through), chartable or chartable_songs(tables))


def _movement(previous: Column, rank: Column, charted_before: Column) -> tuple[Column, Column]:
    move = F.abs(previous - rank)
    type_move = (
        F.when(previous > rank, "UP")
        .when(previous < rank, "DOWN")
        .when(previous == rank, "STOP")
        .when(charted_before, "RE-ENTRY")
        .otherwise("NEW")
    )
    return move, type_move


def with_history(ranked: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Add ``previous``, ``move``, ``type_move`` and ``peak`` to ranked calendar rows.

    One window over each song's weeks, ordered by days since the anchor:
    ``previous`` is the best rank in the frame exactly 7 days back (so a week
    with no data leaves it null), ``peak`` the best rank up to and including
    the row's week, and RE-ENTRY needs any row in an earlier week.
    """
    h = Window.partitionBy("song_id").orderBy("_day")
    df = ranked.withColumn("_day", calendar.day_index("end_date"))
    previous = F.min("rank").over(h.rangeBetween(-7, -7))
    earlier = F.count(F.lit(1)).over(h.rangeBetween(Window.unboundedPreceding, -1))
    peak = F.min("rank").over(h.rangeBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("previous", previous).withColumn("_earlier", earlier).withColumn("peak", peak)
    move, type_move = _movement(F.col("previous"), F.col("rank"), F.col("_earlier") > 0)
    return df.withColumn("move", move).withColumn("type_move", type_move).drop("_day", "_earlier")


def chart_report(tables: Tables, calendar: Calendar = Calendar(), peak: bool = True) -> DataFrame:
    """The weekly report for every calendar week in one job (ten columns, or nine without peak)."""
    chartable = chartable_songs(tables).checkpoint()
    history = with_history(calendar_chart_rows(tables, calendar, chartable=chartable), calendar)
    columns = ["start_date", "end_date"] + (FULL_COLUMNS if peak else NINE_COLUMNS)
    return _with_details(history, chartable, columns)


def chart_report_for_week(
    tables: Tables, start: date, end: date, calendar: Calendar = Calendar(), peak: bool = True
) -> DataFrame:
    """The report of one calendar week, ordered by rank; empty for any other date pair.

    Only the week's songs need history, so instead of a window over every song
    their earlier rows are aggregated (previous week's rank, best rank before,
    best rank through the week) with a partially aggregated ``groupBy``.
    """
    columns = FULL_COLUMNS if peak else NINE_COLUMNS
    if not calendar.is_week_pair(start, end):
        return _empty_report(tables, columns)
    chartable = chartable_songs(tables).checkpoint()
    ranked = calendar_chart_rows(tables, calendar, end, chartable)
    target = ranked.where(F.col("end_date") == F.lit(end))
    last_week = end - timedelta(days=7)
    history = (
        ranked.join(target.select("song_id").distinct(), "song_id", "left_semi")
        .groupBy("song_id")
        .agg(
            F.min(F.when(F.col("end_date") == F.lit(last_week), F.col("rank"))).alias("previous"),
            F.min(F.when(F.col("end_date") < F.lit(end), F.col("rank"))).alias("_best_before"),
            F.min("rank").alias("peak"),
        )
    )
    rows = target.join(history, "song_id", "left")
    move, type_move = _movement(F.col("previous"), F.col("rank"), F.col("_best_before").isNotNull())
    rows = rows.withColumn("move", move).withColumn("type_move", type_move)
    return _with_details(rows, chartable, columns).orderBy("rank")


def _empty_report(tables: Tables, columns: list[str]) -> DataFrame:
    rows = tables.weeks_songs.where(F.lit(False)).select(
        "song_id",
        F.lit(None).cast("long").alias("rank"),
        "streams",
        F.lit(None).cast("long").alias("previous"),
        F.lit(None).cast("long").alias("move"),
        F.lit(None).cast("string").alias("type_move"),
        F.lit(None).cast("long").alias("peak"),
    )
    return _with_details(rows, chartable_songs(tables), columns)


def previous_ranks(
    tables: Tables, end: date, include_week: bool = False, calendar: Calendar = Calendar()
) -> DataFrame:
    """``(found_song_id, found_rank)`` of every calendar chart row ending before ``end``
    (or on it, with ``include_week``). Not deduplicated."""
    ranked = calendar_chart_rows(tables, calendar, through=end)
    if not include_week:
        ranked = ranked.where(F.col("end_date") < F.lit(end))
    return ranked.select(F.col("song_id").alias("found_song_id"), F.col("rank").alias("found_rank"))


def best_rank(tables: Tables, end: date, include_week: bool, calendar: Calendar = Calendar()) -> DataFrame:
    """Each song's lowest rank in that history: before ``end`` marks re-entry, through it is the peak."""
    return (
        previous_ranks(tables, end, include_week, calendar)
        .groupBy("found_song_id")
        .agg(F.min("found_rank").alias("found_song_rank"))
    )


def rank_movement(tables: Tables, calendar: Calendar = Calendar()) -> DataFrame:
    return with_history(calendar_chart_rows(tables, calendar), calendar).select("start_date", "end_date", "song_id", "rank", "previous", "move")


def classify_movement(tables: Tables, calendar: Calendar = Calendar()) -> DataFrame:
    return with_history(calendar_chart_rows(tables, calendar), calendar).select("start_date", "end_date", "song_id", "rank", "type_move")
