"""SQL entry points: the calendar as a view, charts, history and reports as table functions.

``register(spark, tables)`` ranks every week once (the same plans the jobs
use), exposes the ranked rows and song details as temporary views, and
defines table functions over them, so SQL users call::

    SELECT * FROM chart_weeks;
    SELECT * FROM find_week(DATE '2023-06-05');
    SELECT find_week_by_date(DATE '2023-06-05').end_date;     -- for use on columns
    SELECT * FROM weekly_chart(DATE '2023-06-02', DATE '2023-06-08');
    SELECT * FROM chart_report_nine(DATE '2023-06-02', DATE '2023-06-08');
    SELECT * FROM chart_report_full(DATE '2023-06-02', DATE '2023-06-08');
    SELECT * FROM previous_ranks(DATE '2023-06-08');          -- inclusive => false
    SELECT * FROM previous_ranks(DATE '2023-06-08', true);

``register`` itself ranks all weeks, so register once and call often. A report
call then aggregates the history of its week's songs, as
``charts.chart_report_for_week`` does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hitparade.functions.calendar import Calendar
from hitparade.plans import charts
from hitparade.schemas import Tables

_CHART_TYPES = (
    "song_id BIGINT, rank BIGINT, track_name STRING, artist_names STRING, "
    "record_company_name STRING, streams BIGINT"
)
_NINE_TYPES = _CHART_TYPES + ", previous BIGINT, move BIGINT, type_move STRING"
_FULL_TYPES = _NINE_TYPES + ", peak BIGINT"


def _report_body(calendar: Calendar, with_peak: bool) -> str:
    peak = ", h.peak" if with_peak else ""
    return f"""
    WITH target AS (
        SELECT * FROM hp_calendar_chart
        WHERE start_date = start_date_week AND end_date = end_date_week
          AND end_date >= DATE '{calendar.anchor}' AND end_date <= DATE '{calendar.last}'
          AND pmod(datediff(end_date, DATE '{calendar.anchor}'), 7) = 0
          AND start_date = date_sub(end_date, 6)
    ),
    h AS (
        SELECT song_id, min(prev_rank) AS previous, min(before_rank) AS best_before, min(rank) AS peak
        FROM (
            SELECT song_id, rank,
                   CASE WHEN end_date = date_sub(end_date_week, 7) THEN rank END AS prev_rank,
                   CASE WHEN end_date < end_date_week THEN rank END AS before_rank
            FROM hp_calendar_chart
            WHERE end_date <= end_date_week AND song_id IN (SELECT song_id FROM target)
        )
        GROUP BY song_id
    )
    SELECT t.song_id, t.rank, d.track_name, d.artist_names, d.record_company_name, t.streams,
           h.previous, abs(h.previous - t.rank) AS move,
           CASE WHEN h.previous > t.rank THEN 'UP' WHEN h.previous < t.rank THEN 'DOWN'
                WHEN h.previous = t.rank THEN 'STOP' WHEN h.best_before IS NOT NULL THEN 'RE-ENTRY'
                ELSE 'NEW' END AS type_move{peak}
    FROM target t
    JOIN h ON h.song_id = t.song_id
    JOIN hp_chartable d ON d.song_id = t.song_id
    ORDER BY t.rank
    """


def register_week_lookup(spark: SparkSession, calendar: Calendar = Calendar()) -> None:
    """Register ``find_week_by_date(day)``: the start and end of the calendar week holding ``day``.

    Both are null for a null day or one outside the calendar. The function is
    plain date arithmetic, so calling it on a column joins nothing.
    """
    week_end = f"date_add(day, pmod(datediff(DATE '{calendar.anchor}', day), 7))"
    inside = f"{week_end} BETWEEN DATE '{calendar.anchor}' AND DATE '{calendar.last}'"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION find_week_by_date(day DATE)
        RETURNS STRUCT<start_date: DATE, end_date: DATE>
        RETURN named_struct('start_date', CASE WHEN {inside} THEN date_sub({week_end}, 6) END,
                            'end_date', CASE WHEN {inside} THEN {week_end} END)"""
    )


def register(spark: SparkSession, tables: Tables, calendar: Calendar = Calendar()) -> None:
    """Register the calendar view and the chart, report and history table functions."""
    register_week_lookup(spark, calendar)
    calendar.weeks(spark).createOrReplaceTempView("chart_weeks")
    chartable = charts.chartable_songs(tables).checkpoint()
    chartable.createOrReplaceTempView("hp_chartable")
    ranked = charts.rank_weeks(charts.chart_facts(tables.weeks_songs), chartable)
    ranked.createOrReplaceTempView("hp_weekly_chart")
    ranked.where(calendar.is_week("start_date", "end_date")).createOrReplaceTempView("hp_calendar_chart")

    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION find_week(day DATE)
        RETURNS TABLE (start_date_week DATE, end_date_week DATE)
        RETURN SELECT w.start_date_week, w.end_date_week FROM chart_weeks w
               WHERE day BETWEEN w.start_date_week AND w.end_date_week"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION weekly_chart(start_date_week DATE, end_date_week DATE)
        RETURNS TABLE ({_CHART_TYPES})
        RETURN SELECT song_id, rank, track_name, artist_names, record_company_name, streams
               FROM hp_weekly_chart JOIN hp_chartable USING (song_id)
               WHERE start_date = start_date_week AND end_date = end_date_week
               ORDER BY rank"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION chart_report_nine(start_date_week DATE, end_date_week DATE)
        RETURNS TABLE ({_NINE_TYPES})
        RETURN {_report_body(calendar, with_peak=False)}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION chart_report_full(start_date_week DATE, end_date_week DATE)
        RETURNS TABLE ({_FULL_TYPES})
        RETURN {_report_body(calendar, with_peak=True)}"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION previous_ranks(end_date_week DATE, inclusive BOOLEAN DEFAULT false)
        RETURNS TABLE (found_song_id BIGINT, found_rank BIGINT)
        RETURN SELECT song_id AS found_song_id, rank AS found_rank
               FROM hp_calendar_chart
               WHERE end_date < end_date_week OR (inclusive AND end_date = end_date_week)"""
    )
