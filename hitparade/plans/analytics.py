"""Analytics over the weekly report: presence per label and artist, weekly
summaries, chart runs, number ones, top-k and approximate distributions.

Every function takes the all-weeks report (``charts.chart_report``), so a
caller computing several of them materialises the report once. Aggregations
are ``groupBy`` with partial aggregation; the only windows are per song (a
song has at most one row per calendar week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.calendar import Calendar
from hitparade.operators.numbering import number_rows
from hitparade.schemas import Tables


def song_artist_ids(tables: Tables) -> DataFrame:
    """Distinct ``(song_id, artist_id)`` of credits naming a known artist."""
    known = tables.artists.select(F.col("id").alias("artist_id"))
    return tables.song_artist.select("song_id", "artist_id").join(known, "artist_id", "left_semi").distinct()


def label_week_presence(report: DataFrame) -> DataFrame:
    return report.groupBy("end_date", "record_company_name").agg(
        F.count(F.lit(1)).alias("songs"), F.min("rank").alias("best_rank"), F.sum("streams").alias("streams")
    )


def artist_week_presence(report: DataFrame, tables: Tables) -> DataFrame:
    credited = report.select("end_date", "song_id", "rank").join(song_artist_ids(tables), "song_id", "inner")
    per_artist = credited.groupBy("end_date", "artist_id").agg(
        F.count(F.lit(1)).alias("songs"), F.min("rank").alias("best_rank")
    )
    names = tables.artists.groupBy(F.col("id").alias("artist_id")).agg(F.min("name").alias("artist_name"))
    return per_artist.join(names, "artist_id", "inner").select(
        "end_date", "artist_id", "artist_name", "songs", "best_rank"
    )


def weekly_chart_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("end_date").agg(
        F.count(F.lit(1)).alias("songs"),
        F.sum("streams").alias("total_streams"),
        F.count_if(F.col("streams").isNull()).alias("null_streams"),
        F.count_if(F.col("type_move") == "NEW").alias("new_songs"),
        F.max(F.when(F.col("rank") == 1, F.col("song_id"))).alias("top_song_id"),
    )


def movement_counts_per_week(report: DataFrame) -> DataFrame:
    return report.groupBy("end_date", "type_move").agg(F.count(F.lit(1)).alias("n"))


def weekly_top(report: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of every week (ranks are distinct, so ties never widen the cut)."""
    return report.where(F.col("rank") <= k)


def chart_runs(report: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Every maximal run of consecutive calendar weeks per song: ``song_id, run_weeks, run_start, run_end``."""
    weeks = report.select("song_id", "end_date").distinct()
    w = Window.partitionBy("song_id").orderBy("end_date")
    island = (calendar.day_index("end_date") / 7).cast("long") - F.row_number().over(w)
    return (
        weeks.withColumn("_island", island)
        .groupBy("song_id", "_island")
        .agg(
            F.count(F.lit(1)).alias("run_weeks"), F.min("end_date").alias("run_start"), F.max("end_date").alias("run_end")
        )
        .drop("_island")
    )


def longest_chart_runs(report: DataFrame, top: int = 100, calendar: Calendar = Calendar()) -> DataFrame:
    """The ``top`` songs with the longest unbroken runs, position 1..top (ties by lower song id)."""
    best = chart_runs(report, calendar).groupBy("song_id").agg(
        F.min(F.struct((-F.col("run_weeks")).alias("neg"), "run_start", "run_end")).alias("b")
    )
    runs = best.select("song_id", (-F.col("b.neg")).alias("run_weeks"), "b.run_start", "b.run_end")
    leaders = runs.orderBy(F.col("run_weeks").desc(), F.col("song_id").asc()).limit(top)
    position = F.row_number().over(Window.orderBy(F.col("run_weeks").desc(), F.col("song_id").asc()))
    return leaders.select(position.cast("long").alias("position"), "song_id", "run_weeks", "run_start", "run_end")


def reentry_gaps(report: DataFrame) -> DataFrame:
    w = Window.partitionBy("song_id").orderBy("end_date")
    with_last = report.select("end_date", "song_id", "rank", "type_move").withColumn(
        "last_week", F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    return with_last.where(F.col("type_move") == "RE-ENTRY").select(
        "end_date",
        "song_id",
        "rank",
        "last_week",
        (F.floor(F.datediff("end_date", "last_week") / 7) - 1).cast("long").alias("gap_weeks"),
    )


def song_chart_runs(report: DataFrame) -> DataFrame:
    best = F.min("rank").over(Window.partitionBy("song_id"))
    rows = report.withColumn("_best", best)
    return rows.groupBy("song_id").agg(
        F.max_by("track_name", "end_date").alias("track_name"),
        F.min("end_date").alias("first_week"),
        F.max("end_date").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.min("rank").alias("best_rank"),
        F.count_if(F.col("rank") == F.col("_best")).alias("weeks_at_best"),
        F.count_if(F.col("type_move") == "RE-ENTRY").alias("reentries"),
    )


def number_one_songs(report: DataFrame) -> DataFrame:
    ones = report.where(F.col("rank") == 1)
    return ones.groupBy("song_id").agg(
        F.min_by("track_name", "end_date").alias("track_name"),
        F.min_by("artist_names", "end_date").alias("artist_names"),
        F.min("end_date").alias("first_week"),
        F.count(F.lit(1)).alias("weeks_at_one"),
    )


def approx_weekly_distinct_artists(report: DataFrame, tables: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct artists per week (relative standard deviation ``rsd``) and exact row counts."""
    credited = report.select("end_date", "song_id").join(song_artist_ids(tables), "song_id", "inner")
    approx = credited.groupBy("end_date").agg(
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("approx_artists")
    )
    rows = report.groupBy("end_date").agg(F.count(F.lit(1)).alias("exact_rows"))
    return rows.join(approx, "end_date", "left").select(
        "end_date", F.coalesce("approx_artists", F.lit(0.0)).alias("approx_artists"), "exact_rows"
    )


def summarise_week_artists(report: DataFrame, tables: Tables, precision: int = 14) -> DataFrame:
    """``(end_date, artists, chart_rows)``: every week's credited artists as a sketch of at most ``2 ** precision`` bytes.

    Store these summaries: those of several weeks merge into one without the weeks' charts.
    """
    credits = song_artist_ids(tables).groupBy("song_id").agg(F.collect_list("artist_id").alias("_artists"))
    credited = report.select("end_date", "song_id").join(credits, "song_id", "left")
    rows = credited.select("end_date", F.posexplode_outer("_artists").alias("_k", "artist_id"))
    return rows.groupBy("end_date").agg(
        F.hll_sketch_agg("artist_id", precision).alias("artists"),
        F.count_if(F.coalesce("_k", F.lit(0)) == 0).alias("chart_rows"),
    )


def rolling_distinct_artists(summaries: DataFrame, windows: tuple[int, ...] = (4, 13, 52)) -> DataFrame:
    """Distinct artists over the last weeks up to each week of ``summaries``, for every length in ``windows``.

    Weeks without a summary count towards a window's length but add nothing.
    """
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_weeks")
    spread = summaries.select("*", lengths).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.col("window_weeks") - 1), lambda k: F.date_add("end_date", 7 * k))).alias("end_date"),
        "window_weeks",
        "artists",
        "chart_rows",
    )
    known = spread.join(summaries.select("end_date"), "end_date", "left_semi")
    return known.groupBy("end_date", "window_weeks").agg(
        F.hll_sketch_estimate(F.hll_union_agg("artists")).cast("double").alias("approx_artists"),
        F.sum("chart_rows").alias("chart_rows"),
    )


def approx_weekly_stream_quantiles(report: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Median and 90th percentile of streams per week from mergeable quantile summaries."""
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return (
        report.where(F.col("streams").isNotNull())
        .groupBy("end_date")
        .agg(q.alias("_q"))
        .select("end_date", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
    )


def uncharted_songs(tables: Tables) -> DataFrame:
    """Songs with facts that can never chart: no known label, or no credit naming a known artist."""
    facts = tables.weeks_songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("facts"))
    songs = tables.songs.select(F.col("id").alias("song_id"), "record_company_id").join(facts, "song_id", "inner")
    labels = tables.record_companies.select(F.col("id").alias("_label")).distinct()
    labelled = songs.join(labels, songs["record_company_id"] == labels["_label"], "left")
    credited = song_artist_ids(tables).select("song_id").distinct().withColumn("_credited", F.lit(True))
    full = labelled.join(credited, "song_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_label").isNull(), F.lit("no_label")),
            F.when(F.col("_credited").isNull(), F.lit("no_artist")),
        )
    )
    return full.select("song_id", F.explode(reasons).alias("reason"), "facts")


def missing_weeks(weeks_songs: DataFrame, staging: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Calendar weeks with no row in the facts or in staging."""
    seen = (
        weeks_songs.select("end_date")
        .unionByName(staging.select("end_date"))
        .where(F.col("end_date").isNotNull())
        .distinct()
    )
    cal = calendar.weeks(staging.sparkSession)
    return cal.join(seen, cal["end_date_week"] == seen["end_date"], "left_anti")


def label_weekly_stream_share(report: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Each label's share of its week's charted streams, its rank among the week's labels
    and its share in the week 7 days earlier.

    ``share`` is the label's streams over the week's (nulls ignored; null when the
    week has none). Labels are ranked by streams (descending, nulls last), then
    name, with ``number_rows`` so a week with very many labels is not one task;
    the previous share comes from one window per label over its weeks.
    """
    per_label = report.groupBy("end_date", "record_company_name").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("streams").alias("streams")
    )
    week_totals = per_label.groupBy("end_date").agg(F.sum("streams").alias("week_streams"))
    shares = per_label.join(week_totals, "end_date", "inner").withColumn(
        "share",
        F.when(F.col("week_streams") > 0, F.col("streams").cast("double") / F.col("week_streams").cast("double")),
    )
    ranked = number_rows(
        shares,
        [F.col("streams").desc_nulls_last(), F.col("record_company_name").asc_nulls_first()],
        partition_by=["end_date"],
        name="label_rank",
    )
    by_label = Window.partitionBy("record_company_name").orderBy("_day").rangeBetween(-7, -7)
    with_previous = ranked.withColumn("_day", calendar.day_index("end_date")).withColumn(
        "previous_share", F.max("share").over(by_label)
    )
    return with_previous.select(
        "end_date", "record_company_name", "songs", "streams", "week_streams", "share", "label_rank", "previous_share"
    )


def artist_chart_runs(report: DataFrame, tables: Tables) -> DataFrame:
    """Per credited artist: charted songs, weeks with at least one song on the chart,
    best rank, weeks at number one, and first and last charted week.

    Rows are first reduced to one per artist and week (partially aggregated),
    so an artist credited on a large share of the chart is never one huge group.
    """
    credited = report.select("end_date", "song_id", "rank").join(song_artist_ids(tables), "song_id", "inner")
    per_week = credited.groupBy("artist_id", "end_date").agg(F.min("rank").alias("best_rank"))
    weekly = per_week.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("best_rank").alias("best_rank"),
        F.count_if(F.col("best_rank") == 1).alias("weeks_at_one"),
        F.min("end_date").alias("first_week"),
        F.max("end_date").alias("last_week"),
    )
    songs = (
        credited.select("artist_id", "song_id").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("songs"))
    )
    names = tables.artists.groupBy(F.col("id").alias("artist_id")).agg(F.min("name").alias("artist_name"))
    return (
        weekly.join(songs, "artist_id", "inner")
        .join(names, "artist_id", "inner")
        .select("artist_id", "artist_name", "songs", "weeks", "best_rank", "weeks_at_one", "first_week", "last_week")
    )


def song_streams_growth(report: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Every chart row of a song that also charted the week before, with that week's
    streams, the change and the ratio (null when a side is null or last week's is 0).

    One window per song over its weeks (a song has at most one row per week).
    """
    by_song = Window.partitionBy("song_id").orderBy("_day").rangeBetween(-7, -7)
    rows = report.select("end_date", "song_id", "rank", "streams").withColumn(
        "_day", calendar.day_index("end_date")
    )
    with_previous = rows.withColumn("_charted_before", F.count(F.lit(1)).over(by_song)).withColumn(
        "previous_streams", F.max("streams").over(by_song)
    )
    return with_previous.where(F.col("_charted_before") > 0).select(
        "end_date",
        "song_id",
        "rank",
        "streams",
        "previous_streams",
        (F.col("streams") - F.col("previous_streams")).alias("streams_change"),
        F.when(
            F.col("previous_streams") != 0,
            F.col("streams").cast("double") / F.col("previous_streams").cast("double"),
        ).alias("streams_ratio"),
    )


def year_end_charts(report: DataFrame, tables: Tables) -> DataFrame:
    """Every year's songs, artists and labels ranked by their streams on the year's charts.

    A row counts in the year of its week end, and in full for each of its song's
    artists. ``position`` orders by streams (descending, nulls last), then id.
    Rows are summed per week first, so a star's or a large label's total is built
    from partial sums and its weeks need no distinct count.
    """
    rows = report.select(F.year("end_date").alias("year"), "end_date", "song_id", "track_name", "streams")
    songs = rows.select("year", F.lit("song").alias("kind"), F.col("song_id").alias("id"), "end_date", "streams")
    artists = rows.join(song_artist_ids(tables), "song_id", "inner").select(
        "year", F.lit("artist").alias("kind"), F.col("artist_id").alias("id"), "end_date", "streams"
    )
    label_of = tables.songs.select(F.col("id").alias("song_id"), "record_company_id")
    labels = rows.join(label_of, "song_id", "inner").select(
        "year", F.lit("label").alias("kind"), F.col("record_company_id").alias("id"), "end_date", "streams"
    )
    per_week = (
        songs.unionByName(artists)
        .unionByName(labels)
        .groupBy("year", "kind", "id", "end_date")
        .agg(F.sum("streams").alias("streams"))
    )
    totals = per_week.groupBy("year", "kind", "id").agg(
        F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("weeks")
    )
    ranked = number_rows(
        totals, [F.col("streams").desc_nulls_last(), F.col("id")], partition_by=["year", "kind"], name="position"
    )
    names = (
        tables.songs.select(F.lit("song").alias("kind"), "id", F.col("track_name").alias("name"))
        .unionByName(tables.artists.select(F.lit("artist").alias("kind"), "id", "name"))
        .unionByName(tables.record_companies.select(F.lit("label").alias("kind"), "id", "name"))
    )
    return ranked.join(names, ["kind", "id"], "inner").select(
        "year", "kind", "position", "id", "name", "streams", "weeks"
    )


def debut_cohort_retention(report: DataFrame) -> DataFrame:
    """Per debut week and whole weeks since: how many of that week's new songs chart then.

    ``debuts`` is the size of the cohort, which is its count at week 0.
    """
    debut = F.min("end_date").over(Window.partitionBy("song_id"))
    rows = report.select("song_id", "end_date").withColumn("debut_week", debut)
    weeks_since = F.floor(F.datediff("end_date", "debut_week") / 7).cast("long")
    counts = rows.groupBy("debut_week", weeks_since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("songs"))
    cohort = Window.partitionBy("debut_week")
    return counts.withColumn("debuts", F.max(F.when(F.col("weeks_since") == 0, F.col("songs"))).over(cohort))


def chart_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Chart rows whose rank or streams differ between two reports, or that only one of them has.

    Rows match on week end, title and label name (nulls equal). As each report
    holds such a key once, both are grouped together in a single shuffle.
    """
    key = ["end_date", "track_name", "record_company_name"]
    both = old.select(*key, "rank", "streams", F.lit(True).alias("_old")).unionByName(
        new.select(*key, "rank", "streams", F.lit(False).alias("_old"))
    )
    matched = both.groupBy(*key).agg(
        F.max(F.when(F.col("_old"), F.col("rank"))).alias("old_rank"),
        F.max(F.when(~F.col("_old"), F.col("rank"))).alias("new_rank"),
        F.max(F.when(F.col("_old"), F.col("streams"))).alias("old_streams"),
        F.max(F.when(~F.col("_old"), F.col("streams"))).alias("new_streams"),
    )
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_streams").eqNullSafe(F.col("new_streams"))
    return matched.where(~same)
