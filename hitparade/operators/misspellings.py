"""Song titles of one label that are only a letter or two apart.

Comparing all titles of a label is out of reach for large labels. Two titles
within ``k`` edits differ in at most ``k * q`` of their distinct groups of ``q``
letters, so they share one of the ``k * q + 1`` groups that are rarest in their
label. Titles meet there only, which keeps common words from bringing together
most of a label, and the join itself counts the edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import casefold_trimmed, null_safe_on

#: Edits, letters a group, shortest and longest title. Titles of 10 letters may pair with either side.
SHORT, LONG = (1, 2, 5, 10), (2, 3, 10, None)


def title_forms(songs: DataFrame) -> DataFrame:
    """``(record_company_id, track_name, form)``: every exact title of a label with its trimmed, case-folded form."""
    titles = songs.where("record_company_id IS NOT NULL AND track_name IS NOT NULL")
    return titles.select("record_company_id", "track_name").distinct().withColumn("form", casefold_trimmed("track_name"))


def _rarest_groups(forms: DataFrame, edits: int, letters: int, shortest: int, longest: int | None) -> DataFrame:
    """Every form with its ``edits * letters + 1`` rarest letter groups, one row for each."""
    size = F.length("form")
    fitting = forms.where(size >= shortest if longest is None else size.between(shortest, longest))
    starts = F.sequence(F.lit(1), F.length("form") - letters + 1)
    groups = fitting.select("record_company_id", "form", F.explode(F.array_distinct(F.transform(starts, lambda k: F.substring("form", k, letters)))).alias("group"))
    counts = groups.groupBy("record_company_id", "group").agg(F.count(F.lit(1)).alias("held"))
    # Null-safe, so that both sides get their own shuffle and frequent groups can be split.
    g, c = groups.alias("g"), counts.alias("c")
    counted = g.join(c, null_safe_on(g, c, ["record_company_id", "group"])).select("g.*", "c.held")
    rarest = counted.groupBy("record_company_id", "form").agg(F.array_sort(F.collect_list(F.struct("held", "group"))).alias("groups"))
    kept = F.explode(F.slice("groups.group", 1, edits * letters + 1)).alias("group")
    return rarest.select("record_company_id", "form", F.length("form").alias("size"), kept)


def _close_pairs(forms: DataFrame, edits: int, letters: int, shortest: int, longest: int | None) -> DataFrame:
    rows = _rarest_groups(forms, edits, letters, shortest, longest).checkpoint()
    # The longer title of a pair looks for partners of its own size and of up to ``edits`` letters less.
    sizes = F.explode(F.sequence(F.col("size") - edits, F.col("size"))).alias("partner_size")
    longer, shorter = rows.select("*", sizes).alias("l"), rows.alias("s")
    distance = F.levenshtein(F.col("l.form"), F.col("s.form"), edits)
    met = (
        (F.col("l.record_company_id") == F.col("s.record_company_id"))
        & (F.col("l.group") == F.col("s.group"))
        & (F.col("l.partner_size") == F.col("s.size"))
        & ((F.col("l.size") > F.col("s.size")) | (F.col("l.form") > F.col("s.form")))
        & distance.between(1, F.floor(F.col("s.size") / 5))
    )
    return longer.join(shorter, met).select(
        "l.record_company_id",
        F.least("l.form", "s.form").alias("title_a"),
        F.greatest("l.form", "s.form").alias("title_b"),
        distance.alias("distance"),
    )


def misspelt_song_titles(songs: DataFrame, credits: DataFrame) -> DataFrame:
    """Pairs of a label's titles at most two edits, and at most a fifth of the shorter title, apart.

    Case and outer white space don't count. ``songs_a`` and ``songs_b`` are the
    songs with each title; the rarer one is the likelier mistake. ``same_artist``
    tells whether one of the artists in ``credits`` (``song_id, artist_id``) has
    songs with both.
    """
    exact = title_forms(songs).checkpoint()
    key = ["record_company_id", "track_name"]
    held = songs.groupBy(*key).agg(F.count(F.lit(1)).alias("songs"))
    forms = exact.join(held, key).groupBy("record_company_id", "form").agg(F.sum("songs").alias("songs")).checkpoint()
    pairs = _close_pairs(forms, *SHORT).unionByName(_close_pairs(forms, *LONG)).distinct().checkpoint()

    credited = credits.join(songs.select(F.col("id").alias("song_id"), *key), "song_id").select(*key, "artist_id").distinct()
    artists = credited.join(exact, key).select("record_company_id", "form", "artist_id").distinct()
    both = ["record_company_id", "title_a", "title_b"]
    of_a, of_b = artists.withColumnRenamed("form", "title_a"), artists.withColumnRenamed("form", "title_b")
    shared = pairs.select(*both).join(of_a, both[:2]).join(of_b, ["record_company_id", "title_b", "artist_id"]).select(*both).distinct()
    for side in "ab":
        pairs = pairs.join(forms.select("record_company_id", F.col("form").alias(f"title_{side}"), F.col("songs").alias(f"songs_{side}")), ["record_company_id", f"title_{side}"])
    flagged = pairs.join(shared.withColumn("_shared", F.lit(True)), both, "left")
    return flagged.select(*both, "distance", "songs_a", "songs_b", F.coalesce("_shared", F.lit(False)).alias("same_artist"))
