"""SQL (DuckDB dialect) stating the expected result of the chart jobs, over the raw tables as views.

These are written with plain joins and correlated subqueries, independent of
the window and numbering plans the jobs use, and serve as test oracles.
"""

# Duplicate repair, then the chartable songs and the ranked chart of every week pair.
REPAIRED_CHART_CTES = """
firsts AS (
    SELECT s.id, (SELECT min(s2.id) FROM songs s2
                  WHERE s2.track_name IS NOT DISTINCT FROM s.track_name
                    AND s2.record_company_id IS NOT DISTINCT FROM s.record_company_id) AS first_id
    FROM songs s
),
dups AS (SELECT id FROM firsts WHERE id <> first_id),
songs_r AS (SELECT s.* FROM songs s WHERE s.id NOT IN (SELECT id FROM dups)),
credits_r AS (SELECT sa.* FROM song_artist sa
              WHERE NOT EXISTS (SELECT 1 FROM dups d WHERE d.id = sa.song_id)),
facts_r AS (
    SELECT min(w.id) AS fact_id, coalesce(f.first_id, w.song_id) AS song_id,
           w.start_date, w.end_date, sum(w.streams) AS streams
    FROM weeks_songs w LEFT JOIN firsts f ON f.id = w.song_id
    GROUP BY coalesce(f.first_id, w.song_id), w.start_date, w.end_date
),
credit_lines AS (
    SELECT sa.song_id, coalesce(string_agg(a.name, ', ' ORDER BY sa.id, a.name), '') AS artist_names
    FROM credits_r sa JOIN artists a ON a.id = sa.artist_id
    GROUP BY sa.song_id
),
chartable AS (
    SELECT s.id AS song_id, s.track_name, rc.name AS record_company_name, c.artist_names
    FROM songs_r s
    JOIN record_companies rc ON rc.id = s.record_company_id
    JOIN credit_lines c ON c.song_id = s.id
),
chart AS (
    SELECT f.start_date, f.end_date, f.song_id, f.streams,
           row_number() OVER (PARTITION BY f.start_date, f.end_date
                              ORDER BY f.streams DESC NULLS LAST, f.song_id) AS rank
    FROM (SELECT DISTINCT song_id, start_date, end_date, streams FROM facts_r
          WHERE start_date IS NOT NULL AND end_date IS NOT NULL) f
    WHERE f.song_id IN (SELECT song_id FROM chartable)
),
calendar AS (
    SELECT CAST(d AS DATE) AS end_date
    FROM generate_series(TIMESTAMP '2022-01-06', TIMESTAMP '2026-12-31', INTERVAL 7 DAY) t(d)
),
cchart AS (
    SELECT c.* FROM chart c JOIN calendar k ON k.end_date = c.end_date AND c.start_date = k.end_date - 6
)
"""

CHART_REPORT_ALL_WEEKS = (
    "WITH "
    + REPAIRED_CHART_CTES
    + """,
report AS (
    SELECT w.start_date, w.end_date, w.song_id, w.rank, c.track_name, c.artist_names,
           c.record_company_name, w.streams,
           (SELECT min(p.rank) FROM cchart p
            WHERE p.song_id = w.song_id AND p.end_date = w.end_date - 7) AS previous,
           (SELECT min(b.rank) FROM cchart b
            WHERE b.song_id = w.song_id AND b.end_date < w.end_date) AS best_before,
           (SELECT min(b.rank) FROM cchart b
            WHERE b.song_id = w.song_id AND b.end_date <= w.end_date) AS peak
    FROM cchart w JOIN chartable c ON c.song_id = w.song_id
)
SELECT start_date, end_date, song_id, CAST(rank AS BIGINT) AS rank, track_name, artist_names,
       record_company_name, streams, previous, abs(previous - rank) AS move,
       CASE WHEN previous > rank THEN 'UP' WHEN previous < rank THEN 'DOWN'
            WHEN previous = rank THEN 'STOP' WHEN best_before IS NOT NULL THEN 'RE-ENTRY'
            ELSE 'NEW' END AS type_move,
       peak
FROM report
"""
)

CHART_REPORT_NINE_COLUMNS = (
    "SELECT start_date, end_date, song_id, rank, track_name, artist_names, record_company_name, "
    "streams, previous, move, type_move FROM (" + CHART_REPORT_ALL_WEEKS + ")"
)

CHART_REPORT_FOR_WEEK = (
    "SELECT song_id, rank, track_name, artist_names, record_company_name, streams, previous, move, "
    "type_move, peak FROM (" + CHART_REPORT_ALL_WEEKS + ") "
    "WHERE start_date = DATE '2023-06-02' AND end_date = DATE '2023-06-08'"
)

CHART_REPORT_NINE_FOR_WEEK = (
    "SELECT song_id, rank, track_name, artist_names, record_company_name, streams, previous, move, "
    "type_move FROM (" + CHART_REPORT_ALL_WEEKS + ") "
    "WHERE start_date = DATE '2023-06-02' AND end_date = DATE '2023-06-08'"
)

WEEKLY_CHART_ALL_WEEKS = (
    "WITH "
    + REPAIRED_CHART_CTES
    + """
SELECT w.start_date, w.end_date, w.song_id, CAST(w.rank AS BIGINT) AS rank, c.track_name, c.artist_names,
       c.record_company_name, w.streams
FROM chart w JOIN chartable c ON c.song_id = w.song_id
"""
)

WEEKLY_CHART_FOR_WEEK = (
    "SELECT song_id, rank, track_name, artist_names, record_company_name, streams FROM ("
    + WEEKLY_CHART_ALL_WEEKS
    + ") WHERE start_date = DATE '2023-06-02' AND end_date = DATE '2023-06-08'"
)

ARTIST_CREDITS = """
SELECT sa.song_id, coalesce(string_agg(a.name, ', ' ORDER BY sa.id, a.name), '') AS artist_names
FROM song_artist sa JOIN artists a ON a.id = sa.artist_id
GROUP BY sa.song_id
"""

_CALENDAR_ROWS = "WITH " + REPAIRED_CHART_CTES

PREVIOUS_RANKS = (
    _CALENDAR_ROWS
    + "SELECT song_id AS found_song_id, CAST(rank AS BIGINT) AS found_rank FROM cchart "
    "WHERE end_date < DATE '2023-06-08'"
)

PREVIOUS_RANKS_INCLUSIVE = (
    _CALENDAR_ROWS
    + "SELECT song_id AS found_song_id, CAST(rank AS BIGINT) AS found_rank FROM cchart "
    "WHERE end_date <= DATE '2023-06-08'"
)

BEST_RANK_BEFORE_WEEK = (
    "SELECT found_song_id, min(found_rank) AS found_song_rank FROM (" + PREVIOUS_RANKS + ") GROUP BY 1"
)

PEAK_THROUGH_WEEK = (
    "SELECT found_song_id, min(found_rank) AS found_song_rank FROM (" + PREVIOUS_RANKS_INCLUSIVE + ") GROUP BY 1"
)

RANK_MOVEMENT = (
    "SELECT start_date, end_date, song_id, rank, previous, move FROM (" + CHART_REPORT_ALL_WEEKS + ")"
)

CLASSIFY_MOVEMENT = "SELECT start_date, end_date, song_id, rank, type_move FROM (" + CHART_REPORT_ALL_WEEKS + ")"
