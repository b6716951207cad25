"""SQL (DuckDB dialect) stating the expected result of the staging checks, over the raw tables as views."""

CALENDAR_CTE = """
calendar AS (
    SELECT CAST(d AS DATE) AS end_date
    FROM generate_series(TIMESTAMP '2022-01-06', TIMESTAMP '2026-12-31', INTERVAL 7 DAY) t(d)
)
"""

REPEATED_STAGING_ROWS = """
SELECT id, first_id, copies FROM (
    SELECT id,
           min(id) OVER g AS first_id,
           count(*) OVER g AS copies
    FROM weekly_tops
    WINDOW g AS (PARTITION BY rank, uri, artist_names, track_name, source, peak_rank, previous_rank,
                              weeks_on_chart, streams, end_date)
) WHERE id <> first_id
"""

VALIDATE_STAGING = (
    "WITH "
    + CALENDAR_CTE
    + """
SELECT id, 'no_artists' AS reason FROM weekly_tops WHERE artist_names IS NULL OR artist_names = ''
UNION ALL SELECT id, 'no_label' FROM weekly_tops WHERE source IS NULL
UNION ALL SELECT id, 'no_streams' FROM weekly_tops WHERE streams IS NULL
UNION ALL SELECT id, 'no_date' FROM weekly_tops WHERE end_date IS NULL
UNION ALL SELECT id, 'off_calendar' FROM weekly_tops
          WHERE end_date IS NOT NULL AND end_date NOT IN (SELECT end_date FROM calendar)
UNION ALL SELECT id, 'too_long_uri' FROM weekly_tops WHERE length(uri) > 255
UNION ALL SELECT id, 'too_long_artist_names' FROM weekly_tops WHERE length(artist_names) > 355
UNION ALL SELECT id, 'too_long_track_name' FROM weekly_tops WHERE length(track_name) > 355
UNION ALL SELECT id, 'too_long_source' FROM weekly_tops WHERE length(source) > 255
UNION ALL SELECT id, 'repeated' FROM ("""
    + REPEATED_STAGING_ROWS
    + ")"
)

STAGING_WEEK_LOOKUP = (
    "WITH "
    + CALENDAR_CTE
    + """
SELECT w.id, w.end_date, c.end_date - 6 AS found_start_date, c.end_date AS found_end_date
FROM weekly_tops w LEFT JOIN calendar c ON w.end_date BETWEEN c.end_date - 6 AND c.end_date
"""
)

LATE_STAGING_ROWS = """
SELECT id, end_date, latest_seen FROM (
    SELECT id, end_date,
           max(end_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
    FROM weekly_tops
) WHERE end_date IS NOT NULL AND latest_seen > end_date
"""

PROVIDER_RANK_DISAGREEMENTS = """
SELECT id, end_date, rank, position FROM (
    SELECT id, end_date, rank,
           row_number() OVER (PARTITION BY end_date ORDER BY streams DESC NULLS LAST, id) AS position
    FROM weekly_tops WHERE end_date IS NOT NULL
) WHERE rank <> position
"""

CREDIT_VARIANTS = """
SELECT g.track_name, g.source, g.variants,
       (SELECT w.artist_names FROM weekly_tops w
        WHERE w.track_name IS NOT DISTINCT FROM g.track_name AND w.source IS NOT DISTINCT FROM g.source
        ORDER BY w.id LIMIT 1) AS first_credit
FROM (
    SELECT track_name, source,
           list_sort(list(DISTINCT artist_names) FILTER (WHERE artist_names IS NOT NULL)) AS variants
    FROM weekly_tops
    GROUP BY track_name, source
    HAVING count(DISTINCT artist_names) >= 2
) g
"""

TRACK_IDENTITY_CONFLICTS = """
WITH held AS (
    SELECT uri, track_name, source, count(*) AS staging_rows
    FROM weekly_tops WHERE uri IS NOT NULL GROUP BY uri, track_name, source
),
counted AS (
    SELECT uri, track_name, source, count(*) OVER (PARTITION BY track_name, source) AS song_uris,
           count(*) OVER (PARTITION BY uri) AS uri_songs, staging_rows
    FROM held
)
SELECT * FROM counted WHERE song_uris > 1 OR uri_songs > 1
"""

#: The calendar week holding the day each export was received.
FILE_WEEKS = (
    "WITH "
    + CALENDAR_CTE
    + """
SELECT file_id, received_at::DATE AS received_date, end_date - 6 AS found_start_date, end_date AS found_end_date
FROM weekly_files LEFT JOIN calendar ON received_at::DATE BETWEEN end_date - 6 AND end_date
"""
)
