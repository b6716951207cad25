"""SQL (DuckDB dialect) stating the expected result of the published facts, given staging as ``weekly_tops``.

With ``weekly_tops`` holding all staging rows (the staging table plus the rows
accepted from exports), this states what the publish step leaves in
``weeks_songs``: normalised new facts, every start date reset to end minus 6,
duplicates merged into the lowest song id.
"""

from hitparade.operators.normalize_sql import NORMALISE_STAGING

PUBLISHED_FACTS = (
    "WITH n AS ("
    + NORMALISE_STAGING
    + """),
all_songs AS (
    SELECT id, track_name, record_company_id FROM songs
    UNION ALL SELECT song_id, track_name, record_company_id FROM n
),
all_facts AS (
    SELECT id, song_id, end_date - 6 AS start_date, end_date, streams FROM weeks_songs
    UNION ALL SELECT fact_id, song_id, start_date, end_date, streams FROM n
),
firsts AS (
    SELECT id, min(id) OVER (PARTITION BY track_name, record_company_id) AS first_id FROM all_songs
)
SELECT min(f.id) AS fact_id, coalesce(s.first_id, f.song_id) AS song_id, f.start_date, f.end_date,
       sum(f.streams) AS streams
FROM all_facts f LEFT JOIN firsts s ON s.id = f.song_id
GROUP BY coalesce(s.first_id, f.song_id), f.start_date, f.end_date
"""
)
