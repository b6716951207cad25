"""SQL (DuckDB dialect) stating the expected result of the duplicate-repair jobs, over the raw tables as views."""

SURVIVORS_CTE = """
firsts AS (
    SELECT s.id, s.track_name, s.record_company_id,
           (SELECT min(s2.id) FROM songs s2
            WHERE s2.track_name IS NOT DISTINCT FROM s.track_name
              AND s2.record_company_id IS NOT DISTINCT FROM s.record_company_id) AS first_id
    FROM songs s
)
"""

DUPLICATE_SONGS = (
    "WITH " + SURVIVORS_CTE + "SELECT id, track_name, record_company_id, first_id FROM firsts WHERE id <> first_id"
)

COUNT_DUPLICATE_SONGS = "WITH " + SURVIVORS_CTE + "SELECT count(*) AS n FROM firsts WHERE id <> first_id"

CANONICAL_SONG_MAP = "WITH " + SURVIVORS_CTE + "SELECT id AS song_id, first_id FROM firsts"

REPOINT_FACTS = (
    "WITH "
    + SURVIVORS_CTE
    + """
SELECT w.id AS fact_id, w.song_id AS original_song_id, coalesce(f.first_id, w.song_id) AS song_id,
       w.start_date, w.end_date, w.streams
FROM weeks_songs w LEFT JOIN firsts f ON f.id = w.song_id
"""
)

COLLIDING_SONG_WEEKS = (
    "SELECT song_id, start_date, end_date, count(*) AS n, sum(streams) AS total_streams, "
    "list(fact_id ORDER BY fact_id) AS fact_ids FROM ("
    + REPOINT_FACTS
    + ") WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL "
    "GROUP BY song_id, start_date, end_date HAVING count(*) >= 2"
)

COUNT_FACTS_ON_DUPLICATES = (
    "WITH "
    + SURVIVORS_CTE
    + "SELECT count(*) AS n FROM weeks_songs w WHERE w.song_id IN (SELECT id FROM firsts WHERE id <> first_id)"
)

DELETE_DUPLICATE_SONGS = (
    "WITH "
    + SURVIVORS_CTE
    + """,
dups AS (SELECT id FROM firsts WHERE id <> first_id)
SELECT 'songs' AS table_name, id FROM songs WHERE id NOT IN (SELECT id FROM dups)
UNION ALL
SELECT 'song_artist', id FROM song_artist sa WHERE NOT EXISTS (SELECT 1 FROM dups d WHERE d.id = sa.song_id)
UNION ALL
SELECT 'weeks_songs', id FROM weeks_songs w WHERE NOT EXISTS (SELECT 1 FROM dups d WHERE d.id = w.song_id)
"""
)

REPAIR_DUPLICATE_SONGS = (
    "WITH "
    + SURVIVORS_CTE
    + """
SELECT min(w.id) AS fact_id, coalesce(f.first_id, w.song_id) AS song_id, w.start_date, w.end_date,
       sum(w.streams) AS streams
FROM weeks_songs w LEFT JOIN firsts f ON f.id = w.song_id
GROUP BY coalesce(f.first_id, w.song_id), w.start_date, w.end_date
"""
)
