"""SQL (DuckDB dialect) stating the expected result of the report analytics, over the raw tables as views."""

from hitparade.plans.charts_sql import CHART_REPORT_ALL_WEEKS, REPAIRED_CHART_CTES

_REPORT = "WITH report AS (" + CHART_REPORT_ALL_WEEKS + ") "

LABEL_WEEK_PRESENCE = (
    _REPORT
    + "SELECT end_date, record_company_name, count(*) AS songs, min(rank) AS best_rank, sum(streams) AS streams "
    "FROM report GROUP BY end_date, record_company_name"
)

ARTIST_WEEK_PRESENCE = (
    _REPORT
    + """,
credited AS (
    SELECT DISTINCT sa.song_id, sa.artist_id FROM song_artist sa
    WHERE sa.artist_id IN (SELECT id FROM artists)
      AND sa.song_id NOT IN (
          SELECT s.id FROM songs s
          WHERE EXISTS (SELECT 1 FROM songs s2 WHERE s2.id < s.id
                        AND s2.track_name IS NOT DISTINCT FROM s.track_name
                        AND s2.record_company_id IS NOT DISTINCT FROM s.record_company_id))
)
SELECT r.end_date, c.artist_id, (SELECT min(a.name) FROM artists a WHERE a.id = c.artist_id) AS artist_name,
       count(*) AS songs, min(r.rank) AS best_rank
FROM report r JOIN credited c ON c.song_id = r.song_id
GROUP BY r.end_date, c.artist_id
"""
)

WEEKLY_CHART_SUMMARY = (
    _REPORT
    + """
SELECT end_date, count(*) AS songs, sum(streams) AS total_streams,
       count(*) FILTER (WHERE streams IS NULL) AS null_streams,
       count(*) FILTER (WHERE type_move = 'NEW') AS new_songs,
       max(song_id) FILTER (WHERE rank = 1) AS top_song_id
FROM report GROUP BY end_date
"""
)

MOVEMENT_COUNTS_PER_WEEK = _REPORT + "SELECT end_date, type_move, count(*) AS n FROM report GROUP BY 1, 2"

WEEKLY_TOP_10 = _REPORT + "SELECT * FROM report WHERE rank <= 10"

LONGEST_CHART_RUNS = (
    _REPORT
    + """,
weeks AS (SELECT DISTINCT song_id, end_date FROM report),
starts AS (
    SELECT w.song_id, w.end_date AS run_start FROM weeks w
    WHERE NOT EXISTS (SELECT 1 FROM weeks p WHERE p.song_id = w.song_id AND p.end_date = w.end_date - 7)
),
runs AS (
    SELECT s.song_id, s.run_start,
           (SELECT min(e.end_date) FROM weeks e
            WHERE e.song_id = s.song_id AND e.end_date >= s.run_start
              AND NOT EXISTS (SELECT 1 FROM weeks n WHERE n.song_id = e.song_id AND n.end_date = e.end_date + 7))
           AS run_end
    FROM starts s
),
best AS (
    SELECT song_id, run_start, run_end, CAST((run_end - run_start) / 7 + 1 AS BIGINT) AS run_weeks,
           row_number() OVER (PARTITION BY song_id ORDER BY (run_end - run_start) DESC, run_start) AS rn
    FROM runs
)
SELECT CAST(row_number() OVER (ORDER BY run_weeks DESC, song_id) AS BIGINT) AS position,
       song_id, run_weeks, run_start, run_end
FROM best WHERE rn = 1
ORDER BY run_weeks DESC, song_id
LIMIT 100
"""
)

REENTRY_GAPS = (
    _REPORT
    + """
SELECT r.end_date, r.song_id, r.rank, l.last_week,
       CAST((r.end_date - l.last_week) // 7 - 1 AS BIGINT) AS gap_weeks
FROM report r
JOIN (SELECT a.song_id, a.end_date, (SELECT max(b.end_date) FROM report b
                                     WHERE b.song_id = a.song_id AND b.end_date < a.end_date) AS last_week
      FROM report a) l ON l.song_id = r.song_id AND l.end_date = r.end_date
WHERE r.type_move = 'RE-ENTRY'
"""
)

SONG_CHART_RUNS = (
    _REPORT
    + """
SELECT song_id,
       (SELECT r2.track_name FROM report r2 WHERE r2.song_id = g.song_id ORDER BY r2.end_date DESC LIMIT 1)
           AS track_name,
       first_week, last_week, weeks, best_rank,
       (SELECT count(*) FROM report r3 WHERE r3.song_id = g.song_id AND r3.rank = g.best_rank) AS weeks_at_best,
       reentries
FROM (SELECT song_id, min(end_date) AS first_week, max(end_date) AS last_week, count(*) AS weeks,
             min(rank) AS best_rank, count(*) FILTER (WHERE type_move = 'RE-ENTRY') AS reentries
      FROM report GROUP BY song_id) g
"""
)

NUMBER_ONE_SONGS = (
    _REPORT
    + """
SELECT g.song_id, f.track_name, f.artist_names, g.first_week, g.weeks_at_one
FROM (SELECT song_id, min(end_date) AS first_week, count(*) AS weeks_at_one
      FROM report WHERE rank = 1 GROUP BY song_id) g
JOIN report f ON f.song_id = g.song_id AND f.end_date = g.first_week AND f.rank = 1
"""
)

UNCHARTED_SONGS = (
    "WITH "
    + REPAIRED_CHART_CTES
    + """,
fact_counts AS (SELECT song_id, count(*) AS facts FROM facts_r GROUP BY song_id),
candidates AS (SELECT s.id AS song_id, s.record_company_id, f.facts FROM songs_r s JOIN fact_counts f ON f.song_id = s.id)
SELECT song_id, 'no_label' AS reason, facts FROM candidates
WHERE record_company_id IS NULL OR record_company_id NOT IN (SELECT id FROM record_companies WHERE id IS NOT NULL)
UNION ALL
SELECT song_id, 'no_artist', facts FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM credits_r sa JOIN artists a ON a.id = sa.artist_id WHERE sa.song_id = c.song_id)
"""
)

MISSING_WEEKS = """
SELECT CAST(d AS DATE) - 6 AS start_date_week, CAST(d AS DATE) AS end_date_week
FROM generate_series(TIMESTAMP '2022-01-06', TIMESTAMP '2026-12-31', INTERVAL 7 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT end_date FROM weeks_songs WHERE end_date IS NOT NULL)
  AND CAST(d AS DATE) NOT IN (SELECT end_date FROM weekly_tops WHERE end_date IS NOT NULL)
"""

_CREDITED = """
WITH firsts AS (
    SELECT s.id FROM songs s
    WHERE NOT EXISTS (SELECT 1 FROM songs s2 WHERE s2.id < s.id
                      AND s2.track_name IS NOT DISTINCT FROM s.track_name
                      AND s2.record_company_id IS NOT DISTINCT FROM s.record_company_id)
),
credited AS (
    SELECT DISTINCT sa.song_id, sa.artist_id FROM song_artist sa
    WHERE sa.artist_id IN (SELECT id FROM artists)
      AND (sa.song_id IS NULL OR sa.song_id IN (SELECT id FROM firsts)
           OR sa.song_id NOT IN (SELECT id FROM songs))
)
"""

ARTIST_COLLABORATIONS = _CREDITED + """
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS songs
FROM credited a JOIN credited b ON a.song_id = b.song_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""

ARTIST_TRIOS = _CREDITED + """,
pairs AS (
    SELECT DISTINCT a.artist_id AS a, b.artist_id AS b
    FROM credited a JOIN credited b ON a.song_id = b.song_id AND a.artist_id < b.artist_id
),
shared AS (
    SELECT a.artist_id AS a, b.artist_id AS b, c.artist_id AS c, count(*) AS songs
    FROM credited a JOIN credited b ON a.song_id = b.song_id AND a.artist_id < b.artist_id
                    JOIN credited c ON b.song_id = c.song_id AND b.artist_id < c.artist_id
    GROUP BY 1, 2, 3
)
SELECT x.a AS artist_a, x.b AS artist_b, y.b AS artist_c, coalesce(s.songs, 0) AS songs
FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON x.a = z.a AND y.b = z.b
             LEFT JOIN shared s ON s.a = x.a AND s.b = x.b AND s.c = y.b
"""

# Label shares: ranks by a correlated count, last week's share by a self-join.
LABEL_WEEKLY_STREAM_SHARE = (
    _REPORT
    + """,
per_label AS (
    SELECT end_date, record_company_name, count(*) AS songs, sum(streams) AS streams
    FROM report GROUP BY end_date, record_company_name
),
totals AS (SELECT end_date, sum(streams) AS week_streams FROM per_label GROUP BY end_date),
shares AS (
    SELECT p.*, t.week_streams,
           CASE WHEN t.week_streams > 0 THEN p.streams::DOUBLE / t.week_streams::DOUBLE END AS share
    FROM per_label p JOIN totals t USING (end_date)
)
SELECT s.end_date, s.record_company_name, s.songs, s.streams, s.week_streams, s.share,
       (SELECT count(*) FROM shares o WHERE o.end_date = s.end_date AND (
            (o.streams IS NOT NULL AND s.streams IS NULL)
            OR (o.streams > s.streams)
            OR (o.streams IS NOT DISTINCT FROM s.streams AND (
                (o.record_company_name IS NULL AND s.record_company_name IS NOT NULL)
                OR o.record_company_name < s.record_company_name)))) + 1 AS label_rank,
       (SELECT max(p.share) FROM shares p
        WHERE p.record_company_name IS NOT DISTINCT FROM s.record_company_name
          AND p.end_date = s.end_date - 7) AS previous_share
FROM shares s
"""
)

ARTIST_CHART_RUNS = (
    _REPORT
    + """,
credited AS (
    SELECT DISTINCT sa.song_id, sa.artist_id FROM song_artist sa
    WHERE sa.artist_id IN (SELECT id FROM artists)
),
rows AS (SELECT r.end_date, r.song_id, r.rank, c.artist_id FROM report r JOIN credited c ON c.song_id = r.song_id)
SELECT artist_id, (SELECT min(a.name) FROM artists a WHERE a.id = rows.artist_id) AS artist_name,
       count(DISTINCT song_id) AS songs, count(DISTINCT end_date) AS weeks, min(rank) AS best_rank,
       count(DISTINCT end_date) FILTER (WHERE rank = 1) AS weeks_at_one,
       min(end_date) AS first_week, max(end_date) AS last_week
FROM rows GROUP BY artist_id
"""
)

SONG_STREAMS_GROWTH = (
    _REPORT
    + """
SELECT r.end_date, r.song_id, r.rank, r.streams, p.streams AS previous_streams,
       r.streams - p.streams AS streams_change,
       CASE WHEN p.streams <> 0 THEN r.streams::DOUBLE / p.streams::DOUBLE END AS streams_ratio
FROM report r JOIN report p ON p.song_id = r.song_id AND p.end_date = r.end_date - 7
"""
)

YEAR_END_CHARTS = (
    _REPORT
    + """,
rows AS (SELECT year(end_date)::INT AS year, * FROM report),
counted AS (
    SELECT year, 'song' AS kind, song_id AS id, end_date, streams FROM rows
    UNION ALL
    SELECT r.year, 'artist', c.artist_id, r.end_date, r.streams FROM rows r
        JOIN (SELECT DISTINCT song_id, artist_id FROM song_artist) c USING (song_id) JOIN artists a ON a.id = c.artist_id
    UNION ALL
    SELECT r.year, 'label', s.record_company_id, r.end_date, r.streams FROM rows r JOIN songs s ON s.id = r.song_id
),
totals AS (
    SELECT year, kind, id, sum(streams)::BIGINT AS streams, count(DISTINCT end_date) AS weeks
    FROM counted GROUP BY year, kind, id
)
SELECT year, kind, row_number() OVER (PARTITION BY year, kind ORDER BY streams DESC NULLS LAST, id) AS position, id,
       CASE kind WHEN 'song' THEN (SELECT track_name FROM songs WHERE songs.id = totals.id)
                 WHEN 'artist' THEN (SELECT name FROM artists WHERE artists.id = totals.id)
                 ELSE (SELECT name FROM record_companies WHERE record_companies.id = totals.id) END AS name,
       streams, weeks
FROM totals
"""
)

DEBUT_COHORT_RETENTION = (
    _REPORT
    + """,
debut AS (SELECT song_id, min(end_date) AS debut_week FROM report GROUP BY song_id),
cohorts AS (SELECT debut_week, count(*) AS debuts FROM debut GROUP BY debut_week)
SELECT debut_week, (end_date - debut_week) // 7 AS weeks_since, count(DISTINCT song_id) AS songs, any_value(debuts) AS debuts
FROM report JOIN debut USING (song_id) JOIN cohorts USING (debut_week)
GROUP BY debut_week, weeks_since
"""
)
