"""SQL (DuckDB dialect) stating the expected result of the normalisation jobs, over the raw tables as views."""

TOKENS_CTE = """
tokens AS (
    SELECT staging_id, CAST(pos AS INTEGER) AS pos, trim(parts[pos], ' ') AS name
    FROM (
        SELECT staging_id, parts, unnest(generate_series(1, len(parts))) AS pos
        FROM (SELECT id AS staging_id, string_split(artist_names, ',') AS parts
              FROM weekly_tops WHERE artist_names <> '')
    )
)
"""

SPLIT_ARTIST_NAMES = "WITH " + TOKENS_CTE + "SELECT staging_id, pos, name FROM tokens"

ALL_ARTISTS_CTE = (
    TOKENS_CTE
    + """,
first_tokens AS (
    SELECT name, staging_id, pos FROM (
        SELECT name, staging_id, pos,
               row_number() OVER (PARTITION BY name ORDER BY staging_id, pos) AS rn
        FROM tokens)
    WHERE rn = 1 AND name NOT IN (SELECT name FROM artists WHERE name IS NOT NULL)
),
all_artists AS (
    SELECT id, name FROM artists
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM artists) + row_number() OVER (ORDER BY staging_id, pos), name
    FROM first_tokens
)
"""
)

UPSERT_ARTISTS = "WITH " + ALL_ARTISTS_CTE + "SELECT id, name FROM all_artists"

ALL_LABELS_CTE = """
first_sources AS (
    SELECT source, min(id) AS staging_id FROM weekly_tops
    WHERE source IS NOT NULL AND source NOT IN (SELECT name FROM record_companies WHERE name IS NOT NULL)
    GROUP BY source
),
all_labels AS (
    SELECT id, name FROM record_companies
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM record_companies) + row_number() OVER (ORDER BY staging_id), source
    FROM first_sources
)
"""

UPSERT_RECORD_COMPANIES = "WITH " + ALL_LABELS_CTE + "SELECT id, name FROM all_labels"

EXTRACT_SONGS = (
    "WITH "
    + ALL_LABELS_CTE
    + """,
label_lookup AS (SELECT name, min(id) AS id FROM all_labels WHERE name IS NOT NULL GROUP BY name)
SELECT (SELECT coalesce(max(id), 0) FROM songs) + row_number() OVER (ORDER BY w.id) AS song_id,
       w.id AS staging_id, w.track_name, l.id AS record_company_id
FROM weekly_tops w LEFT JOIN label_lookup l ON l.name = w.source
"""
)

LINK_SONG_ARTISTS = (
    "WITH "
    + ALL_ARTISTS_CTE
    + """,
artist_lookup AS (SELECT name, min(id) AS id FROM all_artists WHERE name IS NOT NULL GROUP BY name),
positions AS (SELECT id, row_number() OVER (ORDER BY id) AS p FROM weekly_tops)
SELECT (SELECT coalesce(max(id), 0) FROM song_artist) + row_number() OVER (ORDER BY t.staging_id, t.pos) AS id,
       (SELECT coalesce(max(id), 0) FROM songs) + p.p AS song_id,
       a.id AS artist_id
FROM tokens t JOIN positions p ON p.id = t.staging_id LEFT JOIN artist_lookup a ON a.name = t.name
"""
)

LOAD_WEEKLY_FACTS = """
SELECT (SELECT coalesce(max(id), 0) FROM weeks_songs) + row_number() OVER (ORDER BY id) AS fact_id,
       (SELECT coalesce(max(id), 0) FROM songs) + row_number() OVER (ORDER BY id) AS song_id,
       end_date - 6 AS start_date, end_date, streams
FROM weekly_tops
"""

BACKFILL_WEEK_START = "SELECT id, song_id, end_date - 6 AS start_date, end_date, streams FROM weeks_songs"

NORMALISE_STAGING = (
    "WITH "
    + ALL_ARTISTS_CTE
    + ","
    + ALL_LABELS_CTE
    + """,
artist_lookup AS (SELECT name, min(id) AS id FROM all_artists WHERE name IS NOT NULL GROUP BY name),
label_lookup AS (SELECT name, min(id) AS id FROM all_labels WHERE name IS NOT NULL GROUP BY name),
ids AS (
    SELECT t.staging_id, list(a.id ORDER BY t.pos) AS artist_ids
    FROM tokens t LEFT JOIN artist_lookup a ON a.name = t.name GROUP BY t.staging_id
)
SELECT w.id AS staging_id,
       (SELECT coalesce(max(id), 0) FROM songs) + row_number() OVER (ORDER BY w.id) AS song_id,
       (SELECT coalesce(max(id), 0) FROM weeks_songs) + row_number() OVER (ORDER BY w.id) AS fact_id,
       w.track_name, l.id AS record_company_id,
       coalesce(i.artist_ids, CAST([] AS BIGINT[])) AS artist_ids,
       w.end_date - 6 AS start_date, w.end_date, w.streams
FROM weekly_tops w
LEFT JOIN label_lookup l ON l.name = w.source
LEFT JOIN ids i ON i.staging_id = w.id
"""
)
