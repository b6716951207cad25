"""SQL (DuckDB dialect) stating the expected result of the integrity checks and cascades, over the raw tables as views."""

_PK_PARTS = []
for _t in ["record_companies", "artists", "songs", "song_artist", "weeks_songs", "weekly_tops"]:
    _PK_PARTS.append(
        f"SELECT '{_t}' AS table_name, id, count(*) AS n FROM {_t} GROUP BY id HAVING id IS NULL OR count(*) > 1"
    )
PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(_PK_PARTS)

UNIQUE_KEY_VIOLATIONS = """
SELECT 'artists' AS table_name, 'name' AS key_name, name AS key_value, count(*) AS n
FROM artists WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'record_companies', 'name', name, count(*)
FROM record_companies WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'weeks_songs', 'song_id,start_date,end_date',
       CAST(song_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d') || '|' || strftime(end_date, '%Y-%m-%d'),
       count(*)
FROM weeks_songs WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY song_id, start_date, end_date HAVING count(*) > 1
"""

ORPHAN_REFERENCES = """
SELECT 'songs.record_company_id' AS constraint_name, id, record_company_id AS missing_id FROM songs
WHERE record_company_id IS NOT NULL AND record_company_id NOT IN (SELECT id FROM record_companies WHERE id IS NOT NULL)
UNION ALL
SELECT 'song_artist.song_id', id, song_id FROM song_artist
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT id FROM songs WHERE id IS NOT NULL)
UNION ALL
SELECT 'song_artist.artist_id', id, artist_id FROM song_artist
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL)
UNION ALL
SELECT 'weeks_songs.song_id', id, song_id FROM weeks_songs
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT id FROM songs WHERE id IS NOT NULL)
"""

_LIMITS = [
    ("artists", "name", 120),
    ("record_companies", "name", 120),
    ("songs", "track_name", 355),
    ("weekly_tops", "uri", 255),
    ("weekly_tops", "artist_names", 355),
    ("weekly_tops", "track_name", 355),
    ("weekly_tops", "source", 255),
]
OVERLONG_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, c, n in _LIMITS
)

_AUDIT_PK = "\nUNION ALL\n".join(
    f"SELECT 'primary_key' AS \"check\", '{t}' AS table_name, id AS row_id, '{t}.id' AS detail FROM {t} "
    f"WHERE id IS NULL OR id IN (SELECT id FROM {t} GROUP BY id HAVING count(*) > 1)"
    for t in ["record_companies", "artists", "songs", "song_artist", "weeks_songs"]
)
WAREHOUSE_INTEGRITY_AUDIT = (
    _AUDIT_PK
    + """
UNION ALL
SELECT 'unique', 'artists', id, 'artists.name' FROM artists
WHERE name IN (SELECT name FROM artists WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'unique', 'record_companies', id, 'record_companies.name' FROM record_companies
WHERE name IN (SELECT name FROM record_companies WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'unique', 'weeks_songs', w.id, 'weeks_songs(song_id,start_date,end_date)' FROM weeks_songs w
JOIN (SELECT song_id, start_date, end_date FROM weeks_songs
      WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) > 1) k
  ON k.song_id = w.song_id AND k.start_date = w.start_date AND k.end_date = w.end_date
UNION ALL
SELECT 'foreign_key', split_part(constraint_name, '.', 1), id, constraint_name FROM ("""
    + ORPHAN_REFERENCES
    + """)
UNION ALL
SELECT 'length', table_name, id, table_name || '.' || column_name FROM ("""
    + OVERLONG_VALUES
    + """) WHERE table_name <> 'weekly_tops'
"""
)

DELETE_LABEL_CASCADE = """
WITH gone AS (SELECT id FROM songs WHERE record_company_id = 1)
SELECT 'record_companies' AS table_name, id FROM record_companies WHERE id IS DISTINCT FROM 1
UNION ALL SELECT 'artists', id FROM artists
UNION ALL SELECT 'songs', id FROM songs WHERE record_company_id IS DISTINCT FROM 1
UNION ALL SELECT 'song_artist', id FROM song_artist sa WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.id = sa.song_id)
UNION ALL SELECT 'weeks_songs', id FROM weeks_songs w WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.id = w.song_id)
"""

DELETE_ARTIST_CASCADE = """
SELECT 'record_companies' AS table_name, id FROM record_companies
UNION ALL SELECT 'artists', id FROM artists WHERE id IS DISTINCT FROM 1
UNION ALL SELECT 'songs', id FROM songs
UNION ALL SELECT 'song_artist', id FROM song_artist WHERE artist_id IS DISTINCT FROM 1
UNION ALL SELECT 'weeks_songs', id FROM weeks_songs
"""
