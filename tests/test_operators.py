import pytest

from hitparade import jobs
from hitparade.operators import integrity_sql, normalize_sql, repair_sql, staging_sql
from tests.rows import assert_same

CASES = [
    ("duplicate_songs", repair_sql.DUPLICATE_SONGS),
    ("count_duplicate_songs", repair_sql.COUNT_DUPLICATE_SONGS),
    ("canonical_song_map", repair_sql.CANONICAL_SONG_MAP),
    ("repoint_facts", repair_sql.REPOINT_FACTS),
    ("colliding_song_weeks", repair_sql.COLLIDING_SONG_WEEKS),
    ("count_facts_on_duplicates", repair_sql.COUNT_FACTS_ON_DUPLICATES),
    ("delete_duplicate_songs", repair_sql.DELETE_DUPLICATE_SONGS),
    ("repair_duplicate_songs", repair_sql.REPAIR_DUPLICATE_SONGS),
    ("split_artist_names", normalize_sql.SPLIT_ARTIST_NAMES),
    ("upsert_artists", normalize_sql.UPSERT_ARTISTS),
    ("upsert_record_companies", normalize_sql.UPSERT_RECORD_COMPANIES),
    ("extract_songs", normalize_sql.EXTRACT_SONGS),
    ("link_song_artists", normalize_sql.LINK_SONG_ARTISTS),
    ("load_weekly_facts", normalize_sql.LOAD_WEEKLY_FACTS),
    ("backfill_week_start", normalize_sql.BACKFILL_WEEK_START),
    ("normalise_staging", normalize_sql.NORMALISE_STAGING),
    ("validate_staging", staging_sql.VALIDATE_STAGING),
    ("repeated_staging_rows", staging_sql.REPEATED_STAGING_ROWS),
    ("staging_week_lookup", staging_sql.STAGING_WEEK_LOOKUP),
    ("late_staging_rows", staging_sql.LATE_STAGING_ROWS),
    ("provider_rank_disagreements", staging_sql.PROVIDER_RANK_DISAGREEMENTS),
    ("track_identity_conflicts", staging_sql.TRACK_IDENTITY_CONFLICTS),
    ("find_week_by_date", staging_sql.FILE_WEEKS),
    ("credit_variants", staging_sql.CREDIT_VARIANTS),
    ("primary_key_violations", integrity_sql.PRIMARY_KEY_VIOLATIONS),
    ("unique_key_violations", integrity_sql.UNIQUE_KEY_VIOLATIONS),
    ("orphan_references", integrity_sql.ORPHAN_REFERENCES),
    ("overlong_values", integrity_sql.OVERLONG_VALUES),
    ("warehouse_integrity_audit", integrity_sql.WAREHOUSE_INTEGRITY_AUDIT),
    ("delete_label_cascade", integrity_sql.DELETE_LABEL_CASCADE),
    ("delete_artist_cascade", integrity_sql.DELETE_ARTIST_CASCADE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, duck, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), duck, sql)
