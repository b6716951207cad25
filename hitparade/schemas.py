"""Table schemas, declared text limits and the ``Tables`` bundle."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

STAGING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("uri", T.StringType()),
        T.StructField("artist_names", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("peak_rank", T.IntegerType()),
        T.StructField("previous_rank", T.IntegerType()),
        T.StructField("weeks_on_chart", T.IntegerType()),
        T.StructField("streams", T.LongType()),
        T.StructField("end_date", T.DateType()),
    ]
)

# The ten columns of a weekly export, in file order.
EXPORT_COLUMNS = [f.name for f in STAGING.fields[1:]]

ARTISTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
RECORD_COMPANIES = ARTISTS
SONGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("record_company_id", T.LongType()),
    ]
)
SONG_ARTIST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
    ]
)
WEEKS_SONGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("streams", T.LongType()),
    ]
)
WEEKLY_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

WAREHOUSE_SCHEMAS = {
    "artists": ARTISTS,
    "record_companies": RECORD_COMPANIES,
    "songs": SONGS,
    "song_artist": SONG_ARTIST,
    "weeks_songs": WEEKS_SONGS,
}



def further_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    """The columns of ``df`` that ``schema`` does not declare."""
    return [c for c in df.columns if c not in schema.fieldNames()]


# Declared maximum lengths, in characters, of the text columns.
LENGTH_LIMITS = {
    "artists": {"name": 120},
    "record_companies": {"name": 120},
    "songs": {"track_name": 355},
    "weekly_tops": {"uri": 255, "artist_names": 355, "track_name": 355, "source": 255},
}

# Foreign keys: (constraint name, child table, child column, parent table).
FOREIGN_KEYS = [
    ("songs.record_company_id", "songs", "record_company_id", "record_companies"),
    ("song_artist.song_id", "song_artist", "song_id", "songs"),
    ("song_artist.artist_id", "song_artist", "artist_id", "artists"),
    ("weeks_songs.song_id", "weeks_songs", "song_id", "songs"),
]


@dataclass(frozen=True)
class Tables:
    """The five normalised warehouse tables."""

    artists: DataFrame
    record_companies: DataFrame
    songs: DataFrame
    song_artist: DataFrame
    weeks_songs: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_SCHEMAS}
