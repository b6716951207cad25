"""Streaming jobs fed in several micro-batches equal their batch counterparts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from hitparade.operators import staging as staging_checks
from hitparade.sources import exports
from hitparade.sources.warehouse import read_table
from hitparade.streaming import staging_validation, weekly_ingest

ARROW_STAGING = pa.schema(
    [
        ("id", pa.int64()),
        ("rank", pa.int32()),
        ("uri", pa.string()),
        ("artist_names", pa.string()),
        ("track_name", pa.string()),
        ("source", pa.string()),
        ("peak_rank", pa.int32()),
        ("previous_rank", pa.int32()),
        ("weeks_on_chart", pa.int32()),
        ("streams", pa.int64()),
        ("end_date", pa.date32()),
    ]
)
ARROW_FILES = pa.schema(
    [("file_id", pa.int64()), ("file_name", pa.string()), ("received_at", pa.timestamp("us")), ("content", pa.string())]
)


def _write_slices(df, order_col, n, schema, folder, prefix):
    """Write ``df`` as ``n`` Parquet files in ``order_col`` order, oldest first."""
    rows = df.orderBy(order_col).toPandas()
    size = -(-len(rows) // n)
    for k in range(n):
        part = rows.iloc[k * size : (k + 1) * size]
        path = os.path.join(folder, f"{prefix}_{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + k * 10, 1_000_000 + k * 10))


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_validation_stream_equals_batch(spark, small_dir):
    staging = read_table(spark, small_dir, "weekly_tops")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write_slices(staging, "id", 4, ARROW_STAGING, folder, "tops")
    root = tempfile.mkdtemp(prefix="stream-state-")
    got = staging_validation.validate_staging_stream(spark, folder, "tops_*.parquet", root, max_files_per_trigger=1)
    assert _same(got, staging_checks.validate_staging(staging))
    again = staging_validation.validate_staging_stream(spark, folder, "tops_*.parquet", root, max_files_per_trigger=1)
    assert _same(again, got)


def test_ingest_stream_equals_batch_load(spark, small_dir):
    files = read_table(spark, small_dir, "weekly_files")
    staging = read_table(spark, small_dir, "weekly_tops")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write_slices(files, "received_at", 5, ARROW_FILES, folder, "files")
    root = tempfile.mkdtemp(prefix="stream-state-")
    got = weekly_ingest.ingest_exports_stream(spark, folder, "files_*.parquet", root, staging, max_files_per_trigger=1)
    assert _same(got, exports.load_weekly_exports(files, staging))
