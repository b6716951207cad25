"""Ingest weekly export files as they arrive.

Each micro-batch parses its files with the batch parser, writes the typed
rows of files without malformed lines, a manifest row per file and a
quarantine row per rejected file. The staging rows are a view over that
state: the latest copy of every file name (by ``received_at``, then
``file_id``) contributes its rows if it was accepted, numbered after the
largest staging id in (received_at, file_id, line) order. A re-sent file thus
replaces its earlier copy whatever order the copies arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.operators.numbering import next_id, number_rows
from hitparade.schemas import STAGING, WEEKLY_FILES
from hitparade.sources import exports
from hitparade.streaming.common import file_stream, read_batches, run_to_end, write_batch

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_line", T.LongType()),
    ]
)
ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line", T.LongType())] + STAGING.fields[1:]
)


def _process(batch: DataFrame, root: str, batch_id: int) -> None:
    parsed = exports.parsed_files(batch).withColumn("_bad", exports.first_problem(F.col("records"))).persist()
    manifest = parsed.select("file_id", "file_name", "received_at", F.col("_bad").isNull().alias("accepted"))
    quarantine = parsed.where(F.col("_bad").isNotNull()).select(
        "file_id", "file_name", F.col("_bad.problem").alias("reason"), F.col("_bad.line").cast("long").alias("bad_line")
    )
    good = exports.accepted_records(parsed).select(*ROW_SCHEMA.fieldNames())
    write_batch(good, root, "rows", batch_id)
    write_batch(manifest, root, "manifest", batch_id)
    write_batch(quarantine, root, "quarantine", batch_id)
    parsed.unpersist()


def ingested_staging_rows(spark: SparkSession, root: str, staging: DataFrame) -> DataFrame:
    """The staging rows the ingested files contribute, ids after the largest staging id."""
    manifest = read_batches(spark, root, "manifest", MANIFEST_SCHEMA)
    latest = manifest.groupBy("file_name").agg(F.max(F.struct("received_at", "file_id", "accepted")).alias("l"))
    current = latest.where(F.col("l.accepted")).select(
        F.col("l.file_id").alias("file_id"), F.col("l.received_at").alias("received_at")
    )
    rows = read_batches(spark, root, "rows", ROW_SCHEMA).join(current, "file_id", "inner")
    numbered = number_rows(rows, ["received_at", "file_id", "line"], name="id", start=next_id(staging))
    return numbered.select(*STAGING.fieldNames())


def ingest_exports_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    root: str,
    staging: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingest stream over the export files available now; return the staging rows."""
    stream = file_stream(spark, source_dir, pattern, WEEKLY_FILES, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(lambda df, bid: _process(df, root, bid)), f"{root}/checkpoint")
    return ingested_staging_rows(spark, root, staging)


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)
