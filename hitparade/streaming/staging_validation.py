"""Flag bad and repeated staging rows continuously as they arrive.

Each micro-batch gets the per-row rules of ``validate_staging``. A row is
'repeated' when an earlier row (lower id, so earlier in arrival) has the same
values: within the batch that is a grouped ``min``; across batches it is a
join with the distinct row values seen by earlier batches (state kept as a
table under the stream's root, one partition per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.functions.calendar import Calendar
from hitparade.functions.text import null_safe_on
from hitparade.operators.staging import STAGING_VALUE_COLUMNS, row_rule_violations
from hitparade.schemas import STAGING
from hitparade.streaming.common import file_stream, read_batches, run_to_end, write_batch

FLAG_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("reason", T.StringType())])
SEEN_SCHEMA = T.StructType([STAGING[c] for c in STAGING_VALUE_COLUMNS] + [T.StructField("first_id", T.LongType())])


def flag_batch(batch: DataFrame, seen: DataFrame, calendar: Calendar) -> tuple[DataFrame, DataFrame]:
    """Flags for one batch and the row values it adds to the seen state."""
    cols = STAGING_VALUE_COLUMNS
    groups = batch.groupBy(*cols).agg(F.min("id").alias("first_id"))
    b, g = batch.alias("b"), groups.alias("g")
    with_first = b.join(g, null_safe_on(b, g, cols), "inner").select("b.*", F.col("g.first_id").alias("batch_first"))
    w, s = with_first.alias("w"), seen.alias("s")
    known = w.join(s, null_safe_on(w, s, cols), "left").select(
        F.col("w.id").alias("id"), "w.batch_first", F.col("s.first_id").alias("seen_first")
    )
    repeated = known.where(F.col("seen_first").isNotNull() | (F.col("id") != F.col("batch_first"))).select(
        "id", F.lit("repeated").alias("reason")
    )
    g2, s2 = groups.alias("g2"), seen.alias("s2")
    new_values = g2.join(s2, null_safe_on(g2, s2, cols), "left_anti")
    flags = row_rule_violations(batch, calendar).unionByName(repeated)
    return flags, new_values.select(*cols, "first_id")


def validate_staging_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    root: str,
    calendar: Calendar = Calendar(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the validation stream over the files available now; return the quarantine table.

    Flags go to ``<root>/quarantine`` and the seen-row state to ``<root>/seen``;
    ``<root>/checkpoint`` lets a restarted stream continue without re-flagging.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, root, "seen", SEEN_SCHEMA, before=batch_id)
        flags, new_values = flag_batch(batch, seen, calendar)
        write_batch(flags, root, "quarantine", batch_id)
        write_batch(new_values, root, "seen", batch_id)

    stream = file_stream(spark, source_dir, pattern, STAGING, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, root, "quarantine", FLAG_SCHEMA)
