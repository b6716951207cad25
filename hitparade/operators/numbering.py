"""Consecutive numbering over ordered rows without a single-task window.

``row_number()`` over a whole table (or over one huge group) runs in one task.
Here rows are range-partitioned on the grouping and ordering keys, so a hot
group spreads over many tasks; each task numbers its rows in sorted order and
a small table of per-(task, group) counts gives every task its offset. That
table has at most ``partitions + groups`` rows and is broadcast.

The range-partitioned, sorted rows are written once with a reliable
``checkpoint()`` (to ``spark.checkpoint.dir``) before the counts are taken:
both the counts and the numbered rows then read the same bytes. Without it,
column pruning gives the two branches different range exchanges, sampled
with different seeds, and rows would land in different tasks in each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_tagged(
    df: DataFrame,
    keys: Sequence[Column],
    buckets: int,
    task: str,
    pos: str | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, tagged with their task (and position),
    checkpointed so every later use sees the same assignment.

    Each of the columns ``totals`` becomes its sum over the rows with equal keys, which
    already lie together.
    """
    ranged = df.repartitionByRange(buckets, *keys)
    for name in totals:
        ranged = ranged.withColumn(name, F.sum(name).over(Window.partitionBy(*keys)))
    tagged = ranged.sortWithinPartitions(*keys).withColumn(task, F.spark_partition_id())
    if pos is not None:
        tagged = tagged.withColumn(pos, F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "n",
    start: int = 1,
    buckets: int | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: ``start, start+1, ...`` within each ``partition_by`` group, in ``order_by`` order.

    ``order_by`` together with ``partition_by`` must be a total order (unique per
    row) for the numbers to be deterministic. Use it where groups are few and
    may be large (weeks, the whole table); for many small groups a window is
    cheaper. The columns ``totals`` become sums over the rows that are equal in all keys.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in group] + [_as_col(c) for c in order_by]
    tagged = range_tagged(df, keys, n, task="_nb_task", pos="_nb_pos", totals=totals)
    stats = tagged.groupBy("_nb_task", *group).agg(
        F.min("_nb_pos").alias("_nb_first"), F.count(F.lit(1)).alias("_nb_count")
    )
    w = Window.partitionBy(*group).orderBy("_nb_task") if group else Window.orderBy("_nb_task")
    offsets = stats.select(
        F.col("_nb_task").alias("_nb_o_task"),
        *[F.col(g).alias(f"_nb_g_{i}") for i, g in enumerate(group)],
        "_nb_first",
        F.coalesce(F.sum("_nb_count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_nb_before"
        ),
    )
    cond = tagged["_nb_task"] == offsets["_nb_o_task"]
    for i, g in enumerate(group):
        cond = cond & tagged[g].eqNullSafe(offsets[f"_nb_g_{i}"])
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    numbered = joined.withColumn(
        name,
        (F.col("_nb_pos") - F.col("_nb_first") + F.col("_nb_before") + F.lit(start)).cast("long"),
    )
    return numbered.select(*df.columns, name)


def next_id(df: DataFrame, column: str = "id") -> int:
    """One more than the largest value of ``column`` (1 for an empty table)."""
    top = df.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: DataFrame | None = None, name: str = "id", column: str = "id"
) -> DataFrame:
    """Number rows ``max(after.column) + 1, + 2, ...`` in ``order_by`` order."""
    start = 1 if after is None else next_id(after, column)
    return number_rows(df, order_by, name=name, start=start)
