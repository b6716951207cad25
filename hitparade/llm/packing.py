"""Packing by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, as in its
length's binary form (with as many full-length pieces as fit), and every piece
is a training sequence of its own. Sequences of equal length share a bucket,
from which batches are drawn. So nothing is padded and no sequence crosses
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.llm.text import texts_of
from hitparade.llm.tokens import encoder_for


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Longest pieces first; their lengths are powers of two that sum to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def write_sequences(
    docs: DataFrame,
    path: str,
    vocabulary: Broadcast,
    end_id: int,
    longest: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write every piece of every document as a sequence to ``path/length=<length>``.

    A null text is an empty one and gives a single piece holding ``end_id``.
    Rows that repeat a document give their own pieces. ``longest`` must be a
    power of two. Other columns of ``docs`` are not stored. A sequence's
    ``tokens`` are its ids as little-endian unsigned 32-bit integers, which
    ``numpy.frombuffer(tokens, "<u4")`` reads without copying.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                coded = [encoder.encode(t) + end for t in texts_of(part.column(1))]
                pieces = [piece_lengths(len(c) // 4, longest) for c in coded]
                owner = np.repeat(np.arange(len(coded)), [len(p) for p in pieces])
                sizes = np.concatenate(pieces).astype(np.int64)
                ends = np.cumsum(sizes)
                totals = np.array([len(c) // 4 for c in coded], np.int64)
                starts = ends - sizes - (np.cumsum(totals) - totals)[owner]
                bounds = np.concatenate(([0], 4 * ends)).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(coded))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(starts), pa.array(totals[owner]), pa.array(sizes), tokens],
                    ["key", "start", "doc_tokens", "length", "tokens"],
                )

    pieces = docs.select(F.col(key), F.col(text)).mapInArrow(
        cut, f"key {kind.simpleString()}, start long, doc_tokens long, length long, tokens binary"
    )
    # Rebalancing gathers each length's sequences in few files and splits the common lengths.
    gathered = pieces.withColumnRenamed("key", key).hint("rebalance", "length")
    gathered.write.option("parquet.enable.dictionary", "false").partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """The stored sequences, numbered bucket by bucket from 0 by their place in the files.

    An empty collection has no files to take the key's name and type from, so they are given.
    Numbering them takes one row per file, few enough to broadcast. ``offset`` is a piece's
    place in its sequence, always 0 as each sequence is one piece.
    """
    stored = spark.read.schema(f"`{key}` {key_type}, start long, doc_tokens long, tokens binary, length int").parquet(path)
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("length", "_file").agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.orderBy("length", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_before"))
    numbered = rows.join(F.broadcast(offsets), "_file").withColumn("sequence_id", F.col("_before") + F.col("_row"))
    return numbered.select(*[c for c in rows.columns if c[0] != "_"], "sequence_id", F.lit(0).cast("long").alias("offset")).withColumn(
        "length", F.col("length").cast("long")
    )
