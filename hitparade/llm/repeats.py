"""Removal of word passages that an earlier document holds too.

Every run of ``WINDOW`` words is an edge of a De Bruijn graph, leading from its
first words to its last. Repeated passages are paths in it, and most of them
don't branch, so they are handled whole:

1. A window's anchor is the least hash of its ``GRAM``-word parts. Neighbouring
   windows mostly have the same anchor and form one path. Equal windows have
   equal anchors, wherever they stand.
2. An anchor that one document alone holds has no repeated window. If all
   documents continue it alike, its path doesn't branch and stays one edge.
   Otherwise it is taken apart into its windows. Two bitmaps of a fixed size
   tell this to the second reading of the texts; a wrong hit there only costs a
   row.
3. A join leads every edge to the first document that has it. A second
   fingerprint of the words at both places confirms that they are equal.
4. The words below edges with an earlier source are removed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import in_bitmap, mix, run_hashes, share_bitmap, texts_of, window_hashes, word_hashes

WINDOW = 13
GRAM = 5
#: Anchors are marked in two bitmaps of 2 ** ANCHOR_BITS bits, built in 2 ** BUCKET_BITS parts.
ANCHOR_BITS, BUCKET_BITS = 27, 16


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def paths(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Window hashes, and for every path its first window, number of windows, anchor and fingerprint."""
    windows = run_hashes(words, WINDOW)
    if len(windows) == 0:
        return windows, *(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    anchors = _sliding_least(window_hashes(words, GRAM), WINDOW - GRAM + 1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    lengths = np.diff(np.append(starts, len(windows)))
    return windows, starts, lengths, anchors[starts], mix(np.add.reduceat(windows, starts), 1)


def _gathered(batches: Iterator[pa.RecordBatch], rows_of, names: list[str]) -> Iterator[pa.RecordBatch]:
    """``rows_of(text)`` of every document as columns behind its key, in batches of bounded size."""
    for batch in batches:
        held, owner, size = [], [], 0
        for k, text in enumerate(texts_of(batch.column(1))):
            columns = rows_of(text)
            held.append(columns)
            owner.append(np.full(len(columns[0]), k))
            size += len(columns[0])
            if size > 200_000 or k == batch.num_rows - 1:
                keys = batch.column(0).take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(np.concatenate(c)) for c in zip(*held))], names)
                held, owner, size = [], [], 0


def _anchor_records(doc: np.uint64, text: bytes) -> np.ndarray:
    """The anchors of a document, each as two numbers.

    They hold 40 bits of the anchor, 32 of the document's hash, 52 of the path's
    fingerprint and two marks: held by several documents, and branching. Two
    anchors that fall together only cost rows.
    """
    _, _, _, anchors, prints = paths(word_hashes(text))
    records = np.empty((len(anchors), 2), np.uint64)
    records[:, 0] = anchors << np.uint64(24) | doc >> np.uint64(40)
    records[:, 1] = (doc >> np.uint64(32)) << np.uint64(56) | prints >> np.uint64(12) << np.uint64(2)
    return records


def _merged(records: np.ndarray) -> np.ndarray:
    """One record for each anchor, in order, marked by what its records have between them."""
    records = records[np.argsort(records[:, 0])]
    anchors = records[:, 0] >> np.uint64(24)
    starts = np.flatnonzero(np.concatenate((anchors[:1] == anchors[:1], anchors[1:] != anchors[:-1])))
    if len(starts) == 0:
        return records
    docs = records[:, 0] << np.uint64(40) | records[:, 1] >> np.uint64(56)
    prints = records[:, 1] << np.uint64(8) >> np.uint64(10)
    marks = np.bitwise_or.reduceat(records[:, 1] & np.uint64(3), starts)
    for values, mark in ((docs, 2), (prints, 1)):
        marks |= (np.minimum.reduceat(values, starts) != np.maximum.reduceat(values, starts)) * np.uint64(mark)
    merged = records[starts]
    merged[:, 1] |= marks
    return merged


def _packed_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all documents, merged and put together by bucket, about 2 million at a time."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        records = _merged(np.concatenate(held))
        buckets = (records[:, 0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        starts = np.searchsorted(buckets, np.unique(buckets))
        ends = pa.py_buffer((np.append(starts, len(records)) * 16).astype(np.int32))
        blobs = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(records)])
        return pa.RecordBatch.from_arrays([pa.array(buckets[starts]), blobs], ["bucket", "records"])

    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_numpy().view(np.uint64), texts_of(batch.column(1))):
            held.append(_anchor_records(doc, text))
            size += len(held[-1])
            if size > 2_000_000:
                yield packed(held)
                held, size = [], 0
    if size:
        yield packed(held)


def _bucket_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both bitmaps of every bucket. Rows come in order of buckets, and one bucket is held at a time beside a batch."""

    def bits(records: np.ndarray) -> pa.RecordBatch:
        records = _merged(records)
        repeated = records[records[:, 1] & np.uint64(2) > 0]
        places = (repeated[:, 0] >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
        width = 1 << (ANCHOR_BITS - BUCKET_BITS)
        buckets, row = np.unique(places // width, return_inverse=True)
        marked = np.zeros((2, len(buckets), width), bool)
        marked[0, row, places % width] = True
        branching = repeated[:, 1] & np.uint64(1) > 0
        marked[1, row[branching], places[branching] % width] = True
        columns = [pa.array([b.tobytes() for b in np.packbits(m, axis=1, bitorder="little")], pa.binary()) for m in marked]
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), *columns], ["bucket", "repeated", "branching"])

    rest = np.zeros((0, 2), np.uint64)
    for batch in batches:
        if batch.num_rows:
            rest = np.concatenate((rest, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, 2)))
            unfinished = rest[:, 0] >> np.uint64(64 - BUCKET_BITS) == batch.column(0)[-1].as_py()
            yield bits(rest[~unfinished])
            rest = rest[unfinished]
    yield bits(rest)


def _share_anchors(texts: DataFrame) -> Broadcast:
    """Bitmaps of the anchors that several documents hold, and of those among them that branch."""
    hashed = texts.select(F.xxhash64("doc").alias("doc"), "text")
    packed = hashed.mapInArrow(_packed_anchors, "bucket int, records binary")
    found = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_bits, "bucket int, repeated binary, branching binary")
    bitmaps = np.zeros((2, 1 << BUCKET_BITS, 1 << (ANCHOR_BITS - BUCKET_BITS - 3)), np.uint8)
    for row in found.collect():  # a row for each bucket at most, 32 MB together
        for k in range(2):
            bitmaps[k, row.bucket] = np.frombuffer(row[k + 1], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmaps.reshape(2, -1))


def _marked(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = (anchors << np.uint64(24) >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
    return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def _edges(text: bytes, bitmaps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fingerprints of the edges that may be repeated, and the windows that they stand for."""
    words = word_hashes(text)
    windows, starts, lengths, anchors, prints = paths(words)
    repeated = _marked(bitmaps[0], anchors)
    branching = repeated & _marked(bitmaps[1], anchors)
    whole = repeated & ~branching
    if not repeated.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int32, np.int32))
    checks = window_hashes(words, WINDOW)
    single = np.flatnonzero(np.repeat(branching, lengths))
    keys = np.concatenate((prints[whole], windows[single])).view(np.int64)
    both = np.concatenate((np.add.reduceat(checks, starts)[whole], checks[single]))
    at = np.concatenate((starts[whole], single)).astype(np.int32)
    length = np.concatenate((lengths[whole], np.ones(len(single), np.int64))).astype(np.int32)
    version = np.full(len(keys), zlib.crc32(text) & 0x7FFFFFFF, np.int32)
    return keys, (both >> np.uint64(32)).astype(np.uint32).view(np.int32), version, at, length


def find_repeats(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, version, spans)``: where documents hold windows that also stand in a document with a smaller key.

    A span is its first word's place and its number of windows. ``version`` is
    the text's checksum, which tells rows with the same key apart. The edges are
    written below ``path``, a new folder.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    bitmaps = _share_anchors(texts)
    names = ["doc", "edge", "check", "version", "start", "length"]
    ddl = f"doc {kind}, edge long, check int, version int, start int, length int"
    edges = texts.mapInArrow(lambda b: _gathered(b, lambda t: _edges(t, bitmaps.value), names), ddl)
    edges.write.option("compression", "zstd").parquet(f"{path}/edges")
    edges = docs.sparkSession.read.parquet(f"{path}/edges")
    sources = edges.groupBy("edge", "check").agg(F.min("doc").alias("source"), F.max("doc").alias("last")).where("source < last")
    sources = sources.select(F.col("edge").alias("_edge"), F.col("check").alias("_check"), "source")
    # Null-safe, so that both sides get a shuffle of their own and frequent edges can be split.
    same = F.col("edge").eqNullSafe(F.col("_edge")) & F.col("check").eqNullSafe(F.col("_check"))
    repeated = edges.join(sources, same & (F.col("doc") > F.col("source")))
    return repeated.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def _kept(text: bytes, spans: dict | None) -> tuple[str, int, int]:
    words = text.split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, [s["start"] for s in spans], 1)
    np.add.at(steps, [s["start"] + s["length"] + WINDOW - 1 for s in spans], -1)
    kept = np.cumsum(steps[:-1]) == 0
    return b" ".join(compress(words, kept)).decode(), len(words), len(words) - int(kept.sum())


def _remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        rows = [_kept(t, s.as_py()) for t, s in zip(texts_of(texts), spans)]
        columns = zip(*rows) if rows else [()] * 3
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", name: str = "kept") -> DataFrame:
    """Add the struct ``name``: ``text`` without repeated passages, ``n_words`` before and ``n_removed``.

    A word goes if any ``WINDOW`` words around it, in the same order, also stand
    in a document with a smaller key. Words are runs of characters other than
    ASCII white space, and the kept ones are joined by single spaces. A null
    text counts as empty; a document with a null key keeps all its words, and
    rows that share a key don't take words from each other. A column already
    called ``name`` is replaced. Intermediate tables go below ``path``, a new folder.
    """
    spark = docs.sparkSession
    find_repeats(docs, path, key, text).write.parquet(f"{path}/spans")
    found = spark.read.parquet(f"{path}/spans")
    # Only texts that lose words are shuffled to meet their spans.
    bitmap = share_bitmap(found.select(F.xxhash64("doc")))

    @F.arrow_udf("boolean")
    def affected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            yield pa.array(in_bitmap(bitmap.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    remove = F.arrow_udf(_remove, "struct<text:string,n_words:long,n_removed:long>")
    marked = docs.drop(name).withColumn("_loses", affected(F.xxhash64(key)))
    found = found.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    own = (F.col(key) == F.col("_doc")) & (F.crc32(F.col(text).cast("binary")).bitwiseAND(0x7FFFFFFF) == F.col("_version"))
    some = marked.where("_loses").join(found, own, "left").drop("_doc", "_version")
    rest = marked.where("NOT _loses").withColumn("_spans", F.lit(None).cast(found.schema["_spans"].dataType))
    return some.unionByName(rest).withColumn(name, remove(text, "_spans")).drop("_loses", "_spans")
