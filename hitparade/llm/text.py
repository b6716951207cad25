"""Helpers shared by the text operators: Arrow UDFs over texts and vectorised word hashing.

A word is a run of bytes other than the six ASCII white-space characters, which
in UTF-8 equals ``[^\\x20\\x09-\\x0D]+`` over code points. Hashing works on whole
byte arrays, so a text costs a few numpy calls whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_WINDOW_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_KEPT = 1 << 17
_UP, _DOWN = _powers(_BASE, _KEPT), _powers(_BASE_INVERSE, _KEPT)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all bits."""
    h = (h ^ np.uint64(seed)) * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for every span, equal for equal bytes."""
    n = len(data)
    up, down = (_UP, _DOWN) if n < _KEPT else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return span_hashes(data, *word_bounds(data))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; none when there are fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for k in range(size):
        total += words[k : k + count] * np.uint64(factor)
        factor = factor * _WINDOW_BASE % (1 << 64)
    return mix(total)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Like ``window_hashes``, with other hashes, at a cost that doesn't grow with ``size``."""
    n = len(words)
    if size > n:
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if n < _KEPT else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mix((sums[size:] - sums[: n - size + 1]) * down[: n - size + 1])


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's ``size``-word shingles.

    A shorter text is one shingle; a text without words has none. Only A-Z are
    lower-cased.
    """
    words = word_hashes(text.lower())
    if len(words) == 0:
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text, empty for null."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def text_udf(start: Callable[[], Callable[[bytes], tuple]], fields: dict[str, pa.DataType], sql_type: str):
    """An Arrow UDF from a text column to a struct column.

    ``start()`` runs once per task and returns the function from one text to a
    tuple of the struct's values; texts are handled one at a time, so memory is
    bounded by one Arrow batch and the longest text.
    """

    @F.arrow_udf(sql_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = start()
        for batch in batches:
            rows = [each(text) for text in texts_of(batch)]
            columns = zip(*rows) if rows else [()] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, fields.values())], list(fields)
            )

    return apply


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 1500, key: str = "doc_id") -> DataFrame:
    """At most ``per_class`` documents of each label (0 and 1), chosen by a hash of their key, with that label.

    The choice is made from keys and labels alone; then only the chosen
    documents' other columns are read. Texts of any length take part.
    """
    place, places = F.pmod(F.xxhash64("_key"), F.lit(1 << 40)), 1 << 40
    known = docs.select(F.col(key).alias("_key")).join(labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")), "_key")
    counts = {r["_label"]: r["count"] for r in known.where("_label IN (0, 1)").groupBy("_label").count().collect()}
    # A few more than asked for, so that chance leaves enough of them.
    ends = {y: min(places, int(places * (per_class + 6 * per_class**0.5) / n)) for y, n in counts.items()}
    end = F.coalesce(*(F.when(F.col("_label") == y, F.lit(e)) for y, e in ends.items()), F.lit(0))
    near = sorted((r.place, r["_key"], r["_label"]) for r in known.where(place < end).select("_key", "_label", place.alias("place")).distinct().collect())
    chosen = [(k, y) for label_ in (0, 1) for _, k, y in [r for r in near if r[2] == label_][:per_class]]
    kind = docs.schema[key].dataType.simpleString()
    keys = docs.sparkSession.createDataFrame(chosen, f"_key {kind}, _label int")
    return docs.drop(label).join(F.broadcast(keys), F.col(key) == F.col("_key")).withColumnRenamed("_label", label).drop("_key")


BITMAP_BITS = 23


def share_bitmap(values: DataFrame) -> Broadcast:
    """A bitmap of the hashes in the only column of ``values`` (64-bit integers), for all tasks.

    It marks the low ``BITMAP_BITS`` bits of each hash, so it takes 1 MB however
    many there are; with very many it only filters less. Use it before a join
    that confirms what passes.
    """
    value = F.col(values.columns[0])
    place = value.bitwiseAND((1 << BITMAP_BITS) - 1)
    words = values.groupBy(F.shiftright(place, 6).cast("int").alias("k")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))).alias("v")
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    for row in words.toLocalIterator():
        bitmap[row.k] = row.v % (1 << 64)
    return values.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that the bitmap was made from."""
    low = hashes & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
