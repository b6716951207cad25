"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, and the windows of a few template words are joined by hash. A
re-parameterised question keeps its template but changes the values in it
everywhere alike, so each value of the question must meet one value in the
document.

Documents' windows are first tested against a bitmap of the benchmark's hashes.
It has a fixed size whatever the benchmark's, so it can go to every task; what
passes is confirmed by the join.

Questions too short for such a window are found word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import in_bitmap, run_hashes, share_bitmap, span_hashes, text_udf, window_hashes

WINDOW = 8
LEAST_PLAIN = 5
NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 12, 13))
#: Measures and currencies, recognised after a number.
UNITS = "mm cm m km g kg mg t ml l s min h ms hz kb mb gb v w kw percent dollars euros pounds miles feet inches hours minutes seconds days weeks years degrees"

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:\n")] = True


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return span_hashes(data, starts, ends), starts, ends


_UNIT_HASHES = set(_hash_words(UNITS.encode())[0].tolist())


def template(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the template's words, and of the values behind its placeholders (0 for plain words).

    A number has a digit; a name is capitalised within a sentence; neighbouring
    placeholders of one type are one.
    """
    words, starts, ends = _hash_words(text)
    if len(words) == 0:
        return words, words
    data = np.frombuffer(text, np.uint8)
    number = np.add.reduceat(_DIGIT[data].astype(np.int32), starts) > 0
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = (data[starts] >= 65) & (data[starts] <= 90) & (ends - starts > 1) & (second >= 97)
    stops = np.concatenate(([0], np.cumsum(_ENDS[data])))
    opening = np.ones(len(words), bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    kind = np.where(number, NUMBER, np.where(capital & ~opening, NAME, np.uint64(0)))
    for k in np.flatnonzero(number[:-1] & ~number[1:]) + 1:
        if int(words[k]) in _UNIT_HASHES:
            kind[k] = UNIT
    slots = np.where(kind > 0, words, np.uint64(0))
    first = np.ones(len(words), bool)
    first[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1])
    if not first.all():
        slots = np.add.reduceat(slots, np.flatnonzero(first))
    return np.where(kind > 0, kind, words)[first], slots


def _windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the usable windows, and the slot values of the whole text."""
    words, slots = template(text)
    hashes = window_hashes(words, WINDOW)
    plain = np.concatenate(([0], np.cumsum(words > 13)))
    at = np.flatnonzero(plain[WINDOW:] - plain[:-WINDOW] >= LEAST_PLAIN) if len(hashes) else np.zeros(0, int)
    return at, hashes[at], slots


_FIELDS = {"at": pa.list_(pa.struct([("place", pa.int64()), ("window", pa.int64()), ("slots", pa.list_(pa.int64()))]))}
_TYPE = "struct<at:array<struct<place:long,window:long,slots:array<long>>>>"


def _read_item(text: bytes) -> tuple[list, int, int | None]:
    """An item's windows, the number of its words and the hash of all of them in a row."""
    words = _hash_words(text)[0]
    return *_found(*_windows(text)), len(words), int(run_hashes(words, len(words)).view(np.int64)[0]) if len(words) else None


def _found(at: np.ndarray, hashes: np.ndarray, slots: np.ndarray) -> tuple[list]:
    signed = slots.view(np.int64)
    return (
        [
            {"place": int(p), "window": h, "slots": signed[p : p + WINDOW].tolist()}
            for p, h in zip(at, hashes.view(np.int64).tolist())
        ],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    least_share: float = 0.3,
) -> DataFrame:
    """``(key, item, share, exact)`` for each benchmark item that a document holds.

    ``share`` is the part of the item's template windows found with consistent
    slots, each counted once, at least ``least_share``; ``exact`` tells whether all slot values are
    the item's own. An item without a usable window is found only where all its
    words follow each other, whatever their number and case. Texts without words
    match nothing. Rows sharing a key count as one document.
    """
    # Spark would copy a deterministic function into every filter on its results, each in a Python process of its own.
    read_item = text_udf(lambda: _read_item, _FIELDS | {"size": pa.int64(), "run": pa.int64()}, f"{_TYPE[:-1]},size:long,run:long>")
    read = benchmark.select(F.col(item).alias("_item"), read_item.asNondeterministic()(F.col(item_text)).alias("_r"))
    read = read.select("_item", F.col("_r.at").alias("_at"), "_r.size", "_r.run")
    items = (
        read.withColumn("_of", F.size("_at"))
        .select("_item", "_of", F.inline("_at"))
        .toDF("_item", "_of", "_item_place", "_window", "_item_slots")
    )
    shared = share_bitmap(items.select("_window"))

    def start():
        bitmap = shared.value

        def candidates(value: bytes) -> tuple[list]:
            at, hashes, slots = _windows(value)
            hit = in_bitmap(bitmap, hashes)
            return _found(at[hit], hashes[hit], slots)

        return candidates

    held = text_udf(start, _FIELDS, _TYPE)(F.col(text))["at"]
    hits = docs.select(F.col(key).alias("_key"), F.inline(held)).toDF("_key", "_place", "_window", "_slots")
    matched = hits.join(items, "_window").withColumn("_shift", F.col("_place") - F.col("_item_place"))
    matched = matched.checkpoint()  # used twice, and only a small part of the documents' windows
    run = ["_key", "_item", "_shift"]
    pairs = matched.select(*run, F.explode(F.arrays_zip("_item_slots", "_slots")).alias("_p")).where("_p._item_slots != 0")
    values = pairs.groupBy(*run, F.col("_p._item_slots").alias("_value")).agg(
        F.min("_p._slots").alias("_least"), F.max("_p._slots").alias("_most")
    )
    slots = values.groupBy(*run).agg(
        F.bool_and(F.col("_least") == F.col("_most")).alias("_consistent"),
        F.bool_and((F.col("_least") == F.col("_value")) & (F.col("_most") == F.col("_value"))).alias("_same"),
    )
    slots = slots.toDF("_of_key", "_of_item", "_of_shift", "_consistent", "_same")
    same_run = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in run]
    judged = matched.join(slots, same_run, "left").select(
        "_key", "_item", "_of", "_item_place", F.coalesce("_consistent", F.lit(True)).alias("_ok"), F.coalesce("_same", F.lit(True)).alias("_same")
    )
    found = (
        judged.where("_ok")
        .groupBy(F.col("_key").alias(key), F.col("_item").alias(item))
        .agg((F.count_distinct("_item_place") / F.max("_of")).alias("share"), F.bool_and("_same").alias("exact"))
        .where(F.col("share") >= least_share)
    )
    short = read.where((F.size("_at") == 0) & (F.col("size") > 0)).select("_item", "size", "run")
    return found.union(_find_whole(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), short))


def _find_whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(_key, _item, share, exact)`` for each item whose words (``size`` of them, with hash ``run``) a document holds in one run."""
    sizes = [r.size for r in items.select("size").distinct().collect()]
    shared = share_bitmap(items.select("run"))

    def start():
        bitmap = shared.value

        def candidates(value: bytes) -> tuple[list]:
            words = _hash_words(value)[0]
            out = []
            for size in sizes:
                runs = run_hashes(words, size)
                out += [{"size": size, "run": h} for h in np.unique(runs[in_bitmap(bitmap, runs)]).view(np.int64).tolist()]
            return (out,)

        return candidates

    fields = {"runs": pa.list_(pa.struct([("size", pa.int64()), ("run", pa.int64())]))}
    held = text_udf(start, fields, "struct<runs:array<struct<size:long,run:long>>>")
    hits = (docs if sizes else docs.limit(0)).select("_key", F.inline(held("_text")["runs"]))
    return hits.join(items, ["size", "run"]).select("_key", "_item", F.lit(1.0).alias("share"), F.lit(True).alias("exact")).distinct()
