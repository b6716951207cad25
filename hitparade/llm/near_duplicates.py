"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.

1. Documents with equal shingle sets form a class; only one of each goes on.
2. MinHash values in bands put similar classes into common buckets. With 32
   bands of 4 a pair at the limit is missed once in about 190,000 cases.
3. An odd sketch folds the MinHash values into a bitmap, each flipping one bit.
   The population count of two sketches' XOR tells how many values differ, so
   candidates below the limit are dropped after a few machine instructions.
4. In a bucket, only the edges of a maximum spanning forest are checked on the
   full texts: they connect whatever can be connected. Where all edges hold,
   the bucket is done. The groups in which one fails are searched again: their
   members outside the group's main component are compared exactly with the
   others, in chunks, and only the links found leave the task. In groups of
   many chunks a member visits only those where it can have a link: linked
   documents always share one of their rarest shingles (prefix filter), and what
   a whole group shares, such as a template, is not rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import in_bitmap, mix, share_bitmap, shingle_set, text_udf, texts_of
from hitparade.operators.components import connected_components

PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Sketches of documents at the limit differ in 57 bits on average; 90 leaves four standard deviations.
MOST_DIFFERENT = 90
#: Members of a bucket that one task compares with each other.
CHUNK = 2048
#: In groups of up to so many chunks, comparing with all of them costs less than finding out which ones to visit.
FEW_CHUNKS = 4
#: Visitors of a chunk that one task compares with its members.
VISITORS = 4 * CHUNK
#: Shingles are counted in a table of this many bits, the same size for any number of documents.
COUNT_BITS = 18

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, (SAMPLES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
_PLACE = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a set of shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(least, (short[k : k + 1024] * _FACTORS + _TERMS).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the numbered samples, as 64-bit words."""
    bits = mix(_PLACE | samples.astype(np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _signature(text: bytes) -> tuple:
    shingles = shingle_set(text)
    if len(shingles) == 0:
        return 0, 0, 0, [], b""
    digests = [int(mix(shingles, seed).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
    samples = min_hashes(shingles)
    bands = samples.reshape(BANDS, ROWS).astype(np.uint64)
    key = mix(np.arange(BANDS, dtype=np.uint64))
    for column in bands.T:
        key = mix(key ^ column)
    return len(shingles), *digests, key.view(np.int64).tolist(), odd_sketch(samples).tobytes()


_SIGNATURE = {"n_shingles": pa.int64(), "d1": pa.int64(), "d2": pa.int64(), "bands": pa.list_(pa.int64()), "sketch": pa.binary()}


def _forest(ids: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over the pairs that are similar enough (Prim's algorithm)."""
    edges = []
    rest = np.arange(1, len(ids))
    near, gap = np.zeros(len(rest), np.int64), np.bitwise_count(sketches[1:] ^ sketches[0]).sum(axis=1, dtype=np.int64)
    while len(rest):
        k = int(gap.argmin())
        new = rest[k]
        if gap[k] <= MOST_DIFFERENT:
            edges.append((int(ids[near[k]]), int(ids[new])))
        rest, near, gap = (np.delete(x, k) for x in (rest, near, gap))
        own = np.bitwise_count(sketches[rest] ^ sketches[new]).sum(axis=1, dtype=np.int64)
        closer = own < gap
        near[closer], gap[closer] = new, own[closer]
    return edges


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Slices of the batches whose rows agree in the first three columns, behind these values."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield tuple(keys[:, a].tolist()), batch.slice(a, b - a)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows that agree in the first three columns, which lie next to each other, possibly over several batches."""
    for _, pieces in groupby(_pieces(batches), key=lambda piece: piece[0]):
        yield pa.Table.from_batches([rows for _, rows in pieces])


def _likely_links(members: DataFrame) -> DataFrame:
    """``(a, b)``, a < b: the spanning forest of likely links in each bucket and chunk.

    The chunks of a split bucket are tied to its first member.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for run in _runs(batches):
            ids = run.column("node").to_numpy()
            sketches = np.frombuffer(b"".join(run.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            pairs = _forest(ids, sketches)
            if run.column("size")[0].as_py() > CHUNK:
                pairs.append((run.column("lo")[0].as_py(), int(ids[0])))
            out += [(min(p), max(p)) for p in pairs if p[0] != p[1]]
            if len(out) > 50_000:
                yield _pairs(out)
                out = []
        yield _pairs(out)

    placed = members.repartition("bucket", "chunk").sortWithinPartitions("bucket", "chunk")
    return placed.mapInArrow(edges, "a long, b long").distinct()


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])


class _Residents:
    """Documents that others are compared with, indexed by their shingles."""

    def __init__(self, rows: pa.Table) -> None:
        self.labels = rows.column("label").to_numpy()
        self.sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(self.labels), -1)
        sets = [shingle_set(text) for chunk in rows.column("text").chunks for text in texts_of(chunk)]
        self.sizes = np.array([len(x) for x in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.where = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(self.known), bool)

    def linked_labels(self, text: bytes, sketch: bytes, label: int) -> list[int]:
        """The other components that hold a resident linked with this document."""
        gaps = np.bitwise_count(self.sketches ^ np.frombuffer(sketch, np.uint64)).sum(axis=1, dtype=np.int64)
        likely = (gaps <= MOST_DIFFERENT) & (self.labels != label)
        if not likely.any():
            return []
        own = shingle_set(text)
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        at = at[self.known[at] == own]
        self.marked[at] = True
        both = np.add.reduceat(self.marked[self.where], self.starts, dtype=np.int64)
        self.marked[at] = False
        linked = likely & (100 * both >= PERCENT * (len(own) + self.sizes - both))
        return np.unique(self.labels[linked]).tolist()


def _links_between(rows: DataFrame) -> DataFrame:
    """``(a, b)``: components linked by a guest and a resident of the same group and chunk."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, residents, place = [], None, None
        for (group, chunk, guest), piece in _pieces(batches):
            if (group, chunk) != place:
                held, residents, place = [], None, (group, chunk)
            if not guest:
                held.append(piece)
                continue
            if held:
                held, residents = [], _Residents(pa.Table.from_batches(held))
            if residents is not None:
                columns = texts_of(piece.column("text")), piece.column("sketch").to_pylist(), piece.column("label").to_pylist()
                found = {(label, other) for text, sketch, label in zip(*columns) for other in residents.linked_labels(text, sketch, label)}
                yield _pairs(sorted(found))

    placed = rows.repartition("group", "chunk").sortWithinPartitions("group", "chunk", "guest")
    return placed.mapInArrow(links, "a long, b long").distinct()


def _needed(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``texts`` without most of the rows that a join with ``nodes`` would drop, so that they aren't shuffled."""
    shared = share_bitmap(nodes.select(F.xxhash64("node").alias("h")))

    def known(hashes: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(shared.value, hashes.to_numpy().view(np.uint64)))

    return texts.where(F.arrow_udf(known, "boolean")(F.xxhash64("node")))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, decided on the full shingle sets of ``texts`` (node, text)."""
    some = _needed(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))

    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(texts_of(left), texts_of(right)):
            a, b = shingle_set(x), shingle_set(y)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    left, right = (some.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    checked = pairs.join(left, "a").join(right, "b").select("a", "b", F.arrow_udf(linked, "boolean")("text_a", "text_b").alias("linked"))
    return checked.groupBy("a", "b").agg(F.bool_or("linked").alias("linked"))


def group_near_duplicates(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links and ``kept`` marks
    the document that has it. Documents without words are linked with nothing.
    Rows sharing a key count as one document; a null key is linked with nothing
    and kept, with a null component. Keys must be 64-bit integers. Intermediate
    tables go below ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    kind = "struct<n_shingles:long,d1:long,d2:long,bands:array<long>,sketch:binary>"
    signed = stored(
        texts.select("node", text_udf(lambda: _signature, _SIGNATURE, kind)("text").alias("s")).select("node", "s.*"), "signatures"
    )
    filled = signed.where("n_shingles > 0 AND node IS NOT NULL")
    classes = stored(
        filled.groupBy("d1", "d2").agg(F.min("node").alias("node"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")),
        "classes",
    )
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("lo"), F.max("node").alias("hi"), F.bit_xor(F.xxhash64("node")).alias("x")
    )
    # Bands of one pair or group mostly give the same members again; one bucket stands for them.
    distinct = buckets.where("size > 1").groupBy("size", "lo", "hi", "x").agg(F.min("bucket").alias("bucket")).drop("x", "hi")
    chunk = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("size") / CHUNK).cast("long"))
    members = banded.join(distinct, "bucket").join(classes.select("node", "sketch"), "node")
    found = stored(_likely_links(members.select("bucket", chunk.alias("chunk"), "size", "lo", "node", "sketch")), "found")
    checked = stored(_confirm(found, texts), "checked")
    links = checked.where("linked").select(F.col("a").alias("u"), F.col("b").alias("v"))
    labels = stored(connected_components(classes.select("node"), links), "labels")
    links = _search_open_groups(classes, checked, labels, texts, stored)
    merged = connected_components(labels.select(F.col("component_id").alias("node")), links).toDF("label", "final")
    final = labels.join(merged, labels["component_id"].eqNullSafe(merged["label"])).select("node", "final")
    by_class = classes.select("d1", "d2", "node").join(final, "node").select("d1", "d2", "final")
    same = [signed[c].eqNullSafe(by_class[c]) for c in ("d1", "d2")]
    grouped = signed.join(by_class, [*same, signed["n_shingles"] > 0], "left")
    component = F.when(F.col("node").isNotNull(), F.coalesce("final", "node"))
    return grouped.select(
        F.col("node").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` fall into each place of a table by their hashes' low bits."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in texts_of(batch.column("text")):
                np.add.at(table, _count_places(shingle_set(text)), 1)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["k", "n"])

    summed = texts.select("text").mapInArrow(counts, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    table[summed.column("k").to_numpy()] = summed.column("n").to_numpy()
    return table


def _count_places(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def rare_shingles(text: bytes, counts: np.ndarray) -> tuple[list[int], int]:
    """The shingles of which two linked documents share one, rarest first, and how many count for the shorter document.

    Of n shingles a link needs ``PERCENT`` % in common, and in the document with
    fewer shingles 2 * PERCENT / (100 + PERCENT) of them. One of the rarest that
    could be missing, and one more, is then common to both.
    """
    shingles = shingle_set(text)
    n = len(shingles)
    order = np.argsort(counts[_count_places(shingles)], kind="stable")
    most = n - -(-PERCENT * n // 100) + 1
    return shingles[order[:most]].view(np.int64).tolist(), n - -(-2 * PERCENT * n // (100 + PERCENT)) + 1


def _possible_visits(members: DataFrame, texts: DataFrame, stored) -> DataFrame:
    """``(group, node, chunk)``: the chunks in which members outside their group's home may have a link.

    Of two such members the one with fewer shingles visits the other.
    """
    some = _needed(texts, members.select("node"))
    shared = members.sparkSession.sparkContext.broadcast(_shingle_counts(some))

    def start():
        counts = shared.value
        return lambda text: rare_shingles(text, counts)

    fields = {"shingles": pa.list_(pa.int64()), "short": pa.int64()}
    rare = text_udf(start, fields, "struct<shingles:array<long>,short:long>")
    listed = members.join(some, "node").select("group", "node", "chunk", "label", "home", rare("text").alias("r"))
    marks = listed.select("group", "node", "chunk", "label", "home", "r.short", F.posexplode("r.shingles").alias("place", "shingle"))
    marks = stored(marks.withColumn("short", F.col("place") < F.col("short")).drop("place"), "marks")

    def visits(guests: DataFrame, residents: DataFrame) -> DataFrame:
        held = residents.groupBy("group", "shingle", "chunk").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
        met = guests.drop("chunk").join(held, ["group", "shingle"]).where("lo != label OR hi != label")
        return met.select("group", "node", "chunk")

    guests = marks.where("NOT home")
    return visits(guests.where("short"), marks).union(visits(guests, marks.where("home AND short"))).distinct()


def _search_open_groups(classes, checked, labels, texts, stored) -> DataFrame:
    """Links ``(u, v)`` between components in the groups of likely links where a check failed.

    A group's most frequent component stays at home; members of its other
    components visit the chunks of the group where they may have a link.
    """
    edges = checked.select(F.col("a").alias("u"), F.col("b").alias("v"))
    ends = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = stored(connected_components(ends, edges).toDF("node", "group"), "groups")
    failed = checked.where("NOT linked").select(F.col("a").alias("node")).join(groups, "node").select("group").distinct()
    rows = groups.join(failed, "group").join(labels.withColumnRenamed("component_id", "label"), "node")
    counts = rows.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    homes = counts.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("size"))
    chunks = F.ceil(F.col("size") / CHUNK).cast("long")
    placed = rows.join(homes, "group").select(
        "group", "node", "label", (F.col("label") == F.col("main")).alias("home"), chunks.alias("chunks"), F.pmod(F.xxhash64("node"), chunks).alias("chunk")
    )
    members = stored(placed, "members")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")
    visits = members.where(~F.col("home") & (F.col("chunks") <= FEW_CHUNKS)).select("group", "node", everywhere)
    large = members.where(F.col("chunks") > FEW_CHUNKS)
    if not large.isEmpty():
        visits = stored(visits.union(_possible_visits(large, texts, stored)), "visits")
    # A chunk with many visitors is given to several tasks, each with a part of them; one without any to none.
    visited = visits.groupBy("group", "chunk").agg(F.ceil(F.count(F.lit(1)) / VISITORS).cast("long").alias("parts"))
    task = (F.col("chunk") + F.col("part") * (1 << 32)).alias("chunk")
    guests = visits.join(visited, ["group", "chunk"]).withColumn("part", F.pmod(F.xxhash64("node", "chunk"), "parts"))
    residents = members.join(visited, ["group", "chunk"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    seats = stored(
        guests.select("group", task, F.lit(True).alias("guest"), "node").union(residents.select("group", task, F.lit(False), "node")), "seats"
    )
    signed = seats.join(members.select("node", "label").join(classes.select("node", "sketch"), "node"), "node")
    spread = signed.join(_needed(texts, seats.select("node")), "node")
    found = _links_between(spread.select("group", "chunk", "guest", "node", "label", "sketch", "text"))
    return stored(found.toDF("u", "v"), "between")
