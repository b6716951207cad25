"""Tokenising whole texts and storing the ids in Parquet files that allow selective reads.

The token files hold one row per document in ascending id order. Ids sit in a
dictionary-encoded list column, the numbers beside them are delta-encoded, and
row groups and pages have set sizes, so a reader that wants a few documents or
only their lengths finds them through the page index and reads little else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import punctuation
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.llm.text import texts_of

WORD_VOCABULARY = "word_bpe_49k.json"


class WordEncoder(dict):
    """Token ids (as little-endian 32-bit bytes) of white-space separated pieces, kept once encoded.

    Only for tokenizers that drop white space and never merge across it: a
    text's ids are then its pieces' ids in a row. Two generations of at most
    ``size`` pieces, and twice as many bare words, bound the memory and keep
    what is frequent.
    """

    def __init__(self, definition: str, size: int = 200_000) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.size, self.older = size, {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters: dict[str, bytes] = {}

    def _word(self, letters: str) -> bytes:
        ids = self.letters.get(letters)
        if ids is None:
            if len(self.letters) >= 2 * self.size:
                self.letters.clear()
            visible = letters.encode().decode("latin-1").translate(_VISIBLE)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(visible)], "<u4").tobytes()
            self.letters[letters] = ids
        return ids

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            # Most pieces are Latin letters and then punctuation, which the tokenizer separates. These go
            # to its model directly; anything else takes the slower way through all of its steps.
            word = piece.decode()
            letters = word.rstrip(punctuation)
            small = letters.lower()
            if small.isalpha() and (small.isascii() or max(letters) < "\u0250"):
                ids = self._word(small)
                if len(letters) < len(word):
                    ids += self._word(word[len(letters) :])
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _visible() -> dict[int, str]:
    """Byte-level vocabularies write every byte as a printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_VISIBLE = _visible()
_encoders: WeakKeyDictionary[Broadcast, WordEncoder] = WeakKeyDictionary()


def encoder_for(vocabulary: Broadcast) -> WordEncoder:
    """This process's encoder, shared by the tasks that run in it one after another.

    It goes with the vocabulary, which Spark takes from a process at its next task
    that doesn't use it. So its memory is free for whatever follows.
    """
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordEncoder(vocabulary.value)
    return _encoders[vocabulary]


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text for all executors; by default the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Broadcast,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    files: int | None = None,
) -> None:
    """Write ``(key, part, before, n_tokens, tokens)`` in ascending ``key`` order.

    ``before`` counts the ids ahead of the document in its file and ``part``
    numbers the files in order. Null keys come first, documents sharing a key
    are ordered by their text's hash, and a null text is an empty one (its only
    id is ``end_id``). Other columns of ``docs`` are not stored.
    """
    end = int(end_id).to_bytes(4, "little")
    order = [F.col("_key").asc_nulls_first(), F.xxhash64("_text")]
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    count = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, *order).sortWithinPartitions(*order)
    kind = docs.schema[key].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                coded = [encoder.encode(t) + end for t in texts_of(piece.column(1))]
                sizes = np.array([len(c) // 4 for c in coded], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()),
                    pa.array(np.frombuffer(b"".join(coded), "<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([part] * len(sizes), pa.int32()), pa.array(before + ends - sizes), pa.array(sizes), tokens],
                    ["key", "part", "before", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    encoded = ordered.mapInArrow(
        encode, f"key {kind.simpleString()}, part int, before long, n_tokens long, tokens array<int>"
    )
    (
        encoded.withColumnRenamed("key", key)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids in all documents before them.

    Each file's total comes from the two number columns alone. There is one such
    row per written partition, few enough to broadcast.
    """
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("_total"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_offset"))
    joined = stored.join(F.broadcast(offsets), "part")
    return joined.withColumn("start", F.col("_offset") + F.col("before")).drop("part", "before", "_offset")


def _crc32(tokens: pa.Array) -> pa.Array:
    values = np.asarray(tokens.values).astype("<u4")
    bounds = np.asarray(tokens.offsets)
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def ids_crc32(tokens: Column | str) -> Column:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(_crc32, "long")(tokens)
