"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits that make it so are found by dynamic
programming over four states: nothing yet, after the system, after the user,
after the assistant. ``costs[state]`` is what the rest of a conversation costs
from there.

Less their smallest value, only a few such cost vectors exist. So tables made
once hold, for every vector and every block of ``BLOCK`` turns, the vector
before the block (the "Four Russians" method), and a conversation is read from
its end with one lookup a block. To write down the edits, each block is expanded
backwards into its turns' vectors and then followed forwards. Where several
edits are equally cheap, the first letter in the alphabet is taken, which gives
the least of all cheapest edit strings.

The rows of one conversation pass through one task in order, since the edits
and a digest of the repaired text depend on their order. That task holds one
letter for every row, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next turn of the pattern.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"

#: A row is its fault times 4 plus its role: system, user, assistant, other.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What matters to the costs: a sound or truncated row with its role, or one that must go.
MUST_GO = 8
SYMBOLS = 9
BLOCK = 4
WHITE_SPACE = " \t\n\x0b\f\r"


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row: letter, cost and next state."""
    yield DELETE, COST[DELETE], state
    if symbol == MUST_GO:
        return
    fault, role = divmod(symbol, 4)
    extra = TRUNCATED_COST * (fault == TRUNCATED)
    if (role == 0 and state == START) or role + 1 == NEXT[state]:
        yield KEEP, COST[KEEP] + extra, role + 1
    yield REROLE, COST[REROLE] + extra, NEXT[state]


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    """The costs where turns may be put in first."""
    for _ in range(2):
        costs = [min(c, COST[INSERT] + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a row, from the one after it."""
    return _with_insertions([min(cost + after[to] for _, cost, to in _moves(s, symbol)) for s in range(4)])


_NEVER = 1000
AT_END = _with_insertions([0, _NEVER, _NEVER, 0])


@lru_cache(1)
def block_tables() -> tuple[list[tuple[int, ...]], list[tuple[np.ndarray, np.ndarray]]]:
    """All cost vectors less their minimum, and for 1 to ``BLOCK`` rows the vector before them and the cost taken off.

    Both arrays are indexed by the vector after the rows and the rows' number
    to base ``SYMBOLS``.
    """
    vectors, one, taken = [AT_END], [], []
    for vector in vectors:
        before = [costs_before(s, vector) for s in range(SYMBOLS)]
        least = [min(b) for b in before]
        reduced = [tuple(c - m for c in b) for b, m in zip(before, least)]
        vectors += [r for r in dict.fromkeys(reduced) if r not in vectors]
        one.append([vectors.index(r) for r in reduced])
        taken.append(least)
    one, taken = np.array(one), np.array(taken)
    tables = [(one, taken)]
    for _ in range(BLOCK - 1):
        to, cost = tables[-1]
        # The new first row is the leading digit.
        ahead = np.moveaxis(one[to], 2, 1).reshape(len(vectors), -1)
        more = np.moveaxis(taken[to], 2, 1) + cost[:, None, :]
        tables.append((ahead, more.reshape(len(vectors), -1)))
    return vectors, tables


@lru_cache(200_000)
def _follow(after: int, symbols: bytes, state: int) -> tuple[str, int]:
    """The edits of one block and the state behind it, from the cost vector after the block."""
    costs = [block_tables()[0][after]]
    for symbol in reversed(symbols):
        costs.append(costs_before(symbol, costs[-1]))
    letters = []
    for symbol in symbols:
        here, after_row = costs[-1], costs[-2]
        while True:
            moves = [(letter, to) for letter, cost, to in _moves(state, symbol) if cost + after_row[to] == here[state]]
            if COST[INSERT] + here[NEXT[state]] == here[state]:
                moves.append((INSERT, NEXT[state]))
            letter, state = min(moves)
            letters.append(letter)
            if letter != INSERT:
                break
        costs.pop()
    return "".join(letters), state


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of rows given as ``fault * 4 + role``."""
    symbols = bytes(min(r, MUST_GO) for r in rows)
    blocks = [symbols[max(0, k - BLOCK) : k] for k in range(len(symbols), 0, -BLOCK)]
    tables, vector, cost, behind = block_tables()[1], 0, 0, []
    for block in blocks:
        behind.append(vector)
        to, taken = tables[len(block) - 1]
        number = 0
        for symbol in block:
            number = number * SYMBOLS + symbol
        cost += int(taken[vector, number])
        vector = int(to[vector, number])
    cost += block_tables()[0][vector][START]
    letters, state = [], START
    for block, vector in zip(reversed(blocks), reversed(behind)):
        some, state = _follow(vector, block, state)
        letters.append(some)
    while state in (SYSTEM, USER):
        letters.append(INSERT)
        state = NEXT[state]
    return cost, "".join(letters)


def _ordered(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions(F.col("key").asc_nulls_first(), *keys, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(turns: DataFrame, key: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), role, text)


def _row_code(role: Column, text: Column, duplicate: Column) -> Column:
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(duplicate, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.left(role, F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (fault * 4 + number).cast("int")


_AUDIT = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long") | {"audit": "string"}
_ARROW = {"long": pa.int64(), "string": pa.string()}
_LEGAL = {(0, 1), (1, 2), (2, 1)}


def _audit(turns: Iterator[tuple]) -> tuple:
    codes, different, first, last = bytearray(), 0, None, None
    for _, turn, code in turns:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, different = turn if first is None else first, turn, different + 1
    faults, roles = [c // 4 for c in codes], [c % 4 for c in codes]
    illegal = sum(pair not in _LEGAL for pair in zip(roles, roles[1:]))
    gaps = 0 if first is None else last - first + 1 - different
    return gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(bytes(codes))


def _each_conversation(rows: DataFrame, key: str, columns: dict[str, str], results: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """``results`` of every conversation's rows, which lie next to each other, behind their key."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *((name, _ARROW[kind]) for name, kind in columns.items())])
        some, size = [], 0
        for value, own in groupby(_rows(chain([first], batches)), key=itemgetter(0)):
            for result in results(own):
                some.append(dict(zip(schema.names, (value, *result))))
                size += 100 + len(result[-1] or "")
                if size > 1_000_000:
                    yield pa.RecordBatch.from_pylist(some, schema)
                    some, size = [], 0
        yield pa.RecordBatch.from_pylist(some, schema)

    kind = rows.schema["key"].dataType.simpleString()
    ddl = ", ".join([f"key {kind}", *(" ".join(c) for c in columns.items())])
    return rows.mapInArrow(apply, ddl).withColumnRenamed("key", key)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
            yield from zip(*(column.to_pylist() for column in part.columns))


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``turns`` has ``turn``, ``role`` and ``text`` beside ``key``. Rows are taken
    by turn (nulls first), then role and text. A row is blank (no character but
    white space, or null), a duplicate (role and text occurred earlier) or
    truncated (the last such character is not ``.``, ``!`` or ``?``); the first
    fault counts. ``gaps`` counts missing turn numbers and ``illegal`` the
    neighbours that may not follow each other.

    ``audit`` holds one letter an edit: D deletes a row (cost 3; blank and
    duplicate ones must go), I inserts an empty one (2), K keeps it, R gives it
    the role that is due (2). A truncated row that stays costs 1.
    """
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    coded = _ordered(_turns(turns, key).repartition("key").withColumn("again", again))
    coded = coded.select("key", "turn", _row_code(F.col("role"), F.col("text"), F.col("again")).alias("code"))
    return _each_conversation(coded, key, _AUDIT, lambda rows: iter([_audit(rows)]))


def _with_edits(turns: DataFrame, audits: DataFrame, key: str) -> DataFrame:
    """Every conversation's edits (in ``text``), followed by its rows."""
    plans = audits.select(F.col(key).alias("key"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _turns(turns, key).select("key", F.lit(1).alias("part"), "turn", "role", "text")
    return _ordered(plans.unionByName(rows), "part").select("key", "part", "role", "text")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of one repaired conversation; ``rows`` starts with its edits."""
    state, edits = START, next(rows)[3]
    for letter in edits:
        if letter == INSERT:
            state = NEXT[state]
            yield ROLE[state], ""
            continue
        _, _, role, text = next(rows)
        if letter == DELETE:
            continue
        state = SYSTEM if letter == KEEP and state == START and role[:1] == INITIALS[0] else NEXT[state]
        yield role if letter == KEEP else ROLE[state], text


def repair_conversations(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of every conversation after the edits of ``audits``, numbered from 0 without gaps."""
    columns = {"turn": "long", "role": "string", "text": "string"}
    return _each_conversation(_with_edits(turns, audits, key), key, columns, lambda rows: ((n, *t) for n, t in enumerate(_repaired(rows))))


def digest_repaired(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, repaired_sha256)``: the digest of each repaired conversation's ``role:text`` lines.

    It equals that of the rows of ``repair_conversations`` joined by line
    breaks, without a second shuffle of them.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
        sha = hashlib.sha256()
        for n, (role, text) in enumerate(_repaired(rows)):
            sha.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
        yield (sha.hexdigest(),)

    return _each_conversation(_with_edits(turns, audits, key), key, {"repaired_sha256": "string"}, digest)
