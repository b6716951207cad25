"""Removal of repeated passages. All texts here are made up for the tests."""

import re

import numpy as np
import pytest

from hitparade.llm import jobs, repeats


def plain(rows, window=13):
    """Kept text, words and removed words of every row, by comparing all windows."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, (_, t) in enumerate(rows)}
    first = {}
    for k, own in words.items():
        for at in range(len(own) - window + 1):
            w = tuple(own[at : at + window])
            if rows[k][0] is not None:
                first[w] = min(first.get(w, rows[k][0]), rows[k][0])
    out = []
    for k, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if rows[k][0] is not None and first[tuple(own[at : at + window])] < rows[k][0]:
                gone.update(range(at, at + window))
        out.append((rows[k][0], " ".join(w for n, w in enumerate(own) if n not in gone), len(own), len(gone)))
    return sorted(out, key=str)


def removed(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = repeats.remove_repeats(docs, jobs.new_folder(spark, "test"))
    assert got.columns == ["doc_id", "text", "kept"]
    return sorted(((r.doc_id, *r.kept) for r in got.collect()), key=str)


def test_removal_equals_a_plain_comparison(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(400)]
    passages = [list(rng.choice(vocabulary, int(n))) for n in rng.integers(11, 80, 25)]
    rows = []
    for k in range(150):
        text = []
        for _ in range(int(rng.integers(0, 5))):
            some = list(passages[int(rng.integers(25))])
            if rng.random() < 0.3:
                some[int(rng.integers(len(some)))] = "changed"
            text += some[int(rng.integers(0, 6)) :] + list(rng.choice(vocabulary, int(rng.integers(0, 30))))
        rows.append((500 - k, " ".join(text)))
    rows += [(900, rows[7][1].replace(" ", "\n\t")), (901, rows[7][1].upper()), (7, rows[9][1]), (7, rows[9][1]), (600, rows[3][1]), (600, rows[4][1])]
    rows += [(902, None), (903, ""), (904, " \x0b "), (None, rows[8][1]), (None, None), (905, "a " * 500), (1, "a " * 13), (2, "a " * 12 + "b")]
    assert removed(spark, rows) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(1, "one two")], [(1, None)]])
def test_tables_without_repeats(spark, rows):
    assert removed(spark, rows) == plain(rows)
