import math
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from hitparade.plans.levels import best_cut, stream_level_changes


def cheapest_cut(values, penalty):
    """The best of all cuts, each tried."""
    tried = []
    for count in range(len(values)):
        for inner in combinations(range(1, len(values)), count):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, len(values)])]
            cost = sum(penalty + sum((v - np.mean(p)) ** 2 for v in p) for p in parts)
            tried.append((round(cost, 8), len(starts), starts))
    return min(tried)[2]


def test_best_cut_equals_trying_all():
    draw = np.random.default_rng(3)
    for size in range(1, 9):
        for _ in range(25):
            # Few different values, so that equally good cuts occur.
            values = draw.choice([0.0, 0.5, 1.0, 2.0], size)
            assert best_cut(values, 0.5) == cheapest_cut(values, 0.5)


def test_levels_of_songs(spark):
    first = date(2023, 1, 5)
    series = {1: [100, 110, 90, None, 0, 1000, 1100, 900, 100], 2: [50, 55, 45], 3: [None, 7], 4: [0]}
    rows = [(song, first + timedelta(weeks=k), streams) for song, values in series.items() for k, streams in enumerate(values)]
    report = spark.createDataFrame(rows, "song_id long, end_date date, streams long")
    low, high = (math.prod(v) ** (1 / 3) for v in ([100, 110, 90], [1000, 1100, 900]))
    want = [
        (1, first + timedelta(weeks=5), 3, pytest.approx(high), pytest.approx(low)),
        (1, first + timedelta(weeks=8), 1, pytest.approx(100), pytest.approx(high)),
    ]
    assert sorted(map(tuple, stream_level_changes(report).collect())) == want
