"""Lasting changes in a song's streams.

A song's weeks are cut into stretches of one level each. A further stretch has
to lower the squared distance of the logarithms from their level by more than
``penalty``, so a wobble stays within its level. The best cut is exact. A song
has at most one row a week, which bounds the work for each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals closer than this are equally good; they differ by rounding only.
ROUNDING = 1e-9


def best_cut(values: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of the best cut start. Of equally good ones: the fewest, then the earliest starts."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    total, stretches, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = penalty + np.maximum(spread, 0) + total[ends]
        good = ends[totals <= totals.min() + ROUNDING]
        end = good[np.argmin(stretches[good])]
        total[start], stretches[start], following[start] = totals[end - start - 1], stretches[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def stream_level_changes(report: DataFrame, penalty: float = 0.5) -> DataFrame:
    """``(song_id, end_date, weeks, level, previous_level)`` for every new level of a song's streams.

    ``end_date`` is the level's first week and ``weeks`` its number of charted
    weeks. A level is the geometric mean of its streams. Weeks without streams
    are left out, and the weeks around them follow each other.
    """

    @F.pandas_udf("array<struct<first int, weeks long, level double, previous_level double>>")
    def changes(series: pd.Series) -> pd.Series:
        found = []
        for values in series:
            starts = best_cut(np.asarray(values), penalty)
            ends = [*starts[1:], len(values)]
            levels = [float(np.exp(np.mean(values[a:b]))) for a, b in zip(starts, ends)]
            found.append([(a, b - a, new, old) for a, b, new, old in zip(starts[1:], ends[1:], levels[1:], levels)])
        return pd.Series(found, dtype=object)

    rows = report.where("streams > 0").groupBy("song_id").agg(
        F.array_sort(F.collect_list(F.struct("end_date", F.log("streams").alias("value")))).alias("series")
    )
    cut = rows.where(F.size("series") > 1).select("song_id", F.col("series.end_date").alias("ends"), changes("series.value").alias("changes"))
    return cut.select("song_id", "ends", F.explode("changes").alias("c")).select(
        "song_id", F.get("ends", F.col("c.first")).alias("end_date"), "c.weeks", "c.level", "c.previous_level"
    )
