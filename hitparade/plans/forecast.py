"""Next-week rank forecast from each song's chart history.

A pooled linear model predicts the rank a charted song will hold in the
following calendar week, given its current rank, last week's rank, how long
it has charted, its peak and its streams. Training rows are report rows whose
song charts again the next week. The fit is ordinary least squares solved
from the normal equations: Spark sums the products ``x_i * x_j`` and
``x_i * y`` in one partially aggregated pass (a 7x7 result), and the small
system is solved on the driver. Prediction is a column expression, so scoring
stays in whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.calendar import Calendar

FEATURES = ["rank", "last_rank", "is_entry", "log_streams", "weeks_before", "peak"]


def forecast_rows(report: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Report rows with the model features and ``next_rank`` (null when the song drops out)."""
    h = Window.partitionBy("song_id").orderBy("_day")
    df = report.select("end_date", "song_id", "rank", "previous", "peak", "streams").withColumn(
        "_day", calendar.day_index("end_date")
    )
    return df.select(
        "end_date",
        "song_id",
        F.col("rank").cast("double").alias("rank"),
        F.coalesce("previous", "rank").cast("double").alias("last_rank"),
        F.col("previous").isNull().cast("double").alias("is_entry"),
        F.log1p(F.coalesce("streams", F.lit(0))).alias("log_streams"),
        F.count(F.lit(1)).over(h.rangeBetween(Window.unboundedPreceding, -1)).cast("double").alias("weeks_before"),
        F.col("peak").cast("double").alias("peak"),
        F.min("rank").over(h.rangeBetween(7, 7)).alias("next_rank"),
    )


@dataclass(frozen=True)
class RankModel:
    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, w in self.weights.items():
            expr = expr + F.col(name) * F.lit(w)
        return F.greatest(F.lit(1.0), expr)


def fit(rows: DataFrame, until: date | None = None, ridge: float = 1e-6) -> RankModel:
    """Least-squares fit on rows with a known ``next_rank`` (and ``end_date < until``)."""
    train = rows.where(F.col("next_rank").isNotNull())
    if until is not None:
        train = train.where(F.col("end_date") < F.lit(until))
    xs = [F.lit(1.0)] + [F.col(c) for c in FEATURES]
    y = F.col("next_rank").cast("double")
    k = len(xs)
    sums = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(k)]
    totals = train.agg(*sums).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = totals[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = totals[f"xx_{i}_{j}"] or 0.0
    beta = np.linalg.solve(xtx + ridge * np.eye(k), xty)
    return RankModel(float(beta[0]), {c: float(b) for c, b in zip(FEATURES, beta[1:])})


def next_week_rank_forecast(report: DataFrame, calendar: Calendar = Calendar(), until: date | None = None) -> DataFrame:
    """``(end_date, song_id, rank, predicted_next_rank, next_rank)`` for every report row."""
    rows = forecast_rows(report, calendar)
    model = fit(rows, until)
    return rows.select(
        "end_date",
        "song_id",
        F.col("rank").cast("long").alias("rank"),
        model.predict().alias("predicted_next_rank"),
        F.col("next_rank").cast("long").alias("next_rank"),
    )
