"""The chart calendar: weeks run Friday to Thursday, both days inclusive.

Week ends are ``anchor`` plus multiples of 7 days, up to and including
``last``; each week starts 6 days before its end. All tests against the
calendar are column arithmetic, so no range join is ever needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALENDAR_SCHEMA = T.StructType(
    [T.StructField("start_date_week", T.DateType()), T.StructField("end_date_week", T.DateType())]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Calendar:
    """Calendar weeks ending on ``anchor + 7k`` for every ``k >= 0`` up to ``last``."""

    anchor: date = date(2022, 1, 6)
    last: date = date(2026, 12, 31)

    # Python-side helpers for parameters.
    def is_week_pair(self, start: date, end: date) -> bool:
        return (
            self.anchor <= end <= self.last
            and (end - self.anchor).days % 7 == 0
            and start == end - timedelta(days=6)
        )

    def week_ends(self) -> list[date]:
        if self.last < self.anchor:
            return []
        n = (self.last - self.anchor).days // 7
        return [self.anchor + timedelta(days=7 * k) for k in range(n + 1)]

    # Column expressions.
    def day_index(self, end: Column | str) -> Column:
        """Days since the anchor; consecutive calendar weeks differ by 7."""
        return F.datediff(_col(end), F.lit(self.anchor))

    def is_week_end(self, end: Column | str) -> Column:
        e = _col(end)
        return (
            e.isNotNull()
            & (e >= F.lit(self.anchor))
            & (e <= F.lit(self.last))
            & (F.pmod(F.datediff(e, F.lit(self.anchor)), F.lit(7)) == 0)
        )

    def is_week(self, start: Column | str, end: Column | str) -> Column:
        """True when ``(start, end)`` is exactly a calendar week."""
        return self.is_week_end(end) & (_col(start) == F.date_sub(_col(end), 6))

    def week_end_containing(self, day: Column | str) -> Column:
        """End of the calendar week whose days include ``day``; null outside the calendar."""
        d = _col(day)
        end = F.date_add(d, F.pmod(F.datediff(F.lit(self.anchor), d), F.lit(7)).cast("int"))
        return F.when((end >= F.lit(self.anchor)) & (end <= F.lit(self.last)), end)

    def weeks(self, spark: SparkSession) -> DataFrame:
        """The calendar as ``(start_date_week, end_date_week)`` rows."""
        if self.last < self.anchor:
            return spark.createDataFrame([], CALENDAR_SCHEMA)
        ends = spark.range(1).select(
            F.explode(
                F.sequence(F.lit(self.anchor), F.lit(self.last), F.expr("INTERVAL 7 DAYS"))
            ).alias("end_date_week")
        )
        return ends.select(F.date_sub("end_date_week", 6).alias("start_date_week"), "end_date_week")


def find_week_by_date(df: DataFrame, date_col: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Add ``found_start_date`` and ``found_end_date``: the calendar week holding ``date_col``."""
    end = calendar.week_end_containing(date_col)
    return df.withColumn("found_end_date", end).withColumn(
        "found_start_date", F.date_sub("found_end_date", 6)
    )
