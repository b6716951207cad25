"""Physical plans of everything that a job writes, checkpoints or returns."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from hitparade import jobs
from hitparade.llm import decontamination
from hitparade.operators import repair
from hitparade.plans import charts
from hitparade.sources.warehouse import read_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """The plans of all tables written and checkpointed during the test."""
    seen = []
    checkpoint, parquet = DataFrame.checkpoint, DataFrameWriter.parquet
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a, **k: seen.append(_plan(df)) or checkpoint(df, *a, **k))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *a, **k: seen.append(_plan(w._df)) or parquet(w, *a, **k))
    return seen


@pytest.mark.parametrize(
    "name",
    ["chart_report_all_weeks", "weekly_chart_all_weeks", "repair_duplicate_songs", "normalise_staging", "validate_staging"],
)
def test_no_python_or_nested_loops(spark, data_root, name, plans):
    plans.append(_plan(getattr(jobs, name)(spark, f"{data_root}/odd")))
    for plan in plans:
        for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]:
            assert bad not in plan, f"{bad} in {name}"


def test_the_repair_is_worked_out_once(spark, small_dir, plans):
    plans.append(_plan(charts.chart_report(repair.repair_duplicate_songs(read_tables(spark, small_dir)))))
    scans = re.findall(r"FileScan[^\n]*/songs\.parquet", "\n".join(plans))
    assert 0 < len(scans) <= 3  # the duplicates read their titles and their least ids, the report the rest


def test_week_report_prunes_columns_and_pushes_dates(spark, small_dir):
    tables = repair.repair_duplicate_songs(read_tables(spark, small_dir))
    plan = _plan(charts.calendar_facts(tables, through=date(2023, 6, 8)))
    scan = [line for line in plan.split("\n") if "weeks_songs" in line and "FileScan" in line]
    assert scan, plan
    assert "LessThanOrEqual(end_date,2023-06-08)" in scan[0]
    assert "ReadSchema: struct<song_id:bigint,start_date:date,end_date:date,streams:bigint>" in scan[0]


def test_every_text_is_searched_for_benchmark_items_once(spark, tmp_path, plans):
    """A second function in a task takes a second Python process, which stays and fills its caches too."""
    docs, items = f"{tmp_path}/docs", f"{tmp_path}/items"
    # The texts are made up for the test.
    text = "which of the seven small boats reached the far harbour before the storm began"
    spark.createDataFrame([(1, f"well, {text}"), (2, "made up")], "doc_id long, text string").write.parquet(docs)
    spark.createDataFrame([(5, text), (6, "made up")], "item_id long, text string").write.parquet(items)
    plans.clear()
    found = decontamination.find_contamination(spark.read.parquet(docs), spark.read.parquet(items))
    assert {tuple(r) for r in found.collect()} == {(1, 5, 1.0, True), (2, 6, 1.0, True)}
    assert len(plans) == 1
    for plan in [*plans, _plan(found).split("Final Plan")[-1].split("Initial Plan")[0]]:
        assert plan.count("ArrowEvalPython") == 2, plan  # one for the documents, one for the items
