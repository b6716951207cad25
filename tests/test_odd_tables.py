"""Every job with expected SQL, run on the small tables with nulls, repeats and repeated keys."""

import os

import duckdb
import pytest

from tests.conftest import TABLES
from tests.rows import assert_same
from tests.test_analytics import CASES as ANALYTICS
from tests.test_charts import CASES as CHARTS
from tests.test_operators import CASES as OPERATORS
from hitparade import jobs

ALL = CHARTS + OPERATORS + ANALYTICS


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,sql", ALL, ids=[c[0] for c in ALL])
def test_job_on_odd_tables(spark, odd_duck, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_duck, sql)
