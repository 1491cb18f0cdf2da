"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from podium.oracles import ORACLE_SQL
from podium.plans import jobs
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    assert_same(rows_of_spark(df), rows_of_duck(con, ORACLE_SQL[name]), name)
