"""Every job that has DuckDB SQL beside it agrees with that SQL over the same tables."""

import pytest

from linkrank.jobs import JOBS
from linkrank.plans.oracle import oracle_queries
from tests.compare import duck, same_rows, spark_rows
from tests.conftest import data_dir

SQL = oracle_queries()

# Jobs that run eight full rank steps are checked on the two smaller data sets.
SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data", SETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, data):
    folder = data_dir(data)
    cols, got = spark_rows(JOBS[name](spark, folder))
    exp_cols, expected = duck(folder, SQL[name])
    assert cols == exp_cols
    ok, why = same_rows(got, expected)
    assert ok, why
