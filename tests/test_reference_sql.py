"""Jobs against their reference SQL at sf0.01 and on the odd tables (nulls, repeats, junk)."""

from __future__ import annotations

import pytest

from stratus.plans import jobs
from stratus.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck_rows(duck_for(tables_dir), reference_sql(name))
    assert_same_rows(spark_rows(df), expected, df.columns)
