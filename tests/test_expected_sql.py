"""Each job against its plain-SQL statement, evaluated by DuckDB at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from flightlens import jobs
from flightlens.plans import expected_sql
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_frame

CASES = sorted(name[:-4].lower() for name in dir(expected_sql)
               if name.endswith("_SQL") and not name.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, getattr(expected_sql, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)
