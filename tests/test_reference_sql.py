"""Each job with reference SQL returns the same rows as that SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tillroll import jobs
from tillroll.sql import available, reference_sql

# Columns whose value is the load time and is therefore not compared.
IGNORED = {"staged_lines": ("load_timestamp",)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    if not hasattr(jobs, name):
        pytest.skip(f"{name} runs on a landing folder, not on the landed tables")
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, reference_sql(name), ignore=IGNORED.get(name, ()))
