"""Empty landed tables: empty views, zero summaries, and no division errors anywhere."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.sources.landed import read_table, table_path

EMPTY = ["invoice_lines", "workbooks", "run_events", "events"]
KEPT = ["quality_checks", "catalog_entries"]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    source = data_dir("sf0.001")
    for name in EMPTY:
        read_table(spark, source, name).limit(0).write.parquet(table_path(folder, name))
    for name in KEPT:
        read_table(spark, source, name).write.parquet(table_path(folder, name))
    return folder


def test_empty_profile_has_no_percentages(spark, empty_folder):
    rows = jobs.source_profile(spark, empty_folder).collect()
    assert len(rows) == 11 and all(r["null_percentage"] is None and r["non_null_count"] == 0 for r in rows)
