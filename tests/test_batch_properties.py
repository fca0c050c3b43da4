"""Property: any batch size and any batch order give the tables of one full rollup."""

from __future__ import annotations

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.golden import AS_OF, LINES, golden_lines
from tests.oracle import rows_of_spark
from tillroll.operators import rollups
from tillroll.operators.validation import classify, to_transactions
from tillroll.plans import loader
from tillroll.plans.lake import Lake
from tillroll.sources.landed import first_deliveries

NOW = datetime(2011, 3, 10, 12, 0, 0)


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(size=st.integers(min_value=3, max_value=7), data=st.data())
def test_any_batch_size_and_order(spark, tmp_path_factory, size, data):
    lines = golden_lines(spark, redelivered=True)
    tx = to_transactions(classify(first_deliveries(lines)))
    batches = list(range(1, math.ceil(len(LINES) / size) + 1))
    order = data.draw(st.permutations(batches))
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for n in order:
        sel = spark.createDataFrame([("golden.csv", n, size)], "file_name string, batch_number bigint, batch_size bigint")
        loader.load_batches(lake, lines, sel, NOW)
    assert _sorted(loader.lake_products(lake)) == _sorted(rollups.product_rollup(tx))
    assert _sorted(loader.lake_customers(lake, AS_OF)) == _sorted(rollups.customer_rollup(tx, AS_OF))
    assert _sorted(loader.lake_countries(lake)) == _sorted(rollups.country_rollup(tx))
    assert _sorted(loader.lake_transactions(lake)) == _sorted(tx)
