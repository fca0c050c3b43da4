"""Report arguments outside their ranges are refused, and sales metrics honour the date rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.golden import AS_OF, golden_lines
from tillroll.operators import rollups
from tillroll.operators.validation import classify, to_transactions
from tillroll.plans import reports
from tillroll.sources.landed import first_deliveries


@pytest.fixture()
def tx(spark):
    return to_transactions(classify(first_deliveries(golden_lines(spark))))


def test_arguments_are_checked(tx):
    products = rollups.product_rollup(tx)
    with pytest.raises(ValueError):
        reports.list_products(products, limit=0)
    with pytest.raises(ValueError):
        reports.list_products(products, sort_by="price")
    with pytest.raises(ValueError):
        reports.list_customers(rollups.customer_rollup(tx, AS_OF), segment="vip")
    with pytest.raises(ValueError):
        reports.recent_daily_sales(tx, limit=366)


def test_sales_metrics_ranges(tx):
    all_time = reports.sales_metrics(tx).first()
    assert all_time["total_revenue"] == Decimal("11021.25") and all_time["total_orders"] == 8
    assert all_time["avg_order_value"] == pytest.approx(1102.125) and all_time["unique_customers"] == 4
    assert all_time["period"] == "All time"
    part = reports.sales_metrics(tx, date(2011, 3, 1), date(2011, 3, 6)).first()
    assert part["total_revenue"] == Decimal("-38.00")
    whole = reports.sales_metrics(tx, date(2011, 3, 1), date(2011, 3, 6), whole_end_day=True).first()
    assert whole["total_revenue"] == Decimal("9976.25")
    assert reports.sales_metrics(tx, date(2011, 3, 1), None).first()["period"] == "All time"


def test_returns_by_rate(tx):
    rows = {(r["country"], r["stock_code"]): r for r in reports.returns_by_rate(tx, rollups.product_rollup(tx)).collect()}
    assert rows[("France", "B2")]["return_rate"] == Decimal("0.45")
    assert rows[("Norway", "E5")]["return_rate"] is None
