"""Returns take their units from the latest purchases before them, wherever the lines are cut into ranges."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tillroll.operators.returned_goods import match_returns

SCHEMA = (
    "file_name string, line_no bigint, customer_id bigint, stock_code string, quantity bigint, unit_price decimal(10,2), "
    "invoice_date timestamp_ntz, transaction_type string"
)


def _lines(count: int) -> list[tuple]:
    """Made-up lines: one customer and product hold most of them, and many share an instant."""
    draw = random.Random(5)
    lines = []
    for number in range(count):
        customer, code = draw.choice([(1, "A")] * 6 + [(1, "B"), (2, "A"), (None, "A")])
        units = draw.choice([1, 2, 3, 5, 8, -1, -2, -4, -9])
        at = datetime(2024, 1, 1, 22) + timedelta(hours=draw.randrange(count // 4))
        price = Decimal(draw.randrange(500)) / 100
        lines.append((f"f{number % 3}", number, customer, code, units, price, at, "SALE" if units > 0 else "RETURN"))
    return lines


def _one_by_one(lines: list[tuple]) -> list[tuple]:
    found = []
    in_order = sorted((line for line in lines if line[2] is not None), key=lambda line: (line[6], line[0], line[1]))
    left = {line[:2]: line[4] for line in in_order if line[4] > 0}
    for back in (line for line in in_order if line[4] < 0):
        wanted = -back[4]
        for sale in reversed([s for s in in_order if s[4] > 0 and s[2:4] == back[2:4] and s[6] <= back[6]]):
            units = min(wanted, left[sale[:2]])
            if units:
                found.append((*back[:2], *sale[:2], *back[2:4], units, (back[6].date() - sale[6].date()).days, back[5] - sale[5]))
                left[sale[:2]] -= units
                wanted -= units
        if wanted:
            found.append((*back[:2], None, None, *back[2:4], wanted, None, None))
    return found


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_each_return_takes_from_the_latest_sales(spark, coalesced):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    try:
        lines = _lines(400)
        found = [tuple(row) for row in match_returns(spark.createDataFrame(lines, SCHEMA)).collect()]
    finally:
        spark.conf.set(setting, before)
    assert sorted(found, key=str) == sorted(_one_by_one(lines), key=str)
    assert any(row[2] is None for row in found)


def test_without_lines_there_is_no_match(spark):
    assert match_returns(spark.createDataFrame([], SCHEMA)).count() == 0
