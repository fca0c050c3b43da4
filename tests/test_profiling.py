"""The column profile equals a brute-force pandas computation, on the dirty landed lines and on events."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tests.conftest import data_dir
from tillroll.operators.profiling import dataset_counts, profile_columns
from tillroll.sources.landed import read_table


def _expected(pdf: pd.DataFrame, dtypes: dict[str, str]) -> dict[str, dict]:
    out = {}
    rows = len(pdf)
    for name in pdf.columns:
        s = pdf[name]
        present = s[~s.isna()]
        nulls = rows - len(present)
        e = {
            "non_null_count": len(present),
            "null_count": nulls,
            "null_percentage": Decimal(100 * nulls / rows).quantize(Decimal("0.01"), ROUND_HALF_UP) if rows else None,
            "distinct_count": present.nunique(),
        }
        if dtypes[name] == "string":
            counts = present.value_counts()
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
            e["top_values"] = [(v, int(c)) for v, c in top]
        if dtypes[name] in ("bigint", "double"):
            e["numeric_min"] = float(present.min())
            e["numeric_max"] = float(present.max())
            e["numeric_mean"] = float(present.astype(float).mean())
        out[name] = e
    return out


@pytest.mark.parametrize("table", ["invoice_lines", "events"])
def test_profile_matches_pandas(spark, table):
    df = read_table(spark, data_dir("odd"), table)
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pdf = df.toPandas()
    expected = _expected(pdf, dtypes)
    got = {r["column_name"]: r for r in profile_columns(df).collect()}
    assert set(got) == set(expected)
    for name, e in expected.items():
        g = got[name]
        assert g["data_type"] == dtypes[name]
        for key in ("non_null_count", "null_count", "distinct_count"):
            assert g[key] == e[key], (name, key)
        assert g["null_percentage"] == e["null_percentage"], name
        if "top_values" in e:
            assert [(t["value"], t["count"]) for t in g["top_values"]] == e["top_values"], name
        else:
            assert g["top_values"] is None
        for key in ("numeric_min", "numeric_max", "numeric_mean"):
            if key in e:
                assert math.isclose(g[key], e[key], rel_tol=1e-9), (name, key)


def test_dataset_counts_match_pandas(spark):
    df = read_table(spark, data_dir("odd"), "invoice_lines")
    pdf = df.toPandas()
    from datetime import datetime

    row = dataset_counts(df, "lines", datetime(2024, 1, 1)).first()
    assert row["row_count"] == len(pdf)
    assert row["column_count"] == len(pdf.columns)
    assert row["duplicate_rows"] == int(pdf.astype(str).duplicated().sum())
    assert row["rows_with_any_null"] == int(pdf.isna().any(axis=1).sum())
    assert row["rows_with_all_null"] == int(pdf.isna().all(axis=1).sum())
    events = dataset_counts(read_table(spark, data_dir("odd"), "events"), "events", datetime(2024, 1, 1)).first()
    assert events["negative_quantity"] is None and events["zero_price"] is None
