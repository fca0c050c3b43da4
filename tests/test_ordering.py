"""The bucketed global rank and quintiles equal Spark's single-partition window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import global_ntile, global_rank_desc, global_row_number, ntile_of_position


def _data(spark, n=500, seed=3):
    rng = random.Random(seed)
    # Many ties, and one value held by a third of the rows.
    rows = [(i, rng.choice([0, 1, 2, 3, 5, 8, 13]) if i % 3 else 7) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, v bigint")


def test_rank_matches_window_rank(spark):
    df = _data(spark)
    ours = {r["id"]: r["r"] for r in global_rank_desc(df, "v", "r", n_ranges=4).collect()}
    ref = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy(F.desc("v"))).alias("r")).collect()}
    assert ours == ref


def test_ntile_matches_window_ntile(spark):
    df = _data(spark, n=503)
    ours = {r["id"]: r["t"] for r in global_ntile(df, [F.col("v"), F.col("id")], 5, "t", n_ranges=6).collect()}
    ref = {r["id"]: r["t"] for r in df.select("id", F.ntile(5).over(Window.orderBy("v", "id")).alias("t")).collect()}
    assert ours == ref


def test_row_number_is_dense(spark):
    df = _data(spark, n=257)
    got = sorted(r["p"] for r in global_row_number(df, [F.col("id")], "p", n_ranges=5).collect())
    assert got == list(range(1, 258))


def test_seven_rows_make_tiles_of_two_two_one_one_one(spark):
    df = spark.range(1, 8).select(F.col("id"), ntile_of_position(F.col("id"), 7, 5).alias("t"))
    sizes = sorted((r["t"], r["n"]) for r in df.groupBy("t").agg(F.count("*").alias("n")).collect())
    assert [n for _, n in sizes] == [2, 2, 1, 1, 1]
