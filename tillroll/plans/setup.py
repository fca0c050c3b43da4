"""Create the lake's layers, tables and views, and seed its catalog.

The four layers become databases of the session catalog whose tables are
external Parquet folders under the lake root; the six views are stored in
``analytics`` for ad hoc SQL, including parameterised ``spark.sql(text, args)``
queries.  Every later load of the lake shows up in all of them.
Everything is created only if absent, so running the set-up again changes
nothing and keeps existing rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.operators import merge
from tillroll.plans import loader, publishing, views
from tillroll.plans.lake import Lake
from tillroll.schemas import RUN_EVENT_SCHEMA

LAYERS = ["raw", "processed", "analytics", "metadata"]

QUALITY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_timestamp", T.TimestampNTZType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("pass_rate", T.DecimalType(5, 2)),
        T.StructField("warning_threshold", T.DecimalType(5, 2)),
        T.StructField("error_threshold", T.DecimalType(5, 2)),
        T.StructField("status", T.StringType()),
    ]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _create_table(lake: Lake, name: str, schema: T.StructType, path: str) -> None:
    parts = publishing.LOAD_TABLES.get(name, [])
    columns = T.StructType([f for f in schema.fields if f.name not in parts] + [schema[part] for part in parts])
    by = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.sql_name(name)} ({_ddl(columns)}) USING parquet{by} LOCATION '{path}'")


def setup_lake(lake: Lake, catalog_seed: DataFrame, as_of: date) -> DataFrame:
    """Create layers, tables and views if absent, seed the catalog once, and list what exists."""
    spark = lake.spark
    sch = loader.schemas(spark)
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.sql_name(layer)} LOCATION '{lake.path(layer)}'")
    published = {
        "products": merge.publish_products(spark.createDataFrame([], sch.dims["products"])).schema,
        "customers": merge.publish_customers(spark.createDataFrame([], sch.dims["customers"]), as_of).schema,
        "countries": merge.publish_countries(spark.createDataFrame([], sch.dims["countries"])).schema,
    }
    tables = [
        ("raw", "staging", sch.staging, lake.staging_path),
        ("raw", "load_errors", sch.errors, lake.errors_path),
        ("raw", "file_log", loader.FILE_LOG_SCHEMA, lake.file_log_path),
        ("processed", "transactions", sch.fact, lake.fact_path),
        ("processed", "products", published["products"], lake.path("processed", "products")),
        ("processed", "customers", published["customers"], lake.path("processed", "customers")),
        ("processed", "countries", published["countries"], lake.path("processed", "countries")),
        ("metadata", "run_log", RUN_EVENT_SCHEMA, lake.run_log_path),
        ("metadata", "quality_metrics", QUALITY_METRICS_SCHEMA, lake.path("metadata", "quality_metrics")),
        ("metadata", "catalog", catalog_seed.schema, lake.path("metadata", "catalog")),
    ]
    for layer, name, schema, path in tables:
        _create_table(lake, f"{layer}.{name}", schema, path)
    catalog = lake.sql_name("metadata.catalog")
    if not spark.table(catalog).take(1):
        catalog_seed.write.insertInto(catalog)

    if publishing.is_set_up(lake):
        loader.publish_loads(lake, as_of)
    for view in views.VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM {lake.sql_name("analytics")}.{view}")

    listing = [(layer, name, "TABLE") for layer, name, *_ in tables]
    listing[7:7] = [("analytics", v, "VIEW") for v in views.VIEW_NAMES]
    return spark.createDataFrame(listing, "layer string, object_name string, object_type string")

