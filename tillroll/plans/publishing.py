"""Shows a lake's completed loads in the tables and views of the session catalog.

Staging, load errors and the fact are partitioned tables: each completed load adds its partitions, so rows of
failed loads never appear.  When a load has replaced a table, a new table with the current partitions takes its name.
Dimensions and views are stored as one snapshot per load pass, and the catalog moves to the new snapshot once it is
written.
"""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from tillroll.plans import views
from tillroll.plans.lake import Lake
from tillroll.storage import at_once, new_name

#: Tables stored by load, with their partition columns.
LOAD_TABLES = {"raw.staging": ["load_id"], "raw.load_errors": ["load_id"], "processed.transactions": ["load_id", "month"]}
PLAIN_TABLES = ["raw.file_log", "metadata.run_log", "metadata.quality_metrics"]
DIMENSIONS = ["products", "customers", "countries"]
#: The column that holds an object's revenue, whichever of these it has.
MONEY = ["total_amount", "total_revenue", "revenue", "total_amount_spent", "total_return_value"]
# Partitions named in one statement.
PARTITIONS_AT_ONCE = 500


def is_set_up(lake: Lake) -> bool:
    """Whether the catalog's databases are those of this lake."""
    catalog, name = lake.spark.catalog, lake.sql_name("analytics")
    return catalog.databaseExists(name) and catalog.getDatabase(name).locationUri.endswith(lake.path("analytics"))


def _current_partitions(lake: Lake, table: str) -> set[str]:
    """The partitions of a table that count, such as ``load_id=3/month=2024-05``."""
    path = lake.path(*table.split("."))
    loads = [f"load_id={row['load_id']}" for row in lake.completed_loads(path).toLocalIterator()]
    loads = sorted(set(loads) & set(lake.partitions(path)))
    if len(LOAD_TABLES[table]) == 1:
        return set(loads)
    return {f"{load}/{part}" for load in loads for part in lake.partitions(f"{path}/{load}")}


def _show_partitions(lake: Lake, table: str) -> None:
    spark, name = lake.spark, lake.sql_name(table)
    current = _current_partitions(lake, table)
    shown = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    target = name
    if shown - current:
        # Readers find the old table or the new one, never a mixture.
        target, shown = f"{name}_{new_name('next').replace('-', '_')}", set()
        spark.sql(f"CREATE TABLE {target} LIKE {name} LOCATION '{lake.path(*table.split('.'))}'")
    for some in batched(sorted(current - shown), PARTITIONS_AT_ONCE):
        values = [[part.split("=", 1) for part in partition.split("/")] for partition in some]
        specs = " ".join("PARTITION (" + ", ".join(f"{column} = '{value}'" for column, value in spec) + ")" for spec in values)
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {specs}")
    if target != name:
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {target} RENAME TO {name}")


def publish(lake: Lake, transactions: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Show the completed loads and move dimensions and views to a snapshot of the given tables."""
    spark = lake.spark
    for table in LOAD_TABLES:
        _show_partitions(lake, table)
    snapshot = lake.path("analytics", new_name("snapshot"))

    def store(frames: dict[str, DataFrame]) -> None:
        at_once(*(partial(frame.write.parquet, f"{snapshot}/{name}") for name, frame in frames.items()))

    store(dimensions)
    stored = {name: spark.read.schema(frame.schema).parquet(f"{snapshot}/{name}") for name, frame in dimensions.items()}
    analytic = views.all_views(transactions, stored["products"], stored["customers"])
    store(analytic)
    for name in dimensions:
        spark.sql(f"ALTER TABLE {lake.sql_name('processed')}.{name} SET LOCATION '{snapshot}/{name}'")
    for name in analytic:
        spark.sql(f"CREATE OR REPLACE VIEW {lake.sql_name('analytics')}.{name} AS SELECT * FROM parquet.`{snapshot}/{name}`")
    for table in [*LOAD_TABLES, *PLAIN_TABLES, *(f"processed.{name}" for name in dimensions)]:
        spark.catalog.refreshTable(lake.sql_name(table))


def published_rows(lake: Lake) -> DataFrame:
    """What a session that starts now finds in each table and view: layer, object_name, rows and revenue.

    The tables of the run log and the quality metrics are left out.  revenue adds up the object's money column: 0 without rows, and
    NULL for tables without such a column.
    """
    session = lake.spark.newSession()
    names = [*LOAD_TABLES, "raw.file_log", *(f"processed.{name}" for name in DIMENSIONS), "metadata.catalog"]
    counts = []
    for name in [*names, *(f"analytics.{view}" for view in views.VIEW_NAMES)]:
        layer, object_name = name.split(".")
        columns = session.table(lake.sql_name(name)).columns
        money = next((f"coalesce(sum({column}), 0)" for column in MONEY if column in columns), "NULL")
        labels = f"'{layer}' AS layer, '{object_name}' AS object_name"
        counts.append(f"SELECT {labels}, count(*) AS rows, CAST({money} AS decimal(18,2)) AS revenue FROM {lake.sql_name(name)}")
    found = session.sql(" UNION ALL ".join(counts))
    return lake.spark.createDataFrame(found.collect(), found.schema)
