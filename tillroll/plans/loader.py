"""Idempotent batch loading of landed lines into a lake.

The unit of work is a *batch*: the lines of one file with line_no in
``(n-1)*size+1 .. n*size``.  :func:`load_batches` loads any set of batches in
one pass (one Spark job per table, not one per batch):

1. log a START event per batch;
2. parse and validate the batch lines (first delivery of each line only);
3. skip lines that a completed load has already judged, by their bitmaps;
4. write the rest to the load's own folders of staging, load errors and the
   fact, the fact by month;
5. record the distinct pairs the batches add and merge their rollups into the
   dimensions, bucket by bucket;
6. log an END event per batch with its counts;
7. publish the load to the catalog, if the lake is set up there.

Only loads with COMPLETED END events are visible to readers, so a pass that
fails anywhere leaves nothing partial behind, and a retry writes folders of
its own.  A file's batch size is recorded on its first load and a different
size is refused, because batch numbers would then name different lines.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.formatting import r2, ratio
from tillroll.operators import merge
from tillroll.operators.audit import file_processing_log
from tillroll.operators.ordering import global_row_number
from tillroll.operators.positions import line_bitmaps, without_lines
from tillroll.operators.runlog import completed_batches, logged_batch_sizes
from tillroll.operators.validation import accepted, classify, to_rejects, to_staging, to_transactions
from tillroll.plans.lake import BATCH_KEYS, BUCKETS_SCHEMA, LOAD_ID, Lake
from tillroll.plans.publishing import is_set_up, publish
from tillroll.plans.views import daily_from_rollup
from tillroll.schemas import BATCH_RESULT_SCHEMA, REJECT_COLUMNS, RUN_EVENT_SCHEMA, STAGING_COLUMNS, TRANSACTION_COLUMNS
from tillroll.sources.landed import first_deliveries, first_deliveries_in_place
from tillroll.storage import at_once, saved, short_scans

PIPELINE_NAME = "incremental_retail_load"
PIPELINE_VERSION = "1.1"
# Source fields that are stored as values once a line is accepted.
PARSED_FIELDS = ("quantity", "invoice_date", "unit_price", "customer_id")
SETTINGS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("batch_size", T.LongType())]
)


NIGHT_SCHEMA = T.StructType(
    [
        *(
            T.StructField(name, T.LongType())
            for name in (
                "new_lines", "rows_inserted", "rows_rejected",
                "total_transactions", "total_products", "total_customers", "total_countries",
            )
        ),
        T.StructField("product_revenue", T.DecimalType(18, 2)),
        T.StructField("product_customers", T.LongType()),
        T.StructField("country_orders", T.LongType()),
    ]
)


class _Schemas:
    """Stored schemas, derived from the operators that produce each table."""

    def __init__(self, spark: SparkSession):
        from tillroll.schemas import LANDED_TEXT

        empty = spark.createDataFrame([], LANDED_TEXT).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
        classified = classify(empty)
        run = [T.StructField("batch_number", T.LongType()), T.StructField("execution_id", T.LongType()), LOAD_ID]
        landed = [T.StructField("landed_at", T.TimestampNTZType())]
        self.staging = T.StructType(to_staging(classified, 1).schema.fields + landed + run)
        self.errors = T.StructType(to_rejects(classified).schema.fields + run)
        self.fact = T.StructType(to_transactions(classified).schema.fields + [*run, T.StructField("month", T.StringType())])
        self.judged = T.StructType([*line_bitmaps(empty).schema.fields, LOAD_ID])
        tx = merge.with_sale_date(to_transactions(classified))
        bucket = T.StructField("bucket", T.IntegerType())
        self.pairs = T.StructType([*(T.StructField(c, T.StringType()) for c in ("pair", "a", "b")), LOAD_ID, bucket])
        totals = merge.invoice_totals(tx)
        state = merge.batch_state(tx, totals, merge.pair_counts(merge.pair_rows(tx, totals)))
        stamp = [T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType())]
        self.dims = {}
        for name, (key, rules) in merge.DIMENSIONS.items():
            fields = {f.name: f for f in state[name].schema.fields}
            self.dims[name] = T.StructType([fields[key], *(fields[c] for c in rules), *stamp, LOAD_ID, bucket])


@functools.lru_cache(maxsize=4)
def schemas(spark: SparkSession) -> _Schemas:
    return _Schemas(spark)


# -- lake readers -------------------------------------------------------------


def staged_rows(lake: Lake) -> DataFrame:
    """The staging table with the delivery and the run that brought each line."""
    return lake.loaded(lake.staging_path, schemas(lake.spark).staging)


def lake_staging(lake: Lake) -> DataFrame:
    return staged_rows(lake).select(*STAGING_COLUMNS)


def lake_transactions(lake: Lake) -> DataFrame:
    return lake.loaded(lake.fact_path, schemas(lake.spark).fact).select(*TRANSACTION_COLUMNS)


def transactions_between(lake: Lake, first_day: date, last_day: date) -> DataFrame:
    """The transactions of some days, from the files of their months alone."""
    fact = lake.loaded(lake.fact_path, schemas(lake.spark).fact)
    fact = fact.filter(F.col("month").between(f"{first_day:%Y-%m}", f"{last_day:%Y-%m}"))
    return fact.filter(F.to_date("invoice_date").between(F.lit(first_day), F.lit(last_day))).select(*TRANSACTION_COLUMNS)


def judged_errors(lake: Lake) -> DataFrame:
    """The latest judgement of every line that was ever rejected, with the batch and run that it belongs to."""
    errors = lake.loaded(lake.errors_path, schemas(lake.spark).errors)
    latest = F.max_by(F.struct(*(c for c in errors.columns if c not in ("file_name", "line_no"))), "load_id").alias("latest")
    return errors.groupBy("file_name", "line_no").agg(latest).select("file_name", "line_no", "latest.*")


def lake_load_errors(lake: Lake) -> DataFrame:
    return judged_errors(lake).select(*REJECT_COLUMNS)


def judged_lines(lake: Lake) -> DataFrame:
    """Every line that completed runs have staged or rejected.

    Columns: file_name, batch_number, execution_id, line_no, landed_at and whether the line was accepted.
    """
    run = ["file_name", "batch_number", "execution_id"]
    staged = batch_sourced(staged_rows(lake)).select(*run, F.col("row_number_in_file").alias("line_no"), "landed_at", F.lit(True).alias("accepted"))
    refused = judged_errors(lake).filter(~F.col("resolved"))
    return staged.union(refused.select(*run, "line_no", "landed_at", F.lit(False)))


def lake_dimension_state(lake: Lake, name: str) -> DataFrame:
    return lake.dimension_state(name, schemas(lake.spark).dims[name], lake.bucket_loads().get(name, {}))


def lake_products(lake: Lake) -> DataFrame:
    return merge.publish_products(lake_dimension_state(lake, "products"))


def lake_customers(lake: Lake, as_of: date | str) -> DataFrame:
    return merge.publish_customers(lake_dimension_state(lake, "customers"), as_of)


def lake_countries(lake: Lake) -> DataFrame:
    return merge.publish_countries(lake_dimension_state(lake, "countries"))


def lake_daily_sales(lake: Lake) -> DataFrame:
    """The daily sales summary from the lake's incremental per-day state."""
    return daily_from_rollup(merge.publish_days(lake_dimension_state(lake, "days")))


# -- selection helpers -------------------------------------------------------


def batch_bounds(selection: DataFrame) -> DataFrame:
    """Add start_row and end_row to (file_name, batch_number, batch_size) rows."""
    n, size = F.col("batch_number"), F.col("batch_size")
    return selection.withColumns({"start_row": (n - 1) * size + 1, "end_row": n * size})


def _selected_lines(lines: DataFrame, sel: DataFrame) -> DataFrame:
    """Landed lines of the selected files, narrowed to the overall line range of the selection.

    The first and last file name and line reach the Parquet scan as filters, a
    semi-join leaves the selected files; the exact batches are applied by the
    join with the selection that follows.
    """
    bounds = sel.agg(
        F.min("file_name").alias("first"), F.max("file_name").alias("last"), F.min("start_row").alias("lo"), F.max("end_row").alias("hi")
    ).first()
    near = F.col("file_name").between(bounds["first"], bounds["last"]) & F.col("line_no").between(bounds["lo"], bounds["hi"])
    return lines.filter(near).join(F.broadcast(sel.select("file_name").distinct()), "file_name", "left_semi")


def _events(sel: DataFrame, kind: str, at: datetime, executed_by: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """START or END events for the selected batches (with execution_id, bounds and counts)."""
    extra = extra or {}
    ctx_fields = [
        F.col("batch_number"),
        F.col("start_row"),
        F.col("end_row"),
        F.col("file_name"),
    ] + [v.alias(k) for k, v in extra.items()]
    start = kind == "START"
    cols = {
        "event_id": F.col("execution_id") * 2 - (1 if start else 0),
        "execution_id": F.col("execution_id"),
        "event_type": F.lit(kind),
        "event_time": ntz_literal(at),
        "pipeline_name": F.lit(PIPELINE_NAME),
        "pipeline_version": F.lit(PIPELINE_VERSION),
        "execution_type": F.concat(F.lit("BATCH_"), F.col("batch_number").cast("string")),
        "status": F.lit("RUNNING") if start else F.col("status"),
        "rows_processed": (F.col("end_row") - F.col("start_row") + 1) if start else F.col("rows_processed"),
        "rows_inserted": F.lit(None).cast("bigint") if start else F.col("rows_inserted"),
        "error_message": F.lit(None).cast("string") if start else F.col("error_message"),
        "executed_by": F.lit(executed_by),
        "execution_context": F.to_json(F.struct(*ctx_fields)),
    }
    return sel.select(*[v.cast(RUN_EVENT_SCHEMA[k].dataType).alias(k) for k, v in cols.items()])


def _append(df: DataFrame, path: str) -> None:
    """Append a small table (run events, settings)."""
    df.write.mode("append").parquet(path)


def write_load(
    df: DataFrame, path: str, load_id: int, by: str | None = None, cluster_by: tuple[str, ...] = (), ranges: bool = False,
    spread: bool = True,
) -> None:
    """Write a load's rows to a folder of their own, which stays out of sight until the load completes.

    Adaptive execution sizes the files by bytes.  With ``by`` each value of that column has a folder and files of its
    own; rows are sorted by ``cluster_by``, so row-group statistics prune filters on them.  With ``ranges`` each
    file holds a range of these columns.  Without ``spread`` the rows stay in the partitions they are in.
    """
    out = df
    if spread:
        out = df.repartitionByRange(*cluster_by) if ranges else df.hint("rebalance", *([by] if by else []))
    out = out.sortWithinPartitions(*([by] if by else []), *cluster_by) if cluster_by else out
    writer = out.write.mode("overwrite").option("compression", "zstd")
    (writer.partitionBy(by) if by else writer).parquet(f"{path}/load_id={load_id}")


def store_lines(lake: Lake, lines: DataFrame, load_id: int, loaded_at: datetime, resolved: DataFrame | None = None) -> None:
    """Write newly judged lines to staging, load errors and the fact, and fold them into the dimensions.

    ``lines`` are classified and carry their batch_number and execution_id; ``resolved`` are further rows for the load errors.
    """
    run = ("batch_number", "execution_id")
    good = accepted(lines)
    # Lines stay in the order of their files, which is nearly that of their dates.
    write_load(to_staging(good, 1, loaded_at, ("landed_at", *run), "batch_number"), lake.staging_path, load_id, spread=False)
    errors = to_rejects(lines, run)
    errors = errors if resolved is None else errors.unionByName(resolved)
    # Each task sorts its own lines into months, so that none are shuffled.
    fact = to_transactions(good.withColumn("month", F.date_format("_invoice_ts", "yyyy-MM")), (*run, "month"))
    with short_scans(fact.sparkSession):
        write_load(fact, lake.fact_path, load_id, "month", ("invoice_date", "country"), spread=False)
    stored = lake.read(lake.fact_path, schemas(lake.spark).fact, [f"load_id={load_id}"])
    at_once(
        lambda: write_load(errors, lake.errors_path, load_id),
        lambda: _merge_dimensions(lake, stored, load_id, loaded_at),
    )


@contextmanager
def logged_run(lake: Lake, kind: str, at: datetime, replaces: str | None = None) -> Iterator[dict[str, int]]:
    """Log a load that is no batch: its START, then its END as COMPLETED, or as FAILED if the body raises.

    Yields the run's ``load_id`` and the counts ``rows_processed`` and ``rows_inserted``, which the body may set.
    What it wrote counts from the END on; with ``replaces`` it then stands for all earlier rows of the table at that path.
    """
    run = {"load_id": lake.next_execution_id(), "rows_processed": 0, "rows_inserted": 0}
    context = {"load_id": run["load_id"]} | ({"replaces": replaces.removeprefix(lake.root + "/")} if replaces else {})

    def log(event: str, status: str, error: str | None = None) -> None:
        number, ended = run["load_id"], event == "END"
        counts = (run["rows_processed"], run["rows_inserted"] if ended else None)
        names = (PIPELINE_NAME, PIPELINE_VERSION, kind, status)
        row = (2 * number - (not ended), number, event, at, *names, *counts, error, "tillroll", json.dumps(context))
        _append(lake.spark.createDataFrame([row], RUN_EVENT_SCHEMA).coalesce(1), lake.run_log_path)

    log("START", "RUNNING")
    try:
        yield run
    except Exception as exc:
        log("END", "FAILED", str(exc))
        raise
    log("END", "COMPLETED")
    if is_set_up(lake):
        publish_loads(lake, at.date())


def _check_batch_sizes(lake: Lake, sel: DataFrame) -> None:
    """Refuse a batch size that differs from the one recorded for a file; record new files' sizes."""
    sizes = sel.select("file_name", "batch_size").distinct()
    recorded = lake.read(lake.settings_path, SETTINGS_SCHEMA).withColumnRenamed("batch_size", "_recorded")
    joined = sizes.join(recorded, "file_name", "left")
    clash = F.col("_recorded").isNotNull() & (F.col("batch_size") != F.col("_recorded"))
    row = joined.agg(
        F.first(F.when(clash, F.struct("file_name", "batch_size", "_recorded")), ignorenulls=True).alias("clash"),
        F.count_if(F.col("_recorded").isNull()).alias("fresh"),
    ).first()
    if row["clash"] is not None:
        c = row["clash"]
        raise ValueError(
            f"batch size {c['batch_size']} differs from {c['_recorded']} recorded for {c['file_name']}; "
            "batch numbers would name different lines"
        )
    if row["fresh"]:
        fresh = joined.filter(F.col("_recorded").isNull())
        _append(fresh.select("file_name", F.col("batch_size").cast("bigint")), lake.settings_path)


def load_batches(
    lake: Lake,
    lines: DataFrame,
    selection: DataFrame,
    loaded_at: datetime,
    executed_by: str = "tillroll",
    file_log_lines: DataFrame | None = None,
) -> DataFrame:
    """Load the batches ``selection`` (file_name, batch_number, batch_size) in one pass.

    Returns one row per batch: file_name, batch_number, start_row, end_row,
    status, rows_processed, rows_rejected and rows_inserted, read back from
    the run log.  Raises after logging FAILED if any step fails.  With
    ``file_log_lines`` (all landed lines, when the selection covers all of
    them) the per-delivery file log is written from the same parsed lines.
    """
    spark = lake.spark
    sel = batch_bounds(selection.select("file_name", "batch_number", "batch_size"))
    sel = sel.persist(StorageLevel.MEMORY_AND_DISK)
    sel_count = sel.count()
    if sel_count == 0:
        sel.unpersist()
        return spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    _check_batch_sizes(lake, sel)
    base = lake.next_execution_id()
    numbered = global_row_number(sel, [F.col("file_name"), F.col("batch_number")], "execution_id")
    sel_ids = numbered.withColumn("execution_id", F.col("execution_id") + (base - 1))
    sel_ids = sel_ids.persist(StorageLevel.MEMORY_AND_DISK)
    _append(_events(sel_ids, "START", loaded_at, executed_by), lake.run_log_path)

    processed = None
    try:
        batch_lines = _selected_lines(lines, sel_ids)
        tagged = first_deliveries_in_place(batch_lines)
        # A file has one batch size, so a line's batch follows from its number and both keys join equal.
        sizes = sel_ids.groupBy("file_name").agg(F.max("batch_size").alias("batch_size"))
        number = (F.floor((F.col("line_no") - 1) / F.col("batch_size")) + 1).cast("bigint")
        # One row per file and per batch is small beside the lines, which then need no shuffle.
        tagged = tagged.join(F.broadcast(sizes), "file_name").withColumn("batch_number", number).drop("batch_size")
        tagged = tagged.join(F.broadcast(sel_ids.select(*BATCH_KEYS, "execution_id")), BATCH_KEYS)
        # Saved, not cached: the steps below read the columns that they need, and executors keep their memory.
        # Only the load errors need the text of parsed fields.
        judged = classify(tagged)
        refused = F.col("error_type").isNotNull()
        classified = saved(judged.withColumns({c: F.when(refused, F.col(c)) for c in PARSED_FIELDS}), "judged-lines")

        # Lines that completed loads have judged stay as they are: a replay adds nothing, a later delivery the lines
        # that were missing, wherever they stand in the file.
        fresh = classified
        if lake.completed_loads().take(1):
            fresh = saved(without_lines(classified, judged_bitmaps(lake)), "new-lines")
        processed = classified.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows_processed"))
        store_lines(lake, fresh, base, loaded_at)
        line_bitmaps(fresh).write.mode("overwrite").parquet(f"{lake.judged_path}/load_id={base}")
        if file_log_lines is not None:
            file_processing_log(file_log_lines, classified).write.mode("overwrite").parquet(lake.file_log_path)

        counts = classified.groupBy(*BATCH_KEYS).agg(
            F.count(F.lit(1)).alias("rows_processed"),
            F.count_if(F.col("error_type").isNotNull()).alias("rows_rejected"),
        )
        inserted = accepted(fresh).groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows_inserted"))
        results = (
            sel_ids.join(counts, BATCH_KEYS, "left")
            .join(inserted, BATCH_KEYS, "left")
            .withColumns(
                {
                    "rows_processed": F.coalesce("rows_processed", F.lit(0)),
                    "rows_rejected": F.coalesce("rows_rejected", F.lit(0)),
                    "rows_inserted": F.coalesce("rows_inserted", F.lit(0)),
                    "status": F.lit("COMPLETED"),
                    "error_message": F.lit(None).cast("string"),
                }
            )
        )
        end = _events(
            results,
            "END",
            loaded_at,
            executed_by,
            {"rows_rejected": F.col("rows_rejected"), "load_id": F.lit(base)},
        )
        _append(end, lake.run_log_path)
    except Exception as exc:
        if processed is None:
            failed = sel_ids.withColumn("rows_processed", F.lit(None).cast("bigint"))
        else:
            failed = sel_ids.join(processed, BATCH_KEYS, "left")
        failed = failed.withColumns(
            {
                "status": F.lit("FAILED"),
                "rows_inserted": F.lit(0).cast("bigint"),
                "error_message": F.lit(str(exc)),
            }
        )
        _append(_events(failed, "END", loaded_at, executed_by), lake.run_log_path)
        raise
    finally:
        sel_ids.unpersist()
        sel.unpersist()
    if is_set_up(lake):
        publish_loads(lake, loaded_at.date())
    first_id, last_id = base, base + sel_count - 1
    return batch_results(lake).filter(F.col("_execution_id").between(first_id, last_id)).drop("_execution_id")


def judged_bitmaps(lake: Lake) -> DataFrame:
    """Which lines of each file completed loads have judged, as bitmaps; no staged row is read for it."""
    return lake.loaded(lake.judged_path, schemas(lake.spark).judged)


def publish_loads(lake: Lake, as_of: date) -> None:
    """Show the completed loads, and the dimensions and views as of a day, in the catalog."""
    dimensions = {"products": lake_products(lake), "customers": lake_customers(lake, as_of), "countries": lake_countries(lake)}
    publish(lake, lake_transactions(lake), dimensions)


def batch_results(lake: Lake) -> DataFrame:
    """Outcome of every finished batch run in the lake's run log (with its execution id)."""
    ev = lake.run_events().filter((F.col("event_type") == "END") & F.col("execution_type").like("BATCH_%"))
    ctx = F.col("execution_context")
    return ev.select(
        F.get_json_object(ctx, "$.file_name").alias("file_name"),
        F.get_json_object(ctx, "$.batch_number").cast("bigint").alias("batch_number"),
        F.get_json_object(ctx, "$.start_row").cast("bigint").alias("start_row"),
        F.get_json_object(ctx, "$.end_row").cast("bigint").alias("end_row"),
        "status",
        "rows_processed",
        F.get_json_object(ctx, "$.rows_rejected").cast("bigint").alias("rows_rejected"),
        "rows_inserted",
        F.col("execution_id").alias("_execution_id"),
    )


def run_outcomes(lake: Lake, first_id: int = 1) -> DataFrame:
    """Per finished run from ``first_id`` on: its file, status, counts and error, and the file's rows that readers find now.

    staged_rows and transaction_rows count the file's lines in staging and in the fact.
    """
    ends = lake.run_events().filter((F.col("event_type") == "END") & (F.col("execution_id") >= first_id))
    name = F.get_json_object("execution_context", "$.file_name").alias("file_name")
    staged = lake_staging(lake).groupBy("file_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    stored = lake_transactions(lake).groupBy("file_name").agg(F.count(F.lit(1)).alias("transaction_rows"))
    runs = ends.select(name, "status", "rows_processed", "rows_inserted", "error_message")
    found = runs.join(staged, "file_name", "left").join(stored, "file_name", "left").na.fill(0, ["staged_rows", "transaction_rows"])
    return found.select(
        "file_name", "status", "rows_processed", "rows_inserted", "staged_rows", "transaction_rows", "error_message"
    )


def delivery_outcomes(lake: Lake) -> DataFrame:
    """Per delivery that brought new lines: how many, and how many of them were accepted and rejected."""
    return judged_lines(lake).groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows_new"),
        F.count_if("accepted").alias("rows_inserted"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"),
    )


def nightly_load(lake: Lake, lines: DataFrame, batch_size: int, loaded_at: datetime) -> DataFrame:
    """Load what the lake lacks of the landed lines; one row with the new lines and the table totals afterwards."""
    first_id = lake.next_execution_id()
    full_load(lake, lines, batch_size, loaded_at)
    new = judged_lines(lake).filter(F.col("execution_id") >= first_id)
    rows = F.count(F.lit(1))
    totals = [
        new.agg(rows.alias("new_lines"), F.count_if("accepted").alias("rows_inserted"), F.count_if(~F.col("accepted")).alias("rows_rejected")),
        lake_transactions(lake).agg(rows.alias("total_transactions")),
        lake_products(lake).agg(
            rows.alias("total_products"), F.sum("total_revenue").alias("product_revenue"), F.sum("unique_customers").alias("product_customers")
        ),
        lake_customers(lake, loaded_at.date()).agg(rows.alias("total_customers")),
        lake_countries(lake).agg(rows.alias("total_countries"), F.sum("total_orders").alias("country_orders")),
    ]
    found = {name: value or 0 for total in totals for name, value in total.first().asDict().items()}
    found["product_revenue"] = Decimal(found["product_revenue"])
    return lake.spark.createDataFrame([tuple(found[name] for name in NIGHT_SCHEMA.fieldNames())], NIGHT_SCHEMA)


def _merge_dimensions(lake: Lake, fact: DataFrame, load_id: int, now: datetime) -> None:
    """Fold new fact rows, which are read several times, into the dimensions.

    Only the buckets that hold a key of these rows are read and written; a pair of an earlier load stays as it is.
    """
    spark = lake.spark
    sch = schemas(spark)
    tx = merge.with_sale_date(fact)
    totals = saved(merge.invoice_totals(tx), "invoice-totals")
    new = merge.pair_rows(tx, totals)
    known = lake.bucket_loads()
    touched = {name: set() for name in merge.DIMENSIONS}
    if known:
        found = tx.agg(*(F.collect_set(lake.bucket_of(F.col(key))).alias(name) for name, (key, _) in merge.DIMENSIONS.items())).first()
        touched = {name: set(found[name]) for name in merge.DIMENSIONS}
        seen = lake.loaded(lake.pairs_path, sch.pairs).filter(F.col("bucket").isin(sorted(set().union(*touched.values()))))
        new = new.join(seen, ["pair", "a", "b"], "left_anti")
    write_load(new.withColumn("bucket", lake.bucket_of(F.col("a"))), lake.pairs_path, load_id, "bucket", spread=False)
    pairs = lake.read(lake.pairs_path, sch.pairs, [f"load_id={load_id}"])
    state = merge.batch_state(tx, totals, saved(merge.pair_counts(pairs), "pair-counts"))

    def merge_one(name: str) -> None:
        key, rules = merge.DIMENSIONS[name]
        fields = [f for f in sch.dims[name].fields if f.name not in ("load_id", "bucket")]
        before = {bucket: load for bucket, load in known.get(name, {}).items() if bucket in touched[name]}
        merged = merge.upsert(lake.dimension_state(name, sch.dims[name], before), state[name], key, rules, now)
        typed = merged.select(*(F.col(f.name).cast(f.dataType) for f in fields), lake.bucket_of(F.col(key)).alias("bucket"))
        write_load(typed, lake.dims_path(name), load_id, "bucket")

    at_once(*(functools.partial(merge_one, name) for name in merge.DIMENSIONS))
    written = [
        (name, int(part.removeprefix("bucket=")))
        for name in merge.DIMENSIONS
        for part in lake.partitions(f"{lake.dims_path(name)}/load_id={load_id}")
    ]
    manifest = spark.createDataFrame(written, T.StructType(BUCKETS_SCHEMA.fields[:2]))
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{lake.buckets_path}/load_id={load_id}")


def all_batches(lines: DataFrame, batch_size: int) -> DataFrame:
    """Every (file_name, batch_number) that holds at least one landed line."""
    n = (F.floor((F.col("line_no") - 1) / F.lit(batch_size)) + 1).cast("bigint")
    return lines.select("file_name", n.alias("batch_number")).distinct().withColumn(
        "batch_size", F.lit(batch_size).cast("bigint")
    )


def full_load(lake: Lake, lines: DataFrame, batch_size: int, loaded_at: datetime, file_log: bool = True) -> DataFrame:
    """Load every batch with lines that no completed run has judged, and (optionally) write the per-delivery file log.

    A second run finds no new line and changes nothing; a later delivery of a file adds the lines it brings.
    """
    fresh_lake = not lake.completed_loads().take(1)
    new = lines.select("file_name", "line_no")
    if not fresh_lake:
        new = without_lines(new, judged_bitmaps(lake))
    results = load_batches(lake, lines, all_batches(new, batch_size), loaded_at, file_log_lines=lines if (file_log and fresh_lake) else None)
    if file_log and (not lake._exists(lake.file_log_path) or (not fresh_lake and results.take(1))):
        write_file_log(lake, lines)
    return results


FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("processing_start_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_rows_processed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


def lake_file_log(lake: Lake) -> DataFrame:
    """The per-delivery file log of the lake (empty before any load)."""
    return lake.read(lake.file_log_path, FILE_LOG_SCHEMA)


def write_file_log(lake: Lake, lines: DataFrame) -> None:
    log = file_processing_log(lines, classify(first_deliveries(lines)))
    log.write.mode("overwrite").parquet(lake.file_log_path)


def file_lengths(lines: DataFrame) -> DataFrame:
    """Highest line number of every landed file."""
    return lines.groupBy("file_name").agg(F.max("line_no").alias("source_rows"))


def next_batches(
    lines: DataFrame, done: DataFrame, sizes: DataFrame, default_size: int, lengths: DataFrame | None = None
) -> DataFrame:
    """Per file, the lowest batch number with no completed run, if it still holds lines.

    ``done`` lists completed (file_name, batch_number); ``sizes`` gives a
    batch size per file (others use ``default_size``).  Candidates are 1 and
    every completed batch plus one; the lowest candidate not completed is next.
    """
    files = file_lengths(lines) if lengths is None else lengths
    files = files.join(sizes, "file_name", "left").withColumn(
        "batch_size", F.coalesce(F.col("batch_size"), F.lit(default_size)).cast("bigint")
    )
    candidates = files.select("file_name", F.lit(1).cast("bigint").alias("batch_number")).unionByName(
        done.select("file_name", (F.col("batch_number") + 1).cast("bigint").alias("batch_number"))
    )
    nxt = (
        candidates.join(done, ["file_name", "batch_number"], "left_anti")
        .groupBy("file_name")
        .agg(F.min("batch_number").alias("batch_number"))
    )
    return nxt.join(files, "file_name").filter(
        (F.col("batch_number") - 1) * F.col("batch_size") < F.col("source_rows")
    )


def load_pending(lake: Lake, lines: DataFrame, batch_size: int, loaded_at: datetime, max_passes: int | None = None) -> DataFrame:
    """Load the lowest unloaded batch of every file, pass after pass, until nothing is left.

    Stopping and calling it again resumes after the last completed batch.
    """
    spark = lake.spark
    recorded = lake.read(lake.settings_path, SETTINGS_SCHEMA)
    first_id = lake.next_execution_id()
    lengths = file_lengths(lines).persist(StorageLevel.MEMORY_AND_DISK)
    passes = 0
    while max_passes is None or passes < max_passes:
        todo = next_batches(lines, lake.completed(), recorded, batch_size, lengths).select(
            "file_name", "batch_number", "batch_size"
        )
        todo = todo.persist(StorageLevel.MEMORY_AND_DISK)
        if todo.count() == 0:
            todo.unpersist()
            break
        load_batches(lake, lines, todo, loaded_at)
        todo.unpersist()
        passes += 1
    lengths.unpersist()
    last_id = lake.next_execution_id() - 1
    if last_id < first_id:
        return spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    return batch_results(lake).filter(F.col("_execution_id").between(first_id, last_id)).drop("_execution_id")


def seed_from_run_log(lake: Lake, lines: DataFrame, events: DataFrame, default_size: int, loaded_at: datetime) -> DataFrame:
    """Bring an empty lake to the state an external run log describes: load its completed batches."""
    sizes = logged_batch_sizes(events)
    done = completed_batches(events).join(sizes, "file_name", "left").withColumn(
        "batch_size", F.coalesce(F.col("batch_size"), F.lit(default_size)).cast("bigint")
    )
    return load_batches(lake, lines, done, loaded_at)



def load_status(lines: DataFrame, events: DataFrame, default_size: int) -> DataFrame:
    """Per landed file: source rows, last loaded row and percentage, next batch and its rows.

    Batch sizes and completed batches come from the run log; a file it does
    not name uses ``default_size``.
    """
    done = completed_batches(events)
    sizes = logged_batch_sizes(events)
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("source_rows"))
    files = files.join(sizes, "file_name", "left").withColumn(
        "batch_size", F.coalesce(F.col("batch_size"), F.lit(default_size)).cast("bigint")
    )
    ends = (
        events.dropDuplicates(["event_id"])
        .filter((F.col("event_type") == "END") & (F.col("status") == "COMPLETED"))
        .select(
            F.try_variant_get(F.try_parse_json("execution_context"), "$.file_name", "string").alias("file_name"),
            F.try_variant_get(F.try_parse_json("execution_context"), "$.end_row", "bigint").alias("end_row"),
        )
        .groupBy("file_name")
        .agg(F.max("end_row").alias("_max_end"))
    )
    candidates = files.select("file_name", F.lit(1).cast("bigint").alias("batch_number")).unionByName(
        done.select("file_name", (F.col("batch_number") + 1).cast("bigint").alias("batch_number"))
    )
    nxt = (
        candidates.join(done, ["file_name", "batch_number"], "left_anti")
        .groupBy("file_name")
        .agg(F.min("batch_number").alias("next_batch"))
    )
    out = files.join(ends, "file_name", "left").join(nxt, "file_name", "left")
    last_row = F.coalesce(F.least(F.col("_max_end"), F.col("source_rows")), F.lit(0)).cast("bigint")
    start = (F.col("next_batch") - 1) * F.col("batch_size") + 1
    live = start <= F.col("source_rows")
    return out.select(
        "file_name",
        F.col("source_rows").cast("bigint"),
        last_row.alias("last_row"),
        r2(ratio(last_row * 100, F.col("source_rows")), "decimal(5,2)").alias("loaded_percentage"),
        F.col("next_batch").cast("bigint"),
        F.when(live, start).cast("bigint").alias("next_start_row"),
        F.when(live, F.least(F.col("next_batch") * F.col("batch_size"), F.col("source_rows"))).cast("bigint").alias(
            "next_end_row"
        ),
    )


def batch_sourced(staging: DataFrame) -> DataFrame:
    """Staging rows that came from a numbered load batch (``data_source`` like ``%BATCH_%``)."""
    return staging.filter(F.col("data_source").like("%BATCH_%"))


def high_water_marks(staging: DataFrame) -> DataFrame:
    """Per file: how many lines are staged, the highest line number among them, and their total amount."""
    return staging.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.max("row_number_in_file").alias("last_row"),
        F.sum("total_amount").cast("decimal(18,2)").alias("staged_amount"),
    )
