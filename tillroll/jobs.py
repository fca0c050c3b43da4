"""Named jobs over a folder of landed tables.

Each function takes ``(spark, folder)`` where ``folder`` holds the landed
tables as ``<name>.parquet`` (``invoice_lines``, ``workbooks``, ``run_events``,
``quality_checks``, ``catalog_entries``, ``events``), runs one job with its
default parameters and returns the result as a DataFrame.

Reports, views and dimensions read a lake that holds the full load of the
folder's landed lines, as a shop would query its loaded warehouse rather than
its raw exports.  The lake is loaded once per session and input: it lives under
the session's ``spark.checkpoint.dir`` and is keyed by a fingerprint of the
landed files (paths, sizes, modification times), so changed input gets a new
load.  Jobs whose purpose is to load (batch loads, backfills, set-up) write
into a lake of their own.
"""

from __future__ import annotations

import threading
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit, positions, profiling, returned_goods, runlog
from tillroll.operators import validation as checks
from tillroll.operators.runlog import completed_batches, logged_batch_sizes
from tillroll.operators.validation import classify
from tillroll.plans import compaction, loader, reports, setup, uploads, views
from tillroll.plans.lake import Lake
from tillroll.schemas import BATCH_RESULT_SCHEMA
from tillroll.sources import csv, workbooks
from tillroll.sources.landed import first_deliveries, read_invoice_lines, read_table, table_path
from tillroll.storage import new_folder, saved, scratch_root

# Default "today" for recency and segments: the day after the last invoice of the shop data.
DEFAULT_AS_OF = date(2024, 12, 9)
# Default time stamped on one-row lake summaries.
DEFAULT_COUNTS_AT = datetime(2024, 12, 9, 0, 0, 0)
# Default lines per load batch.
DEFAULT_BATCH_SIZE = 10_000

_LAKES: dict[tuple, str] = {}
_NUMBERED: dict[tuple, str] = {}
_LAKES_LOCK = threading.Lock()


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _new_lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(spark, new_folder(spark, purpose))


def _lake_at(spark: SparkSession, lake_root: str | None, purpose: str) -> Lake:
    """The lake at ``lake_root``, or a new one."""
    return _new_lake(spark, purpose) if lake_root is None else Lake(spark, lake_root)


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Total size, file count and modification time of ``path``, summarised by the file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def loaded_lake(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> Lake:
    """The lake holding the full load of ``folder``'s landed lines, loading it on first use."""
    key = (scratch_root(spark), folder, batch_size, _fingerprint(spark, table_path(folder, "invoice_lines")))
    with _LAKES_LOCK:
        root = _LAKES.get(key)
        if root is not None:
            lake = Lake(spark, root)
            if lake._exists(lake.file_log_path):
                return lake
        lake = _new_lake(spark, "full-load")
        loader.full_load(lake, read_invoice_lines(spark, folder), batch_size, _now())
        _LAKES[key] = lake.root
        return lake


def use_lake(spark: SparkSession, folder: str, lake_root: str, batch_size: int = DEFAULT_BATCH_SIZE) -> Lake:
    """Let reports on ``folder`` read the lasting lake at ``lake_root``, after loading the lines it lacks."""
    key = (scratch_root(spark), folder, batch_size, _fingerprint(spark, table_path(folder, "invoice_lines")))
    lake = Lake(spark, lake_root)
    with _LAKES_LOCK:
        loader.full_load(lake, read_invoice_lines(spark, folder), batch_size, _now())
        _LAKES[key] = lake.root
    return lake


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed line, parsed, with its reject reason (NULL when accepted)."""
    return classify(first_deliveries(read_invoice_lines(spark, folder)))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the loaded lake."""
    return loader.lake_transactions(loaded_lake(spark, folder))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return loader.lake_products(loaded_lake(spark, folder))


def _customers(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return loader.lake_customers(loaded_lake(spark, folder), as_of)


def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return loader.lake_countries(loaded_lake(spark, folder))


def _as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary SQL view and return it."""
    df.createOrReplaceTempView(name)
    return df


# -- loading ------------------------------------------------------------------


def build_transactions(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Full load: staging, load errors, fact, dimensions and file log; returns the fact table.

    A second call on the same input finds its lake loaded and changes nothing.
    """
    return loader.lake_transactions(loaded_lake(spark, folder, batch_size))


def staged_lines(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The staging table of the full load, partitioned by file and batch, with batch labels."""
    return loader.lake_staging(loaded_lake(spark, folder, batch_size))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The load errors of the full load: first failed rule and the raw line as JSON."""
    return loader.lake_load_errors(loaded_lake(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the full load per file and rule, with the first rejected line of each."""
    return audit.reject_summary(loader.lake_load_errors(loaded_lake(spark, folder)))


def file_processing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines read, loaded and rejected, and whether it repeated an earlier delivery."""
    return loader.lake_file_log(loaded_lake(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed view of every distinct landed line; NULL where a field does not parse."""
    return checks.coerce_types(first_deliveries(read_invoice_lines(spark, folder)))


def load_file_batch(
    spark: SparkSession,
    folder: str,
    file_name: str | None = None,
    batch_number: int = 1,
    batch_size: int = DEFAULT_BATCH_SIZE,
    lake_root: str | None = None,
) -> DataFrame:
    """Load one batch of one file (by default batch 1 of the first file) into the lake at ``lake_root`` or a new one."""
    if batch_number < 1 or batch_size < 1:
        raise ValueError("batch_number and batch_size must be at least 1")
    lines = read_invoice_lines(spark, folder)
    if file_name is None:
        first = lines.agg(F.min("file_name").alias("f")).first()
        file_name = first["f"] if first else None
        if file_name is None:
            return spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    sel = spark.createDataFrame(
        [(file_name, batch_number, batch_size)], "file_name string, batch_number bigint, batch_size bigint"
    )
    return loader.load_batches(_lake_at(spark, lake_root, "file-batch"), lines, sel, _now())


def load_all_batches(
    spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE, lake_root: str | None = None
) -> DataFrame:
    """Backfill a lake batch by batch (lowest unloaded batch of every file per pass).

    Given the ``lake_root`` of a stopped backfill, it goes on after the completed batches.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    lake = _lake_at(spark, lake_root, "backfill")
    return loader.load_pending(lake, read_invoice_lines(spark, folder), batch_size, _now())


def load_next_batch(
    spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE, lake_root: str | None = None
) -> DataFrame:
    """Per file, load the lowest batch that no run has completed.

    With a ``lake_root`` that lake's own run log decides and only the next batches are loaded; without one, a new
    lake first takes the batches that the folder's run log names as completed.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    lines = read_invoice_lines(spark, folder)
    lake = _lake_at(spark, lake_root, "next-batch")
    if lake_root is None:
        events = read_table(spark, folder, "run_events")
        loader.seed_from_run_log(lake, lines, events, batch_size, _now())
    else:
        events = lake.run_events()
    nxt = saved(loader.next_batches(lines, completed_batches(events), logged_batch_sizes(events), batch_size), "next-batches")
    done = loader.load_batches(lake, lines, nxt.select("file_name", "batch_number", "batch_size"), _now())
    out = done.join(nxt.select("file_name", "source_rows"), "file_name").withColumn(
        "end_row", F.least(F.col("end_row"), F.col("source_rows"))
    )
    return out.select(*BATCH_RESULT_SCHEMA.fieldNames())


def load_status(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per landed file: rows loaded according to the run log and the next batch with its rows."""
    lines = read_invoice_lines(spark, folder)
    return loader.load_status(lines, read_table(spark, folder, "run_events"), batch_size)


# -- dimensions and views ---------------------------------------------------------


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Products table of the loaded lake (merged batch by batch from exact state)."""
    return _products(spark, folder)


def customer_dimension(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers table of the loaded lake, segmented and aged against ``as_of``."""
    return _customers(spark, folder, as_of)


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Countries table of the loaded lake."""
    return _countries(spark, folder)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per country: orders, customers, revenue, items, dates and share of all revenue (SQL view too)."""
    return _as_view(views.sales_by_country(transactions(spark, folder)), "sales_by_country")


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month and country with the previous sales month's revenue and growth (SQL view too)."""
    return _as_view(views.monthly_revenue_trend(transactions(spark, folder)), "monthly_revenue_trend")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with revenue, ranked by revenue, quantity and customers, with per-customer ratios (SQL view too)."""
    return _as_view(views.top_products(_products(spark, folder)), "top_products")


def customer_analysis(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with lifetime, order frequency and recency / frequency / spend quintiles (SQL view too)."""
    return _as_view(views.customer_analysis(_customers(spark, folder, as_of)), "customer_analysis")


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily view, finished from the lake's incremental per-day state."""
    return _as_view(loader.lake_daily_sales(loaded_lake(spark, folder)), "daily_sales_summary")


def returns_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per country and product: lines, quantity, value, customers and dates (SQL view too)."""
    return _as_view(views.returns_analysis(transactions(spark, folder), _products(spark, folder)), "returns_analysis")


# -- reports ------------------------------------------------------------------


def list_products(spark: SparkSession, folder: str, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
    """Top products by revenue, quantity or customers, zero-revenue products included."""
    return reports.list_products(_products(spark, folder), limit, sort_by)


def best_products(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """The first rows of the ranked products view; ranks are those of the whole view."""
    return reports.best_products(views.top_products(_products(spark, folder)), limit)


def list_customers(
    spark: SparkSession, folder: str, limit: int = 10, segment: str | None = None, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Top customers by spend, optionally within one segment."""
    return reports.list_customers(_customers(spark, folder, as_of), limit, segment)


def list_countries(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Top countries by revenue."""
    return reports.list_countries(_countries(spark, folder), limit)


def recent_daily_sales(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    """The latest days of the daily summary; running totals still cover all history."""
    return reports.recent_daily_sales(loader.lake_daily_sales(loaded_lake(spark, folder)), limit)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly trend, newest month first."""
    return reports.monthly_report(views.monthly_revenue_trend(transactions(spark, folder)))


def top_customer_analysis(spark: SparkSession, folder: str, limit: int = 20, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The highest-spending customers with their RFM scores (scored over all customers first)."""
    return reports.top_customer_analysis(views.customer_analysis(_customers(spark, folder, as_of)), limit)


def returns_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per country and product with the return rate against the quantity sold there."""
    return reports.returns_by_rate(transactions(spark, folder), _products(spark, folder))


def country_leader(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Over the top countries: how many, the highest revenue and the country holding it."""
    return reports.country_leader(_countries(spark, folder), limit)


def product_revenue_share(spark: SparkSession, folder: str, sort_by: str = "total_revenue", k: int = 10) -> DataFrame:
    """Each top product's share of the revenue of the top k (the pie-chart numbers)."""
    return reports.product_revenue_share(_products(spark, folder), sort_by, k)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month buy again in later months, and what they spend."""
    return reports.cohort_retention(transactions(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Which purchases returned goods came from, how long they were kept, and refunds at another price."""
    return returned_goods.match_returns(transactions(spark, folder))


def sales_metrics(
    spark: SparkSession,
    folder: str,
    start_date: date | None = None,
    end_date: date | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Net revenue, orders, mean line amount and customers, for all time or a date range."""
    if start_date is None or end_date is None:
        return reports.sales_metrics(transactions(spark, folder), start_date, end_date, whole_end_day)
    dated = loader.transactions_between(loaded_lake(spark, folder), start_date, end_date)
    return reports.sales_metrics(dated, start_date, end_date, whole_end_day)


def segment_breakdown(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers, mean and total spend per spend segment, largest total first."""
    return reports.segment_breakdown(_customers(spark, folder, as_of))


def _table_counts(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    lake = loaded_lake(spark, folder)
    return reports.table_counts(
        loader.lake_staging(lake),
        loader.lake_transactions(lake),
        loader.lake_products(lake),
        loader.lake_customers(lake, DEFAULT_AS_OF),
        loader.lake_countries(lake),
        as_of,
    )


def table_counts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_COUNTS_AT) -> DataFrame:
    """Rows in staging and the fact, and products, customers and countries of the loaded lake."""
    return _table_counts(spark, folder, as_of)


def overview_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Table counts and all-time sales in one row, with revenue as currency text."""
    return reports.overview_tiles(_table_counts(spark, folder, DEFAULT_COUNTS_AT), transactions(spark, folder))


# -- run log ------------------------------------------------------------------


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per load run, folded from the run event log."""
    return runlog.run_status(read_table(spark, folder, "run_events"))


def batch_history(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The most recent load runs with status, times, counts and error."""
    return runlog.batch_history(run_status(spark, folder), limit)


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load run with its duration in seconds."""
    return runlog.latest_batch(run_status(spark, folder))


# -- profiling and positions ----------------------------------------------------

LANDED_ORDER = ["file_name", "line_no", "landed_at"]


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the landed lines; the full profile is also saved as one JSON document."""
    lines = read_invoice_lines(spark, folder)
    # One row per column: kept so the saved document and the returned profile share one computation.
    columns = profiling.profile_columns(lines).persist()
    document = profiling.profile_document(
        columns,
        profiling.dataset_counts(lines, "invoice_lines", _now()),
        profiling.sample_rows(lines, LANDED_ORDER, 5),
    )
    document.coalesce(1).write.mode("overwrite").text(new_folder(spark, "profile"))
    return columns


def profile_events_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The same column profile on a differently shaped table: the events stream."""
    return profiling.profile_columns(read_table(spark, folder, "events"))


def profile_dataset_counts(
    spark: SparkSession, folder: str, source_name: str = "invoice_lines", profiled_at: datetime = DEFAULT_COUNTS_AT
) -> DataFrame:
    """Shape, duplicate rows, NULL rows and sign anomalies of the landed lines."""
    return profiling.dataset_counts(read_invoice_lines(spark, folder), source_name, profiled_at)


def sample_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first landed rows by file, line and delivery, every value as text."""
    return profiling.sample_rows(read_invoice_lines(spark, folder), LANDED_ORDER, n)


def _numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines with their positions, numbered and saved on first use per session and input."""
    key = (scratch_root(spark), folder, _fingerprint(spark, table_path(folder, "invoice_lines")))
    with _LAKES_LOCK:
        if key not in _NUMBERED:
            path = new_folder(spark, "numbered-lines")
            positions.number_lines(first_deliveries(read_invoice_lines(spark, folder))).write.parquet(path)
            _NUMBERED[key] = path
        return spark.read.parquet(_NUMBERED[key])


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1-based positions of the distinct landed lines, by file name then line; saved once."""
    return _numbered_lines(spark, folder).select("file_name", "line_no", "position")


def slice_rows(spark: SparkSession, folder: str, start: int = 1, end: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The landed lines whose dense position lies in ``start..end``: one batch of the whole source."""
    if not isinstance(start, int) or not isinstance(end, int) or start < 1 or end < start:
        raise ValueError("slice needs 1 <= start <= end")
    return positions.slice_positions(_numbered_lines(spark, folder), start, end)


def drop_loaded(
    spark: SparkSession, folder: str, file_name: str | None = None, landed_at: datetime | None = None
) -> DataFrame:
    """Lines of one delivery not already delivered earlier (by default the latest delivery)."""
    lines = read_invoice_lines(spark, folder)
    if file_name is None or landed_at is None:
        last = lines.agg(
            F.max_by(F.struct("file_name", "landed_at"), F.struct("landed_at", "file_name")).alias("d")
        ).first()
        if last is None or last["d"] is None:
            return lines.select("file_name", "line_no", "landed_at", "invoice_no", "stock_code").limit(0)
        file_name, landed_at = last["d"]["file_name"], last["d"]["landed_at"]
    return positions.new_lines_of_delivery(lines, file_name, landed_at)


# -- CSV files and workbooks ------------------------------------------------------


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first delivery of every landed file as one CSV, then read the folder back as text."""
    path = new_folder(spark, "csv-export")
    csv.write_csv_per_file(first_deliveries(read_invoice_lines(spark, folder)), path)
    return csv.read_csv_lines(spark, path).drop("_path")


def workbook_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every landed workbook as invoice-line text; also written as one CSV per workbook."""
    lines = workbooks.workbook_lines(read_table(spark, folder, "workbooks")).persist()
    csv.write_csv_per_file(lines, new_folder(spark, "workbook-csv"))
    return workbooks.with_text_fields(lines)


def load_workbooks(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Load workbook lines into a new lake with the CSV validation rules; returns the fact rows.

    Each workbook is one delivery; loading the same workbooks again finds their
    batches completed and changes nothing.
    """
    lines = workbooks.workbook_lines(read_table(spark, folder, "workbooks")).persist()
    lake = _new_lake(spark, "workbook-load")
    loader.full_load(lake, lines, batch_size, _now())
    lines.unpersist()
    return loader.lake_transactions(lake)


def bulk_upload(spark: SparkSession, folder: str, if_exists: str = "append", batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Upload all workbook lines into the staging table of a new full load; per file, how much is staged and how far.

    ``if_exists`` is ``append`` or ``replace``; fact and dimensions stay those of the batch loads.
    """
    landed, books = read_invoice_lines(spark, folder), read_table(spark, folder, "workbooks")
    lake = _new_lake(spark, "bulk-upload")
    loader.full_load(lake, landed, batch_size, _now())
    uploads.upload_lines(lake, saved(workbooks.workbook_lines(books), "workbook-lines"), _now(), if_exists)
    return uploads.staged_by_source(lake, landed, books)


def compact_lake(
    spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE, lake_root: str | None = None
) -> DataFrame:
    """Load what the lake lacks batch by batch, lay the fact out anew by date, and list the files of each month."""
    lake = _lake_at(spark, lake_root, "compaction")
    loader.load_pending(lake, read_invoice_lines(spark, folder), batch_size, _now())
    compaction.compact_transactions(lake, _now())
    return compaction.month_files(lake)


# -- audits and set-up ------------------------------------------------------------


def _lake_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    lake = loaded_lake(spark, folder)
    return {
        "staging": loader.lake_staging(lake),
        "transactions": loader.lake_transactions(lake),
        "products": loader.lake_products(lake),
        "customers": loader.lake_customers(lake, DEFAULT_AS_OF),
        "countries": loader.lake_countries(lake),
    }


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured quality check on the loaded lake; results also appended to its metrics table."""
    lake = loaded_lake(spark, folder)
    now = _now()
    result = audit.quality_metrics(read_table(spark, folder, "quality_checks"), _lake_tables(spark, folder), now)
    stamped = result.withColumn("check_timestamp", F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    stamped.write.mode("append").parquet(lake.path("metadata", "quality_metrics"))
    return result


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's tables and views with current row and column counts in the loaded lake."""
    lake = loaded_lake(spark, folder)
    tables = _lake_tables(spark, folder)
    tx, products, customers = tables["transactions"], tables["products"], tables["customers"]
    stored = tables | {
        "load_errors": loader.lake_load_errors(lake),
        "file_log": loader.lake_file_log(lake),
        "sales_by_country": views.sales_by_country(tx),
        "monthly_revenue_trend": views.monthly_revenue_trend(tx),
        "daily_sales_summary": loader.lake_daily_sales(lake),
        "returns_analysis": views.returns_analysis(tx, products),
        "run_log": run_status(spark, folder),
    }
    # These two rank every row; their rows are counted before that.
    ranked = {
        "top_products": (views.selling_products(products), len(views.top_products(products.limit(0)).columns)),
        "customer_analysis": (views.buying_customers(customers), len(views.customer_analysis(customers.limit(0)).columns)),
    }
    objects = {name: (rows, len(rows.columns)) for name, rows in stored.items()} | ranked
    return audit.catalog_stats(read_table(spark, folder, "catalog_entries"), objects)


def setup_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four layers with their empty tables and the six views in a new lake, seeding the catalog."""
    return setup.setup_lake(_new_lake(spark, "setup"), read_table(spark, folder, "catalog_entries"), DEFAULT_AS_OF)
