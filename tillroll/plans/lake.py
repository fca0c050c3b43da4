"""Layout of a lake folder and readers that see only completed loads.

::

    <root>/raw/staging          accepted lines
    <root>/raw/load_errors      rejected lines, one row per judgement; the latest counts
    <root>/raw/file_log         one row per delivery, rewritten per load
    <root>/processed/transactions  fact rows, by calendar month, sorted by invoice_date and country
    <root>/processed/pairs      distinct pairs behind the distinct counts, dealt into buckets
    <root>/processed/dims/<dimension>  state of products, customers, countries and days, dealt into buckets
    <root>/metadata/run_log     START and END events of every run (append only)
    <root>/metadata/judged      which lines of each file have been judged, as bitmaps
    <root>/metadata/buckets     which buckets of each dimension a load has rewritten
    <root>/metadata/settings    batch size recorded per file
    <root>/metadata/quality_metrics, <root>/metadata/catalog

A load writes each table to a ``load_id=<n>`` folder of its own, whatever the number of its batches.  It counts only
once its ``COMPLETED`` END events, which one write appends together, are in the run log; every reader below filters to
such loads, so a failed pass leaves nothing visible.  A load may also *replace* a table: from then on, readers of that
table see its rows and those of later loads only.  One load may run at a time.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.runlog import completed_batches, run_status
from tillroll.schemas import RUN_EVENT_SCHEMA

BATCH_KEYS = ["file_name", "batch_number"]
LOAD_ID = T.StructField("load_id", T.LongType())
BUCKETS_SCHEMA = T.StructType([T.StructField("dimension", T.StringType()), T.StructField("bucket", T.IntegerType()), LOAD_ID])


class Lake:
    """Paths and readers of one lake folder.

    ``buckets`` is the number of buckets that dimensions and pairs are dealt into; the first load fixes it.  A small
    load rewrites only the buckets of its own keys, so a lake with many customers should have many.  ``prefix`` begins
    the names of the lake's databases, so that several lakes can be set up in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._new_buckets = buckets

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def sql_name(self, name: str) -> str:
        """The catalog's name of a database such as ``raw``, or of a table or view such as ``raw.staging``."""
        return self.prefix + name

    @property
    def staging_path(self) -> str:
        return self.path("raw", "staging")

    @property
    def errors_path(self) -> str:
        return self.path("raw", "load_errors")

    @property
    def file_log_path(self) -> str:
        return self.path("raw", "file_log")

    @property
    def fact_path(self) -> str:
        return self.path("processed", "transactions")

    @property
    def pairs_path(self) -> str:
        return self.path("processed", "pairs")

    @property
    def run_log_path(self) -> str:
        return self.path("metadata", "run_log")

    @property
    def judged_path(self) -> str:
        return self.path("metadata", "judged")

    @property
    def buckets_path(self) -> str:
        return self.path("metadata", "buckets")

    @property
    def settings_path(self) -> str:
        return self.path("metadata", "settings")

    def dims_path(self, name: str) -> str:
        return self.path("processed", "dims", name)

    # -- files ---------------------------------------------------------------

    def _file_system(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._file_system(path)
        return fs.exists(hpath)

    def partitions(self, path: str) -> list[str]:
        """The names of the partition folders (``<column>=<value>``) directly under a path."""
        fs, hpath = self._file_system(path)
        names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return sorted(name for name in names if "=" in name)

    # -- reading -------------------------------------------------------------

    def read(self, path: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        """Read a stored table, or some of its partition folders, with a fixed schema."""
        if parts == [] or not self._exists(path):
            return self.spark.createDataFrame([], schema)
        paths = [path] if parts is None else [f"{path}/{part}" for part in parts]
        return self.spark.read.schema(schema).option("basePath", path).parquet(*paths)

    def run_events(self) -> DataFrame:
        return self.read(self.run_log_path, RUN_EVENT_SCHEMA)

    def runs(self) -> DataFrame:
        return run_status(self.run_events())

    def completed(self) -> DataFrame:
        """``(file_name, batch_number)`` of every batch with a COMPLETED run."""
        return completed_batches(self.run_events())

    def completed_loads(self, path: str | None = None) -> DataFrame:
        """The load_id of every completed load, or of those whose rows count in the table stored at ``path``."""
        ends = self.run_events().filter((F.col("event_type") == "END") & (F.col("status") == "COMPLETED"))
        context = F.col("execution_context")
        loads = ends.select(
            F.get_json_object(context, "$.load_id").cast("bigint").alias("load_id"), F.get_json_object(context, "$.replaces").alias("replaces")
        )
        if path is not None:
            table = path.removeprefix(self.root + "/")
            replaced = loads.filter(F.col("replaces") == table).agg(F.max("load_id")).scalar()
            loads = loads.filter(F.col("load_id") >= F.coalesce(replaced, F.lit(0)))
        return loads.select("load_id").distinct()

    def loaded(self, path: str, schema: T.StructType) -> DataFrame:
        """Rows that count in a table stored by load."""
        # The run log is listed first: files of each load that it names are then there.
        loads = self.completed_loads(path)
        return self.read(path, schema).join(loads, "load_id", "left_semi")

    def next_execution_id(self) -> int:
        row = self.run_events().agg(F.max("execution_id").alias("m")).first()
        return 1 if row is None or row["m"] is None else int(row["m"]) + 1

    # -- buckets -------------------------------------------------------------

    @functools.cached_property
    def buckets(self) -> int:
        """The number of buckets, recorded on first use."""
        path = self.path("metadata", "bucket_count")
        if not self._exists(path):
            self.spark.range(self._new_buckets, self._new_buckets + 1).write.parquet(path)
        return self.spark.read.parquet(path).first()[0]

    def bucket_of(self, key: Column) -> Column:
        """The bucket of a dimension key."""
        return F.pmod(F.xxhash64(key.cast("string")), F.lit(self.buckets)).cast("int")

    def bucket_loads(self) -> dict[str, dict[int, int]]:
        """For each dimension, the load that wrote each of its buckets last."""
        written = self.loaded(self.buckets_path, BUCKETS_SCHEMA)
        latest: dict[str, dict[int, int]] = {}
        for row in written.groupBy("dimension", "bucket").agg(F.max("load_id").alias("load_id")).collect():
            latest.setdefault(row["dimension"], {})[row["bucket"]] = row["load_id"]
        return latest

    def dimension_state(self, name: str, schema: T.StructType, bucket_loads: dict[int, int]) -> DataFrame:
        """The state of a dimension in some of its buckets, from the files of these buckets alone."""
        return self.read(self.dims_path(name), schema, [f"load_id={load}/bucket={bucket}" for bucket, load in bucket_loads.items()])
