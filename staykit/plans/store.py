"""A folder of Parquet tables with versions that are published atomically.

Layout under ``root``::

    _manifest/                 one row per (version, table): where the table lives
    v=<version>/<table>/       Parquet files written by that version
    log/<table>/               append-only tables (change store, audit trail)
    quarantine/<table>/        rejected rows with the rules they broke

A version becomes visible only when its manifest rows are appended, after all
of its tables are written; readers resolve the newest published version, so
they see the old or the new set of tables and never a mix.  A version may
point at a table written by an earlier version, so master data is not copied
when only the transactions are refreshed.  Nothing is ever overwritten: a
plan never writes into a folder that it or a reader is reading.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

MANIFEST_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("published_at", TimestampType(), False),
])


def new_version() -> str:
    """A sortable, unique version name: UTC time, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------------
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def version_path(self, version: str, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def log_path(self, table: str) -> str:
        return f"{self.root}/log/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    # -- reading ---------------------------------------------------------------
    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current_version(self) -> str | None:
        """The version published last, whenever its writing began."""
        return self.manifest().agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]

    def table_paths(self, version: str | None = None) -> dict[str, str]:
        version = version or self.current_version()
        if version is None:
            return {}
        rows = self.manifest().filter(F.col("version") == version).select("table_name", "path").collect()
        return {r["table_name"]: r["path"] for r in rows}

    def read(self, table: str, version: str | None = None) -> DataFrame:
        paths = self.table_paths(version)
        if table not in paths:
            raise KeyError(f"table {table!r} is not in the published version of {self.root}")
        return self.spark.read.parquet(paths[table])

    def read_log(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.log_path(table))
        except AnalysisException as error:
            if schema is None or not _is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    # -- writing ---------------------------------------------------------------
    def write_table(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.version_path(version, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, version: str, paths: dict[str, str], keep_from: str | None = None) -> None:
        """Make ``version`` current.  Tables not in ``paths`` are carried over from ``keep_from``.

        Fails if another version has replaced ``keep_from`` meanwhile, since its tables would be lost.
        """
        if keep_from and self.current_version() != keep_from:
            raise RuntimeError(f"another version was published after {keep_from}; run the job again on it")
        carried = self.table_paths(keep_from) if keep_from else {}
        entries = {**carried, **paths}
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(version, name, path, now) for name, path in sorted(entries.items())]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path)

    def write_version(self, tables: dict[str, DataFrame], keep_from: str | None = None,
                      partition_by: dict[str, list[str]] | None = None) -> str:
        """Write every table of a new version, then publish it last."""
        version = new_version()
        paths = {name: self.write_table(version, name, df, (partition_by or {}).get(name))
                 for name, df in tables.items()}
        self.publish(version, paths, keep_from)
        return version

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.log_path(table))

    def quarantine(self, table: str, df: DataFrame) -> None:
        """Set rows aside, except those already there from an earlier run over the same input."""
        path = self.quarantine_path(table)
        columns = sorted(c for c in df.columns if c != "quarantined_at")
        digest = [F.xxhash64(*columns).alias("_h1"), F.xxhash64(F.lit(1), *columns).alias("_h2")]
        try:
            known = self.spark.read.schema(df.schema).parquet(path).select(*digest).distinct()
            df = df.select("*", *digest).join(known, ["_h1", "_h2"], "left_anti").select(*df.columns)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
        df.write.mode("append").parquet(path)
