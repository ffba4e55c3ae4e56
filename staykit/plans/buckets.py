"""Tables stored in buckets by a key, so that jobs which join or group by it move no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(spark: SparkSession, rows: DataFrame, name: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``rows`` under ``path`` as the new table ``name`` with one file for each bucket of ``key``; return the table.

    Tables to be joined need the same number of ``buckets``, by default that of shuffle partitions.  Choose it so that a
    bucket fits into a task.  The key must not be skewed: all rows of one value share a file.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def write_ledger(spark: SparkSession, bookings: DataFrame, payments: DataFrame, name: str, path: str,
                 buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Bookings and payments as the tables ``<name>_bookings`` and ``<name>_payments``, in buckets by booking."""
    return tuple(write_bucketed(spark, rows, f"{name}_{part}", f"{path}/{part}", "booking_id", buckets)
                 for part, rows in (("bookings", bookings), ("payments", payments)))
