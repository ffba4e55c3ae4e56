"""Remove re-delivered rows from the change feed stream.

A change delivered again keeps its ``change_id`` and content, so also its
booking and ``changed_at``, with a later ``received_at``.  Each micro-batch keeps the
earliest copy of its changes and leaves out those already stored.  For that it reads
two id columns, from the oldest change of the batch on.  Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staykit.schema import SCHEMAS
from staykit.sources.tables import read_stream
from staykit.streaming.batches import BatchTable, run_batches

FEED = SCHEMAS["booking_changes"]
KEYS = ["booking_id", "change_id"]


def first_deliveries(changes: DataFrame) -> DataFrame:
    """The earliest copy of each change, in source order per booking."""
    copy = F.row_number().over(Window.partitionBy(*KEYS).orderBy("received_at"))
    return changes.repartition("booking_id").withColumn("copy", copy).where("copy = 1").drop("copy")


def dedupe_change_feed_stream(spark: SparkSession, feed_path: str, work_root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedupe stream into an append-only table and return that table."""
    table = BatchTable(spark, f"{work_root}/deduplicated_changes", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in FEED))

    def add_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            oldest = batch.agg(F.min("changed_at")).first()[0]
            stored = table.read(before=batch_id).where(F.col("changed_at").isNull() | (F.col("changed_at") >= F.lit(oldest)))
            batch = batch.join(stored.select(*KEYS), KEYS, "left_anti")
        table.add(first_deliveries(batch).select(*FEED.fieldNames()), batch_id)

    changes = read_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(changes, add_new, f"{work_root}/_checkpoints/dedupe", mode="append")
    return table.read().select(*FEED.fieldNames())
