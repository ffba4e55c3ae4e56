"""What the streams share: a table that grows by one addition per micro-batch, and booking versions kept as state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.session import checkpoint_root


class BatchTable:
    """An append-only table to which each micro-batch adds its rows exactly once.

    An attempt writes its rows to a folder of its own and then lists itself
    under the batch number.  If a batch is repeated after a failure, readers see the
    rows of one listed attempt only.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def add(self, rows: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/rows/batch_id={batch_id}/attempt={attempt}")
        (self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(f"{self.root}/attempts"))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, or those of the batches before ``before``."""
        listed = self.spark.read.schema("batch_id long, attempt string").parquet(f"{self.root}/attempts")
        if before is not None:
            listed = listed.where(F.col("batch_id") < before)
        rows = (self.spark.read.schema(f"{self.schema}, batch_id long, attempt string")
                .parquet(f"{self.root}/rows"))
        one_each = listed.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return rows.join(one_each, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Runs or resumes ``stream`` over all input that is there, with ``step`` for each micro-batch."""
    checkpoint_root(stream.sparkSession)
    (stream.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def booking_versions(changes: DataFrame, fields: list[str]) -> DataFrame:
    """``(booking_id, before, after)`` for each booking that a micro-batch touches.

    Both are arrays of the booking's distinct changes in the order (``changed_at``,
    ``change_id``), without and with those of the batch, so a late change takes its own
    place.  Of repeated deliveries the first received counts.  The changes are a streaming aggregate's
    state; each is stamped with the time of its batch, which a repeated batch keeps.
    """
    stamped = changes.withColumn("batch_time", F.current_timestamp())
    version = F.struct("changed_at", "change_id", "received_at", *fields, "batch_time")
    state = stamped.groupBy("booking_id").agg(F.collect_set(version).alias("seen"))
    return (state.withColumn("now", F.current_timestamp())
            .select("booking_id", F.array_sort("seen").alias("after"),
                    F.array_sort(F.filter("seen", lambda v: v["batch_time"] != F.col("now"))).alias("before"))
            .select("booking_id", _first_deliveries("before").alias("before"), _first_deliveries("after").alias("after")))


def _first_deliveries(versions: str) -> Column:
    return F.filter(versions, lambda v, i: (i == 0) | ~v["change_id"].eqNullSafe(
        F.get(F.col(versions), i - 1)["change_id"]))
