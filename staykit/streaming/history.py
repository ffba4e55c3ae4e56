"""Booking status history kept continuously from the change feed stream.

The distinct changes of each booking are the state of a streaming aggregation.  When a
batch brings changes for a booking, its history before and after them is
compared, and only the rows that differ are logged: an ``upsert`` for a new or changed
history row and a ``retract`` for one that a late change made obsolete.
:func:`resolve_history` folds the log into the audit table, which then equals the
batch history of :func:`staykit.operators.audit.status_history_from_changes`
for any split into micro-batches and across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.sources.tables import read_stream
from staykit.streaming.batches import BatchTable, booking_versions, run_batches

LOG_SCHEMA = ("booking_id long, change_id long, previous_status string, new_status string, "
              "changed_at timestamp, property_id long, op string")


def _history(versions: str) -> Column:
    """History rows of ordered changes: the first, and each whose status differs from the one before."""
    def row(v: Column, i: Column) -> Column:
        return F.struct(v["change_id"].alias("change_id"),
                        F.get(F.col(versions), i - 1)["booking_status"].alias("previous_status"),
                        v["booking_status"].alias("new_status"), v["changed_at"].alias("changed_at"),
                        v["property_id"].alias("property_id"), (i == 0).alias("opens"))

    changed = F.filter(F.transform(versions, row),
                       lambda r: r["opens"] | ~r["previous_status"].eqNullSafe(r["new_status"]))
    return F.transform(changed, lambda r: r.dropFields("opens"))


def history_events(changes: DataFrame) -> DataFrame:
    """The stream of upsert and retract events, in the columns of ``LOG_SCHEMA``."""
    versions = booking_versions(changes, ["booking_status", "property_id"])
    rows = versions.select("booking_id", _history("before").alias("before"), _history("after").alias("after"))

    def events(kept: str, other: str, op: str) -> Column:
        return F.transform(F.array_except(kept, other), lambda r: F.struct(r.alias("row"), F.lit(op).alias("op")))

    both = F.concat(events("before", "after", "retract"), events("after", "before", "upsert"))
    return (rows.select("booking_id", F.explode(both).alias("event"))
            .select("booking_id", "event.row.*", "event.op")
            .select("booking_id", "change_id", "previous_status", "new_status", "changed_at", "property_id", "op"))


def resolve_history(log: DataFrame) -> DataFrame:
    """The audit table: the last event per (booking, change) where it is an upsert.

    A batch that changes a row retracts and upserts it; the upsert counts.
    """
    last = (log.groupBy("booking_id", "change_id")
            .agg(F.max(F.struct("batch_id", (F.col("op") == "upsert").alias("stands"),
                                "previous_status", "new_status", "changed_at")).alias("event"))
            .select("booking_id", "change_id", "event.*"))
    return last.where("stands").select(
        "booking_id", "previous_status", "new_status", "changed_at", "change_id",
        F.lit("system").alias("change_source"), F.lit(None).cast("string").alias("change_reason"))


def status_history_stream(spark: SparkSession, feed_path: str, work_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the history stream over a feed folder or glob and return the audit table."""
    log = BatchTable(spark, f"{work_root}/history_log", LOG_SCHEMA)
    changes = read_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(history_events(changes), log.add, f"{work_root}/_checkpoints/history")
    return resolve_history(log.read())
