"""Alerts for cancelled bookings that were not refunded in time, kept while bookings and payments stream in.

Both tables are inputs of one streaming aggregation, whose state holds each cancellation with its first
refund.  A micro-batch logs the cancellations that it touches.  After a run, those past their due time without a refund
are appended to the alert table.  Rows may arrive in any order and none is too late: a refund that was made
in time but arrives after its alert withdraws it.  An outer join with a watermark would have to drop such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.time import instant_literal, plus_hours
from staykit.plans.store import TableStore
from staykit.schema import CANCELLED
from staykit.sources.tables import read_stream
from staykit.streaming.batches import BatchTable, run_batches

# Hours after the cancellation in which a refund is due.
DUE_HOURS = 72

CASES_SCHEMA = "booking_id long, booking_reference string, cancelled_at timestamp, refunded_at timestamp"
ALERTS = "late_refund_alerts"
ALERT_COLUMNS = ["booking_id", "booking_reference", "cancelled_at", "due_at"]


def refund_cases(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Each cancelled booking with the time of its first refund, if any; both inputs may be streams."""
    cancelled = bookings.where((F.col("booking_status") == CANCELLED) & F.col("cancelled_at").isNotNull()).select(
        "booking_id", F.struct("cancelled_at", "booking_reference").alias("cancellation"),
        F.lit(None).cast("timestamp").alias("refunded_at"))
    refunds = payments.where("payment_type = 'refund' and payment_status = 'refunded' and processed_at is not null").select(
        "booking_id", F.lit(None).cast("struct<cancelled_at:timestamp,booking_reference:string>"), "processed_at")
    return (cancelled.union(refunds).groupBy("booking_id")
            .agg(F.max("cancellation").alias("cancellation"), F.min("refunded_at").alias("refunded_at"))
            .where("cancellation is not null")
            .select("booking_id", "cancellation.booking_reference", "cancellation.cancelled_at", "refunded_at"))


def update_alerts(store: TableStore, cases: DataFrame, until) -> DataFrame:
    """Append an alert for each case due before ``until`` and not refunded by then; return those that stand.

    A booking gets one alert at most, however often this runs.  An alert whose refund turns out to have been made in
    time is withdrawn by a second row.
    """
    judged = cases.withColumn("due_at", plus_hours(F.col("cancelled_at"), DUE_HOURS)).withColumn(
        "withdrawn", F.coalesce(F.col("refunded_at") <= F.col("due_at"), F.lit(False))).select(*ALERT_COLUMNS, "withdrawn")
    logged = store.read_log(ALERTS, judged.schema).groupBy("booking_id").agg(F.bool_or("withdrawn").alias("was_withdrawn"))
    due = F.col("due_at") < instant_literal(until)
    news = judged.join(logged, "booking_id", "left").where(
        (F.col("was_withdrawn").isNull() & ~F.col("withdrawn") & due) | (~F.col("was_withdrawn") & F.col("withdrawn")))
    store.append(ALERTS, news.select(*judged.columns))
    log = store.read_log(ALERTS, judged.schema)
    return log.join(log.where("withdrawn").select("booking_id"), "booking_id", "left_anti").select(*ALERT_COLUMNS)


def late_refund_alerts_stream(spark: SparkSession, bookings_path: str, payments_path: str, work_root: str, until,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over all input that is there; ``until`` is the time up to which it is complete."""
    log = BatchTable(spark, f"{work_root}/refund_cases", CASES_SCHEMA)
    cases = refund_cases(read_stream(spark, bookings_path, "bookings", max_files_per_trigger),
                         read_stream(spark, payments_path, "payments", max_files_per_trigger))
    run_batches(cases, log.add, f"{work_root}/_checkpoints/refunds")
    last = log.read().groupBy("booking_id").agg(
        F.max_by(F.struct("booking_reference", "cancelled_at", "refunded_at"), "batch_id").alias("case"))
    return update_alerts(TableStore(spark, work_root), last.select("booking_id", "case.*"), until)


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

LATE_REFUND_ALERTS_SQL = """
SELECT booking_id, booking_reference, cancelled_at, cancelled_at + INTERVAL 72 HOUR AS due_at FROM bookings b
WHERE booking_status = 'cancelled' AND cancelled_at + INTERVAL 72 HOUR < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id AND payment_type = 'refund'
                  AND payment_status = 'refunded' AND processed_at <= b.cancelled_at + INTERVAL 72 HOUR)
"""
