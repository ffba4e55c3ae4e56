"""Distinct guests of any period, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.time import as_date
from staykit.schema import COMPLETED

# A sketch has 2 ** SKETCH_BITS registers (up to 16 KB), which keeps its estimate within about 1 %.
SKETCH_BITS = 14


def guest_days(bookings: DataFrame) -> DataFrame:
    """Per check-in day the completed bookings and a sketch of their guests, which merges with those of other days."""
    return (bookings.where((F.col("booking_status") == COMPLETED) & F.col("check_in_date").isNotNull())
            .groupBy(F.col("check_in_date").alias("date_day"))
            .agg(F.count("*").alias("completed_bookings"), F.hll_sketch_agg("guest_id", SKETCH_BITS).alias("guests")))


def month_runs(spark: SparkSession, start, end) -> DataFrame:
    """Every period from the first day of a month to the last day of the same or a later month."""
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(as_date(start)), F.lit(as_date(end)), F.expr("interval 1 month"))).alias("period_start"))
    until = F.sequence("period_start", F.lit(as_date(end)), F.expr("interval 1 month"))
    return months.select("period_start", F.explode(until).alias("last")).select(
        "period_start", F.last_day("last").alias("period_end"))


def active_guests(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Completed bookings and estimated distinct guests of each ``(period_start, period_end)``, ends included."""
    covered = periods.select("*", F.explode(F.sequence("period_start", "period_end")).alias("date_day"))
    return (covered.join(days, "date_day", "left").groupBy("period_start", "period_end")
            .agg(F.coalesce(F.sum("completed_bookings"), F.lit(0)).alias("completed_bookings"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("guests")), F.lit(0)).cast("long").alias("active_guests_estimate")))
