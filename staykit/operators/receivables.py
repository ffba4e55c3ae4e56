"""Reports on stays still to come: what is owed and how bookings build up before arrival."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.functions.time import as_date, local_date
from staykit.schema import DEFAULT_ZONE

AMOUNT = "decimal(22,2)"
EXPORT_DAY = _dt.date(2025, 1, 1)
FEED_END = _dt.date(2026, 12, 1)


def _room_revenue() -> F.Column:
    return F.datediff("check_out_date", "check_in_date") * F.col("agreed_nightly_rate")


def outstanding_balance_by_arrival(bookings: DataFrame, payments: DataFrame, since=EXPORT_DAY) -> DataFrame:
    """Room revenue of confirmed bookings, captured payments and what is left to collect, per arrival week.

    Copies of a payment count once.  An overpaid booking owes nothing, but does not lower what others owe.
    """
    captured = (payments.where("payment_status = 'captured'").select("payment_id", "booking_id", "amount").distinct()
                .groupBy("booking_id").agg(F.sum("amount").alias("captured")))
    due = (bookings.where((F.col("booking_status") == "confirmed") & (F.col("check_in_date") >= F.lit(as_date(since))))
           .select("booking_id", "check_in_date", _room_revenue().cast(AMOUNT).alias("revenue"))
           .join(captured, "booking_id", "left").na.fill({"captured": 0}))
    owed = F.greatest(F.col("revenue") - F.col("captured"), F.lit(0))
    return (due.groupBy(F.trunc("check_in_date", "week").alias("arrival_week"))
            .agg(F.count("*").alias("bookings"), F.count_if(owed > 0).alias("unpaid_bookings"),
                 F.sum("revenue").cast(AMOUNT).alias("room_revenue"),
                 F.sum("captured").cast(AMOUNT).alias("captured_amount"),
                 F.sum(owed).cast(AMOUNT).alias("outstanding_amount")))


def booking_pace_by_stay_month(bookings: DataFrame, max_days: int = 365, data_end=FEED_END, tz=DEFAULT_ZONE) -> DataFrame:
    """Bookings and room revenue on the books per stay month, by days before arrival, beside the year before.

    A booking counts from the day it was made, at the latest its check-in day, until the day it was
    cancelled.  It therefore adds to the running totals at one number of days before arrival and
    leaves them at another; the totals are summed from these few changes per month and day.
    """
    status = F.lower(F.trim(F.coalesce("booking_status", F.lit(""))))
    ended = status.isin("cancelled", "no_show")
    stays = bookings.where("check_in_date is not null").select(
        F.trunc("check_in_date", "month").alias("stay_month"), _room_revenue().cast(AMOUNT).alias("revenue"),
        F.greatest(F.datediff("check_in_date", local_date(F.col("booked_at"), tz)), F.lit(0)).alias("added"),
        F.when(ended, F.datediff("check_in_date", local_date(F.col("cancelled_at"), tz))).alias("dropped"),
        (ended & F.col("cancelled_at").isNull()).alias("never"))
    # On the books at d days before arrival: dropped < d <= added.
    counted = stays.where("not never and (dropped is null or dropped < added)")
    changes = counted.select("stay_month", F.least("added", F.lit(max_days)).alias("days_before"), F.lit(1).alias("n"), "revenue").union(
        counted.where("dropped >= 0").select("stay_month", F.least("dropped", F.lit(max_days)), F.lit(-1), -F.col("revenue")))
    sums = changes.groupBy("stay_month", "days_before").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    grid = (stays.select("stay_month").distinct()
            .select("stay_month", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_before"))
            .where(F.date_sub(F.last_day("stay_month"), F.col("days_before")) < F.lit(as_date(data_end))))
    later = Window.partitionBy("stay_month").orderBy(F.desc("days_before"))
    pace = grid.join(sums, ["stay_month", "days_before"], "left").select(
        "stay_month", "days_before", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("bookings"),
        F.coalesce(F.sum("revenue").over(later), F.lit(0)).cast(AMOUNT).alias("room_revenue"))
    year_before = pace.select(F.add_months("stay_month", 12).alias("stay_month"), "days_before",
                              F.col("bookings").alias("prior_year_bookings"),
                              F.col("room_revenue").alias("prior_year_room_revenue"))
    return pace.join(year_before, ["stay_month", "days_before"], "left")
