"""Bookings that a guest makes in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.operators.audit import APPLY_BOOKING_CHANGES_SQL

# Two bookings belong together when less than 30 minutes lie between them; times have microseconds.
GAP = "1799 seconds 999999 microseconds"


def booking_parties(bookings: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per party: bookings of one guest at one hotel, each made within ``gap`` of the one before.

    Bookings without ``guest_id`` are parties of their own.  A party is named by its first booking.
    """
    alone = F.when(F.col("guest_id").isNull(), F.col("booking_id")).alias("alone")
    revenue = F.datediff("check_out_date", "check_in_date") * F.col("agreed_nightly_rate")
    return (bookings.groupBy("guest_id", "property_id", alone, F.session_window("booked_at", gap))
            .agg(F.min(F.struct("booked_at", "booking_id")).alias("first"), F.max("booked_at").alias("last_booked_at"),
                 F.count("*").alias("bookings"), F.sum((F.col("adults_count") + F.col("children_count")).cast("long")).alias("guests"),
                 F.sum(revenue).cast("decimal(22,2)").alias("room_revenue"))
            .select(F.col("first.booking_id").alias("first_booking_id"), "guest_id", "property_id",
                    F.col("first.booked_at").alias("first_booked_at"), "last_booked_at", "bookings", "guests", "room_revenue"))


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

BOOKING_PARTIES_SQL = f"""
WITH merged AS ({APPLY_BOOKING_CHANGES_SQL}),
k AS (SELECT *, CASE WHEN guest_id IS NULL THEN booking_id END AS alone FROM merged),
s AS (SELECT *, CASE WHEN booked_at - lag(booked_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM k
      WINDOW w AS (PARTITION BY guest_id, property_id, alone ORDER BY booked_at, booking_id)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY guest_id, property_id, alone ORDER BY booked_at, booking_id) AS party FROM s)
SELECT arg_min(booking_id, (booked_at, booking_id)) AS first_booking_id, guest_id, property_id, min(booked_at) AS first_booked_at,
       max(booked_at) AS last_booked_at, count(*) AS bookings, CAST(sum(adults_count + children_count) AS BIGINT) AS guests,
       CAST(sum((check_out_date - check_in_date) * agreed_nightly_rate) AS DECIMAL(22,2)) AS room_revenue
FROM p GROUP BY guest_id, property_id, alone, party
"""
