"""How long bookings last before they are cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.functions.time import as_date, local_date
from staykit.operators.audit import APPLY_BOOKING_CHANGES_SQL
from staykit.operators.receivables import FEED_END
from staykit.schema import CANCELLED, DEFAULT_ZONE


def cancellation_curve(bookings: DataFrame, data_end=FEED_END, tz=DEFAULT_ZONE) -> DataFrame:
    """Share of bookings not yet cancelled by days since booking, per channel (the Kaplan-Meier estimate).

    A booking is followed until it is cancelled, or else until check-in or the end of the data.  Those still open
    count among the bookings at risk as long as they were followed, so recent ones do not make the channel look
    safer or riskier than it is.  Cancelled bookings without a time are left out.
    """
    cancelled = F.lower(F.trim(F.coalesce("booking_status", F.lit("")))) == CANCELLED
    last = F.when(cancelled, local_date(F.col("cancelled_at"), tz)).otherwise(F.least("check_in_date", F.lit(as_date(data_end))))
    length = F.greatest(F.datediff(last, local_date(F.col("booked_at"), tz)), F.lit(0))
    followed = bookings.select("booking_channel", last.alias("last"), length.alias("day"), cancelled.alias("cancelled")).where(
        "last is not null")
    ended = followed.groupBy("booking_channel", "day").agg(F.count("*").alias("n"), F.count_if("cancelled").alias("cancelled"))
    days = ended.groupBy("booking_channel").agg(F.max("day").alias("longest")).select(
        F.col("booking_channel").alias("channel"), F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("days_since_booking"))
    grid = days.join(ended, F.col("channel").eqNullSafe(F.col("booking_channel"))
                     & (F.col("days_since_booking") == F.col("day")), "left").na.fill(0, ["n", "cancelled"])
    by_day = Window.partitionBy("channel").orderBy("days_since_booking")
    still_there = Window.partitionBy("channel").orderBy(F.desc("days_since_booking"))
    at_risk = grid.withColumn("at_risk", F.sum("n").over(still_there))
    kept = F.when(F.col("cancelled") == F.col("at_risk"), F.lit(float("-inf"))).otherwise(
        F.log1p(-F.col("cancelled") / F.col("at_risk")))
    return at_risk.select(F.col("channel").alias("booking_channel"), "days_since_booking", "at_risk", "cancelled",
                          F.exp(F.sum(kept).over(by_day)).alias("kept_share"))


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

CANCELLATION_CURVE_SQL = f"""
WITH merged AS ({APPLY_BOOKING_CHANGES_SQL}),
f AS (
  SELECT booking_channel, lower(trim(booking_status)) = 'cancelled' AS gone, CAST(booked_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS d0,
         CASE WHEN lower(trim(booking_status)) = 'cancelled' THEN CAST(cancelled_at AT TIME ZONE 'Europe/Amsterdam' AS DATE)
              ELSE least(check_in_date, DATE '2026-12-01') END AS d1 FROM merged),
b AS (SELECT coalesce(booking_channel, '(none)') AS channel, gone, greatest(d1 - d0, 0) AS len FROM f WHERE d1 IS NOT NULL),
grid AS (SELECT channel, unnest(range(0, max(len) + 1)) AS day FROM b GROUP BY channel),
counts AS (
  SELECT g.channel, g.day, count(*) FILTER (b.len >= g.day) AS at_risk, count(*) FILTER (b.len = g.day AND gone) AS cancelled
  FROM grid g JOIN b ON b.channel = g.channel GROUP BY g.channel, g.day)
SELECT nullif(channel, '(none)') AS booking_channel, CAST(day AS INTEGER) AS days_since_booking, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY channel ORDER BY day) AS kept_share
FROM counts
"""
