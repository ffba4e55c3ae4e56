"""Nightly rates beside the last one sold, and beside the usual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.functions.money import exact_ratio
from staykit.functions.sql_text import ratio
from staykit.schema import INACTIVE_STATUSES

# Rates more than so many spreads from the usual one are reported.
FAR_RATE = 5
LEAST_SPREAD = 0.05
# The standard deviation of normal values, as a multiple of their median distance from the median.
NORMAL_SPREAD = 1.4826

MARKET = ["property_id", "room_type_id", "currency_code", "stay_month"]


def rate_against_last_sale(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each booking's rate beside that of the last one made before it for the same room type and stay month.

    Only sales strictly before the booking count; of those made at one instant, the greatest ``booking_id`` does.
    The sales of a market are gone through a booking month at a time, each starting from the last sale of the
    months before, so a busy hotel is spread over many tasks.  Bookings of unknown rooms are left out.
    """
    sales = (bookings.join(rooms.select("room_id", "room_type_id").dropDuplicates(["room_id"]), "room_id")
             .select("booking_id", "property_id", "room_type_id", "currency_code", F.trunc("check_in_date", "month").alias("stay_month"),
                     F.date_trunc("month", "booked_at").alias("booked_month"), F.unix_micros("booked_at").alias("at"), "agreed_nightly_rate"))
    sale = F.struct("at", "booking_id", "agreed_nightly_rate")
    before = Window.partitionBy(*MARKET, "booked_month").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*MARKET).orderBy("booked_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (sales.groupBy(*MARKET, "booked_month").agg(F.max(sale).alias("last"))
              .select(*[F.col(c).alias(f"_{c}") for c in (*MARKET, "booked_month")], F.max("last").over(earlier).alias("carried")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*MARKET, "booked_month")]
    found = (sales.withColumn("near", F.max(sale).over(before)).join(months, same)
             .withColumn("last", F.coalesce("near", "carried")))
    rate, last = F.col("agreed_nightly_rate"), F.col("last.agreed_nightly_rate")
    return found.select("booking_id", rate, F.col("last.booking_id").alias("last_booking_id"), last.alias("last_nightly_rate"),
                        exact_ratio(100 * (rate - last), last, 2, 18, num_scale=2, den_scale=2).alias("rate_change_pct"))


def room_rate_outliers(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Bookings whose nightly rate is far from the usual one of their room type, stay month and currency, with what that costs.

    The usual rate is the median, and a rate is far from it by more than ``FAR_RATE`` spreads.  The spread is the median
    distance from the usual rate, scaled to a standard deviation, but at least ``LEAST_SPREAD`` of the usual rate, so that
    months with one fixed price don't report every discount.  ``lost_revenue`` is negative for rates that are too high.
    Called-off bookings, stays without a night and rooms that are not in ``rooms`` take no part.

    Medians come from counts per rate, of which there are few however many bookings a month has.
    """
    month = F.trunc("check_in_date", "month").alias("stay_month")
    rates = (bookings.where(~F.col("booking_status").isin(*INACTIVE_STATUSES) & (F.col("check_out_date") > F.col("check_in_date")))
             .join(rooms.select("room_id", "room_type_id"), "room_id")
             .select("booking_id", "room_type_id", month, F.upper("currency_code").alias("currency_code"), "agreed_nightly_rate",
                     F.col("agreed_nightly_rate").cast("double").alias("rate"),
                     F.datediff("check_out_date", "check_in_date").alias("n_nights")))
    group = ["room_type_id", "stay_month", "currency_code"]
    counts = rates.where("rate is not null").groupBy(*group, "rate").agg(F.count("*").alias("n"))
    usual = counts.groupBy(*group).agg(F.percentile("rate", 0.5, F.col("n")).alias("usual_rate"))
    distance = F.abs(F.col("rate") - F.col("usual_rate"))
    spreads = (counts.join(usual, group).groupBy(*group, "usual_rate")
               .agg((F.percentile(distance, 0.5, F.col("n")) * NORMAL_SPREAD).alias("spread"))
               .withColumn("spread", F.greatest("spread", F.col("usual_rate") * LEAST_SPREAD)))
    return (rates.join(spreads, group).where(distance > F.col("spread") * FAR_RATE)
            .select("booking_id", *group, "agreed_nightly_rate", "usual_rate", "spread",
                    ((F.col("usual_rate") - F.col("rate")) * F.col("n_nights")).alias("lost_revenue")))


# --- SQL twins (DuckDB), used as independent checks of the functions above --------------

RATE_AGAINST_LAST_SALE_SQL = f"""
WITH s AS (
  SELECT b.booking_id, b.property_id, r.room_type_id, b.currency_code AS cur, date_trunc('month', b.check_in_date) AS m, b.booked_at,
         b.agreed_nightly_rate FROM bookings b JOIN rooms r ON r.room_id = b.room_id),
p AS (
  SELECT a.booking_id, a.agreed_nightly_rate, l.booking_id AS last_booking_id, l.agreed_nightly_rate AS last_nightly_rate,
         row_number() OVER (PARTITION BY a.booking_id ORDER BY l.booked_at DESC NULLS LAST, l.booking_id DESC) AS n
  FROM s a LEFT JOIN s l ON l.property_id = a.property_id AND l.room_type_id = a.room_type_id AND l.cur = a.cur AND l.m = a.m
   AND l.booked_at < a.booked_at)
SELECT booking_id, agreed_nightly_rate, last_booking_id, last_nightly_rate, CASE WHEN last_nightly_rate <> 0 THEN
       {ratio("100 * (agreed_nightly_rate - last_nightly_rate) * 100", "last_nightly_rate * 100", 2, 0, "DECIMAL(18,2)")} END AS rate_change_pct
FROM p WHERE n = 1
"""

ROOM_RATE_OUTLIERS_SQL = """
WITH rates AS (
  SELECT booking_id, room_type_id, CAST(date_trunc('month', check_in_date) AS DATE) AS stay_month, upper(currency_code) AS currency_code, agreed_nightly_rate,
         CAST(agreed_nightly_rate AS DOUBLE) AS rate, check_out_date - check_in_date AS n_nights
  FROM bookings JOIN rooms USING (room_id)
  WHERE booking_status NOT IN ('cancelled', 'no_show') AND check_out_date > check_in_date),
usual AS (SELECT room_type_id, stay_month, currency_code, median(rate) AS usual_rate FROM rates GROUP BY ALL),
spreads AS (SELECT room_type_id, stay_month, currency_code, usual_rate, greatest(median(abs(rate - usual_rate)) * 1.4826, usual_rate * 0.05) AS spread
            FROM rates JOIN usual USING (room_type_id, stay_month, currency_code) GROUP BY room_type_id, stay_month, currency_code, usual_rate)
SELECT booking_id, room_type_id, stay_month, currency_code, agreed_nightly_rate, usual_rate, spread, (usual_rate - rate) * n_nights AS lost_revenue
FROM rates JOIN spreads USING (room_type_id, stay_month, currency_code) WHERE abs(rate - usual_rate) > spread * 5
"""
