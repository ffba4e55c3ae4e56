"""Daily work of the hotels: arrivals, departures and guests in house."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.schema import INACTIVE_STATUSES


def held_stays(bookings: DataFrame) -> DataFrame:
    """Bookings of at least one night that are not called off, whatever the case and outer spaces of their status."""
    status = F.lower(F.trim(F.coalesce("booking_status", F.lit(""))))
    return bookings.where(~status.isin(*INACTIVE_STATUSES) & (F.col("check_out_date") > F.col("check_in_date")))


def daily_house_count(calendar: DataFrame, properties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each hotel's arrivals, departures, occupied rooms and guests on every day of ``calendar``.

    A stay adds to the house on its check-in day and leaves it on its
    check-out day, so the guests in house are a running sum over the hotel's
    days and no stay is spread over its nights.  ``calendar`` has one row per
    day without gaps; what happened before its first day only carries over.
    """
    guests = F.coalesce(F.col("adults_count").cast("long"), F.lit(0)) + F.coalesce(F.col("children_count").cast("long"), F.lit(0))
    moves = held_stays(bookings).select("property_id", F.explode(F.array(
        F.struct(F.col("check_in_date").alias("date_day"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures"),
                 guests.alias("guests")),
        F.struct(F.col("check_out_date").alias("date_day"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures"),
                 (-guests).alias("guests")))).alias("m")).select("property_id", "m.*")
    span = calendar.agg(F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"))
    first_day, last_day = span.first()
    before = F.date_sub(F.lit(first_day), 1)
    daily = (moves.where(F.col("date_day") <= F.lit(last_day))
             .groupBy("property_id", F.greatest("date_day", before).alias("date_day"))
             .agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"), F.sum("guests").alias("guests")))
    grid = properties.select("property_id", F.explode(F.sequence(before, F.lit(last_day))).alias("date_day"))
    so_far = Window.partitionBy("property_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    counted = (grid.join(daily, ["property_id", "date_day"], "left").na.fill(0, ["arrivals", "departures", "guests"])
               .select("property_id", "date_day", "arrivals", "departures",
                       F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("rooms_in_house"),
                       F.sum("guests").over(so_far).alias("guests_in_house")))
    return calendar.join(counted, "date_day").select(
        "date_day", "property_id", *[c for c in calendar.columns if c != "date_day"],
        "arrivals", "departures", "rooms_in_house", "guests_in_house")


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

def daily_house_count_sql(current_bookings: str) -> str:
    """The same table for 2023 to 2026, from a statement that gives the current bookings."""
    return f"""
WITH current_bookings AS ({current_bookings}),
stays AS (SELECT * FROM current_bookings
          WHERE check_out_date > check_in_date AND lower(trim(booking_status)) NOT IN ('cancelled', 'no_show')),
days AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
arr AS (SELECT property_id, check_in_date AS date_day, count(*) AS n FROM stays GROUP BY ALL),
dep AS (SELECT property_id, check_out_date AS date_day, count(*) AS n FROM stays GROUP BY ALL),
house AS (SELECT property_id, date_day, count(*) AS n, sum(adults_count + children_count) AS guests
          FROM stays JOIN days ON date_day >= check_in_date AND date_day < check_out_date GROUP BY ALL)
SELECT date_day, p.property_id, year(date_day) AS calendar_year, quarter(date_day) AS calendar_quarter,
       month(date_day) AS calendar_month, monthname(date_day) AS month_name, weekofyear(date_day) AS week_of_year,
       isodow(date_day) AS day_of_week, isodow(date_day) > 5 AS is_weekend, COALESCE(arr.n, 0) AS arrivals,
       COALESCE(dep.n, 0) AS departures, COALESCE(house.n, 0) AS rooms_in_house, CAST(COALESCE(guests, 0) AS BIGINT) AS guests_in_house
FROM hotel_properties p CROSS JOIN days LEFT JOIN arr USING (property_id, date_day)
LEFT JOIN dep USING (property_id, date_day) LEFT JOIN house USING (property_id, date_day)
"""
