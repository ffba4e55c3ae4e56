"""Rooms still free for every arrival day and length of stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.schema import INACTIVE_STATUSES

LONGEST_STAY = 7


def rooms_on_sale(properties: DataFrame, room_types: DataFrame, rooms: DataFrame) -> DataFrame:
    """Active rooms of a sellable type in an active hotel."""
    return (rooms.where("is_active").select("room_id", "property_id", "room_type_id")
            .join(room_types.where("is_sellable").select("property_id", "room_type_id"), ["property_id", "room_type_id"], "left_semi")
            .join(properties.where("is_active").select("property_id"), "property_id", "left_semi"))


def free_gaps(rooms: DataFrame, bookings: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """The stretches of free nights of each room between ``start`` and ``end``: ``gap_start`` up to, not including, ``gap_end``.

    Stays are reduced to the latest check-out per room and check-in day first, so a room has at most one row
    for each day of the period, however many bookings name it.
    """
    stays = (bookings.where(~F.coalesce("booking_status", F.lit("")).isin(*INACTIVE_STATUSES)
                            & (F.col("check_out_date") > F.col("check_in_date"))
                            & (F.col("check_out_date") > F.lit(start)) & (F.col("check_in_date") < F.lit(end)))
             .groupBy("room_id", F.greatest("check_in_date", F.lit(start)).alias("taken_from"))
             .agg(F.max("check_out_date").alias("taken_to")))
    closing = rooms.select("*", F.lit(end).alias("taken_from"), F.lit(end).alias("taken_to"))
    by_day = Window.partitionBy("room_id").orderBy("taken_from").rowsBetween(Window.unboundedPreceding, -1)
    return (stays.join(rooms, "room_id").unionByName(closing)
            .withColumn("gap_start", F.coalesce(F.max("taken_to").over(by_day), F.lit(start)))
            .where(F.col("gap_start") < F.col("taken_from"))
            .select(*rooms.columns, "gap_start", F.col("taken_from").alias("gap_end")))


def rooms_free_for_stay(properties: DataFrame, room_types: DataFrame, rooms: DataFrame, bookings: DataFrame,
                        first_arrival: _dt.date, last_arrival: _dt.date) -> DataFrame:
    """Rooms of each hotel and type that are free on all nights of a stay, for stays of up to ``LONGEST_STAY`` nights.

    A stay fits into a gap if it begins on one of the gap's days early enough, so each gap adds one room on the first
    such day and takes it away after the last.  The counts are running sums of those steps; neither stays nor gaps are
    spread over their nights, and the result has a row for each day and length even if no room is free.
    """
    on_sale = rooms_on_sale(properties, room_types, rooms)
    place, first, last = ["property_id", "room_type_id"], F.lit(first_arrival), F.lit(last_arrival)
    lengths = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_STAY))).alias("nights")
    fits_until = F.least(F.date_sub("gap_end", F.col("nights")), last)
    steps = (free_gaps(on_sale, bookings, first_arrival, last_arrival + _dt.timedelta(days=LONGEST_STAY))
             .select("*", lengths).where(F.col("gap_start") <= fits_until)
             .select(*place, "nights", F.explode(F.array(
                 F.struct(F.col("gap_start").alias("arrival_date"), F.lit(1).alias("step")),
                 F.struct(F.date_add(fits_until, 1).alias("arrival_date"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy(*place, "nights", "s.arrival_date").agg(F.sum("s.step").alias("step")))
    grid = (on_sale.groupBy(*place).agg(F.count("*").alias("rooms_on_sale"))
            .select("*", F.explode(F.sequence(first, last)).alias("arrival_date")).select("*", lengths))
    so_far = Window.partitionBy(*place, "nights").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(steps, [*place, "arrival_date", "nights"], "left")
            .withColumn("free_rooms", F.sum(F.coalesce("step", F.lit(0))).over(so_far))
            .select(*place, "arrival_date", "nights", "rooms_on_sale", "free_rooms"))


# --- SQL twin (DuckDB), which looks at every room on every day ---------------------------------

ROOMS_FREE_FOR_STAY_SQL = """
WITH on_sale AS (
  SELECT room_id, property_id, room_type_id FROM rooms WHERE is_active
    AND property_id IN (SELECT property_id FROM hotel_properties WHERE is_active)
    AND (property_id, room_type_id) IN (SELECT (property_id, room_type_id) FROM room_types WHERE is_sellable)),
arrivals AS (SELECT CAST(d AS DATE) AS arrival_date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
next_taken AS (  -- nights from arrival to the first night on which the room is taken
  SELECT room_id, arrival_date, min(greatest(check_in_date - arrival_date, 0)) AS free_nights
  FROM bookings JOIN arrivals ON check_in_date < arrival_date + 7 AND check_out_date > arrival_date
  WHERE COALESCE(booking_status, '') NOT IN ('cancelled', 'no_show') AND check_out_date > check_in_date GROUP BY ALL)
SELECT property_id, room_type_id, arrival_date, CAST(nights AS INTEGER) AS nights, count(*) AS rooms_on_sale,
       count(*) FILTER (COALESCE(free_nights, 7) >= nights) AS free_rooms
FROM on_sale CROSS JOIN arrivals CROSS JOIN range(1, 8) n(nights) LEFT JOIN next_taken USING (room_id, arrival_date)
GROUP BY ALL
"""
