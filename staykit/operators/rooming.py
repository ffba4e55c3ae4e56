"""Clearing double-booked rooms by moving the later bookings to free rooms of the same type."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from staykit.operators.front_desk import held_stays
from staykit.session import pin, send_code_with_tasks

send_code_with_tasks(__name__)

STAY = ["booked_at", "booking_id", "room_id", "check_in_date", "check_out_date"]


class RoomDiary:
    """The stays that hold one room; no two of them share a night."""

    def __init__(self):
        self.starts, self.ends = [], []

    def take(self, start, end) -> bool:
        """Hold the nights from ``start`` to the day before ``end`` if all of them are free."""
        at = bisect_left(self.starts, end)
        if at and self.ends[at - 1] > start:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def with_chain(stays: DataFrame, *place: str) -> DataFrame:
    """``stays`` with ``chain_start``, equal for stays of a place linked by shared nights.

    Stays of different chains share no night, so each chain can be settled
    alone.  Chains are found on the latest check-out per place and check-in
    day, of which there are few however many stays a place has.
    """
    days = stays.groupBy(*place, "check_in_date").agg(F.max("check_out_date").alias("latest_out"))
    by_day = Window.partitionBy(*place).orderBy("check_in_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.max("latest_out").over(earlier) <= F.col("check_in_date"), F.lit(True))
    starts = (days.withColumn("opened", F.when(opens, F.col("check_in_date")))
              .select(*place, "check_in_date", F.max("opened").over(by_day).alias("chain_start")))
    return stays.join(starts, [*place, "check_in_date"])


@F.pandas_udf(ArrayType(LongType()))
def _losers(chains: pd.Series) -> pd.Series:
    """Bookings of each chain, in order of booking, that find their room taken."""
    def settle(chain):
        diary = RoomDiary()
        return [s["booking_id"] for s in chain if not diary.take(s["check_in_date"], s["check_out_date"])]
    return chains.map(settle)


@F.pandas_udf(ArrayType(StructType().add("booking_id", LongType()).add("new_room_id", LongType())))
def _moves(chains: pd.Series, rooms: pd.Series, kept: pd.Series) -> pd.Series:
    """The first free room for each booking of a chain, in order of booking."""
    def settle(chain, room_ids, holders):
        diaries = {room: RoomDiary() for room in (room_ids if room_ids is not None else [])}
        for stay in holders if holders is not None else []:
            diaries[stay["room_id"]].take(stay["check_in_date"], stay["check_out_date"])
        return [{"booking_id": s["booking_id"],
                 "new_room_id": next((room for room, diary in diaries.items()
                                      if diary.take(s["check_in_date"], s["check_out_date"])), None)} for s in chain]
    return pd.Series([settle(*row) for row in zip(chains, rooms, kept)], dtype=object)


def resolve_double_bookings(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Bookings that lose their room, with the room they move to (null if none is free).

    The booking made first keeps the room.  Those that lose it then get, in
    the order in which they were made, the free active room with the lowest id
    of the same hotel and type.  A task settles one chain of stays linked by
    shared nights at a time, never a whole room or hotel.
    """
    stays = pin(held_stays(bookings).where("room_id is not null").select(*STAY))
    chains = (with_chain(stays, "room_id").groupBy("room_id", "chain_start")
              .agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct(*STAY))).alias("chain")).where("n > 1"))
    lost = pin(chains.select(F.explode(_losers("chain")).alias("booking_id")).join(stays, "booking_id"))

    place = ["property_id", "room_type_id"]
    kinds = rooms.select("room_id", *place)
    active = rooms.where("is_active").select("room_id", *place)
    moving = (with_chain(lost.join(kinds, "room_id"), *place).groupBy(*place, "chain_start")
              .agg(F.array_sort(F.collect_list(F.struct(*STAY))).alias("chain"), F.max("check_out_date").alias("chain_end")))
    # Stays meet the chains of their hotel and type month by month; a pair counts in the first month that both touch.
    def months(start, end):
        return F.explode(F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month"), F.expr("interval 1 month")))
    periods = moving.select(*place, "chain_start", "chain_end", months("chain_start", "chain_end").alias("month"))
    kept = (stays.join(lost.select("booking_id"), "booking_id", "left_anti").join(active, "room_id")
            .select(*place, "room_id", "check_in_date", "check_out_date", months("check_in_date", "check_out_date").alias("month")))
    holders = (kept.join(periods, [*place, "month"])
               .where((F.col("check_in_date") < F.col("chain_end")) & (F.col("check_out_date") > F.col("chain_start")))
               .where(F.col("month") == F.trunc(F.greatest("check_in_date", "chain_start"), "month"))
               .groupBy(*place, "chain_start")
               .agg(F.collect_list(F.struct("room_id", "check_in_date", "check_out_date")).alias("kept")))
    choices = active.groupBy(*place).agg(F.array_sort(F.collect_set("room_id")).alias("rooms"))
    moves = (moving.join(choices, place, "left").join(holders, [*place, "chain_start"], "left")
             .select(F.explode(_moves("chain", "rooms", "kept")).alias("m")).select("m.*"))
    return lost.select("booking_id", "room_id").join(moves, "booking_id", "left")
