"""Keep the daily hotel performance table current while booking changes stream in.

The booking snapshot is the stream's first input, read once, and the change feed its
second.  A booking's latest version is the one that counts, as in
:func:`staykit.operators.audit.apply_booking_changes`: the snapshot at its ``updated_at``,
winning ties, and each change at its ``changed_at``.  When a micro-batch changes the latest version of a
booking, the nights of the old one are taken away and those of the new one added, so
late and re-delivered rows do no harm.

A batch writes only the hotel days that it changes, as differences.  With the room
inventory, their sums are the daily table of the merged bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.money import kpi_measures
from staykit.functions.time import as_date
from staykit.operators import model
from staykit.schema import COMPLETED, DAILY_MONEY
from staykit.session import scratch_path
from staykit.sources.tables import read_stream
from staykit.streaming.batches import BatchTable, booking_versions, run_batches

STAY = ["property_id", "booking_status", "check_in_date", "check_out_date", "agreed_nightly_rate"]
DIFFERENCES_SCHEMA = "property_id long, date_day date, nights long, revenue decimal(22,2)"

# A stored booking comes after every change of the same instant, and one without a time after all changes.
_LAST_ID = (1 << 63) - 1
_LAST_TIME = "timestamp '9999-12-31 00:00:00'"


def stay_differences(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Completed stays that a micro-batch adds (``sign`` 1) or takes away (-1); both inputs are streams."""
    stored = bookings.select("booking_id", F.coalesce("updated_at", F.expr(_LAST_TIME)).alias("changed_at"),
                             F.lit(_LAST_ID).alias("change_id"), F.lit(None).cast("timestamp").alias("received_at"), *STAY)
    feed = changes.where("changed_at is not null").select("booking_id", "changed_at", "change_id", "received_at", *STAY)

    def latest(versions: str, sign: int) -> Column:
        last = F.get(F.col(versions), F.size(versions) - 1)
        return F.struct(*[last[c].alias(c) for c in STAY], F.lit(sign).alias("sign"))

    versions = booking_versions(stored.union(feed), STAY)
    stays = (versions.select(latest("before", -1).alias("old"), latest("after", 1).alias("new"))
             .where(~F.col("old").dropFields("sign").eqNullSafe(F.col("new").dropFields("sign")))
             .select(F.explode(F.array("old", "new")).alias("stay")).select("stay.*"))
    return stays.where((F.col("booking_status") == COMPLETED) & (F.col("check_out_date") > F.col("check_in_date")))


def day_differences(stays: DataFrame, start, end) -> DataFrame:
    """Nights and revenue that signed stays add per hotel and day of the calendar."""
    start, end = F.lit(as_date(start)), F.lit(as_date(end))
    # sequence() would count backwards for a stay outside the calendar.
    inside = stays.where((F.col("check_out_date") > start) & (F.col("check_in_date") <= end))
    days = F.sequence(F.greatest("check_in_date", start), F.least(F.date_sub("check_out_date", 1), end))
    return (inside.select("property_id", "sign", "agreed_nightly_rate", F.explode(days).alias("date_day"))
            .groupBy("property_id", "date_day")
            .agg(F.sum("sign").alias("nights"),
                 F.sum(F.col("sign") * F.col("agreed_nightly_rate")).cast("decimal(22,2)").alias("revenue"))
            .where("nights <> 0 or revenue <> 0"))


def daily_table(properties: DataFrame, rooms: DataFrame, differences: DataFrame, start, end) -> DataFrame:
    """The daily table of all hotels with rooms, from the summed differences of each day."""
    empty = (model.property_inventory(rooms).join(properties.select("property_id"), "property_id")
             .select("*", F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date_day")))
    sums = differences.groupBy("property_id", "date_day").agg(F.sum("nights").alias("nights"),
                                                              F.sum("revenue").alias("revenue"))
    days = empty.join(sums, ["property_id", "date_day"], "left").select(
        "date_day", "property_id", "available_room_nights",
        F.coalesce("nights", F.lit(0)).cast("long").alias("occupied_room_nights"),
        F.coalesce("revenue", F.lit(0)).cast(DAILY_MONEY).alias("gross_room_revenue"))
    return days.select("*", *kpi_measures(F.col("gross_room_revenue"), F.col("occupied_room_nights"),
                                          F.col("available_room_nights"), money_precision=14))


def stream_daily_performance(spark: SparkSession, feed_path: str, bookings_path: str, work_root: str,
                             properties: DataFrame, rooms: DataFrame, max_files_per_trigger: int | None = None,
                             start=model.CALENDAR_START, end=model.CALENDAR_END) -> DataFrame:
    """Run (or resume) the daily-performance stream; write and return the current daily table."""
    table = BatchTable(spark, f"{work_root}/daily_differences", DIFFERENCES_SCHEMA)
    stays = stay_differences(read_stream(spark, bookings_path, "bookings", max_files_per_trigger),
                             read_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger))
    run_batches(stays, lambda batch, batch_id: table.add(day_differences(batch, start, end), batch_id),
                f"{work_root}/_checkpoints/daily")
    path = scratch_path(spark, "daily-performance")
    daily_table(properties, rooms, table.read(), start, end).write.parquet(path)
    return spark.read.parquet(path)
