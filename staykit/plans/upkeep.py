"""Jobs that keep stored tables in order: repairs, merged profiles, moved rooms, history and calendar.

Each job reads its input, writes what it changed as a new version of the store
and returns its result.  A run that stops leaves the published version as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.time import instant_literal
from staykit.operators import active_guests, front_desk, identity, knowledge, model, privacy, repair, rooming, versions
from staykit.plans.store import TableStore
from staykit.session import pin


# Accounts with a larger share of all bookings than one in so many are joined apart from the others.
LARGE_ACCOUNTS = 10_000


def write_booking_versions(spark: SparkSession, store_root: str, bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Write the version history of all bookings; return it."""
    store = TableStore(spark, store_root)
    version = store.write_version({"booking_versions": versions.booking_versions(bookings, changes)},
                                  keep_from=store.current_version())
    return store.read("booking_versions", version)


def write_knowledge_periods(spark: SparkSession, store_root: str, changes: DataFrame) -> DataFrame:
    """Write what was known about all bookings and when; return it."""
    store = TableStore(spark, store_root)
    version = store.write_version({"booking_knowledge": knowledge.booking_knowledge_periods(changes)},
                                  keep_from=store.current_version())
    return store.read("booking_knowledge", version)


def write_guest_days(spark: SparkSession, store_root: str, bookings: DataFrame) -> DataFrame:
    """Write one guest summary for each day that ``bookings`` cover; return all stored days.

    A day that was stored before is replaced, so ``bookings`` holds whole days, and loading one again changes nothing.
    """
    store = TableStore(spark, store_root)
    days, current = active_guests.guest_days(bookings), store.current_version()
    if current:
        days = store.read("guest_days", current).join(bookings.select(
            F.col("check_in_date").alias("date_day")).distinct(), "date_day", "left_anti").unionByName(days)
    version = store.write_version({"guest_days": days}, keep_from=current)
    return store.read("guest_days", version)


def extend_calendar(spark: SparkSession, store_root: str, start=model.CALENDAR_START, end=model.CALENDAR_END) -> DataFrame:
    """Add the days from ``start`` to ``end`` that the stored date dimension lacks; return those days."""
    store = TableStore(spark, store_root)
    days = model.dim_date(spark, start, end)
    stored = store.read_log("dim_date", days.schema)
    store.append("dim_date", days.join(stored.select("date_day"), "date_day", "left_anti").coalesce(1))
    return store.read_log("dim_date", days.schema).where(F.col("date_day").between(F.lit(start), F.lit(end)))


def daily_house_count(spark: SparkSession, store_root: str, properties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each hotel's daily house count on the stored date dimension, extended first where days are missing."""
    return front_desk.daily_house_count(extend_calendar(spark, store_root), properties, bookings)


def _with_guest_value(bookings: DataFrame, values: DataFrame) -> DataFrame:
    """``bookings`` with the column ``_new`` that ``values`` holds for their guest, null if none.

    Guests with more than one in ``LARGE_ACCOUNTS`` of all bookings, of whom there are fewer than that, are sent to
    every task.  Their bookings, and those without a guest, are spread over the tasks of the join that serves the others.
    """
    counts = bookings.where("guest_id is not null").groupBy("guest_id").agg(F.count("*").alias("n"))
    total = bookings.count()
    large = pin(counts.where(F.col("n") * LARGE_ACCOUNTS > total).join(values, "guest_id", "left")
                .select("guest_id", F.col("_new").alias("_large"), F.lit(True).alias("_is_large")))
    spread = F.when(F.col("_is_large") | F.col("guest_id").isNull(), F.xxhash64("booking_id")).otherwise(F.lit(None))
    return (bookings.join(F.broadcast(large), "guest_id", "left").withColumn("_spread", F.coalesce(spread, F.lit(0)))
            .join(values.withColumn("_spread", F.lit(0).cast("long")), ["guest_id", "_spread"], "left")
            .withColumn("_new", F.coalesce("_large", "_new")).drop("_large", "_is_large", "_spread"))


def _moved(bookings: DataFrame, column: str, now, columns: list[str]) -> DataFrame:
    """``bookings`` with ``column`` replaced where ``_new`` has a value, stamping the rows moved."""
    new = F.col("_new")
    return bookings.withColumns({
        column: F.coalesce(new, F.col(column)),
        "updated_at": F.when(new.isNotNull(), instant_literal(now)).otherwise(F.col("updated_at"))}).select(*columns)


def merge_duplicate_guests(spark: SparkSession, store_root: str, guests: DataFrame, bookings: DataFrame, now) -> DataFrame:
    """Write one profile per person, and the bookings under the profile that remains; return the profiles."""
    store = TableStore(spark, store_root)
    clusters = pin(identity.guest_identity_clusters(guests))
    moves = _with_guest_value(bookings, clusters.where("guest_id <> cluster_id").select("guest_id", F.col("cluster_id").alias("_new")))
    version = store.write_version({"guests": identity.merge_guests(guests, clusters, bookings, now),
                                   "bookings": _moved(moves, "guest_id", now, bookings.columns)}, keep_from=store.current_version())
    return store.read("guests", version)


def erase_inactive_guests(spark: SparkSession, store_root: str, guests: DataFrame, bookings: DataFrame, changes: DataFrame,
                          since, now) -> DataFrame:
    """Write guests who had no stay from ``since`` on without personal data, and their bookings without free text; return all guests."""
    store = TableStore(spark, store_root)
    stays = bookings.select("guest_id", "check_out_date").unionByName(changes.select("guest_id", "check_out_date"))
    inactive = pin(privacy.inactive_guests(guests, stays, since))
    marked = _with_guest_value(bookings, inactive.withColumn("_new", F.lit(True)))
    version = store.write_version({
        "guests": privacy.erase_profiles(guests, inactive, now),
        "bookings": privacy.erase_free_text(marked, F.col("_new").isNotNull(), now).select(*bookings.columns)},
        keep_from=store.current_version())
    return store.read("guests", version)


def resolve_double_bookings(spark: SparkSession, store_root: str, bookings: DataFrame, rooms: DataFrame, now) -> DataFrame:
    """Write the bookings with double-booked rooms cleared; return the bookings that lost their room."""
    store = TableStore(spark, store_root)
    lost = pin(rooming.resolve_double_bookings(bookings, rooms))
    moves = lost.where("new_room_id is not null").select("booking_id", F.col("new_room_id").alias("_new"))
    store.write_version({"bookings": _moved(bookings.join(moves, "booking_id", "left"), "room_id", now, bookings.columns)}, keep_from=store.current_version())
    return lost


def standardise_tables(spark: SparkSession, store_root: str, tables: dict[str, DataFrame], now) -> DataFrame:
    """Write the tables with repaired codes and list values; return the values replaced."""
    store = TableStore(spark, store_root)
    store.write_version({name: repair.standardise(name, rows, now) for name, rows in tables.items()},
                        keep_from=store.current_version())
    return reduce(DataFrame.unionByName, [repair.replaced_values(name, rows) for name, rows in tables.items()])
