"""Jobs that read tables, validate or derive, and write to a :class:`TableStore`.

Each job returns a DataFrame read back from what it wrote (or its report), so
callers see the stored result rather than a re-computation of it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.keys import whole_match
from staykit.functions.time import instant_literal
from staykit.operators import audit, derive, load, model
from staykit.operators import rules as R
from staykit.plans.store import TableStore, new_version
from staykit.plans.validation import RULES, accepted, judge, mark, validate, verdict_number, verdict_rules
from staykit.session import pin
from staykit.schema import (
    BOOKING_CHANNELS,
    BOOKING_REFERENCE_PATTERN,
    BOOKING_STATUSES,
    CORE_TABLES,
    CURRENCY_PATTERN,
    SCHEMAS,
)
from staykit.sources.tables import read_table

MASTER_TABLES = ("hotel_properties", "room_types", "rooms", "guests")


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _counts(verdicts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, judged in verdicts.items():
        row = judged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum(F.when(F.size(RULES) == 0, 1).otherwise(0)).cast("long").alias("rows_loaded"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded",
                 (F.col("rows_read") - F.col("rows_loaded")).alias("rows_quarantined"))
        out = row if out is None else out.unionByName(row)
    return out


def _quarantine_rows(judged: DataFrame, run_at) -> DataFrame:
    return (judged.filter(F.size(RULES) > 0)
            .withColumn("rules", F.array_sort(F.col(RULES))).drop(RULES)
            .withColumn("quarantined_at", instant_literal(run_at)))


# --- loading the core tables -----------------------------------------------------

def _write_judged(store: TableStore, version: str, tables: dict[str, DataFrame], masters: dict[str, DataFrame] | None,
                  now) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Judge and write each table once, in a folder for each verdict; set the rejected rows aside.

    Returns the written rows with their broken rules, and the folders of the accepted ones.
    """
    paths: dict[str, str] = {}

    def keep(table: str, judged: DataFrame) -> DataFrame:
        columns, accepted_row = judged.columns, F.size(RULES) == 0
        derived = load.stay_columns() if table == "bookings" else {}
        rows = judged.withColumns({**{name: F.when(accepted_row, value) for name, value in derived.items()},
                                   "verdict": verdict_number(table)}).drop(RULES)
        path = store.write_table(version, table, rows, ["verdict"])
        written = store.spark.read.schema(rows.schema).parquet(path).withColumn(RULES, verdict_rules(table, "verdict"))
        paths[table] = f"{path}/verdict=0"
        if written.where("verdict = 0").limit(1).count() == 0:
            rows.drop("verdict").limit(0).write.mode("append").parquet(paths[table])
        store.quarantine(table, _quarantine_rows(written.where("verdict <> 0").select(*columns), now))
        return written.drop("verdict")

    return validate(tables, masters, keep), paths


def load_core_tables(spark: SparkSession, raw_root: str, store_root: str, now=None) -> DataFrame:
    """Load the six raw tables, validate every rule, write a new core version.

    Accepted rows are written as the core tables (bookings with stay nights
    and room revenue added); rejected rows go to quarantine with the sorted
    list of rules they broke.  The version is published only after every
    table is written.  The result has one row per table with rows read,
    loaded and quarantined.  Re-running on the same input writes identical
    tables.
    """
    now = now or _utc_now()
    raw = {t: read_table(spark, raw_root, t) for t in CORE_TABLES}
    store, version = TableStore(spark, store_root), new_version()
    verdicts, paths = _write_judged(store, version, raw, None, now)
    store.publish(version, paths)
    return _counts(verdicts)


def refresh_bookings_and_payments(spark: SparkSession, store_root: str, bookings: DataFrame,
                                  payments: DataFrame, now=None) -> DataFrame:
    """Replace bookings, payments and status history together, keeping master data.

    The new bookings and payments are validated against the published master
    tables; accepted rows, and a history restarted with one row per booking,
    are written as a new version that points at the unchanged master tables.
    Readers keep seeing the old version until the new one is published.
    """
    now = now or _utc_now()
    store = TableStore(spark, store_root)
    previous = store.current_version()
    if previous is None:
        raise ValueError(f"{store_root} has no published version with master data")
    masters = {t: store.read(t, previous) for t in MASTER_TABLES}
    version = new_version()
    verdicts, paths = _write_judged(store, version, {"bookings": bookings, "payments": payments}, masters, now)
    history = accepted(verdicts["bookings"]).select(
        "booking_id", F.lit(None).cast("string").alias("previous_status"),
        F.col("booking_status").alias("new_status"), instant_literal(now).alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), F.lit("system").alias("change_source"),
        F.lit(None).cast("string").alias("change_reason"))
    paths["booking_status_history"] = store.write_table(version, "booking_status_history", history)
    store.publish(version, paths, keep_from=previous)
    out = None
    for t in ("bookings", "payments", "booking_status_history"):
        row = store.read(t, version).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(t).alias("table_name"), "rows_written")
        out = row if out is None else out.unionByName(row)
    return out


# --- checked appends -------------------------------------------------------------

def checked_append(store: TableStore, table: str, batch: DataFrame, parents: dict[str, DataFrame], on_error: str = "reject",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Append ``batch`` to a stored table only if it keeps every rule of the table; return the rows that do not.

    Keys are judged over stored and incoming rows together, and every incoming row involved fails.
    ``on_error='reject'`` writes nothing when any row fails; ``on_error='quarantine'`` appends the passing rows
    and sets the failing ones aside.  The columns in ``carry`` come with the failing rows but are not stored.
    """
    if on_error not in ("reject", "quarantine"):
        raise ValueError("on_error must be 'reject' or 'quarantine'")
    columns = SCHEMAS[table].fieldNames()
    judged = pin(judge(table, batch.select(*columns, *carry), parents, store.read_log(table, SCHEMAS[table])))
    failures = judged.filter(F.size(RULES) > 0)
    if on_error == "quarantine":
        store.append(table, accepted(judged).select(*columns))
        store.quarantine(table, _quarantine_rows(judged, _utc_now()))
    elif failures.limit(1).count() == 0:
        store.append(table, accepted(judged).select(*columns))
    return failures


def checked_append_payments(spark: SparkSession, store_root: str, batch: DataFrame, bookings: DataFrame,
                            on_error: str = "reject") -> DataFrame:
    """Append payments by :func:`checked_append`; returns each failing row once with its rules joined by ','."""
    failures = checked_append(TableStore(spark, store_root), "payments", batch, {"bookings": bookings}, on_error)
    return failures.select("payment_id", "payment_reference", F.array_join(F.array_sort(RULES), ",").alias("rules"))


def checked_append_bookings(spark: SparkSession, store_root: str, changes: DataFrame, parents: dict[str, DataFrame],
                            on_error: str = "reject") -> DataFrame:
    """Append the bookings that the feed creates and the store lacks, by :func:`checked_append`.

    Returns each failing row once with its rules joined by ';'.  Running it again appends nothing.
    """
    store = TableStore(spark, store_root)
    created = audit.distinct_changes(changes.where("operation = 'insert'")).join(
        store.read_log("bookings", SCHEMAS["bookings"]).select("booking_id"), "booking_id", "left_anti")
    batch = created.withColumns({"created_at": F.col("changed_at"), "updated_at": F.col("changed_at")})
    failures = checked_append(store, "bookings", batch, parents, on_error, carry=("change_id",))
    return failures.select("change_id", "booking_id", F.array_join(F.array_sort(RULES), ";").alias("rules"))


def booking_change_rules(changes: DataFrame, properties: DataFrame, rooms: DataFrame,
                         guests: DataFrame) -> DataFrame:
    """Each feed row with the rules it breaks; a null value passes all but not_null."""
    required = ["booking_id", "booking_reference", "property_id", "guest_id", "room_id", "booked_at",
                "check_in_date", "check_out_date", "booking_status", "booking_channel", "adults_count",
                "children_count", "currency_code", "agreed_nightly_rate"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    checks = [
        ("not_null", any_null),
        ("reference_format", ~whole_match(F.col("booking_reference"), BOOKING_REFERENCE_PATTERN)),
        ("status_domain", ~F.col("booking_status").isin(*BOOKING_STATUSES)),
        ("channel_domain", ~F.col("booking_channel").isin(*BOOKING_CHANNELS)),
        ("guest_counts", ~F.col("adults_count").between(1, 10) | ~F.col("children_count").between(0, 10)),
        ("rate_nonnegative", F.col("agreed_nightly_rate") < 0),
        ("stay_dates", F.col("check_out_date") <= F.col("check_in_date")),
        ("cancellation_details", R.cancellation_mismatch(F.col("booking_status"), F.col("cancelled_at"))),
        ("currency_format", ~whole_match(F.col("currency_code"), CURRENCY_PATTERN)),
    ]
    placed = changes.where("room_id is not null and property_id is not null").select("room_id", "property_id").distinct()
    own = rooms.select("room_id", F.col("property_id").alias("own")).dropDuplicates(["room_id"])
    faults = {rule: ([key], changes.where(F.col(key).isNotNull()).select(key).distinct().join(parent.select(key), key, "left_anti"))
              for rule, key, parent in (("property_fk", "property_id", properties), ("guest_fk", "guest_id", guests),
                                        ("room_fk", "room_id", rooms))}
    faults["room_property"] = ["room_id", "property_id"], placed.join(own, "room_id").where("own <> property_id")
    return mark(changes.withColumn(RULES, R.failed_rules(checks)), faults)


def ingest_booking_changes_checked(spark: SparkSession, store_root: str, changes: DataFrame,
                                   properties: DataFrame, rooms: DataFrame, guests: DataFrame) -> DataFrame:
    """Validate feed rows, append the valid ones to the change store, quarantine the rest.

    Rows already in the store (same change_id and received_at) are not
    appended again, so a retried batch adds nothing twice.  Returns one row
    per broken rule per rejected row.
    """
    store = TableStore(spark, store_root)
    columns = SCHEMAS["booking_changes"].fieldNames()
    judged = pin(booking_change_rules(changes.select(*columns), properties, rooms, guests))
    stored = store.read_log("booking_changes", SCHEMAS["booking_changes"]).select("change_id", "received_at")
    fresh = accepted(judged).select(*columns).join(stored, ["change_id", "received_at"], "left_anti")
    store.append("booking_changes", fresh)
    store.quarantine("booking_changes", _quarantine_rows(judged, _utc_now()))
    return judged.filter(F.size(RULES) > 0).select("change_id", "received_at", F.explode(RULES).alias("rule"))


# --- derived tables written to the store ------------------------------------------------

def build_daily_property_performance(spark: SparkSession, store_root: str, properties: DataFrame,
                                     rooms: DataFrame, bookings: DataFrame, start=model.CALENDAR_START,
                                     end=model.CALENDAR_END) -> DataFrame:
    """Write the daily KPI table, partitioned by month, as a new version; return it."""
    store = TableStore(spark, store_root)
    daily = model.daily_property_performance(properties, rooms, bookings, start, end)
    daily = daily.withColumn("month", F.date_format("date_day", "yyyy-MM"))
    version = store.write_version({"daily_property_performance": daily.repartition("month")},
                                  partition_by={"daily_property_performance": ["month"]})
    return store.read("daily_property_performance", version).drop("month")


def write_merged_bookings(spark: SparkSession, store_root: str, bookings: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Merge the change feed into the bookings and publish the result as a new version.

    The input snapshot is only read; the merged table goes to a new folder,
    so a stopped run can simply be started again.
    """
    store = TableStore(spark, store_root)
    version = store.write_version({"bookings": audit.apply_booking_changes(bookings, changes)},
                                  keep_from=store.current_version())
    return store.read("bookings", version)


def write_updated_bookings(spark: SparkSession, store_root: str, bookings: DataFrame, changes: DataFrame,
                           now) -> DataFrame:
    """Apply the latest update per stored booking and publish the table as a new version."""
    store = TableStore(spark, store_root)
    updates = audit.latest_updates_for(bookings, changes)
    updated = audit.apply_updates(bookings, updates, now)
    version = store.write_version({"bookings": updated}, keep_from=store.current_version())
    return store.read("bookings", version)


def insert_new_bookings(spark: SparkSession, store_root: str, incoming: DataFrame) -> DataFrame:
    """Append incoming bookings whose reference is not yet stored; return the stored table.

    Among incoming rows sharing a reference, the smallest change_id (then
    received_at) wins.  Running it twice appends nothing the second time.
    """
    store = TableStore(spark, store_root)
    target = store.read_log("bookings", SCHEMAS["bookings"])
    fresh = load.insert_ignore(target, incoming, ["booking_reference"], ["change_id", "received_at"])
    store.append("bookings", fresh.select(*[c for c in SCHEMAS["bookings"].fieldNames() if c in fresh.columns]))
    return store.read_log("bookings", SCHEMAS["bookings"])


def append_status_history(spark: SparkSession, store_root: str, history: DataFrame) -> DataFrame:
    """Append history rows not yet in the audit table (by booking and change id)."""
    store = TableStore(spark, store_root)
    stored = store.read_log("booking_status_history", SCHEMAS["booking_status_history"])
    fresh = history.join(stored.select("booking_id", "change_id"), ["booking_id", "change_id"], "left_anti")
    store.append("booking_status_history", fresh.select(*SCHEMAS["booking_status_history"].fieldNames()))
    return store.read_log("booking_status_history", SCHEMAS["booking_status_history"])


def append_payment_ledger(spark: SparkSession, store_root: str, ledger: DataFrame) -> DataFrame:
    """Append derived payments whose reference is not yet stored; return the stored ledger."""
    store = TableStore(spark, store_root)
    stored = store.read_log("derived_payments", ledger.schema)
    fresh = ledger.join(stored.select("payment_reference"), "payment_reference", "left_anti")
    store.append("derived_payments", fresh.select(*ledger.columns))
    return store.read_log("derived_payments", ledger.schema)


def write_refunds(spark: SparkSession, store_root: str, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Backfill missing refunds into the ledger store."""
    return append_payment_ledger(spark, store_root, derive.refund_events(bookings, payments))
