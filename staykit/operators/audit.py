"""Booking change feed: merges, point-in-time state, updates and status history.

The feed holds one row per change with the whole booking as it was right
after it.  ``change_id`` orders changes at the source; a re-delivered row has
the same ``change_id`` and content and a later ``received_at``.  Everything
here is keyed by booking and reduced with map-side ``max(struct(...))``
aggregations or small per-booking windows, so results never depend on the
order in which rows arrived or on how the feed was split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.time import instant_literal
from staykit.schema import BOOKING_FIELD_NAMES, SCHEMAS

BOOKING_TABLE_COLUMNS = [f.name for f in SCHEMAS["bookings"].fields]
HISTORY_COLUMNS = ["booking_id", "previous_status", "new_status", "changed_at", "change_id",
                   "change_source", "change_reason"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: re-deliveries carry the same change, so any copy serves.

    The earliest ``received_at`` is kept so the result is deterministic.
    """
    fields = [c for c in changes.columns if c not in ("change_id", "received_at")]
    return (changes.groupBy("change_id")
            .agg(F.min(F.struct("received_at", *fields)).alias("_c"))
            .select("change_id", "_c.*")
            .select(*changes.columns))


def latest_change(changes: DataFrame, order: tuple[str, ...] = ("changed_at", "change_id"),
                  columns: list[str] | None = None) -> DataFrame:
    """Per booking, the feed row that is last by ``order`` (latest changed_at, then change_id).

    ``max(struct(order..., columns...))`` is a map-side combinable aggregate.  Of
    re-delivered copies of a change the first received counts, so the feed
    need not be made distinct before.
    """
    columns = columns or [c for c in changes.columns if c not in ("booking_id",) + tuple(order)]
    received = ([F.coalesce(-F.unix_micros("received_at"), F.lit((1 << 63) - 1)).alias("_earliest")]
                if "received_at" in changes.columns else [])
    return (changes.groupBy("booking_id")
            .agg(F.max(F.struct(*order, *received, *columns)).alias("_c"))
            .select("booking_id", *[F.col(f"_c.{c}") for c in (*order, *columns)]))


def apply_booking_changes(bookings: DataFrame, changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The booking table with the feed merged in.

    Per booking the latest change wins when it is newer than the stored
    ``updated_at``; its booking columns are taken as given, ``updated_at``
    becomes its ``changed_at`` and ``created_at`` stays (a new booking gets its
    ``booked_at``).  Bookings without a newer change keep their stored row.  Only the given booking
    ``columns`` are merged, all by default; naming them keeps long texts out of the shuffle.
    """
    fields = [c for c in BOOKING_FIELD_NAMES if columns is None or c in (*columns, "booked_at")]
    latest = latest_change(changes, columns=fields)
    feed = latest.select("booking_id", "changed_at",
                         *[F.col(c).alias(f"_new_{c}") for c in fields])
    stored = bookings.select("booking_id", *fields, "created_at", "updated_at").withColumn("_stored", F.lit(True))
    joined = stored.join(feed, "booking_id", "full_outer")
    take_feed = F.col("changed_at").isNotNull() & (
        F.col("_stored").isNull() | (F.col("changed_at") > F.col("updated_at")))
    out = [F.col("booking_id")]
    for c in fields:
        out.append(F.when(take_feed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(F.col("_stored").isNull(), F.col("_new_booked_at"))
               .otherwise(F.col("created_at")).alias("created_at"))
    out.append(F.when(take_feed, F.col("changed_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return joined.select(*out)


def booking_state_as_of(bookings: DataFrame, changes: DataFrame,
                        as_of="2025-07-01T00:00:00+00:00") -> DataFrame:
    """Each booking's state at the instant ``as_of``.

    Candidates are the snapshot row (at its ``updated_at``) and the feed rows
    changed at or before ``as_of``; the latest wins, a feed row beats the
    snapshot on a tie and the greatest ``change_id`` breaks ties among feed
    rows.
    """
    state = ["booking_status", "agreed_nightly_rate", "check_in_date", "check_out_date", "cancelled_at"]
    snap = bookings.select("booking_id", F.col("updated_at").alias("state_time"), F.lit(0).alias("_src"),
                           F.lit(None).cast("long").alias("change_id"),
                           F.lit(None).cast("timestamp").alias("received_at"), *state)
    feed = (changes.filter(F.col("changed_at") <= instant_literal(as_of))
            .select("booking_id", F.col("changed_at").alias("state_time"), F.lit(1).alias("_src"),
                    "change_id", "received_at", *state))
    winner = latest_change(snap.unionByName(feed), order=("state_time", "_src", "change_id"), columns=state)
    return winner.select("booking_id", *state, "state_time")


def status_history_from_changes(changes: DataFrame) -> DataFrame:
    """The status audit trail from an ordered change log.

    Per booking, in (changed_at, change_id) order with repeated change ids
    once: the first row opens the history with a null previous status and each
    later row whose status differs exactly from the previous row's adds one.
    Intermediate steps are kept, unlike a before/after comparison.
    """
    rows = distinct_changes(changes.select("change_id", "received_at", "booking_id", "changed_at", "booking_status"))
    order = Window.partitionBy("booking_id").orderBy("changed_at", "change_id")
    rows = rows.drop("received_at").select("*", F.lag("booking_status").over(order).alias("previous_status"),
                       F.row_number().over(order).alias("_pos"))
    keep = (F.col("_pos") == 1) | ~F.col("previous_status").eqNullSafe(F.col("booking_status"))
    return rows.filter(keep).select(
        "booking_id",
        F.when(F.col("_pos") == 1, F.lit(None).cast("string")).otherwise(F.col("previous_status"))
        .alias("previous_status"),
        F.col("booking_status").alias("new_status"),
        "changed_at", "change_id",
        F.lit("system").alias("change_source"),
        F.lit(None).cast("string").alias("change_reason"),
    )


def status_history_diff(before: DataFrame, after: DataFrame, now) -> DataFrame:
    """History rows for a batch from the states before and after it.

    New bookings get a row with a null previous status; existing bookings get
    one only when the status changed (exactly, null differing from a value).
    """
    old = before.select("booking_id", F.col("booking_status").alias("previous_status"),
                        F.lit(True).alias("_known"))
    new = after.select("booking_id", F.col("booking_status").alias("new_status"))
    joined = new.join(old, "booking_id", "left")
    changed = F.col("_known").isNull() | ~F.col("previous_status").eqNullSafe(F.col("new_status"))
    return joined.filter(changed).select(
        "booking_id", "previous_status", "new_status",
        instant_literal(now).alias("changed_at"),
        F.lit("system").alias("change_source"),
        F.lit(None).cast("string").alias("change_reason"),
    )


def apply_updates(target: DataFrame, updates: DataFrame, now, key: str = "booking_id",
                  columns: list[str] | None = None) -> DataFrame:
    """Apply one update row per key, stamping ``updated_at`` with the batch time.

    Matched rows take every updated column as given, nulls included, and get
    ``updated_at = now`` even when nothing changed; ``created_at`` is kept.
    Unmatched rows stay exactly as stored.  ``updates`` has one row per key.
    """
    columns = columns or [c for c in updates.columns if c in target.columns and c not in
                          (key, "created_at", "updated_at")]
    upd = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in columns], F.lit(True).alias("_matched"))
    joined = target.join(upd, key, "left")
    out: list[Column] = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_matched"), instant_literal(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def latest_updates_for(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per stored booking, its feed row with the greatest change_id (re-deliveries once)."""
    latest = latest_change(changes, order=("change_id",), columns=BOOKING_FIELD_NAMES)
    return latest.join(bookings.select("booking_id"), "booking_id", "left_semi")


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

_DISTINCT_CHANGES = """dc AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn FROM booking_changes) WHERE rn = 1)"""

_BOOKING_COLS = ", ".join(BOOKING_FIELD_NAMES)

APPLY_BOOKING_CHANGES_SQL = f"""
WITH {_DISTINCT_CHANGES},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM dc) WHERE rn = 1)
SELECT COALESCE(b.booking_id, l.booking_id) AS booking_id,
       {", ".join(f"CASE WHEN l.booking_id IS NOT NULL AND (b.booking_id IS NULL OR l.changed_at > b.updated_at) THEN l.{c} ELSE b.{c} END AS {c}" for c in BOOKING_FIELD_NAMES)},
       CASE WHEN b.booking_id IS NULL THEN l.booked_at ELSE b.created_at END AS created_at,
       CASE WHEN l.booking_id IS NOT NULL AND (b.booking_id IS NULL OR l.changed_at > b.updated_at)
            THEN l.changed_at ELSE b.updated_at END AS updated_at
FROM bookings b FULL OUTER JOIN l ON l.booking_id = b.booking_id
"""

BOOKING_STATE_AS_OF_SQL = f"""
WITH {_DISTINCT_CHANGES},
c AS (
  SELECT booking_id, booking_status, agreed_nightly_rate, check_in_date, check_out_date, cancelled_at,
         updated_at AS state_time, 0 AS src, CAST(NULL AS BIGINT) AS change_id FROM bookings
  UNION ALL
  SELECT booking_id, booking_status, agreed_nightly_rate, check_in_date, check_out_date, cancelled_at,
         changed_at, 1, change_id FROM dc WHERE changed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT booking_id, booking_status, agreed_nightly_rate, check_in_date, check_out_date, cancelled_at, state_time
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY state_time DESC, src DESC,
                                   change_id DESC NULLS LAST) AS rn FROM c) WHERE rn = 1
"""

BOOKING_STATUS_HISTORY_FROM_CHANGES_SQL = f"""
WITH {_DISTINCT_CHANGES},
o AS (SELECT booking_id, change_id, changed_at, booking_status,
             lag(booking_status) OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS prev,
             row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS pos FROM dc)
SELECT booking_id, CASE WHEN pos = 1 THEN NULL ELSE prev END AS previous_status, booking_status AS new_status,
       changed_at, change_id, 'system' AS change_source, CAST(NULL AS VARCHAR) AS change_reason
FROM o WHERE pos = 1 OR prev IS DISTINCT FROM booking_status
"""

STATUS_HISTORY_DIFF_SQL = f"""
WITH a AS ({APPLY_BOOKING_CHANGES_SQL})
SELECT a.booking_id, b.booking_status AS previous_status, a.booking_status AS new_status,
       'system' AS change_source, CAST(NULL AS VARCHAR) AS change_reason
FROM a LEFT JOIN bookings b ON b.booking_id = a.booking_id
WHERE b.booking_id IS NULL OR b.booking_status IS DISTINCT FROM a.booking_status
"""

APPLY_UPDATES_SQL = f"""
WITH {_DISTINCT_CHANGES},
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_id DESC) AS rn FROM dc)
      WHERE rn = 1)
SELECT b.booking_id,
       CASE WHEN u.booking_id IS NULL THEN b.booking_status ELSE u.booking_status END AS booking_status,
       CASE WHEN u.booking_id IS NULL THEN b.agreed_nightly_rate ELSE u.agreed_nightly_rate END AS agreed_nightly_rate,
       CASE WHEN u.booking_id IS NULL THEN b.cancelled_at ELSE u.cancelled_at END AS cancelled_at,
       CASE WHEN u.booking_id IS NULL THEN b.guest_id ELSE u.guest_id END AS guest_id,
       b.created_at,
       CASE WHEN u.booking_id IS NULL THEN b.updated_at ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS updated_at
FROM bookings b LEFT JOIN u ON u.booking_id = b.booking_id
"""
