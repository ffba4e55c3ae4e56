"""Version history of bookings, so that a report can be rerun as of any past instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_STATE = ["booking_status", "property_id", "guest_id", "room_id", "booked_at", "check_in_date",
                 "check_out_date", "booking_channel", "agreed_nightly_rate", "cancelled_at"]


def booking_versions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per booking and distinct state in a row, with the period in which it held.

    States are the stored row (at its ``updated_at``) and the feed rows (at
    their ``changed_at``); of re-delivered changes the first received counts.
    At one instant the feed beats the stored row and the greatest
    ``change_id`` beats the others.  A state equal to the one before it opens
    no version.  Periods are half-open and the last one has no end.

    All steps group by booking, so the narrow states are shuffled once.
    """
    state = F.struct(*VERSION_STATE).alias("state")
    stored = bookings.select("booking_id", F.col("updated_at").alias("at"), F.lit(None).cast("long").alias("change_id"),
                             F.col("updated_at").alias("received_at"), state)
    fed = changes.select("booking_id", F.col("changed_at").alias("at"), "change_id", "received_at", state)
    states = (stored.unionByName(fed).repartition("booking_id")
              .groupBy("booking_id", "change_id").agg(F.min_by(F.struct("at", "state"), "received_at").alias("s"))
              .groupBy("booking_id", F.col("s.at").alias("valid_from"))
              # A null change_id, the stored row, sorts before every change.
              .agg(F.max(F.struct("change_id", "s.state")).alias("s"))
              .select("booking_id", "valid_from", "s.state"))
    by_time = Window.partitionBy("booking_id").orderBy("valid_from")
    return (states.withColumn("previous", F.lag("state").over(by_time))
            .where(~F.col("state").eqNullSafe(F.col("previous")))
            .select("booking_id", F.row_number().over(by_time).alias("version_number"), "valid_from",
                    F.lead("valid_from").over(by_time).alias("valid_to"), "state.*"))


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

_STATE = ", ".join(VERSION_STATE)

BOOKING_VERSIONS_SQL = f"""
WITH states AS (
  SELECT booking_id, updated_at AS t, -1 AS change_id, {_STATE} FROM bookings
  UNION ALL
  SELECT booking_id, changed_at, change_id, {_STATE} FROM booking_changes
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1),
single AS (
  SELECT *, row({_STATE}) AS state FROM states
  QUALIFY row_number() OVER (PARTITION BY booking_id, t ORDER BY change_id DESC) = 1),
compared AS (
  SELECT *, row_number() OVER w AS pos, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in VERSION_STATE)}
  FROM single WINDOW w AS (PARTITION BY booking_id ORDER BY t))
SELECT booking_id, row_number() OVER w AS version_number, t AS valid_from, lead(t) OVER w AS valid_to, {_STATE}
FROM compared
WHERE pos = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in VERSION_STATE)}
WINDOW w AS (PARTITION BY booking_id ORDER BY t)
"""
