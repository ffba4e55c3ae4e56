"""What was known about each booking, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.operators.audit import _DISTINCT_CHANGES

STATE = ["booking_status", "property_id", "room_id", "check_in_date", "check_out_date", "agreed_nightly_rate"]


def _periods(change: Column, later: Column) -> Column:
    """The periods of knowledge in which a change has the same end.

    ``later`` holds the changes that follow it.  The end moves forward whenever one arrives that happened before the
    known ones, so only those that are earlier than all received so far open a period.
    """
    arrivals = F.array_sort(F.transform(later, lambda v: F.struct(
        F.greatest(v["received_at"], change["received_at"]).alias("known_from"), v["changed_at"].alias("valid_to"))))
    first = F.array(F.struct(change["received_at"].alias("known_from"), F.lit(None).cast("timestamp").alias("valid_to")))

    def add(periods: Column, arrival: Column) -> Column:
        end = F.element_at(periods, -1)["valid_to"]
        return F.when(end.isNull() | (arrival["valid_to"] < end), F.concat(periods, F.array(arrival))).otherwise(periods)

    return F.reduce(arrivals, first, add)


def booking_knowledge_periods(changes: DataFrame) -> DataFrame:
    """One row per change and period of knowledge in which it held for the same time.

    A state is valid from its change until the booking's next one, and known from the arrival of the feed row.  For any
    two instants, the rows whose known period holds the first and whose valid period holds the second are the bookings'
    states at the second instant, as far as known at the first.  Periods include their start only and are
    never empty; an open one has no end.  Of re-delivered changes the first received counts.
    """
    copies = F.struct("changed_at", "change_id", "received_at", *STATE)
    versions = (changes.select("booking_id", "change_id", "received_at", copies.alias("version")).repartition("booking_id")
                .groupBy("booking_id", "change_id").agg(F.min_by("version", "received_at").alias("version"))
                .groupBy("booking_id").agg(F.array_sort(F.collect_list("version")).alias("versions")))
    known = F.transform("versions", lambda v, i: F.struct(
        v.alias("version"), _periods(v, F.slice("versions", i + 2, F.size("versions"))).alias("periods")))
    rows = (versions.select("booking_id", F.inline(known))
            .select("booking_id", "version", "periods", F.posexplode("periods").alias("place", "period"))
            .select("booking_id", "version.change_id", "period.known_from",
                    F.get("periods", F.col("place") + 1)["known_from"].alias("known_to"),
                    F.col("version.changed_at").alias("valid_from"), "period.valid_to", *[f"version.{c}" for c in STATE]))
    return rows.where("(known_to is null or known_to > known_from) and (valid_to is null or valid_to > valid_from)")


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

BOOKING_KNOWLEDGE_PERIODS_SQL = f"""
WITH {_DISTINCT_CHANGES},
t AS (SELECT DISTINCT i.booking_id, i.change_id, i.changed_at, k.received_at AS t FROM dc i JOIN dc k
      ON k.booking_id = i.booking_id AND k.received_at >= i.received_at),
v AS (SELECT t.booking_id, t.change_id, t.changed_at, t.t, min(j.changed_at) AS valid_to FROM t LEFT JOIN dc j ON j.booking_id = t.booking_id
      AND (j.changed_at > t.changed_at OR (j.changed_at = t.changed_at AND j.change_id > t.change_id)) AND j.received_at <= t.t
      GROUP BY ALL),
o AS (SELECT *, lag(valid_to) OVER (PARTITION BY change_id ORDER BY t) AS before,
             row_number() OVER (PARTITION BY change_id ORDER BY t) AS n FROM v),
p AS (SELECT *, lead(t) OVER (PARTITION BY change_id ORDER BY t) AS known_to FROM o WHERE n = 1 OR valid_to IS DISTINCT FROM before)
SELECT p.booking_id, p.change_id, p.t AS known_from, p.known_to, p.changed_at AS valid_from, p.valid_to, {", ".join(f"dc.{c}" for c in STATE)}
FROM p JOIN dc ON dc.change_id = p.change_id WHERE p.valid_to IS NULL OR p.valid_to > p.changed_at
"""
