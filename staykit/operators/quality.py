"""Data-quality checks on bookings and payments.

Each check returns the offending rows; :func:`quality_report` turns the three
classic checks into one ``(test_name, failed_rows)`` row each, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from staykit.functions.time import nights
from staykit.operators.rules import active_stays, overlap_pairs_per_room, check_no_overlap
from staykit.schema import CANCELLED, COMPLETED

MONEY_SUM = DecimalType(22, 2)

RECONCILIATION = "completed_booking_payment_reconciliation"
REFUND_EXISTS = "cancelled_booking_refund_exists"
STAY_OVERLAP = "active_room_stay_overlap"


def payment_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed bookings whose captured payments differ from their room revenue.

    Captured amounts are summed per booking before the join (fees count,
    repeated rows count as they stand); a booking without payments has 0.
    """
    captured = (payments.filter(F.col("payment_status") == "captured")
                .groupBy("booking_id").agg(F.sum("amount").alias("_captured")))
    done = bookings.filter(F.col("booking_status") == COMPLETED).select(
        "booking_id",
        (nights(F.col("check_in_date"), F.col("check_out_date")) * F.col("agreed_nightly_rate"))
        .cast(MONEY_SUM).alias("room_revenue"))
    joined = done.join(captured, "booking_id", "left").select(
        "booking_id", "room_revenue",
        F.coalesce(F.col("_captured"), F.lit(0)).cast(MONEY_SUM).alias("captured_amount"))
    return (joined.filter(F.col("captured_amount") != F.col("room_revenue"))
            .withColumn("difference", (F.col("captured_amount") - F.col("room_revenue"))
                        .cast(DecimalType(23, 2))))


def missing_refunds(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Cancelled bookings with no refund payment in status refunded."""
    refunds = payments.filter((F.col("payment_type") == "refund") & (F.col("payment_status") == "refunded"))
    return (bookings.filter(F.col("booking_status") == CANCELLED)
            .join(refunds.select("booking_id"), "booking_id", "left_anti")
            .select("booking_id", "booking_reference"))


def overlapping_stays(bookings: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Every unordered pair of active bookings sharing a night in one room.

    Listing the pairs is the purpose here, so they are formed, but only
    between stays that touch the same (room, week): each stay is exploded into
    the weeks it touches and the pair is kept in the week of the later
    check-in, which both stays occupy.  Join groups stay small however long a
    room's history is.  Use ``overlap_pair_count_by_room`` for counts.
    """
    stays = active_stays(bookings)
    first = F.floor(F.unix_date("check_in_date") / bucket_days)
    last = F.floor((F.unix_date("check_out_date") - 1) / bucket_days)
    touched = stays.select("*", F.explode(F.sequence(first, last)).alias("_week"))
    a = touched.select(*[F.col(c).alias(f"a_{c}") for c in touched.columns])
    b = touched.select(*[F.col(c).alias(f"b_{c}") for c in touched.columns])
    later_in = F.greatest(F.col("a_check_in_date"), F.col("b_check_in_date"))
    pairs = a.join(
        b,
        (F.col("a_room_id") == F.col("b_room_id"))
        & (F.col("a__week") == F.col("b__week"))
        & (F.col("a_booking_id") < F.col("b_booking_id"))
        & (F.col("a_check_in_date") < F.col("b_check_out_date"))
        & (F.col("b_check_in_date") < F.col("a_check_out_date"))
        & (F.floor(F.unix_date(later_in) / bucket_days) == F.col("a__week")),
    )
    return pairs.select(
        F.col("a_room_id").alias("room_id"),
        F.col("a_booking_id").alias("booking_id_a"),
        F.col("b_booking_id").alias("booking_id_b"),
        F.datediff(F.least("a_check_out_date", "b_check_out_date"), later_in).alias("overlap_nights"),
    )


def overlap_pair_count_by_room(bookings: DataFrame) -> DataFrame:
    """Overlapping pairs and distinct bookings involved, per room, without listing pairs."""
    involved = (check_no_overlap(bookings).groupBy("room_id")
                .agg(F.count(F.lit(1)).cast("long").alias("bookings_involved")))
    return overlap_pairs_per_room(bookings).join(involved, "room_id").select(
        "room_id", "overlapping_pairs", "bookings_involved")


def unlinked_refunds(payments: DataFrame) -> DataFrame:
    """Refunds whose original payment is missing, of another booking, or smaller."""
    refunds = payments.filter(F.col("payment_type") == "refund").select(
        "payment_id", "booking_id", "amount", "related_payment_id").distinct()
    originals = payments.select(
        F.col("payment_id").alias("related_payment_id"),
        F.col("booking_id").alias("_orig_booking"),
        F.col("amount").alias("_orig_amount"),
        F.lit(True).alias("_found")).distinct()
    joined = refunds.join(originals, "related_payment_id", "left")
    reason = (F.when(F.col("related_payment_id").isNull(), "no_link")
              .when(F.col("_found").isNull(), "missing_original")
              .when(~F.col("_orig_booking").eqNullSafe(F.col("booking_id")), "other_booking")
              .when(F.col("amount") > F.col("_orig_amount"), "exceeds_original"))
    return (joined.select("payment_id", "booking_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct())


def quality_report(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """The three checks as ``(test_name, failed_rows)``, zero when a check passes.

    The overlap count sums the per-room sweep, so no pair is materialised.
    """
    recon = payment_reconciliation(bookings, payments).agg(F.count(F.lit(1)).alias("failed_rows"))
    refund = missing_refunds(bookings, payments).agg(F.count(F.lit(1)).alias("failed_rows"))
    overlap = overlap_pairs_per_room(bookings).agg(
        F.coalesce(F.sum("overlapping_pairs"), F.lit(0)).alias("failed_rows"))
    parts = [(RECONCILIATION, recon), (REFUND_EXISTS, refund), (STAY_OVERLAP, overlap)]
    out = None
    for name, frame in parts:
        frame = frame.select(F.lit(name).alias("test_name"), F.col("failed_rows").cast("long"))
        out = frame if out is None else out.unionByName(frame)
    return out


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

PAYMENT_RECONCILIATION_SQL = """
WITH cap AS (SELECT booking_id, SUM(amount) AS captured FROM payments WHERE payment_status = 'captured'
             GROUP BY booking_id),
done AS (SELECT booking_id, CAST((check_out_date - check_in_date) * agreed_nightly_rate AS DECIMAL(22,2)) AS room_revenue
         FROM bookings WHERE booking_status = 'checked_out')
SELECT d.booking_id, d.room_revenue, CAST(COALESCE(c.captured, 0) AS DECIMAL(22,2)) AS captured_amount,
       CAST(COALESCE(c.captured, 0) - d.room_revenue AS DECIMAL(23,2)) AS difference
FROM done d LEFT JOIN cap c ON c.booking_id = d.booking_id
WHERE COALESCE(c.captured, 0) <> d.room_revenue
"""

MISSING_REFUNDS_SQL = """
SELECT b.booking_id, b.booking_reference FROM bookings b
WHERE b.booking_status = 'cancelled' AND NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id AND p.payment_type = 'refund'
    AND p.payment_status = 'refunded')
"""

_ACTIVE = """active AS (SELECT booking_id, room_id, check_in_date, check_out_date FROM bookings
  WHERE booking_status NOT IN ('cancelled', 'no_show') AND check_out_date > check_in_date)"""

OVERLAPPING_STAYS_SQL = f"""
WITH {_ACTIVE}
SELECT a.room_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b,
       CAST(least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date) AS INTEGER)
         AS overlap_nights
FROM active a JOIN active b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
"""

OVERLAP_PAIR_COUNT_BY_ROOM_SQL = f"""
WITH pairs AS ({OVERLAPPING_STAYS_SQL}),
ids AS (SELECT room_id, booking_id_a AS id FROM pairs UNION SELECT room_id, booking_id_b FROM pairs)
SELECT p.room_id, CAST(p.n AS BIGINT) AS overlapping_pairs, CAST(i.k AS BIGINT) AS bookings_involved
FROM (SELECT room_id, COUNT(*) AS n FROM pairs GROUP BY room_id) p
JOIN (SELECT room_id, COUNT(*) AS k FROM ids GROUP BY room_id) i ON i.room_id = p.room_id
"""

UNLINKED_REFUNDS_SQL = """
WITH r AS (SELECT DISTINCT payment_id, booking_id, amount, related_payment_id FROM payments
           WHERE payment_type = 'refund'),
o AS (SELECT DISTINCT payment_id, booking_id, amount FROM payments),
j AS (SELECT r.payment_id, r.booking_id,
        CASE WHEN r.related_payment_id IS NULL THEN 'no_link'
             WHEN o.payment_id IS NULL THEN 'missing_original'
             WHEN o.booking_id IS DISTINCT FROM r.booking_id THEN 'other_booking'
             WHEN r.amount > o.amount THEN 'exceeds_original' END AS reason
      FROM r LEFT JOIN o ON o.payment_id = r.related_payment_id)
SELECT DISTINCT payment_id, booking_id, reason FROM j WHERE reason IS NOT NULL
"""

RUN_QUALITY_CHECKS_SQL = f"""
SELECT 'completed_booking_payment_reconciliation' AS test_name,
       CAST((SELECT COUNT(*) FROM ({PAYMENT_RECONCILIATION_SQL})) AS BIGINT) AS failed_rows
UNION ALL SELECT 'cancelled_booking_refund_exists', CAST((SELECT COUNT(*) FROM ({MISSING_REFUNDS_SQL})) AS BIGINT)
UNION ALL SELECT 'active_room_stay_overlap', CAST((SELECT COUNT(*) FROM ({OVERLAPPING_STAYS_SQL})) AS BIGINT)
"""
