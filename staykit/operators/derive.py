"""Table derivations: rooms, recurring slots, references, rates and payments.

These turn master data and bookings into further tables: room inventories,
repeating stay dates, gap-free booking references, seasonal prices, hash-based
stratified labels, local-midnight instants and the expected payment ledger
(deposits, balances and refunds).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, ShortType

from staykit.functions.keys import md5_bucket, padded_reference, reference_tail
from staykit.functions.time import (
    PEAK_MONTHS,
    SHOULDER_MONTHS,
    as_date,
    local_midnight as _local_midnight,
    nights,
    plus_hours,
    season,
)
from staykit.schema import CANCELLED, COMPLETED, DEFAULT_ZONE, MONEY
from staykit.session import pin

# Season price factors of the check-in month.
SEASON_FACTORS = {"peak": Decimal("1.18"), "shoulder": Decimal("1.00"), "low": Decimal("0.82")}
# Cut points of the hash split per season: below the first 'checked_out',
# below the second 'cancelled', else 'no_show'.
SEASON_CUTS = {"peak": (82, 94), "shoulder": (68, 88), "low": (55, 82)}
SPLIT_LABELS = ("checked_out", "cancelled", "no_show")

DEPOSIT_SHARE = Decimal("0.25")
BALANCE_SHARE = Decimal("0.75")
PAYMENT_METHOD = "credit_card"


def expand_room_inventory(room_types: DataFrame, per_type: int = 12) -> DataFrame:
    """``per_type`` rooms per room type, numbered within the hotel by type code.

    Types are ranked per hotel by (room_type_code, room_type_id); room n is
    number 100 + n on floor (n - 1) div 10 + 1.
    """
    rank = F.row_number().over(Window.partitionBy("property_id").orderBy("room_type_code", "room_type_id"))
    ranked = room_types.select("property_id", "room_type_id", rank.alias("_rank"))
    rooms = ranked.select("*", F.explode(F.sequence(F.lit(1), F.lit(per_type))).alias("_k"))
    n = (F.col("_rank") - 1) * per_type + F.col("_k")
    return rooms.select(
        "property_id", "room_type_id",
        (n + 100).cast("string").alias("room_number"),
        (F.floor((n - 1) / 10) + 1).cast(ShortType()).alias("floor_number"),
        F.lit(True).alias("is_active"),
    )


def expand_recurring_slots(rooms: DataFrame, start="2023-01-01", every_days: int = 7, count: int = 156,
                           stagger: int = 7) -> DataFrame:
    """A repeating date per room: start + i * every_days + (room number mod stagger).

    The room number is the trailing digits of ``room_number``; rooms without
    trailing digits are skipped.
    """
    digits = F.regexp_extract("room_number", r"(\d+)$", 1)
    numbered = rooms.filter(digits != "").select(
        "room_id", (digits.cast(DecimalType(38, 0)) % F.lit(stagger)).cast(IntegerType()).alias("_offset"))
    slots = numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("slot_index"))
    return slots.select(
        "room_id", F.col("slot_index").cast(IntegerType()),
        F.date_add(F.lit(as_date(start)), F.col("slot_index") * every_days + F.col("_offset")).alias("slot_date"),
    )


def assign_references(df: DataFrame, order_by: list[str], prefix: str = "BKG-", width: int = 7,
                      key: str = "booking_id") -> DataFrame:
    """Number rows 1, 2, ... without gaps in ``order_by`` order, as prefixed references.

    A global ``row_number`` would pull every row into one partition.  Instead
    the rows are range-partitioned and sorted, the sorted result is
    checkpointed (so both passes below see the same partitions), each row
    takes its position inside its partition, and a table with one count per
    partition gives the offsets.  That table has as many rows as there are
    partitions, so broadcasting it is bounded.
    """
    sorted_rows = df.select(key, *[c for c in order_by if c != key]).orderBy(*order_by)
    pinned = pin(sorted_rows.withColumn("_id", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within the partition in the lower 33 bits.
    pinned = pinned.select("*", F.shiftright("_id", 33).alias("_part"),
                           (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"))
    counts = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = pinned.join(F.broadcast(offsets), "_part")
    seq = (F.col("_offset") + F.col("_pos") + 1).cast(LongType())
    return numbered.select(key, seq.alias("seq_no"), padded_reference(prefix, seq, width).alias("new_reference"))


def season_factor(month: F.Column) -> F.Column:
    return (F.when(month.isin(*PEAK_MONTHS), F.lit(SEASON_FACTORS["peak"]))
            .when(month.isin(*SHOULDER_MONTHS), F.lit(SEASON_FACTORS["shoulder"]))
            .otherwise(F.lit(SEASON_FACTORS["low"]))).cast(DecimalType(3, 2))


def seasonal_rates(bookings: DataFrame, rooms: DataFrame, room_types: DataFrame,
                   uplift_modulus: int = 15) -> DataFrame:
    """Base rate x (season factor + (booking_id mod 15) / 100), rounded half up to cents."""
    base = rooms.select("room_id", "room_type_id").join(
        room_types.select("room_type_id", "base_nightly_rate"), "room_type_id")
    stays = bookings.select("booking_id", "room_id", "check_in_date").join(base, "room_id")
    factor = season_factor(F.month("check_in_date"))
    uplift = (F.col("booking_id") % uplift_modulus).cast(DecimalType(4, 0)) / F.lit(Decimal(100))
    rate = F.round(F.col("base_nightly_rate") * (factor + uplift.cast(DecimalType(4, 2))), 2)
    return stays.select("booking_id", factor.alias("season_factor"), rate.cast(MONEY).alias("seasonal_rate"))


def assign_by_hash(df: DataFrame, key: str = "booking_reference", month_col: str = "check_in_date") -> DataFrame:
    """Repeatable stratified labels from an MD5 bucket of the key and the season's cut points."""
    bucket = md5_bucket(F.col(key), 100)
    s = season(F.month(month_col))
    first = F.when(s == "peak", SEASON_CUTS["peak"][0]).when(s == "shoulder", SEASON_CUTS["shoulder"][0]) \
        .otherwise(SEASON_CUTS["low"][0])
    second = F.when(s == "peak", SEASON_CUTS["peak"][1]).when(s == "shoulder", SEASON_CUTS["shoulder"][1]) \
        .otherwise(SEASON_CUTS["low"][1])
    out = df.select("booking_id", bucket.alias("bucket"), first.alias("_c1"), second.alias("_c2"))
    label = (F.when(F.col("bucket") < F.col("_c1"), SPLIT_LABELS[0])
             .when(F.col("bucket") < F.col("_c2"), SPLIT_LABELS[1])
             .otherwise(SPLIT_LABELS[2]))
    return out.select("booking_id", "bucket", F.when(F.col("bucket").isNotNull(), label).alias("label"))


def local_midnight(bookings: DataFrame, days_before: int = 14, tz=DEFAULT_ZONE) -> DataFrame:
    """The instant local midnight begins ``days_before`` days before check-in."""
    day = F.date_sub("check_in_date", days_before)
    return bookings.select("booking_id", day.alias("local_date"),
                           _local_midnight(day, tz).alias("midnight_at"))


def _revenue() -> F.Column:
    return nights(F.col("check_in_date"), F.col("check_out_date")) * F.col("agreed_nightly_rate")


def _share(share: Decimal) -> F.Column:
    return F.round(_revenue() * F.lit(share), 2).cast(MONEY)


def _reference(kind: str) -> F.Column:
    return F.concat(F.lit(f"PAY-{kind}-"), reference_tail(F.col("booking_reference")))


def payment_schedule(bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """Deposit and balance payments of completed bookings.

    25% is captured an hour after booking and 75% at local midnight on the
    check-in day.  Each part is rounded on its own, so the pair can exceed the
    revenue by a cent, and zero amounts are kept.
    """
    done = bookings.filter(F.col("booking_status") == COMPLETED)
    parts = F.array(
        F.struct(F.lit("deposit").alias("payment_type"), _reference("DEPOSIT").alias("payment_reference"),
                 _share(DEPOSIT_SHARE).alias("amount"), plus_hours(F.col("booked_at"), 1).alias("processed_at")),
        F.struct(F.lit("balance").alias("payment_type"), _reference("BALANCE").alias("payment_reference"),
                 _share(BALANCE_SHARE).alias("amount"),
                 _local_midnight(F.col("check_in_date"), tz).alias("processed_at")),
    )
    rows = done.select("booking_id", F.inline(parts))
    return rows.select("booking_id", "payment_reference", "payment_type",
                       F.lit(PAYMENT_METHOD).alias("payment_method"), F.lit("captured").alias("payment_status"),
                       "amount", "processed_at")


def cancellation_deposits(bookings: DataFrame) -> DataFrame:
    """One captured 25% deposit per cancelled booking, an hour after booking."""
    return (bookings.filter(F.col("booking_status") == CANCELLED)
            .select("booking_id", _reference("DEPOSIT").alias("payment_reference"),
                    F.lit("deposit").alias("payment_type"), F.lit("captured").alias("payment_status"),
                    F.lit(PAYMENT_METHOD).alias("payment_method"), _share(DEPOSIT_SHARE).alias("amount"),
                    plus_hours(F.col("booked_at"), 1).alias("processed_at")))


def refund_events(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Refunds of cancelled bookings' captured deposits that are not yet recorded.

    Per booking the earliest captured deposit (by processed_at, undated last, then
    payment_id) is refunded in full an hour after cancellation and linked to
    it.  References already present in ``payments`` are skipped.
    """
    deposits = (payments.filter((F.col("payment_type") == "deposit") & (F.col("payment_status") == "captured"))
                .select("booking_id", "processed_at", "payment_id", "amount").distinct())
    earliest = (deposits.groupBy("booking_id")
                .agg(F.min(F.struct(F.isnull("processed_at").alias("undated"), "processed_at", "payment_id", "amount")).alias("_d"))
                .select("booking_id", F.col("_d.payment_id").alias("related_payment_id"),
                        F.col("_d.amount").alias("amount")))
    cancelled = bookings.filter((F.col("booking_status") == CANCELLED) & F.col("cancelled_at").isNotNull())
    refunds = cancelled.select("booking_id", "booking_reference", "cancelled_at").join(earliest, "booking_id")
    refunds = refunds.select(
        "booking_id", _reference("REFUND").alias("payment_reference"), "amount",
        plus_hours(F.col("cancelled_at"), 1).alias("processed_at"), "related_payment_id",
        F.lit("refund").alias("payment_type"), F.lit("refunded").alias("payment_status"))
    return refunds.join(payments.select("payment_reference"), "payment_reference", "left_anti") \
        .select("booking_id", "payment_reference", "amount", "processed_at", "related_payment_id",
                "payment_type", "payment_status")


def derive_payment_ledger(bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """The payment ledger implied by bookings.

    Completed stays get a deposit and a balance, cancellations a deposit and,
    when ``cancelled_at`` is known, its refund (linked by ``related_reference``).
    """
    schedule = payment_schedule(bookings, tz).withColumn("related_reference", F.lit(None).cast("string"))
    cancelled = bookings.filter(F.col("booking_status") == CANCELLED)
    deposit = cancellation_deposits(bookings).select(
        "booking_id", "payment_reference", "payment_type", "payment_method", "payment_status", "amount",
        "processed_at", F.lit(None).cast("string").alias("related_reference"))
    refund = cancelled.filter(F.col("cancelled_at").isNotNull()).select(
        "booking_id", _reference("REFUND").alias("payment_reference"), F.lit("refund").alias("payment_type"),
        F.lit(PAYMENT_METHOD).alias("payment_method"), F.lit("refunded").alias("payment_status"),
        _share(DEPOSIT_SHARE).alias("amount"), plus_hours(F.col("cancelled_at"), 1).alias("processed_at"),
        _reference("DEPOSIT").alias("related_reference"))
    return schedule.unionByName(deposit).unionByName(refund)


def payments_deduplicated(payments: DataFrame) -> DataFrame:
    """The payment ledger with rows delivered twice (identical in every column) once."""
    return payments.distinct()


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

_AMS_MIDNIGHT = "timezone('Europe/Amsterdam', CAST({d} AS TIMESTAMP))"
_TAIL = "replace(booking_reference, 'BKG-', '')"
_REV = "(check_out_date - check_in_date) * agreed_nightly_rate"

EXPAND_ROOM_INVENTORY_SQL = """
WITH t AS (SELECT property_id, room_type_id,
                  row_number() OVER (PARTITION BY property_id ORDER BY room_type_code, room_type_id) AS r
           FROM room_types),
n AS (SELECT property_id, room_type_id, (r - 1) * 12 + k AS n FROM t, range(1, 13) s(k))
SELECT property_id, room_type_id, CAST(100 + n AS VARCHAR) AS room_number,
       CAST((n - 1) // 10 + 1 AS SMALLINT) AS floor_number
FROM n
"""

EXPAND_RECURRING_SLOTS_SQL = """
WITH r AS (SELECT room_id, CAST(CAST(regexp_extract(room_number, '(\\d+)$', 1) AS HUGEINT) % 7 AS INTEGER) AS o
           FROM rooms WHERE regexp_extract(room_number, '(\\d+)$', 1) <> '')
SELECT room_id, CAST(i AS INTEGER) AS slot_index, CAST(DATE '2023-01-01' + CAST(i * 7 + o AS INTEGER) AS DATE) AS slot_date
FROM r, range(0, 156) s(i)
"""

ASSIGN_REFERENCES_SQL = """
SELECT booking_id, CAST(n AS BIGINT) AS seq_no,
       'BKG-' || CASE WHEN length(CAST(n AS VARCHAR)) >= 7 THEN CAST(n AS VARCHAR) ELSE lpad(CAST(n AS VARCHAR), 7, '0') END
         AS new_reference
FROM (SELECT booking_id, row_number() OVER (ORDER BY check_in_date, room_id, booking_id) AS n FROM bookings)
"""

SEASONAL_RATES_SQL = """
WITH s AS (
  SELECT b.booking_id, t.base_nightly_rate,
         CAST(CASE WHEN month(b.check_in_date) IN (6, 7, 8) THEN 1.18
                   WHEN month(b.check_in_date) IN (4, 5, 9, 10) THEN 1.00 ELSE 0.82 END AS DECIMAL(3,2)) AS f
  FROM bookings b JOIN rooms r ON r.room_id = b.room_id JOIN room_types t ON t.room_type_id = r.room_type_id)
SELECT booking_id, f AS season_factor,
       CAST(round(base_nightly_rate * (f + CAST((booking_id % 15) AS DECIMAL(4,0)) * 0.01), 2) AS DECIMAL(12,2))
         AS seasonal_rate
FROM s
"""

ASSIGN_BY_HASH_SQL = """
WITH h AS (
  SELECT booking_id, CAST(CAST(('0x' || substr(md5(booking_reference), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
         CASE WHEN month(check_in_date) IN (6, 7, 8) THEN 'peak'
              WHEN month(check_in_date) IN (4, 5, 9, 10) THEN 'shoulder' ELSE 'low' END AS season
  FROM bookings)
SELECT booking_id, bucket,
       CASE WHEN bucket < CASE season WHEN 'peak' THEN 82 WHEN 'shoulder' THEN 68 ELSE 55 END THEN 'checked_out'
            WHEN bucket < CASE season WHEN 'peak' THEN 94 WHEN 'shoulder' THEN 88 ELSE 82 END THEN 'cancelled'
            ELSE 'no_show' END AS label
FROM h
"""

LOCAL_MIDNIGHT_SQL = """
SELECT booking_id, CAST(check_in_date - 14 AS DATE) AS local_date,
       timezone('Europe/Amsterdam', CAST(CAST(check_in_date - 14 AS DATE) AS TIMESTAMP)) AS midnight_at
FROM bookings
"""

PAYMENT_SCHEDULE_SQL = f"""
SELECT booking_id, 'PAY-DEPOSIT-' || {_TAIL} AS payment_reference, 'deposit' AS payment_type,
       'credit_card' AS payment_method, 'captured' AS payment_status,
       CAST(round({_REV} * 0.25, 2) AS DECIMAL(12,2)) AS amount, booked_at + INTERVAL 1 HOUR AS processed_at
FROM bookings WHERE booking_status = 'checked_out'
UNION ALL
SELECT booking_id, 'PAY-BALANCE-' || {_TAIL}, 'balance', 'credit_card', 'captured',
       CAST(round({_REV} * 0.75, 2) AS DECIMAL(12,2)), {_AMS_MIDNIGHT.format(d='check_in_date')}
FROM bookings WHERE booking_status = 'checked_out'
"""

CANCELLATION_DEPOSITS_SQL = f"""
SELECT booking_id, 'PAY-DEPOSIT-' || {_TAIL} AS payment_reference, 'deposit' AS payment_type,
       'captured' AS payment_status, 'credit_card' AS payment_method,
       CAST(round({_REV} * 0.25, 2) AS DECIMAL(12,2)) AS amount, booked_at + INTERVAL 1 HOUR AS processed_at
FROM bookings WHERE booking_status = 'cancelled'
"""

REFUND_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT booking_id, processed_at, payment_id, amount FROM payments
           WHERE payment_type = 'deposit' AND payment_status = 'captured'),
e AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY processed_at NULLS FIRST, payment_id) AS rn FROM d),
r AS (SELECT b.booking_id, 'PAY-REFUND-' || replace(b.booking_reference, 'BKG-', '') AS payment_reference, e.amount,
             b.cancelled_at + INTERVAL 1 HOUR AS processed_at, e.payment_id AS related_payment_id,
             'refund' AS payment_type, 'refunded' AS payment_status
      FROM bookings b JOIN e ON e.booking_id = b.booking_id AND e.rn = 1
      WHERE b.booking_status = 'cancelled' AND b.cancelled_at IS NOT NULL)
SELECT * FROM r WHERE payment_reference NOT IN (SELECT payment_reference FROM payments WHERE payment_reference IS NOT NULL)
"""

DERIVE_PAYMENT_LEDGER_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS related_reference FROM ({PAYMENT_SCHEDULE_SQL})
UNION ALL
SELECT booking_id, payment_reference, payment_type, payment_method, payment_status, amount, processed_at,
       CAST(NULL AS VARCHAR) FROM ({CANCELLATION_DEPOSITS_SQL})
UNION ALL
SELECT booking_id, 'PAY-REFUND-' || {_TAIL}, 'refund', 'credit_card', 'refunded',
       CAST(round({_REV} * 0.25, 2) AS DECIMAL(12,2)), cancelled_at + INTERVAL 1 HOUR, 'PAY-DEPOSIT-' || {_TAIL}
FROM bookings WHERE booking_status = 'cancelled' AND cancelled_at IS NOT NULL
"""

PAYMENTS_DEDUPLICATED_SQL = """
SELECT payment_id, booking_id, payment_reference, payment_type, payment_status, amount, processed_at
FROM (SELECT DISTINCT * FROM payments)
"""
