"""Integrity rules of the core tables, checked table-wide.

Each ``check_*`` returns its violations as rows of ``(table_name, rule,
row_key)``, where ``row_key`` is the row's first column as text.  A rule fails
only when its predicate is false: a null value passes every rule except the
not-null rule.

Row-level rules (required columns, formats, value lists, ranges and
cross-column rules) are plain column predicates evaluated in one scan per
table.  Key rules (unique keys, foreign keys, overlapping stays) aggregate or
join on the key, never on pairs of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.keys import whole_match
from staykit.schema import (
    CANCELLED_STATUSES,
    DOMAINS,
    FOREIGN_KEYS,
    FORMATS,
    INACTIVE_STATUSES,
    SCHEMAS,
    UNIQUE_KEYS,
    ForeignKey,
    required_columns,
)

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")

Tables = dict[str, DataFrame]


def _first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def _row_key(table: str) -> Column:
    return F.col(_first_column(table)).cast("string").alias("row_key")


# --- row-level predicates -------------------------------------------------

def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]


def format_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"format:{f.column}", ~whole_match(F.col(f.column), f.pattern, f.ignore_case))
            for f in FORMATS.get(table, ())]


def domain_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"domain:{column}", ~F.col(column).isin(*values)) for column, values in DOMAINS.get(table, ())]


def range_rules(table: str) -> list[tuple[str, Column]]:
    rules = {
        "room_types": [
            ("range:base_nightly_rate", F.col("base_nightly_rate") < 0),
            ("range:max_occupancy", ~F.col("max_occupancy").between(1, 20)),
        ],
        "bookings": [
            ("range:guest_counts", ~F.col("adults_count").between(1, 10)
             | ~F.col("children_count").between(0, 10)),
            ("range:agreed_nightly_rate", F.col("agreed_nightly_rate") < 0),
        ],
        "payments": [("range:amount", F.col("amount") <= 0)],
    }
    return rules.get(table, [])


def cancellation_mismatch(status: Column, cancelled_at: Column) -> Column:
    """True when cancelled_at is missing on a cancellation or set on any other status."""
    cancelled = status.isin(*CANCELLED_STATUSES)
    return (cancelled & cancelled_at.isNull()) | (~cancelled & cancelled_at.isNotNull())


def row_rules(table: str) -> list[tuple[str, Column]]:
    if table == "booking_status_history":
        return [("row:status_change", F.col("previous_status") == F.col("new_status"))]
    if table != "bookings":
        return []
    return [
        ("row:stay_dates", F.col("check_out_date") <= F.col("check_in_date")),
        ("row:cancellation_details", cancellation_mismatch(F.col("booking_status"), F.col("cancelled_at"))),
    ]


def row_level_rules(table: str) -> list[tuple[str, Column]]:
    return (not_null_rules(table) + format_rules(table) + domain_rules(table)
            + range_rules(table) + row_rules(table))


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (a null predicate passes)."""
    if not rules:
        return F.array().cast("array<string>")
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(names, lambda x: x.isNotNull())


def _violations(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame | None:
    if not rules:
        return None
    flagged = df.select(_row_key(table), failed_rules(rules).alias("_rules"))
    return (flagged.filter(F.size("_rules") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "row_key"))


def _union(frames) -> DataFrame:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _own_stage(violations: DataFrame) -> DataFrame:
    """Spread the violations anew, so that the joins that find them run in a stage of their own.

    All joins of a union would share one stage, where Spark merges the input of
    each into one or two tasks, each holding millions of keys in memory.  Alone
    in its stage, a join is spread over all cores.
    """
    return violations.hint("rebalance")


def check_not_null(tables: Tables) -> DataFrame:
    """Rows where a required column is null; one row per null column."""
    return _union(_violations(t, df, not_null_rules(t)) for t, df in tables.items())


def check_formats(tables: Tables) -> DataFrame:
    """Values that do not match their declared whole-value pattern."""
    return _union(_violations(t, df, format_rules(t)) for t, df in tables.items() if t in FORMATS)


def check_domains(tables: Tables) -> DataFrame:
    """Values outside the declared value lists, with the offending value."""
    frames = []
    for t, df in tables.items():
        for column, values in DOMAINS.get(t, ()):
            frames.append(df.filter(~F.col(column).isin(*values))
                          .select(F.lit(t).alias("table_name"), F.lit(f"domain:{column}").alias("rule"),
                                  _row_key(t), F.col(column).alias("value")))
    return _union(frames)


def check_ranges(tables: Tables) -> DataFrame:
    """Numeric values outside their bounds (bounds included)."""
    return _union(_violations(t, df, range_rules(t)) for t, df in tables.items() if range_rules(t))


def check_row_rules(bookings: DataFrame) -> DataFrame:
    """Bookings whose dates or cancellation time contradict each other."""
    return _violations("bookings", bookings, row_rules("bookings"))


# --- unique keys ------------------------------------------------------------

def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row; rows with a null key part are skipped.

    ``groupBy().count()`` combines map-side, so a value repeated by a third of
    the table still leaves each task with one partial count.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (df.filter(present).groupBy(*key).count()
            .filter(F.col("count") > 1).select(*key))


def unique_rule(key: tuple[str, ...]) -> str:
    return "unique:" + ",".join(key)


def check_unique(tables: Tables) -> DataFrame:
    """Every row whose primary or unique key value occurs more than once."""
    frames = []
    for t, df in tables.items():
        for key in UNIQUE_KEYS.get(t, ()):
            frames.append(df.join(duplicate_keys(df, key), list(key), "left_semi")
                          .select(F.lit(t).alias("table_name"), F.lit(unique_rule(key)).alias("rule"),
                                  _row_key(t)))
    return _union(map(_own_stage, frames))


def duplicate_emails(guests: DataFrame) -> DataFrame:
    lowered = guests.filter(F.col("email").isNotNull()).select(F.lower("email").alias("_email"))
    return lowered.groupBy("_email").count().filter(F.col("count") > 1).select("_email")


def check_unique_email(guests: DataFrame) -> DataFrame:
    """Guests whose email repeats another guest's email ignoring letter case."""
    keyed = guests.select("guest_id", "email", F.lower("email").alias("_email"))
    return keyed.join(duplicate_emails(guests), "_email", "left_semi").select("guest_id", "email")


# --- foreign keys -----------------------------------------------------------

def parent_keys(fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """Distinct parent key values, renamed to the child's column names."""
    return parent.select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()


def missing_keys(fk: ForeignKey, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Distinct references of ``child`` without a parent; a null part is no reference.

    The references are made distinct before they meet the parents, so one that
    very many rows share costs a single row in the join.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
    return (child.filter(present).select(*fk.columns).distinct()
            .join(parent_keys(fk, parent), list(fk.columns), "left_anti"))


def missing_parent(fk: ForeignKey, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null reference has no parent row with all its values."""
    return child.join(missing_keys(fk, child, parent), list(fk.columns), "left_semi")


def check_foreign_keys(tables: Tables) -> DataFrame:
    """References to missing parents, composite and self references included."""
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.child in tables and fk.parent in tables:
            frames.append(missing_parent(fk, tables[fk.child], tables[fk.parent])
                          .select(F.lit(fk.child).alias("table_name"), F.lit(fk.rule).alias("rule"),
                                  _row_key(fk.child)))
    return _union(map(_own_stage, frames))


# --- overlapping stays --------------------------------------------------------

def active_stays(bookings: DataFrame) -> DataFrame:
    """Bookings holding their room: not cancelled or no-show, with at least one night."""
    return (bookings
            .filter(~F.col("booking_status").isin(*INACTIVE_STATUSES))
            .filter(F.col("check_out_date") > F.col("check_in_date"))
            .filter(F.col("room_id").isNotNull())
            .select("booking_id", "room_id", "check_in_date", "check_out_date"))


def _bucket(day: Column) -> Column:
    return F.trunc(day, "month")


def check_no_overlap(bookings: DataFrame) -> DataFrame:
    """Active bookings that share a room night with another active booking.

    Sorted by (check-in, id) within a room, a stay overlaps an earlier one iff
    the largest earlier check-out is after its check-in, and a later one iff
    the next check-in is before its check-out.  The scan runs per (room,
    check-in month) with a carry from the room's earlier months, so a room
    with a huge history is split across tasks.
    """
    stays = active_stays(bookings).withColumn("_bucket", _bucket(F.col("check_in_date")))
    local = Window.partitionBy("room_id", "_bucket").orderBy("check_in_date", "booking_id")
    stays = stays.select(
        "*",
        F.max("check_out_date").over(local.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_out"),
        F.lead("check_in_date").over(local).alias("_next_in"),
    )
    buckets = (stays.groupBy("room_id", "_bucket")
               .agg(F.max("check_out_date").alias("_b_out"), F.min("check_in_date").alias("_b_in")))
    across = Window.partitionBy("room_id").orderBy("_bucket")
    carry = buckets.select(
        "room_id", "_bucket",
        F.max("_b_out").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_out"),
        F.lead("_b_in").over(across).alias("_carry_in"),
    )
    joined = stays.join(carry, ["room_id", "_bucket"])
    prev_out = F.greatest(F.col("_prev_out"), F.col("_carry_out"))
    next_in = F.coalesce(F.col("_next_in"), F.col("_carry_in"))
    flagged = (prev_out > F.col("check_in_date")) | (next_in < F.col("check_out_date"))
    return joined.filter(flagged).select("booking_id", "room_id")


def overlap_pairs_per_room(bookings: DataFrame) -> DataFrame:
    """Number of overlapping active pairs per room, counted without forming pairs.

    Each stay is a +1 event at check-in and a -1 event at check-out (ends sort
    first on a tie, as turnover does not overlap).  The running sum before a
    stay's start is the number of earlier stays still open, so summing it
    over starts counts each pair once.  As above, the running sum is taken
    per (room, month) plus a carry of the room's earlier months.
    """
    stays = active_stays(bookings)
    events = (stays.select("room_id", F.col("check_in_date").alias("_day"), F.lit(1).alias("_kind"),
                           "booking_id", F.lit(1).alias("_delta"))
              .unionByName(stays.select("room_id", F.col("check_out_date").alias("_day"),
                                        F.lit(0).alias("_kind"), "booking_id",
                                        F.lit(-1).alias("_delta")))
              .withColumn("_bucket", _bucket(F.col("_day"))))
    local = (Window.partitionBy("room_id", "_bucket").orderBy("_day", "_kind", "booking_id")
             .rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("_open", F.coalesce(F.sum("_delta").over(local), F.lit(0)))
    totals = events.groupBy("room_id", "_bucket").agg(F.sum("_delta").alias("_net"))
    across = Window.partitionBy("room_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("room_id", "_bucket", F.coalesce(F.sum("_net").over(across), F.lit(0))
                          .alias("_carry"))
    starts = events.filter(F.col("_kind") == 1).join(carry, ["room_id", "_bucket"])
    return (starts.groupBy("room_id")
            .agg(F.sum(F.col("_open") + F.col("_carry")).cast("long").alias("overlapping_pairs"))
            .filter(F.col("overlapping_pairs") > 0))


# --- status history -------------------------------------------------------------

def check_status_history(history: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every rule that a row of the booking status history breaks: ``(booking_id, change_id, rule)``.

    Required values are there, both statuses are known ones and differ, and ``bookings`` has the booking.
    """
    table = "booking_status_history"
    fk = next(fk for fk in FOREIGN_KEYS if fk.child == table)
    return (history.select("booking_id", "change_id", F.explode(failed_rules(row_level_rules(table))).alias("rule"))
            .unionByName(missing_parent(fk, history, bookings).select("booking_id", "change_id", F.lit(fk.rule).alias("rule"))))


# --- all rules together -------------------------------------------------------

def validate_core_tables(tables: Tables) -> DataFrame:
    """Every violation of every rule over all core tables, counted per rule."""
    # Required columns, formats, value lists, ranges and cross-column rules are
    # all row predicates: one scan per table evaluates every one of them.
    frames = [
        _union(_violations(t, df, row_level_rules(t)) for t, df in tables.items()),
        check_unique(tables),
        check_foreign_keys(tables),
        _own_stage(check_unique_email(tables["guests"]).select(
            F.lit("guests").alias("table_name"), F.lit("unique:lower(email)").alias("rule"),
            F.col("guest_id").cast("string").alias("row_key"))),
        _own_stage(check_no_overlap(tables["bookings"]).select(
            F.lit("bookings").alias("table_name"), F.lit("overlap:room_stay").alias("rule"),
            F.col("booking_id").cast("string").alias("row_key"))),
    ]
    return (_union(frames).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
            .orderBy("table_name", "rule"))


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

CHECK_ROW_RULES_SQL = """
SELECT 'bookings' AS table_name, 'row:stay_dates' AS rule, CAST(booking_id AS VARCHAR) AS row_key
FROM bookings WHERE check_out_date <= check_in_date
UNION ALL
SELECT 'bookings', 'row:cancellation_details', CAST(booking_id AS VARCHAR) FROM bookings
WHERE (booking_status IN ('cancelled', 'no_show') AND cancelled_at IS NULL)
   OR (booking_status NOT IN ('cancelled', 'no_show') AND cancelled_at IS NOT NULL)
"""

CHECK_UNIQUE_EMAIL_SQL = """
SELECT guest_id, email FROM guests
WHERE email IS NOT NULL AND lower(email) IN (
  SELECT lower(email) FROM guests WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
"""

CHECK_NO_OVERLAP_SQL = """
WITH active AS (SELECT booking_id, room_id, check_in_date, check_out_date FROM bookings
  WHERE booking_status NOT IN ('cancelled', 'no_show') AND check_out_date > check_in_date)
SELECT DISTINCT a.booking_id, a.room_id FROM active a JOIN active b
  ON a.room_id = b.room_id AND a.booking_id <> b.booking_id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
"""

CHECK_DOMAINS_SQL = """
SELECT 'bookings' AS table_name, 'domain:booking_status' AS rule, CAST(booking_id AS VARCHAR) AS row_key,
       booking_status AS value FROM bookings
WHERE booking_status NOT IN ('pending', 'confirmed', 'checked_in', 'checked_out', 'cancelled', 'no_show')
UNION ALL SELECT 'bookings', 'domain:booking_channel', CAST(booking_id AS VARCHAR), booking_channel FROM bookings
WHERE booking_channel NOT IN ('direct', 'website', 'ota', 'corporate', 'walk_in', 'travel_agent')
UNION ALL SELECT 'payments', 'domain:payment_type', CAST(payment_id AS VARCHAR), payment_type FROM payments
WHERE payment_type NOT IN ('deposit', 'balance', 'refund', 'fee')
UNION ALL SELECT 'payments', 'domain:payment_method', CAST(payment_id AS VARCHAR), payment_method FROM payments
WHERE payment_method NOT IN ('credit_card', 'debit_card', 'bank_transfer', 'cash', 'online_wallet', 'voucher')
UNION ALL SELECT 'payments', 'domain:payment_status', CAST(payment_id AS VARCHAR), payment_status FROM payments
WHERE payment_status NOT IN ('pending', 'authorized', 'captured', 'failed', 'refunded', 'voided')
"""

CHECK_RANGES_SQL = """
SELECT 'room_types' AS table_name, 'range:base_nightly_rate' AS rule, CAST(room_type_id AS VARCHAR) AS row_key
FROM room_types WHERE base_nightly_rate < 0
UNION ALL SELECT 'room_types', 'range:max_occupancy', CAST(room_type_id AS VARCHAR) FROM room_types
WHERE NOT (max_occupancy BETWEEN 1 AND 20)
UNION ALL SELECT 'bookings', 'range:guest_counts', CAST(booking_id AS VARCHAR) FROM bookings
WHERE NOT (adults_count BETWEEN 1 AND 10) OR NOT (children_count BETWEEN 0 AND 10)
UNION ALL SELECT 'bookings', 'range:agreed_nightly_rate', CAST(booking_id AS VARCHAR) FROM bookings
WHERE agreed_nightly_rate < 0
UNION ALL SELECT 'payments', 'range:amount', CAST(payment_id AS VARCHAR) FROM payments WHERE amount <= 0
"""


def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    cols = ", ".join(key)
    present = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (f"SELECT '{table}' AS table_name, 'unique:{','.join(key)}' AS rule, "
            f"CAST({_first_column(table)} AS VARCHAR) AS row_key FROM {table} "
            f"WHERE {present} AND ({cols}) IN (SELECT ({cols}) FROM {table} WHERE {present} "
            f"GROUP BY {cols} HAVING COUNT(*) > 1)")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(t, k) for t, keys in UNIQUE_KEYS.items() for k in keys)


def _fk_sql(fk: ForeignKey) -> str:
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in fk.columns)
    match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(fk.parent_columns, fk.columns))
    return (f"SELECT '{fk.child}' AS table_name, '{fk.rule}' AS rule, "
            f"CAST(c.{_first_column(fk.child)} AS VARCHAR) AS row_key FROM {fk.child} c "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match})")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(fk) for fk in FOREIGN_KEYS if fk.child in UNIQUE_KEYS)


def _not_null_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, CAST({_first_column(table)} AS VARCHAR) AS row_key "
        f"FROM {table} WHERE {c} IS NULL" for c in required_columns(table))


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null_sql(t) for t in UNIQUE_KEYS)
