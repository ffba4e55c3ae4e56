"""Loading steps: conform to the declared schema, surrogate ids, key lookups,
derived stay columns and idempotent inserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staykit.functions.keys import uuid_from_key
from staykit.functions.time import instant_literal, nights
from staykit.schema import MONEY, STAY_NIGHTS, TableSpec


def conform(df: DataFrame, spec: TableSpec, now=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast to the declared types and fill omitted columns with their defaults.

    Only columns absent from ``df`` take a default; a null that is present
    stays null.  The default ``"now"`` is the batch time ``now``, one literal
    for the whole batch.  Columns named in ``carry`` are passed through first.
    """
    present = set(df.columns)
    out = [F.col(c) for c in carry]
    for field in spec.schema.fields:
        if field.name in carry:
            continue
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = spec.defaults.get(field.name)
        if default == "now":
            if now is None:
                raise ValueError(f"{spec.name}.{field.name} defaults to the batch time; pass now")
            value = instant_literal(now)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def with_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def assign_ids(df: DataFrame, table: str, natural_key: list[str], id_col: str = "surrogate_id",
               keep_existing: bool = False) -> DataFrame:
    """A repeatable surrogate id from the natural key: md5('table|k1|...') as a UUID.

    Retries and reloads give the same ids, whatever the row order or
    partitioning.  With ``keep_existing`` an id the caller already supplied in
    ``id_col`` is kept.
    """
    derived = uuid_from_key(table, *[F.col(c) for c in natural_key])
    if keep_existing and id_col in df.columns:
        derived = F.coalesce(F.col(id_col), derived)
    return df.withColumn(id_col, derived)


def resolve_keys(df: DataFrame, parent: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Replace a business code by the parent's id; rows whose code has no parent are dropped.

    The match is exact: case-sensitive and untrimmed.
    """
    lookup = parent.select(natural_key, id_col).filter(F.col(natural_key).isNotNull())
    return df.drop(id_col).join(lookup, natural_key, "inner")


def stay_columns() -> dict[str, Column]:
    """The derived columns of a booking: its nights and room revenue."""
    stay = nights(F.col("check_in_date"), F.col("check_out_date")).cast(STAY_NIGHTS)
    return {"stay_nights": stay, "room_revenue_amount": (stay * F.col("agreed_nightly_rate")).cast(MONEY)}


def derive_stay_columns(bookings: DataFrame) -> DataFrame:
    """Add ``stay_nights`` and ``room_revenue_amount`` to every booking, any status.

    Bad rows keep their computed zero or negative nights.
    """
    return bookings.withColumns(stay_columns())


def first_per_key(incoming: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """One row per key value: the first by ``order_by`` (ascending).

    ``min(struct(order_by..., rest...))`` combines map-side, so a key shared
    by many rows never gathers them in one task.
    """
    rest = [c for c in incoming.columns if c not in key and c not in order_by]
    return (incoming.groupBy(*key)
            .agg(F.min(F.struct(*order_by, *rest)).alias("_first"))
            .select(*key, "_first.*")
            .select(*incoming.columns))


def insert_ignore(target: DataFrame, incoming: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """The rows of ``incoming`` to append: the first per key, none whose key exists.

    Appending the result makes the insert idempotent: running it again finds
    every key present and appends nothing.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    fresh = first_per_key(incoming.filter(present), key, order_by)
    return fresh.join(target.select(*key).distinct(), key, "left_anti")


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

DERIVE_STAY_COLUMNS_SQL = """
SELECT booking_id, CAST(check_out_date - check_in_date AS INTEGER) AS stay_nights,
       CAST((check_out_date - check_in_date) * agreed_nightly_rate AS DECIMAL(12,2)) AS room_revenue_amount
FROM bookings
"""

ASSIGN_IDS_SQL = """
SELECT guest_id, guest_reference,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12) AS surrogate_id
FROM (SELECT guest_id, guest_reference, md5('guests|' || guest_reference) AS h FROM guests)
"""

CONFORM_BOOKING_CHANGES_SQL = """
SELECT change_id, received_at, operation, booking_id, booking_reference, booking_status, adults_count,
       children_count, currency_code, agreed_nightly_rate, booked_at
FROM booking_changes
"""

INSERT_IGNORE_BOOKINGS_SQL = """
WITH inc AS (SELECT *, row_number() OVER (PARTITION BY booking_reference ORDER BY change_id, received_at) AS rn
             FROM booking_changes WHERE operation = 'insert' AND booking_reference IS NOT NULL)
SELECT booking_id, booking_reference, booking_status, check_in_date, check_out_date FROM bookings
UNION ALL
SELECT booking_id, booking_reference, booking_status, check_in_date, check_out_date FROM inc
WHERE rn = 1 AND booking_reference NOT IN (SELECT booking_reference FROM bookings WHERE booking_reference IS NOT NULL)
"""
