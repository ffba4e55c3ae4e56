"""Erasing the personal data of guests who have not stayed for years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.time import as_instant, instant_literal

# What an erased profile holds.  Names are required, so they get a fixed text.
ERASED_PROFILE = {"first_name": "Erased", "last_name": "Erased", "email": None, "phone_number": None, "city": None,
                  "marketing_consent": False}
FREE_TEXT = ["cancellation_reason", "special_requests"]


def inactive_guests(guests: DataFrame, stays: DataFrame, since) -> DataFrame:
    """Ids of guests created before ``since`` without a check-out on or after its day in ``stays``.

    ``stays`` may name a guest many times and in any status; it is reduced to distinct ids before it meets the guests.
    """
    active = stays.where(F.col("check_out_date") >= F.lit(as_instant(since).date())).select("guest_id").distinct()
    return (guests.where(F.col("created_at") < instant_literal(since)).select("guest_id").distinct()
            .join(active, "guest_id", "left_anti"))


def _overwritten(rows: DataFrame, chosen, values: dict, now) -> DataFrame:
    """``rows`` with ``values`` set where ``chosen`` holds; only rows that this changes are stamped with ``now``."""
    new = {c: F.lit(value).cast(rows.schema[c].dataType) for c, value in values.items()}
    same = F.lit(True)
    for c, value in new.items():
        same &= F.col(c).eqNullSafe(value)
    return rows.withColumns({
        **{c: F.when(chosen, value).otherwise(F.col(c)) for c, value in new.items()},
        "updated_at": F.when(chosen & ~same, instant_literal(now)).otherwise(F.col("updated_at"))})


def erase_profiles(guests: DataFrame, inactive: DataFrame, now) -> DataFrame:
    """All guests, those of ``inactive`` without personal data.  Erasing them again changes nothing."""
    marked = guests.join(inactive.select("guest_id", F.lit(True).alias("_erase")), "guest_id", "left")
    return _overwritten(marked, F.coalesce("_erase", F.lit(False)), ERASED_PROFILE, now).select(*guests.columns)


def erase_free_text(bookings: DataFrame, erase, now) -> DataFrame:
    """``bookings`` without the texts that staff and guests wrote where the column ``erase`` holds."""
    return _overwritten(bookings, erase, dict.fromkeys(FREE_TEXT), now)


# --- SQL twin (DuckDB) of the guest table after a run at 2026-12-01 ----------------------------

ERASE_INACTIVE_GUESTS_SQL = """
WITH recent AS (SELECT guest_id FROM bookings WHERE check_out_date >= DATE '2024-12-01'
                UNION SELECT guest_id FROM booking_changes WHERE check_out_date >= DATE '2024-12-01'),
marked AS (SELECT g.*, created_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
                  AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.guest_id = g.guest_id) AS gone FROM guests g)
SELECT guest_id, guest_reference, CASE WHEN gone THEN 'Erased' ELSE first_name END AS first_name,
       CASE WHEN gone THEN 'Erased' ELSE last_name END AS last_name, CASE WHEN NOT gone THEN email END AS email,
       CASE WHEN NOT gone THEN phone_number END AS phone_number, CASE WHEN NOT gone THEN city END AS city, country_code,
       CASE WHEN gone THEN FALSE ELSE marketing_consent END AS marketing_consent, created_at,
       CASE WHEN gone AND (first_name, last_name, marketing_consent, email, phone_number, city)
                 IS DISTINCT FROM ('Erased', 'Erased', FALSE, NULL, NULL, NULL)
            THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM marked
"""
