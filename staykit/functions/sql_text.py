"""Building blocks for the DuckDB SQL twins of the queries.

DuckDB divides decimals as doubles, so the SQL twins round ratios on integers
with the same rule as :mod:`staykit.functions.money`:
``sign(n) * ((2 * |n| * 10^s + d) // (2 * d))`` for d > 0.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int, num_scale: int = 0, out: str = "DECIMAL(38,2)") -> str:
    """round(num / den, scale) half away from zero; ``num`` carries ``num_scale`` decimals."""
    n = f"CAST(ROUND(({num}) * {10 ** num_scale}) AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    k = 10 ** (scale + 0)
    q = f"(2 * abs({n}) * {k} * 1 + {d} * {10 ** num_scale}) // (2 * {d} * {10 ** num_scale})"
    value = f"CAST(sign({n}) * {q} AS DECIMAL(38,0)) / {10 ** scale}"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST({value} AS {out}) END"


def pct(part: str, whole: str, out: str = "DECIMAL(10,2)") -> str:
    return ratio(f"100 * ({part})", whole, 2, 0, out)


def kpis(revenue: str, occupied: str, available: str, money: str = "DECIMAL(24,2)") -> str:
    return (f"{pct(occupied, available)} AS occupancy_rate_pct, "
            f"{ratio(revenue, occupied, 2, 2, money)} AS adr, "
            f"{ratio(revenue, available, 2, 2, money)} AS revpar")


# The daily table over the calendar 2023-01-01 .. 2026-12-31 (1461 days).
DAILY_CTE = """
inv AS (
  SELECT property_id, CAST(SUM(CASE WHEN is_active THEN 1 ELSE 0 END) AS BIGINT) AS available_room_nights
  FROM rooms GROUP BY property_id),
cal AS (SELECT CAST(DATE '2023-01-01' + CAST(i AS INTEGER) AS DATE) AS date_day FROM range(0, 1461) t(i)),
night_rows AS (
  SELECT property_id, agreed_nightly_rate,
         CAST(check_in_date + CAST(unnest(range(0, check_out_date - check_in_date)) AS INTEGER) AS DATE) AS date_day
  FROM bookings WHERE booking_status = 'checked_out' AND check_out_date > check_in_date),
nights AS (
  SELECT property_id, date_day, COUNT(*) AS occ, SUM(agreed_nightly_rate) AS rev
  FROM night_rows GROUP BY property_id, date_day),
daily AS (
  SELECT c.date_day, p.property_id, p.property_code, p.property_name, p.city, i.available_room_nights,
         CAST(COALESCE(n.occ, 0) AS BIGINT) AS occupied_room_nights,
         CAST(COALESCE(n.rev, 0) AS DECIMAL(14,2)) AS gross_room_revenue
  FROM cal c CROSS JOIN hotel_properties p JOIN inv i ON i.property_id = p.property_id
  LEFT JOIN nights n ON n.property_id = p.property_id AND n.date_day = c.date_day)
"""
