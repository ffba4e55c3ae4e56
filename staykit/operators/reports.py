"""Business reports over the daily table and the core tables.

Every measure is an exact decimal: sums of money keep two places and the
ratios round half away from zero on integers (see ``staykit.functions.money``).
Grouped reports aggregate the fact table before joining dimensions, so the
shuffles carry partial aggregates rather than booking rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from staykit.functions.money import exact_ratio, kpi_measures, pct
from staykit.functions.sql_text import DAILY_CTE as _DAILY
from staykit.functions.sql_text import kpis as _kpis
from staykit.functions.sql_text import pct as _pct_sql
from staykit.functions.sql_text import ratio as _ratio_sql
from staykit.functions.time import as_date, lead_time_days, local_date, month_start, nights
from staykit.schema import CANCELLED, COMPLETED, DEFAULT_ZONE

REVENUE = DecimalType(24, 2)
LIFETIME = DecimalType(22, 2)

COHORTS = ("0-7 days", "8-30 days", "31-60 days", "61+ days")
SEGMENTS = ("No completed stay", "One-time guest", "Repeat guest", "Loyal guest")


def _kpi_totals(daily: DataFrame, *keys) -> DataFrame:
    grouped = daily.groupBy(*keys) if keys else daily
    totals = grouped.agg(
        F.sum("gross_room_revenue").cast(REVENUE).alias("total_room_revenue"),
        F.sum("occupied_room_nights").cast("long").alias("occupied_room_nights"),
        F.sum("available_room_nights").cast("long").alias("available_room_nights"),
    )
    return totals.select("*", *kpi_measures(F.col("total_room_revenue"), F.col("occupied_room_nights"),
                                            F.col("available_room_nights")))


def monthly_revenue_occupancy(daily: DataFrame) -> DataFrame:
    """Portfolio KPIs per calendar month; ratios of the month's sums."""
    return (_kpi_totals(daily.withColumn("month_start", month_start(F.col("date_day"))), "month_start")
            .orderBy("month_start"))


def property_monthly_performance(daily: DataFrame) -> DataFrame:
    """KPIs per hotel and calendar month."""
    totals = _kpi_totals(daily.withColumn("month_start", month_start(F.col("date_day"))),
                         "property_id", "property_code", "month_start")
    return totals.orderBy("property_id", "month_start")


def portfolio_kpis(daily: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """One row of portfolio KPIs for the days ``start``..``end``."""
    period = daily.filter(F.col("date_day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return _kpi_totals(period)


def property_performance(daily: DataFrame) -> DataFrame:
    """KPIs per hotel over the whole calendar, highest revenue first."""
    return (_kpi_totals(daily, "property_id", "property_code", "property_name")
            .orderBy(F.col("total_room_revenue").desc(), F.col("property_code")))


def monthly_seasonality(daily: DataFrame) -> DataFrame:
    """KPIs per month of the year with all years pooled."""
    return (_kpi_totals(daily.withColumn("calendar_month", F.month("date_day").cast(IntegerType())),
                        "calendar_month")
            .orderBy("calendar_month"))


def lead_time_cohorts(bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """Lead time from the local booking date to check-in, and its cohort."""
    lead = lead_time_days(F.col("booked_at"), F.col("check_in_date"), tz)
    cohort = (F.when(F.col("lead_time_days") <= 7, COHORTS[0])
              .when(F.col("lead_time_days") <= 30, COHORTS[1])
              .when(F.col("lead_time_days") <= 60, COHORTS[2])
              .otherwise(COHORTS[3]))
    return (bookings.select("booking_id", "booking_channel", "booking_status",
                            lead.cast(IntegerType()).alias("lead_time_days"))
            .withColumn("lead_time_cohort", F.when(F.col("lead_time_days").isNotNull(), cohort)))


def _cohort_rank(cohort: F.Column) -> F.Column:
    rank = F.lit(None)
    for i, name in reversed(list(enumerate(COHORTS))):
        rank = F.when(cohort == name, i).otherwise(rank)
    return rank


def cancellation_by_lead_time(bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """Cancellation rate and mean lead time per channel and lead-time cohort.

    No-shows count in the total but not as cancellations.
    """
    cohorts = lead_time_cohorts(bookings, tz)
    out = (cohorts.groupBy("booking_channel", "lead_time_cohort")
           .agg(F.count(F.lit(1)).alias("total_bookings"),
                F.sum(F.when(F.col("booking_status") == CANCELLED, 1).otherwise(0)).cast("long")
                .alias("cancelled_bookings"),
                F.sum("lead_time_days").cast("long").alias("_lead_sum")))
    return (out.select(
        "booking_channel", "lead_time_cohort", "total_bookings", "cancelled_bookings",
        pct(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate_pct"),
        exact_ratio(F.col("_lead_sum"), F.col("total_bookings"), 1, 10, num_scale=0)
        .alias("avg_lead_time_days"),
    ).orderBy("booking_channel", _cohort_rank(F.col("lead_time_cohort"))))


def booking_revenue() -> F.Column:
    """Room revenue of a booking: nights times the agreed nightly rate."""
    return nights(F.col("check_in_date"), F.col("check_out_date")) * F.col("agreed_nightly_rate")


def guest_metrics(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed stays, lifetime revenue and first and latest stay per guest.

    Completed bookings are aggregated per guest before the join, so a guest
    holding a large share of bookings is combined map-side and never reaches
    one task as raw rows.
    """
    per_guest = (bookings.filter(F.col("booking_status") == COMPLETED)
                 .groupBy("guest_id")
                 .agg(F.count(F.lit(1)).alias("_stays"),
                      F.sum(booking_revenue()).alias("_revenue"),
                      F.min("check_in_date").alias("first_stay_date"),
                      F.max("check_in_date").alias("most_recent_stay_date")))
    return (guests.select("guest_id", "guest_reference", "city")
            .join(per_guest, "guest_id", "left")
            .select("guest_id", "guest_reference", "city",
                    F.coalesce(F.col("_stays"), F.lit(0)).cast("long").alias("completed_stays"),
                    F.coalesce(F.col("_revenue"), F.lit(0)).cast(LIFETIME).alias("lifetime_room_revenue"),
                    "first_stay_date", "most_recent_stay_date"))


def _segment(stays: F.Column) -> F.Column:
    return (F.when(stays == 0, SEGMENTS[0])
            .when(stays == 1, SEGMENTS[1])
            .when(stays.between(2, 4), SEGMENTS[2])
            .when(stays >= 5, SEGMENTS[3]))


def guest_segments(metrics: DataFrame) -> DataFrame:
    """Guests, share and lifetime value per retention segment."""
    seg = (metrics.groupBy(_segment(F.col("completed_stays")).alias("guest_segment"))
           .agg(F.count(F.lit(1)).alias("guests"),
                F.sum("lifetime_room_revenue").alias("_total")))
    # At most four rows reach this window.
    everyone = F.sum("guests").over(Window.partitionBy())
    rank = F.lit(None)
    for i, name in reversed(list(enumerate(SEGMENTS))):
        rank = F.when(F.col("guest_segment") == name, i).otherwise(rank)
    return (seg.select(
        "guest_segment", "guests",
        pct(F.col("guests"), everyone).alias("guest_share_pct"),
        exact_ratio(F.col("_total"), F.col("guests"), 2, 22).alias("avg_customer_lifetime_value"),
        F.col("_total").cast(LIFETIME).alias("total_lifetime_room_revenue"),
    ).orderBy(rank))


def guest_lifetime_value_by_cohort(metrics: DataFrame) -> DataFrame:
    """Lifetime value per first-stay cohort month and retention segment.

    A guest's cohort is the month of their first completed stay; guests
    without a completed stay belong to no cohort and are left out.  Per
    cohort and segment: guests, their share of the cohort, total and mean
    lifetime room revenue.  Comparing cohorts shows whether later guests
    return as often, and spend as much, as earlier ones.  The per-guest
    metrics are already one row per guest, so the grouping combines map-side
    into a few rows per month, and only those rows reach the cohort window.
    """
    seg = (metrics.filter(F.col("completed_stays") > 0)
           .groupBy(month_start(F.col("first_stay_date")).alias("cohort_month"),
                    _segment(F.col("completed_stays")).alias("guest_segment"))
           .agg(F.count(F.lit(1)).alias("guests"), F.sum("lifetime_room_revenue").alias("_total")))
    cohort = F.sum("guests").over(Window.partitionBy("cohort_month"))
    rank = F.lit(None)
    for i, name in reversed(list(enumerate(SEGMENTS))):
        rank = F.when(F.col("guest_segment") == name, i).otherwise(rank)
    return (seg.select(
        "cohort_month", "guest_segment", "guests",
        cohort.alias("cohort_guests"),
        pct(F.col("guests"), cohort).alias("cohort_share_pct"),
        F.col("_total").cast(LIFETIME).alias("total_lifetime_room_revenue"),
        exact_ratio(F.col("_total"), F.col("guests"), 2, 22).alias("avg_customer_lifetime_value"),
    ).orderBy("cohort_month", rank))


def room_type_channel_performance(bookings: DataFrame, properties: DataFrame, rooms: DataFrame,
                                  room_types: DataFrame) -> DataFrame:
    """Bookings, completions, revenue and rates per hotel code, room type name and channel.

    Bookings are first reduced to one row per (hotel, room, channel) with
    additive partial measures; only those rows meet the dimension tables.
    """
    completed = F.col("booking_status") == COMPLETED
    partial = (bookings.groupBy("property_id", "room_id", "booking_channel")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(completed, 1).otherwise(0)).alias("n_done"),
                    F.sum(F.when(F.col("booking_status") == CANCELLED, 1).otherwise(0)).alias("n_cancel"),
                    F.sum(F.when(completed, booking_revenue())).alias("rev_done"),
                    F.sum(F.when(completed, F.col("agreed_nightly_rate"))).alias("rate_done")))
    room_dim = rooms.select("room_id", "room_type_id").join(
        room_types.select("room_type_id", "room_type_name"), "room_type_id")
    joined = (partial.join(properties.select("property_id", "property_code"), "property_id")
              .join(room_dim, "room_id"))
    out = (joined.groupBy("property_code", "room_type_name", "booking_channel")
           .agg(F.sum("n").cast("long").alias("total_bookings"),
                F.sum("n_done").cast("long").alias("completed_bookings"),
                F.sum("n_cancel").cast("long").alias("_cancelled"),
                F.sum("rev_done").alias("_rev"),
                F.sum("rate_done").alias("_rate")))
    return (out.select(
        "property_code", "room_type_name", "booking_channel", "total_bookings", "completed_bookings",
        F.col("_rev").cast(LIFETIME).alias("completed_room_revenue"),
        pct(F.col("_cancelled"), F.col("total_bookings")).alias("cancellation_rate_pct"),
        exact_ratio(F.col("_rate"), F.col("completed_bookings"), 2, 16).alias("avg_nightly_rate"),
    ).orderBy(F.col("completed_room_revenue").desc_nulls_last(), "property_code", "room_type_name",
              "booking_channel"))


def executive_snapshot(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """One row of portfolio KPIs, present even when both inputs are empty.

    Bookings and payments are stacked into one narrow relation and reduced by
    a single global aggregation, so there is no join between the two sides.
    Net cash is captured minus refunded by payment status and is null when
    either side has no rows.
    """
    money = DecimalType(22, 2)
    b = bookings.select(
        F.lit(True).alias("_is_booking"), "booking_status", "guest_id",
        booking_revenue().cast(money).alias("_revenue"),
        F.lit(None).cast("string").alias("payment_status"), F.lit(None).cast(money).alias("amount"))
    p = payments.select(
        F.lit(False).alias("_is_booking"), F.lit(None).cast("string").alias("booking_status"),
        F.lit(None).cast("long").alias("guest_id"), F.lit(None).cast(money).alias("_revenue"),
        "payment_status", F.col("amount").cast(money))
    both = b.unionByName(p)
    completed = F.col("booking_status") == COMPLETED
    agg = both.agg(
        F.sum(F.when(F.col("_is_booking"), 1).otherwise(0)).cast("long").alias("total_bookings"),
        F.sum(F.when(completed, 1).otherwise(0)).cast("long").alias("completed_bookings"),
        F.sum(F.when(F.col("booking_status") == CANCELLED, 1).otherwise(0)).cast("long")
        .alias("cancelled_bookings"),
        F.sum(F.when(completed, F.col("_revenue"))).alias("_gross"),
        F.sum(F.when(F.col("payment_status") == "captured", F.col("amount"))).alias("_captured"),
        F.sum(F.when(F.col("payment_status") == "refunded", F.col("amount"))).alias("_refunded"),
        F.count_distinct(F.when(completed, F.col("guest_id"))).alias("active_guests"),
    )
    counts = ["total_bookings", "completed_bookings", "cancelled_bookings"]
    agg = agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                     "_gross", "_captured", "_refunded", "active_guests")
    return agg.select(
        *counts,
        pct(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate_pct"),
        F.col("_gross").cast(money).alias("gross_room_revenue"),
        (F.col("_captured") - F.col("_refunded")).cast(money).alias("net_cash_collected"),
        F.col("active_guests").cast("long").alias("active_guests"),
        exact_ratio(F.col("_gross"), F.col("active_guests"), 2, 22).alias("revenue_per_active_guest"),
    )


def monthly_net_cash(payments: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """Captured, refunded and net cash per local month of processing.

    Payment rows delivered twice are counted once.
    """
    rows = payments.filter(F.col("processed_at").isNotNull()).distinct()
    month = month_start(local_date(F.col("processed_at"), tz)).alias("month_start")
    out = (rows.groupBy(month)
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(F.when(F.col("payment_status") == "captured", F.col("amount")).otherwise(0))
                .alias("_captured"),
                F.sum(F.when(F.col("payment_status") == "refunded", F.col("amount")).otherwise(0))
                .alias("_refunded")))
    return out.select(
        "month_start", F.col("payments").cast("long"),
        F.col("_captured").cast(DecimalType(22, 2)).alias("captured_cash"),
        F.col("_refunded").cast(DecimalType(22, 2)).alias("refunded_cash"),
        (F.col("_captured") - F.col("_refunded")).cast(DecimalType(23, 2)).alias("net_cash"),
    ).orderBy("month_start")


def approx_active_guests_by_month(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct guests with a completed stay per check-in month, by HyperLogLog++.

    The sketch is merged map-side, so the shuffle carries one register array
    per month and partition rather than guest ids.
    """
    done = bookings.filter(F.col("booking_status") == COMPLETED)
    return (done.groupBy(month_start(F.col("check_in_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("completed_bookings"),
                 F.approx_count_distinct("guest_id", rsd).cast("long").alias("active_guests_estimate"))
            .orderBy("month_start"))


def approx_lead_time_quantiles(bookings: DataFrame, tz=DEFAULT_ZONE, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of lead time per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    lead = lead_time_cohorts(bookings, tz)
    return (lead.groupBy("booking_channel")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.percentile_approx("lead_time_days", 0.5, accuracy).cast(IntegerType())
                 .alias("median_lead_days"),
                 F.percentile_approx("lead_time_days", 0.9, accuracy).cast(IntegerType())
                 .alias("p90_lead_days"))
            .orderBy("booking_channel"))


def channel_mix_by_month(bookings: DataFrame) -> DataFrame:
    """Bookings, completions, cancellations and completed revenue per check-in month and channel,
    with each channel's share of the month's completed revenue.

    Bookings are reduced to one row per (month, channel) first; the share
    window then runs over those few rows per month.
    """
    completed = F.col("booking_status") == COMPLETED
    per = (bookings.groupBy(month_start(F.col("check_in_date")).alias("month_start"), "booking_channel")
           .agg(F.count(F.lit(1)).alias("total_bookings"),
                F.sum(F.when(completed, 1).otherwise(0)).cast("long").alias("completed_bookings"),
                F.sum(F.when(F.col("booking_status") == CANCELLED, 1).otherwise(0)).cast("long")
                .alias("cancelled_bookings"),
                F.coalesce(F.sum(F.when(completed, booking_revenue())), F.lit(0)).cast(LIFETIME)
                .alias("completed_room_revenue")))
    month_total = F.sum("completed_room_revenue").over(Window.partitionBy("month_start"))
    return per.select(
        "*", pct(F.col("completed_room_revenue"), month_total, part_scale=2, whole_scale=2)
        .alias("revenue_share_pct")).orderBy("month_start", "booking_channel")


def room_type_occupancy(bookings: DataFrame, rooms: DataFrame, room_types: DataFrame,
                        start="2023-01-01", end="2026-12-31") -> DataFrame:
    """Occupancy, ADR and RevPAR per hotel and room type over ``start``..``end``.

    Inventory is the type's active rooms times the days of the period.  A
    completed stay's nights inside the period are counted arithmetically
    (clipped day differences), so no row per night is generated, and stays
    are summed per room before they meet the room and room-type tables.
    """
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    stays = bookings.filter((F.col("booking_status") == COMPLETED) & (F.col("check_out_date") > F.col("check_in_date"))
                            & (F.col("check_out_date") > F.lit(first)) & (F.col("check_in_date") <= F.lit(last)))
    inside = F.datediff(F.least("check_out_date", F.date_add(F.lit(last), 1)),
                        F.greatest("check_in_date", F.lit(first)))
    per_room = (stays.groupBy("room_id")
                .agg(F.sum(inside).cast("long").alias("_nights"),
                     F.sum(inside * F.col("agreed_nightly_rate")).alias("_revenue")))
    typed = rooms.select("room_id", "room_type_id", "is_active").join(
        room_types.select("room_type_id", "property_id", "room_type_code", "room_type_name"), "room_type_id")
    joined = typed.join(per_room, "room_id", "left")
    out = (joined.groupBy("property_id", "room_type_id", "room_type_code", "room_type_name")
           .agg(F.sum(F.when(F.col("is_active"), 1).otherwise(0)).cast("long").alias("active_rooms"),
                F.coalesce(F.sum("_nights"), F.lit(0)).cast("long").alias("occupied_room_nights"),
                F.coalesce(F.sum("_revenue"), F.lit(0)).cast(REVENUE).alias("total_room_revenue")))
    out = out.withColumn("available_room_nights", F.col("active_rooms") * F.lit(days))
    return out.select("property_id", "room_type_id", "room_type_code", "room_type_name", "active_rooms",
                      "total_room_revenue", "occupied_room_nights", "available_room_nights",
                      *kpi_measures(F.col("total_room_revenue"), F.col("occupied_room_nights"),
                                    F.col("available_room_nights"))).orderBy("property_id", "room_type_code",
                                                                             "room_type_id")


# --- SQL twins (DuckDB), used as independent checks of the functions above ---------------

def _kpi_select(keys: str, group: str, where: str = "", order: str = "") -> str:
    return f"""
WITH {_DAILY}
SELECT {keys}CAST(SUM(gross_room_revenue) AS DECIMAL(24,2)) AS total_room_revenue,
       CAST(SUM(occupied_room_nights) AS BIGINT) AS occupied_room_nights,
       CAST(SUM(available_room_nights) AS BIGINT) AS available_room_nights,
       {_kpis('SUM(gross_room_revenue)', 'SUM(occupied_room_nights)', 'SUM(available_room_nights)')}
FROM daily {where} {group} {order}
"""


MONTHLY_REVENUE_OCCUPANCY_SQL = _kpi_select(
    "CAST(date_trunc('month', date_day) AS DATE) AS month_start, ", "GROUP BY 1", order="ORDER BY 1")
PROPERTY_MONTHLY_PERFORMANCE_SQL = _kpi_select(
    "property_id, property_code, CAST(date_trunc('month', date_day) AS DATE) AS month_start, ",
    "GROUP BY 1, 2, 3", order="ORDER BY 1, 3")
PORTFOLIO_KPIS_SQL = _kpi_select("", "", where="WHERE date_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'")
PROPERTY_PERFORMANCE_SQL = _kpi_select("property_id, property_code, property_name, ", "GROUP BY 1, 2, 3",
                                       order="ORDER BY total_room_revenue DESC, property_code")
MONTHLY_SEASONALITY_SQL = _kpi_select("CAST(month(date_day) AS INTEGER) AS calendar_month, ", "GROUP BY 1",
                                      order="ORDER BY 1")

_LEAD = "(check_in_date - CAST(timezone('Europe/Amsterdam', booked_at) AS DATE))"
_COHORT = ("CASE WHEN lead_time_days <= 7 THEN '0-7 days' WHEN lead_time_days <= 30 THEN '8-30 days' "
           "WHEN lead_time_days <= 60 THEN '31-60 days' ELSE '61+ days' END")

LEAD_TIME_COHORTS_SQL = f"""
SELECT booking_id, booking_channel, booking_status, lead_time_days, {_COHORT} AS lead_time_cohort
FROM (SELECT *, CAST({_LEAD} AS INTEGER) AS lead_time_days FROM bookings)
"""

CANCELLATION_BY_LEAD_TIME_SQL = f"""
WITH c AS ({LEAD_TIME_COHORTS_SQL})
SELECT booking_channel, lead_time_cohort, CAST(COUNT(*) AS BIGINT) AS total_bookings,
       CAST(SUM(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_bookings,
       {_pct_sql("SUM(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END)", 'COUNT(*)')} AS cancellation_rate_pct,
       {_ratio_sql('SUM(lead_time_days)', 'COUNT(*)', 1, 0, 'DECIMAL(10,1)')} AS avg_lead_time_days
FROM c GROUP BY 1, 2
ORDER BY 1, CASE lead_time_cohort WHEN '0-7 days' THEN 0 WHEN '8-30 days' THEN 1 WHEN '31-60 days' THEN 2 ELSE 3 END
"""

GUEST_METRICS_SQL = """
WITH done AS (
  SELECT guest_id, COUNT(*) AS n, SUM((check_out_date - check_in_date) * agreed_nightly_rate) AS rev,
         MIN(check_in_date) AS first_stay_date, MAX(check_in_date) AS most_recent_stay_date
  FROM bookings WHERE booking_status = 'checked_out' GROUP BY guest_id)
SELECT g.guest_id, g.guest_reference, g.city, CAST(COALESCE(d.n, 0) AS BIGINT) AS completed_stays,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(22,2)) AS lifetime_room_revenue, d.first_stay_date, d.most_recent_stay_date
FROM guests g LEFT JOIN done d ON d.guest_id = g.guest_id
"""

GUEST_SEGMENTS_SQL = f"""
WITH m AS ({GUEST_METRICS_SQL}),
s AS (
  SELECT CASE WHEN completed_stays = 0 THEN 'No completed stay' WHEN completed_stays = 1 THEN 'One-time guest'
              WHEN completed_stays BETWEEN 2 AND 4 THEN 'Repeat guest' ELSE 'Loyal guest' END AS guest_segment,
         COUNT(*) AS guests, SUM(lifetime_room_revenue) AS total
  FROM m GROUP BY 1)
SELECT guest_segment, CAST(guests AS BIGINT) AS guests,
       {_pct_sql('guests', '(SELECT SUM(guests) FROM s)')} AS guest_share_pct,
       {_ratio_sql('total', 'guests', 2, 2, 'DECIMAL(22,2)')} AS avg_customer_lifetime_value,
       CAST(total AS DECIMAL(22,2)) AS total_lifetime_room_revenue
FROM s
ORDER BY CASE guest_segment WHEN 'No completed stay' THEN 0 WHEN 'One-time guest' THEN 1
         WHEN 'Repeat guest' THEN 2 ELSE 3 END
"""

GUEST_LIFETIME_VALUE_BY_COHORT_SQL = f"""
WITH m AS ({GUEST_METRICS_SQL}),
s AS (
  SELECT CAST(date_trunc('month', first_stay_date) AS DATE) AS cohort_month,
         CASE WHEN completed_stays = 1 THEN 'One-time guest'
              WHEN completed_stays BETWEEN 2 AND 4 THEN 'Repeat guest' ELSE 'Loyal guest' END AS guest_segment,
         COUNT(*) AS guests, SUM(lifetime_room_revenue) AS total
  FROM m WHERE completed_stays > 0 GROUP BY 1, 2)
SELECT cohort_month, guest_segment, CAST(guests AS BIGINT) AS guests,
       CAST(SUM(guests) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_guests,
       {_pct_sql('guests', 'SUM(guests) OVER (PARTITION BY cohort_month)')} AS cohort_share_pct,
       CAST(total AS DECIMAL(22,2)) AS total_lifetime_room_revenue,
       {_ratio_sql('total', 'guests', 2, 2, 'DECIMAL(22,2)')} AS avg_customer_lifetime_value
FROM s
ORDER BY cohort_month, CASE guest_segment WHEN 'One-time guest' THEN 1 WHEN 'Repeat guest' THEN 2 ELSE 3 END
"""

ROOM_TYPE_CHANNEL_PERFORMANCE_SQL = f"""
WITH j AS (
  SELECT p.property_code, t.room_type_name, b.booking_channel, b.booking_status, b.agreed_nightly_rate,
         (b.check_out_date - b.check_in_date) * b.agreed_nightly_rate AS rev
  FROM bookings b JOIN hotel_properties p ON p.property_id = b.property_id
  JOIN rooms r ON r.room_id = b.room_id JOIN room_types t ON t.room_type_id = r.room_type_id)
SELECT property_code, room_type_name, booking_channel, CAST(COUNT(*) AS BIGINT) AS total_bookings,
       CAST(SUM(CASE WHEN booking_status = 'checked_out' THEN 1 ELSE 0 END) AS BIGINT) AS completed_bookings,
       CAST(SUM(CASE WHEN booking_status = 'checked_out' THEN rev END) AS DECIMAL(22,2)) AS completed_room_revenue,
       {_pct_sql("SUM(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END)", 'COUNT(*)')} AS cancellation_rate_pct,
       {_ratio_sql("COALESCE(SUM(CASE WHEN booking_status = 'checked_out' THEN agreed_nightly_rate END), 0)",
                   "SUM(CASE WHEN booking_status = 'checked_out' THEN 1 ELSE 0 END)", 2, 2, 'DECIMAL(16,2)')}
         AS avg_nightly_rate
FROM j GROUP BY 1, 2, 3
ORDER BY completed_room_revenue DESC NULLS LAST, 1, 2, 3
"""

MONTHLY_NET_CASH_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments WHERE processed_at IS NOT NULL)
SELECT CAST(date_trunc('month', CAST(timezone('Europe/Amsterdam', processed_at) AS DATE)) AS DATE) AS month_start,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(CASE WHEN payment_status = 'captured' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS captured_cash,
       CAST(SUM(CASE WHEN payment_status = 'refunded' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS refunded_cash,
       CAST(SUM(CASE WHEN payment_status = 'captured' THEN amount ELSE 0 END)
            - SUM(CASE WHEN payment_status = 'refunded' THEN amount ELSE 0 END) AS DECIMAL(23,2)) AS net_cash
FROM d GROUP BY 1 ORDER BY 1
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH per AS (
  SELECT CAST(date_trunc('month', check_in_date) AS DATE) AS month_start, booking_channel,
         CAST(COUNT(*) AS BIGINT) AS total_bookings,
         CAST(SUM(CASE WHEN booking_status = 'checked_out' THEN 1 ELSE 0 END) AS BIGINT) AS completed_bookings,
         CAST(SUM(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_bookings,
         CAST(COALESCE(SUM(CASE WHEN booking_status = 'checked_out'
                           THEN (check_out_date - check_in_date) * agreed_nightly_rate END), 0) AS DECIMAL(22,2))
           AS completed_room_revenue
  FROM bookings GROUP BY 1, 2)
SELECT *, {_ratio_sql('10000 * completed_room_revenue', 'round(SUM(completed_room_revenue) OVER (PARTITION BY month_start) * 100)', 2, 0, 'DECIMAL(10,2)')} AS revenue_share_pct
FROM per ORDER BY 1, 2
"""

ROOM_TYPE_OCCUPANCY_SQL = f"""
WITH s AS (
  SELECT room_id,
         least(check_out_date, DATE '2027-01-01') - greatest(check_in_date, DATE '2023-01-01') AS n,
         agreed_nightly_rate AS rate
  FROM bookings WHERE booking_status = 'checked_out' AND check_out_date > check_in_date
   AND check_out_date > DATE '2023-01-01' AND check_in_date <= DATE '2026-12-31'),
per_room AS (SELECT room_id, SUM(n) AS nights, SUM(n * rate) AS revenue FROM s GROUP BY room_id),
g AS (
  SELECT t.property_id, t.room_type_id, t.room_type_code, t.room_type_name,
         CAST(SUM(CASE WHEN r.is_active THEN 1 ELSE 0 END) AS BIGINT) AS active_rooms,
         CAST(COALESCE(SUM(p.revenue), 0) AS DECIMAL(24,2)) AS total_room_revenue,
         CAST(COALESCE(SUM(p.nights), 0) AS BIGINT) AS occupied_room_nights
  FROM rooms r JOIN room_types t ON t.room_type_id = r.room_type_id LEFT JOIN per_room p ON p.room_id = r.room_id
  GROUP BY 1, 2, 3, 4)
SELECT *, CAST(active_rooms * 1461 AS BIGINT) AS available_room_nights,
       {_kpis('total_room_revenue', 'occupied_room_nights', 'active_rooms * 1461')}
FROM g ORDER BY property_id, room_type_code, room_type_id
"""
