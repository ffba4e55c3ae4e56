"""Every job of the library as a function of ``(spark, root)``.

``root`` is a folder holding the lodging tables as ``<name>.parquet``.  Jobs
that write get a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), so they never touch the input and never share
output between runs.  Each function returns a DataFrame; nothing is
collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.time import as_instant
from staykit.operators import (
    active_guests, audit, availability, derive, drift, forecast, identity, load, loyalty, matching, model, parties, pricing, quality,
    receivables, reports, risk, survival, unmet_demand)
from staykit.operators import rules as R
from staykit.plans import buckets, jobs, upkeep
from staykit.plans.store import TableStore
from staykit.plans.validation import accepted
from staykit.schema import CORE_TABLES, spec
from staykit.session import scratch_path
from staykit.sources.tables import read_table, read_tables, table_path
from staykit.streaming import daily as stream_daily
from staykit.streaming import dedupe, history, refunds, transitions

FEED = "booking_changes"
BATCH_TIME = "2026-12-01T00:00:00+00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *CORE_TABLES)


def _current_bookings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return audit.apply_booking_changes(_t(spark, root, "bookings"), _t(spark, root, FEED), list(columns) or None)


def _daily(spark: SparkSession, root: str, start=model.CALENDAR_START, end=model.CALENDAR_END) -> DataFrame:
    return model.daily_property_performance(_t(spark, root, "hotel_properties"), _t(spark, root, "rooms"),
                                            _t(spark, root, "bookings"), start, end)


def _stream_glob(root: str, name: str = FEED) -> str:
    # A glob lets the file stream source read one dataset of a shared folder; this one matches only its exact name.
    return table_path(root, name).removesuffix("t") + "[t]"


# --- derivations ---------------------------------------------------------------------

def expand_room_inventory(spark, root):
    return derive.expand_room_inventory(_t(spark, root, "room_types")).drop("is_active")


def expand_recurring_slots(spark, root):
    return derive.expand_recurring_slots(_t(spark, root, "rooms"))


def assign_references(spark, root):
    return derive.assign_references(_t(spark, root, "bookings"), ["check_in_date", "room_id", "booking_id"])


def seasonal_rates(spark, root):
    return derive.seasonal_rates(_t(spark, root, "bookings"), _t(spark, root, "rooms"),
                                 _t(spark, root, "room_types"))


def assign_by_hash(spark, root):
    return derive.assign_by_hash(_t(spark, root, "bookings"))


def local_midnight(spark, root):
    return derive.local_midnight(_t(spark, root, "bookings"))


def payment_schedule(spark, root):
    return derive.payment_schedule(_t(spark, root, "bookings"))


def cancellation_deposits(spark, root):
    return derive.cancellation_deposits(_t(spark, root, "bookings"))


def refund_events(spark, root):
    return derive.refund_events(_t(spark, root, "bookings"), _t(spark, root, "payments"))


def derive_payment_ledger(spark, root):
    return jobs.append_payment_ledger(spark, scratch_path(spark, "ledger"),
                                      derive.derive_payment_ledger(_t(spark, root, "bookings")))


def payments_deduplicated(spark, root):
    return derive.payments_deduplicated(_t(spark, root, "payments")).select(
        "payment_id", "booking_id", "payment_reference", "payment_type", "payment_status", "amount",
        "processed_at")


# --- model and reports ---------------------------------------------------------------

def property_inventory(spark, root):
    return model.property_inventory(_t(spark, root, "rooms"))


def stay_room_nights(spark, root):
    return model.stay_room_nights(_t(spark, root, "bookings"))


def build_daily_property_performance(spark, root):
    return jobs.build_daily_property_performance(
        spark, scratch_path(spark, "daily_property_performance"), _t(spark, root, "hotel_properties"),
        _t(spark, root, "rooms"), _t(spark, root, "bookings"))


def monthly_revenue_occupancy(spark, root):
    return reports.monthly_revenue_occupancy(_daily(spark, root))


def property_monthly_performance(spark, root):
    return reports.property_monthly_performance(_daily(spark, root))


def portfolio_kpis(spark, root, start="2024-01-01", end="2024-12-31"):
    return reports.portfolio_kpis(_daily(spark, root, start, end), start, end)


def outstanding_balance_by_arrival(spark, root):
    return receivables.outstanding_balance_by_arrival(_t(spark, root, "bookings"), _t(spark, root, "payments"))


def booking_pace_by_stay_month(spark, root):
    return receivables.booking_pace_by_stay_month(_current_bookings(
        spark, root, "booking_status", "cancelled_at", "check_in_date", "check_out_date", "agreed_nightly_rate"))


def stay_calendar(spark, root):
    return model.stay_calendar(_t(spark, root, "bookings"))


def property_performance(spark, root):
    return reports.property_performance(_daily(spark, root))


def monthly_seasonality(spark, root):
    return reports.monthly_seasonality(_daily(spark, root))


def lead_time_cohorts(spark, root):
    return reports.lead_time_cohorts(_t(spark, root, "bookings"))


def cancellation_by_lead_time(spark, root):
    return reports.cancellation_by_lead_time(_t(spark, root, "bookings"))


def guest_metrics(spark, root):
    return reports.guest_metrics(_t(spark, root, "guests"), _t(spark, root, "bookings"))


def guest_segments(spark, root):
    return reports.guest_segments(reports.guest_metrics(_t(spark, root, "guests"), _t(spark, root, "bookings")))


def guest_lifetime_value_by_cohort(spark, root):
    return reports.guest_lifetime_value_by_cohort(
        reports.guest_metrics(_t(spark, root, "guests"), _t(spark, root, "bookings")))

def room_type_channel_performance(spark, root):
    return reports.room_type_channel_performance(_t(spark, root, "bookings"), _t(spark, root, "hotel_properties"),
                                                 _t(spark, root, "rooms"), _t(spark, root, "room_types"))


def executive_snapshot(spark, root):
    return reports.executive_snapshot(_t(spark, root, "bookings"), _t(spark, root, "payments"))


def monthly_net_cash(spark, root):
    return reports.monthly_net_cash(_t(spark, root, "payments"))


def approx_active_guests_by_month(spark, root):
    return reports.approx_active_guests_by_month(_t(spark, root, "bookings"))


def approx_lead_time_quantiles(spark, root):
    return reports.approx_lead_time_quantiles(_t(spark, root, "bookings"))


def channel_mix_by_month(spark, root):
    return reports.channel_mix_by_month(_t(spark, root, "bookings"))


def room_type_occupancy(spark, root):
    return reports.room_type_occupancy(_t(spark, root, "bookings"), _t(spark, root, "rooms"),
                                       _t(spark, root, "room_types"))


def guest_identity_clusters(spark, root):
    return identity.guest_identity_clusters(_t(spark, root, "guests"))


def cancellation_risk_model(spark, root):
    return risk.cancellation_risk_model(_current_bookings(
        spark, root, "booking_status", "booking_channel", "check_in_date", "check_out_date", "adults_count", "children_count",
        "agreed_nightly_rate"))


def forecast_room_nights(spark, root, cutoff="2026-07-01T00:00:00+00:00"):
    """The forecast made at ``cutoff`` beside the nights that were occupied in the end."""
    bookings, changes = _t(spark, root, "bookings"), _t(spark, root, FEED)
    start = as_instant(cutoff).date()
    state = ["property_id", "booking_status", "cancelled_at", "check_in_date", "check_out_date", "agreed_nightly_rate"]
    actual = model.daily_property_performance(
        _t(spark, root, "hotel_properties"), _t(spark, root, "rooms"), audit.apply_booking_changes(bookings, changes, state),
        start, start + dt.timedelta(days=forecast.HORIZON - 1)).where("available_room_nights > 0")
    hotels = (_t(spark, root, "rooms").where("is_active").select("property_id").distinct()
              .join(_t(spark, root, "hotel_properties"), "property_id", "left_semi"))
    known = audit.apply_booking_changes(bookings, forecast.known_at(changes, cutoff), state)
    return forecast.forecast_room_nights(known, hotels, cutoff).join(
        actual.select("property_id", "date_day", "occupied_room_nights"), ["property_id", "date_day"])


def cancellation_curve(spark, root):
    return survival.cancellation_curve(_current_bookings(
        spark, root, "booking_channel", "booking_status", "cancelled_at", "check_in_date"))


def guest_return_model(spark, root, cutoff="2026-01-01T00:00:00+00:00"):
    """The chances given at ``cutoff`` beside who came back in the half-year after it."""
    bookings, changes = _t(spark, root, "bookings"), _t(spark, root, FEED)
    state = ["guest_id", "booking_status", "cancelled_at", "check_in_date"]
    known = audit.apply_booking_changes(bookings, forecast.known_at(changes, cutoff), state)
    back = loyalty.returning_guests(audit.apply_booking_changes(bookings, changes, state), as_instant(cutoff).date())
    return loyalty.guest_return_model(known, cutoff).join(back.withColumn("back", F.lit(True)), "guest_id", "left").select(
        "guest_id", "completed_stays", "return_probability", F.coalesce("back", F.lit(False)).alias("returned"))


def rooms_free_for_stay(spark, root, first_arrival=dt.date(2025, 1, 1), last_arrival=dt.date(2025, 12, 31)):
    return availability.rooms_free_for_stay(*read_tables(spark, root, "hotel_properties", "room_types", "rooms", "bookings").values(),
                                            first_arrival, last_arrival)


def booking_parties(spark, root):
    return parties.booking_parties(_current_bookings(
        spark, root, "guest_id", "property_id", "adults_count", "children_count", "check_in_date", "check_out_date",
        "agreed_nightly_rate"))


def rate_against_last_sale(spark, root):
    return pricing.rate_against_last_sale(_t(spark, root, "bookings"), _t(spark, root, "rooms"))


def room_rate_outliers(spark, root):
    return pricing.room_rate_outliers(_t(spark, root, "bookings"), _t(spark, root, "rooms"))


def active_guests_any_period(spark, root, start="2023-01-01", end="2024-12-01"):
    days = upkeep.write_guest_days(spark, scratch_path(spark, "guest_days"), _t(spark, root, "bookings"))
    return active_guests.active_guests(days, active_guests.month_runs(spark, start, end))


def demand_on_sold_out_nights(spark, root, start="2023-01-01", end="2026-11-30"):
    current = _current_bookings(spark, root, "property_id", "booking_status", "check_in_date", "check_out_date", "agreed_nightly_rate")
    return unmet_demand.demand_on_sold_out_nights(model.daily_property_performance(
        _t(spark, root, "hotel_properties"), _t(spark, root, "rooms"), current, start, end))


def misspelt_guest_pairs(spark, root):
    return matching.misspelt_guest_pairs(_t(spark, root, "guests"))


# --- quality checks --------------------------------------------------------------------

def payment_reconciliation(spark, root):
    return quality.payment_reconciliation(_t(spark, root, "bookings"), _t(spark, root, "payments"))


def reconcile_bucketed_ledger(spark, root):
    path = scratch_path(spark, "ledger")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    return quality.payment_reconciliation(*buckets.write_ledger(spark, _t(spark, root, "bookings"), _t(spark, root, "payments"), name, path))


def missing_refunds(spark, root):
    return quality.missing_refunds(_t(spark, root, "bookings"), _t(spark, root, "payments"))


def overlapping_stays(spark, root):
    return quality.overlapping_stays(_t(spark, root, "bookings"))


def overlap_pair_count_by_room(spark, root):
    return quality.overlap_pair_count_by_room(_t(spark, root, "bookings"))


def unlinked_refunds(spark, root):
    return quality.unlinked_refunds(_t(spark, root, "payments"))


def booking_drift_check(spark, root):
    stored = _t(spark, root, "bookings")
    return drift.booking_drift_check(stored, drift.new_bookings(stored, _t(spark, root, FEED)))


def run_quality_checks(spark, root):
    return quality.quality_report(_t(spark, root, "bookings"), _t(spark, root, "payments"))


# --- integrity rules --------------------------------------------------------------------

def check_not_null(spark, root):
    return R.check_not_null(_core(spark, root))


def check_formats(spark, root):
    return R.check_formats(_core(spark, root))


def check_domains(spark, root):
    return R.check_domains(read_tables(spark, root, "bookings", "payments"))


def check_ranges(spark, root):
    return R.check_ranges(read_tables(spark, root, "room_types", "bookings", "payments"))


def check_row_rules(spark, root):
    return R.check_row_rules(_t(spark, root, "bookings"))


def check_unique(spark, root):
    return R.check_unique(_core(spark, root))


def check_unique_email(spark, root):
    return R.check_unique_email(_t(spark, root, "guests"))


def check_foreign_keys(spark, root):
    return R.check_foreign_keys(_core(spark, root))


def check_no_overlap(spark, root):
    return R.check_no_overlap(_t(spark, root, "bookings"))


def check_status_history(spark, root):
    feed, bookings = _t(spark, root, FEED), _t(spark, root, "bookings")
    valid = accepted(jobs.booking_change_rules(feed, *(_t(spark, root, t) for t in ("hotel_properties", "rooms", "guests"))))
    return R.check_status_history(audit.status_history_from_changes(feed),
                                  bookings.select("booking_id").union(valid.select("booking_id")))


def validate_core_tables(spark, root):
    return R.validate_core_tables(_core(spark, root))


# --- loads, merges and the audit trail ---------------------------------------------------

def load_core_tables(spark, root):
    return jobs.load_core_tables(spark, root, scratch_path(spark, "core"))


def refresh_bookings_and_payments(spark, root):
    store = scratch_path(spark, "core")
    jobs.load_core_tables(spark, root, store)
    return jobs.refresh_bookings_and_payments(spark, store, _t(spark, root, "bookings"),
                                              _t(spark, root, "payments"))


def checked_append_payments(spark, root):
    return jobs.checked_append_payments(spark, scratch_path(spark, "ledger"), _t(spark, root, "payments"),
                                        _t(spark, root, "bookings"), on_error="quarantine")


def checked_append_bookings(spark, root):
    store = scratch_path(spark, "bookings")
    TableStore(spark, store).append("bookings", _t(spark, root, "bookings"))
    return jobs.checked_append_bookings(spark, store, _t(spark, root, FEED), read_tables(
        spark, root, "hotel_properties", "rooms", "guests"), on_error="quarantine")


def ingest_booking_changes_checked(spark, root):
    return jobs.ingest_booking_changes_checked(
        spark, scratch_path(spark, "changes"), _t(spark, root, FEED), _t(spark, root, "hotel_properties"),
        _t(spark, root, "rooms"), _t(spark, root, "guests"))


def conform_booking_changes(spark, root, now="2025-01-01T00:00:00+00:00"):
    conformed = load.conform(_t(spark, root, FEED), spec("bookings"), now,
                             carry=("change_id", "received_at", "operation"))
    return conformed.select("change_id", "received_at", "operation", "booking_id", "booking_reference",
                            "booking_status", "adults_count", "children_count", "currency_code",
                            "agreed_nightly_rate", "booked_at")


def assign_ids(spark, root):
    return load.assign_ids(_t(spark, root, "guests"), "guests", ["guest_reference"]).select(
        "guest_id", "guest_reference", "surrogate_id")


def derive_stay_columns(spark, root):
    return load.derive_stay_columns(_t(spark, root, "bookings")).select(
        "booking_id", "stay_nights", "room_revenue_amount")


def insert_ignore_bookings(spark, root):
    store = scratch_path(spark, "bookings")
    TableStore(spark, store).append("bookings", _t(spark, root, "bookings"))
    incoming = _t(spark, root, FEED).filter(F.col("operation") == "insert")
    stored = jobs.insert_new_bookings(spark, store, incoming)
    return stored.select("booking_id", "booking_reference", "booking_status", "check_in_date", "check_out_date")


def apply_booking_changes(spark, root):
    return jobs.write_merged_bookings(spark, scratch_path(spark, "bookings"), _t(spark, root, "bookings"),
                                      _t(spark, root, FEED))


def apply_updates(spark, root, now=BATCH_TIME):
    out = jobs.write_updated_bookings(spark, scratch_path(spark, "bookings"), _t(spark, root, "bookings"),
                                      _t(spark, root, FEED), now)
    return out.select("booking_id", "booking_status", "agreed_nightly_rate", "cancelled_at", "guest_id",
                      "created_at", "updated_at")


def booking_state_as_of(spark, root, as_of="2025-07-01T00:00:00+00:00"):
    return audit.booking_state_as_of(_t(spark, root, "bookings"), _t(spark, root, FEED), as_of)


def booking_status_history_from_changes(spark, root):
    return jobs.append_status_history(spark, scratch_path(spark, "audit"),
                                      audit.status_history_from_changes(_t(spark, root, FEED)))


def status_history_diff(spark, root, now="2025-01-01T00:00:00+00:00"):
    before = _t(spark, root, "bookings")
    after = audit.apply_booking_changes(before, _t(spark, root, FEED), ["booking_status"])
    return audit.status_history_diff(before, after, now).select(
        "booking_id", "previous_status", "new_status", "change_source", "change_reason")


# --- upkeep of stored tables ---------------------------------------------------------------

def booking_versions(spark, root):
    return upkeep.write_booking_versions(spark, scratch_path(spark, "versions"), _t(spark, root, "bookings"),
                                         _t(spark, root, FEED))


def booking_knowledge_periods(spark, root):
    return upkeep.write_knowledge_periods(spark, scratch_path(spark, "knowledge"), _t(spark, root, FEED))


def daily_house_count(spark, root):
    return upkeep.daily_house_count(spark, scratch_path(spark, "calendar"), _t(spark, root, "hotel_properties"),
                                    _current_bookings(spark, root, "property_id", "room_id", "booking_status", "check_in_date",
                                                      "check_out_date", "adults_count", "children_count"))


def merge_duplicate_guests(spark, root, now=BATCH_TIME):
    return upkeep.merge_duplicate_guests(spark, scratch_path(spark, "guests"), _t(spark, root, "guests"),
                                         _t(spark, root, "bookings"), now)


def erase_inactive_guests(spark, root, since="2024-12-01T00:00:00+00:00", now=BATCH_TIME):
    return upkeep.erase_inactive_guests(spark, scratch_path(spark, "guests"), _t(spark, root, "guests"), _t(spark, root, "bookings"),
                                        _t(spark, root, FEED), since, now)


def resolve_double_bookings(spark, root, now=BATCH_TIME):
    return upkeep.resolve_double_bookings(spark, scratch_path(spark, "bookings"), _current_bookings(spark, root),
                                          _t(spark, root, "rooms"), now)


def standardise_core_tables(spark, root, now=BATCH_TIME):
    return upkeep.standardise_tables(spark, scratch_path(spark, "core"), read_tables(
        spark, root, "hotel_properties", "guests", "bookings", "payments"), now)


# --- streams ----------------------------------------------------------------------------

def booking_status_history_stream(spark, root):
    return history.status_history_stream(spark, _stream_glob(root), scratch_path(spark, "history_stream"))


def dedupe_change_feed_stream(spark, root):
    out = dedupe.dedupe_change_feed_stream(spark, _stream_glob(root), scratch_path(spark, "dedupe_stream"))
    return out.select("change_id", "booking_id", "changed_at", "received_at", "booking_status")


def stream_status_transition_counts(spark, root):
    return transitions.stream_status_transition_counts(spark, _stream_glob(root),
                                                       scratch_path(spark, "transition_stream"))


def late_refund_alerts_stream(spark, root, until="2025-01-01T00:00:00+00:00"):
    return refunds.late_refund_alerts_stream(spark, _stream_glob(root, "bookings"), _stream_glob(root, "payments"),
                                             scratch_path(spark, "refund_stream"), until)


def stream_daily_performance(spark, root):
    return stream_daily.stream_daily_performance(
        spark, _stream_glob(root), _stream_glob(root, "bookings"), scratch_path(spark, "daily_stream"),
        _t(spark, root, "hotel_properties"), _t(spark, root, "rooms"))


def sql_twins() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that plain SQL can express.

    The tables are views under their own names.  Approximate sketches, the
    learned model, identity clusters and the write jobs' reports have none.
    """
    from staykit.operators import audit as A, derive as D, load as L, model as M, quality as Q
    from staykit.operators import front_desk, knowledge, privacy, reports as P, rules as C, versions
    return {
        "expand_room_inventory": D.EXPAND_ROOM_INVENTORY_SQL,
        "expand_recurring_slots": D.EXPAND_RECURRING_SLOTS_SQL,
        "assign_references": D.ASSIGN_REFERENCES_SQL,
        "seasonal_rates": D.SEASONAL_RATES_SQL,
        "assign_by_hash": D.ASSIGN_BY_HASH_SQL,
        "local_midnight": D.LOCAL_MIDNIGHT_SQL,
        "payment_schedule": D.PAYMENT_SCHEDULE_SQL,
        "cancellation_deposits": D.CANCELLATION_DEPOSITS_SQL,
        "refund_events": D.REFUND_EVENTS_SQL,
        "derive_payment_ledger": D.DERIVE_PAYMENT_LEDGER_SQL,
        "payments_deduplicated": D.PAYMENTS_DEDUPLICATED_SQL,
        "property_inventory": M.PROPERTY_INVENTORY_SQL,
        "stay_room_nights": M.STAY_ROOM_NIGHTS_SQL,
        "build_daily_property_performance": M.DAILY_PROPERTY_PERFORMANCE_SQL,
        "monthly_revenue_occupancy": P.MONTHLY_REVENUE_OCCUPANCY_SQL,
        "property_monthly_performance": P.PROPERTY_MONTHLY_PERFORMANCE_SQL,
        "portfolio_kpis": P.PORTFOLIO_KPIS_SQL,
        "property_performance": P.PROPERTY_PERFORMANCE_SQL,
        "monthly_seasonality": P.MONTHLY_SEASONALITY_SQL,
        "lead_time_cohorts": P.LEAD_TIME_COHORTS_SQL,
        "cancellation_by_lead_time": P.CANCELLATION_BY_LEAD_TIME_SQL,
        "guest_metrics": P.GUEST_METRICS_SQL,
        "guest_segments": P.GUEST_SEGMENTS_SQL,
        "room_type_channel_performance": P.ROOM_TYPE_CHANNEL_PERFORMANCE_SQL,
        "monthly_net_cash": P.MONTHLY_NET_CASH_SQL,
        "channel_mix_by_month": P.CHANNEL_MIX_BY_MONTH_SQL,
        "guest_lifetime_value_by_cohort": P.GUEST_LIFETIME_VALUE_BY_COHORT_SQL,
        "room_type_occupancy": P.ROOM_TYPE_OCCUPANCY_SQL,
        "reconcile_bucketed_ledger": Q.PAYMENT_RECONCILIATION_SQL,
        "room_rate_outliers": pricing.ROOM_RATE_OUTLIERS_SQL,
        "payment_reconciliation": Q.PAYMENT_RECONCILIATION_SQL,
        "missing_refunds": Q.MISSING_REFUNDS_SQL,
        "overlapping_stays": Q.OVERLAPPING_STAYS_SQL,
        "overlap_pair_count_by_room": Q.OVERLAP_PAIR_COUNT_BY_ROOM_SQL,
        "unlinked_refunds": Q.UNLINKED_REFUNDS_SQL,
        "run_quality_checks": Q.RUN_QUALITY_CHECKS_SQL,
        "check_not_null": C.CHECK_NOT_NULL_SQL,
        "check_domains": C.CHECK_DOMAINS_SQL,
        "check_ranges": C.CHECK_RANGES_SQL,
        "check_row_rules": C.CHECK_ROW_RULES_SQL,
        "check_unique": C.CHECK_UNIQUE_SQL,
        "check_unique_email": C.CHECK_UNIQUE_EMAIL_SQL,
        "check_foreign_keys": C.CHECK_FOREIGN_KEYS_SQL,
        "check_no_overlap": C.CHECK_NO_OVERLAP_SQL,
        "derive_stay_columns": L.DERIVE_STAY_COLUMNS_SQL,
        "assign_ids": L.ASSIGN_IDS_SQL,
        "conform_booking_changes": L.CONFORM_BOOKING_CHANGES_SQL,
        "insert_ignore_bookings": L.INSERT_IGNORE_BOOKINGS_SQL,
        "apply_booking_changes": A.APPLY_BOOKING_CHANGES_SQL,
        "booking_state_as_of": A.BOOKING_STATE_AS_OF_SQL,
        "booking_status_history_from_changes": A.BOOKING_STATUS_HISTORY_FROM_CHANGES_SQL,
        "booking_status_history_stream": A.BOOKING_STATUS_HISTORY_FROM_CHANGES_SQL,
        "status_history_diff": A.STATUS_HISTORY_DIFF_SQL,
        "apply_updates": A.APPLY_UPDATES_SQL,
        "booking_versions": versions.BOOKING_VERSIONS_SQL,
        "booking_knowledge_periods": knowledge.BOOKING_KNOWLEDGE_PERIODS_SQL,
        "booking_drift_check": drift.BOOKING_DRIFT_CHECK_SQL,
        "booking_parties": parties.BOOKING_PARTIES_SQL,
        "cancellation_curve": survival.CANCELLATION_CURVE_SQL,
        "late_refund_alerts_stream": refunds.LATE_REFUND_ALERTS_SQL,
        "misspelt_guest_pairs": matching.MISSPELT_GUEST_PAIRS_SQL,
        "rooms_free_for_stay": availability.ROOMS_FREE_FOR_STAY_SQL,
        "erase_inactive_guests": privacy.ERASE_INACTIVE_GUESTS_SQL,
        "rate_against_last_sale": pricing.RATE_AGAINST_LAST_SALE_SQL,
        "daily_house_count": front_desk.daily_house_count_sql(A.APPLY_BOOKING_CHANGES_SQL),
    }
