"""A hand-worked case of three hotels, four rooms, four guests and six bookings.

The hotels, guests and bookings are made up for the test.  Lead times sit on
both sides of every cohort boundary, and one balance is overpaid by a cent.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from staykit.operators import audit, quality, reports
from staykit.operators import rules as R
from tests.conftest import spark_table

UTC = dt.timezone.utc


def ams_midnight(y, m, d):
    # Amsterdam is UTC+1 in winter.
    return dt.datetime(y, m, d, tzinfo=UTC) - dt.timedelta(hours=1)


T0 = dt.datetime(2023, 11, 1, tzinfo=UTC)


def _props():
    return [(1, "AAA", "Alpha", "Amsterdam", "NL", None, "EUR", True, T0, T0),
            (2, "BBB", "Beta", "Utrecht", "NL", None, "EUR", True, T0, T0),
            (3, "CCC", "Gamma", "Rotterdam", "NL", None, "EUR", True, T0, T0)]


def _room_types():
    return [(11, 1, "STD", "Standard", D("100.00"), 2, True),
            (12, 1, "STE", "Suite", D("200.00"), 4, True),
            (21, 2, "STD", "Standard", D("80.00"), 2, True)]


def _rooms():
    return [(101, 1, 11, "A101", 1, True), (102, 1, 12, "A102", 1, True),
            (103, 1, 11, "A103", 1, False), (201, 2, 21, "B201", 2, False)]


def _guests():
    return [(g, f"GST-{g:04d}", f"First{g}", f"Last{g}", f"guest{g}@example.test", None, "Town", "NL", True, T0, T0)
            for g in (1, 2, 3, 4)]


def _booking(bid, room, prop, guest, booked, cin, cout, status, channel, rate, cancelled=None):
    return (bid, f"BKG-{bid:07d}", prop, guest, room, booked, cin, cout, status, channel, 2, 0, "EUR", D(rate),
            cancelled, None, None, booked, booked)


def _bookings():
    d = dt.date
    return [
        _booking(1, 101, 1, 1, ams_midnight(2024, 1, 23), d(2024, 1, 30), d(2024, 2, 2), "checked_out", "direct",
                 "100.00"),
        _booking(2, 101, 1, 1, ams_midnight(2024, 1, 25), d(2024, 2, 2), d(2024, 2, 3), "checked_out", "direct",
                 "182.90"),
        _booking(3, 102, 1, 2, ams_midnight(2024, 1, 1), d(2024, 1, 31), d(2024, 2, 2), "checked_out", "ota",
                 "200.00"),
        _booking(4, 101, 1, 4, ams_midnight(2023, 12, 31), d(2024, 1, 31), d(2024, 2, 1), "cancelled", "ota",
                 "120.00", ams_midnight(2024, 1, 10)),
        _booking(5, 102, 1, 4, ams_midnight(2023, 12, 4), d(2024, 2, 2), d(2024, 2, 3), "no_show", "ota", "200.00",
                 ams_midnight(2024, 2, 3)),
        _booking(6, 201, 2, 2, ams_midnight(2023, 12, 2), d(2024, 2, 1), d(2024, 2, 2), "confirmed", "website",
                 "80.00"),
    ]


def _pay(pid, bid, kind, status, amount, related=None):
    return (pid, bid, f"PAY-{kind.upper()}-{bid:07d}", kind, "credit_card", status, D(amount), "EUR", T0, None,
            related, T0, T0)


def _payments():
    return [_pay(1, 1, "deposit", "captured", "75.00"), _pay(2, 1, "balance", "captured", "225.00"),
            _pay(3, 2, "deposit", "captured", "45.73"), _pay(4, 2, "balance", "captured", "137.18"),
            _pay(5, 3, "deposit", "captured", "100.00"), _pay(6, 3, "balance", "captured", "300.00"),
            _pay(7, 4, "deposit", "captured", "30.00"), _pay(8, 4, "refund", "refunded", "30.00", 7)]


@pytest.fixture(scope="module")
def case(spark):
    return {
        "hotel_properties": spark_table(spark, _props(), "hotel_properties"),
        "room_types": spark_table(spark, _room_types(), "room_types"),
        "rooms": spark_table(spark, _rooms(), "rooms"),
        "guests": spark_table(spark, _guests(), "guests"),
        "bookings": spark_table(spark, _bookings(), "bookings"),
        "payments": spark_table(spark, _payments(), "payments"),
    }


def _tuples(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_cancellation_by_lead_time(case):
    got = _tuples(reports.cancellation_by_lead_time(case["bookings"]), "*")
    assert got == [
        ("direct", "0-7 days", 1, 0, D("0.00"), D("7.0")),
        ("direct", "8-30 days", 1, 0, D("0.00"), D("8.0")),
        ("ota", "8-30 days", 1, 0, D("0.00"), D("30.0")),
        ("ota", "31-60 days", 2, 1, D("50.00"), D("45.5")),
        ("website", "61+ days", 1, 0, D("0.00"), D("61.0")),
    ]


def test_lead_times_in_utc_are_a_day_longer(case):
    utc = reports.lead_time_cohorts(case["bookings"], tz="UTC").orderBy("booking_id")
    assert [r["lead_time_days"] for r in utc.collect()] == [8, 9, 31, 32, 61, 62]


def test_guest_segments(case):
    got = _tuples(reports.guest_segments(reports.guest_metrics(case["guests"], case["bookings"])), "*")
    assert got == [
        ("No completed stay", 2, D("50.00"), D("0.00"), D("0.00")),
        ("One-time guest", 1, D("25.00"), D("400.00"), D("400.00")),
        ("Repeat guest", 1, D("25.00"), D("482.90"), D("482.90")),
    ]


def test_room_type_channel_performance(case):
    got = _tuples(reports.room_type_channel_performance(case["bookings"], case["hotel_properties"], case["rooms"],
                                                        case["room_types"]), "*")
    assert got == [
        ("AAA", "Standard", "direct", 2, 2, D("482.90"), D("0.00"), D("141.45")),
        ("AAA", "Suite", "ota", 2, 1, D("400.00"), D("0.00"), D("200.00")),
        ("AAA", "Standard", "ota", 1, 0, None, D("100.00"), None),
        ("BBB", "Standard", "website", 1, 0, None, D("0.00"), None),
    ]


def test_executive_snapshot(case):
    got = _tuples(reports.executive_snapshot(case["bookings"], case["payments"]), "*")
    assert got == [(6, 3, 1, D("16.67"), D("882.90"), D("882.91"), 2, D("441.45"))]


def test_executive_snapshot_on_empty_input(case):
    got = _tuples(reports.executive_snapshot(case["bookings"].limit(0), case["payments"].limit(0)), "*")
    assert got == [(0, 0, 0, None, None, None, 0, None)]


def test_quality_report(case):
    got = dict(_tuples(quality.quality_report(case["bookings"], case["payments"]), "*"))
    assert got == {"completed_booking_payment_reconciliation": 1, "cancelled_booking_refund_exists": 0,
                   "active_room_stay_overlap": 0}


def test_missing_refund_and_null_net_cash(case):
    no_refund = case["payments"].filter("payment_type <> 'refund'")
    assert _tuples(quality.missing_refunds(case["bookings"], no_refund), "booking_id") == [(4,)]
    snap = reports.executive_snapshot(case["bookings"], no_refund).first()
    assert snap["net_cash_collected"] is None


def test_reconciliation_without_first_payments(case):
    rest = case["payments"].filter("booking_id <> 1")
    got = sorted(_tuples(quality.payment_reconciliation(case["bookings"], rest), "booking_id"))
    assert got == [(1,), (2,)]


def test_added_overlap_is_found_as_pairs_flags_and_counts(spark, case):
    b7 = _booking(7, 101, 1, 3, ams_midnight(2024, 1, 20), dt.date(2024, 1, 31), dt.date(2024, 2, 3),
                  "confirmed", "direct", "90.00")
    bookings = case["bookings"].unionByName(spark_table(spark, [b7], "bookings"))
    pairs = sorted(_tuples(quality.overlapping_stays(bookings), "booking_id_a", "booking_id_b", "overlap_nights"))
    assert pairs == [(1, 7, 2), (2, 7, 1)]
    assert sorted(_tuples(R.check_no_overlap(bookings), "booking_id")) == [(1,), (2,), (7,)]
    assert _tuples(quality.overlap_pair_count_by_room(bookings), "*") == [(101, 2, 3)]


def test_status_log_with_a_repeat(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3, 4)]
    base = _bookings()[0]
    rows = []
    for i, (status, at) in enumerate(zip(["pending", "confirmed", "confirmed", "cancelled"], t)):
        booking = list(base[1:17])
        booking[7] = status
        rows.append((100 + i, 1, "update", at, at, *booking))
    changes = spark_table(spark, rows, "booking_changes")
    got = _tuples(audit.status_history_from_changes(changes).orderBy("changed_at"), "previous_status", "new_status")
    assert got == [(None, "pending"), ("pending", "confirmed"), ("confirmed", "cancelled")]
