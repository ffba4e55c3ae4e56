"""Hand-worked cases: omitted columns, clock changes, rounding, and ties in the change feed."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from staykit.operators import audit, derive, load, quality, reports
from staykit.schema import spec
from tests.conftest import spark_table

UTC = dt.timezone.utc


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def booking(id, start, nights=1, rate="100.00", status="confirmed", cancelled=None, updated=at(2025, 1, 2), guest=1, room=1):
    return (id, f"BKG-{id}", 1, guest, room, at(2025, 1, 1), start, start + dt.timedelta(days=nights), status, "direct", 2, 0,
            "EUR", D(rate), cancelled, None, None, at(2025, 1, 1), updated)


def change(id, changed, received, booked):
    return (id, booked[0], "update", changed, received, *booked[1:17])


def payment(id, booking_id, kind, status, amount, processed=None, related=None):
    return (id, booking_id, f"PAY-{id}", kind, "cash", status, D(amount), "EUR", processed, None, related, at(2025, 1, 1),
            at(2025, 1, 1))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_omitted_columns_take_defaults(spark):
    incoming = spark.createDataFrame([("7", None)], "booking_id string, currency_code string")
    row = load.conform(incoming, spec("bookings"), at(2025, 5, 1, 12)).first()
    assert (row["booking_id"], row["currency_code"], row["adults_count"], row["children_count"]) == (7, None, 1, 0)
    assert row["booked_at"] == row["updated_at"] == dt.datetime(2025, 5, 1, 12)
    assert row["booking_status"] is None and row["cancelled_at"] is None


def test_local_midnight_across_both_clock_changes(spark):
    # Amsterdam goes from UTC+1 to UTC+2 on 30 March 2025 and back on 26 October, each time after midnight.
    days = [dt.date(2025, 3, 30), dt.date(2025, 3, 31), dt.date(2025, 10, 26), dt.date(2025, 10, 27)]
    stays = spark_table(spark, [booking(i, day) for i, day in enumerate(days)], "bookings")
    got = [r["midnight_at"] for r in derive.local_midnight(stays, days_before=0).orderBy("booking_id").collect()]
    assert got == [dt.datetime(2025, 3, 29, 23), dt.datetime(2025, 3, 30, 22), dt.datetime(2025, 10, 25, 22),
                   dt.datetime(2025, 10, 26, 23)]


def test_ledger_rounds_each_part_and_links_refunds(spark):
    stays = spark_table(spark, [
        booking(1, dt.date(2025, 7, 1), 1, "182.90", "checked_out"),
        booking(2, dt.date(2025, 7, 1), 3, "100.00", "cancelled", at(2025, 6, 1)),
        booking(3, dt.date(2025, 7, 1), 1, "80.00", "cancelled"), booking(4, dt.date(2025, 7, 1), status="no_show")], "bookings")
    got = rows(derive.derive_payment_ledger(stays).select("payment_reference", "payment_status", "amount", "processed_at",
                                                          "related_reference"))
    booked = dt.datetime(2025, 1, 1, 1)
    assert got == [("PAY-BALANCE-1", "captured", D("137.18"), dt.datetime(2025, 6, 30, 22), None),
                   ("PAY-DEPOSIT-1", "captured", D("45.73"), booked, None),
                   ("PAY-DEPOSIT-2", "captured", D("75.00"), booked, None),
                   ("PAY-DEPOSIT-3", "captured", D("20.00"), booked, None),
                   ("PAY-REFUND-2", "refunded", D("75.00"), dt.datetime(2025, 6, 1, 1), "PAY-DEPOSIT-2")]


def test_seasonal_rates_add_the_uplift_to_the_factor(spark):
    stays = spark_table(spark, [booking(15, dt.date(2025, 7, 1)), booking(17, dt.date(2025, 1, 1))], "bookings")
    rooms = spark_table(spark, [(1, 1, 5, "1", 1, True)], "rooms")
    types = spark_table(spark, [(5, 1, "STD", "Standard", D("99.99"), 2, True)], "room_types")
    got = derive.seasonal_rates(stays, rooms, types).orderBy("booking_id").collect()
    peak, low = derive.SEASON_FACTORS["peak"], derive.SEASON_FACTORS["low"]
    cent = D("0.01")
    assert [r["seasonal_rate"] for r in got] == [(D("99.99") * D(str(peak))).quantize(cent, "ROUND_HALF_UP"),
                                                 (D("99.99") * (D(str(low)) + D("0.02"))).quantize(cent, "ROUND_HALF_UP")]


def test_ties_in_the_feed_go_to_the_greatest_change(spark):
    day, tie = dt.date(2025, 7, 1), at(2025, 2, 1)
    stored = spark_table(spark, [booking(1, day, updated=tie), booking(2, day)], "bookings")
    feed = spark_table(spark, [
        change(11, tie, at(2025, 2, 3), booking(1, day, status="pending")),
        change(12, tie, at(2025, 2, 2), booking(1, day, status="checked_in")),
        change(13, tie, at(2025, 2, 2), booking(2, day, status="pending")),
        change(14, tie, at(2025, 2, 1), booking(2, day, status="checked_in")),
        change(15, tie, at(2025, 2, 1), booking(3, day, status="checked_in"))], "booking_changes")
    merged = {r["booking_id"]: r for r in audit.apply_booking_changes(stored, feed).collect()}
    # A change as old as the stored row does not replace it; a past state is taken from the feed.
    assert {i: r["booking_status"] for i, r in merged.items()} == {1: "confirmed", 2: "checked_in", 3: "checked_in"}
    assert merged[3]["created_at"] == dt.datetime(2025, 1, 1) and merged[2]["updated_at"] == dt.datetime(2025, 2, 1)
    then = audit.booking_state_as_of(stored, feed, tie)
    assert rows(then.select("booking_id", "booking_status")) == [(1, "checked_in"), (2, "checked_in"), (3, "checked_in")]
    before = audit.booking_state_as_of(stored, feed, at(2025, 1, 31))
    assert rows(before.select("booking_id", "booking_status")) == [(1, "confirmed"), (2, "confirmed")]
    changed = audit.status_history_diff(stored, audit.apply_booking_changes(stored, feed), tie)
    assert rows(changed.select("booking_id", "previous_status", "new_status")) == [
        (2, "confirmed", "checked_in"), (3, None, "checked_in")]


def test_updates_store_nulls_and_stamp_unchanged_rows(spark):
    day, now = dt.date(2025, 7, 1), at(2025, 3, 1)
    stored = spark_table(spark, [booking(1, day, status="cancelled", cancelled=at(2025, 1, 2)), booking(2, day), booking(3, day)],
                         "bookings")
    updates = spark_table(spark, [booking(1, day), booking(2, day), booking(9, day)], "bookings")
    got = audit.apply_updates(stored, updates, now).select("booking_id", "booking_status", "cancelled_at", "updated_at")
    stamp = dt.datetime(2025, 3, 1)
    assert rows(got) == [(1, "confirmed", None, stamp), (2, "confirmed", None, stamp),
                         (3, "confirmed", None, dt.datetime(2025, 1, 2))]


def test_refunds_without_a_fitting_original(spark):
    payments = spark_table(spark, [
        payment(1, 1, "deposit", "captured", "50.00"), payment(2, 1, "refund", "refunded", "50.00", related=1),
        payment(3, 1, "refund", "refunded", "50.01", related=1), payment(4, 2, "refund", "refunded", "50.00", related=1),
        payment(5, 1, "refund", "refunded", "1.00", related=99), payment(6, 1, "refund", "refunded", "1.00")], "payments")
    assert rows(quality.unlinked_refunds(payments).select("payment_id", "reason")) == [
        (3, "exceeds_original"), (4, "other_booking"), (5, "missing_original"), (6, "no_link")]


def test_net_cash_falls_in_the_local_month(spark):
    last_hour = at(2025, 6, 30, 22)  # midnight in Amsterdam
    copies = [payment(1, 1, "deposit", "captured", "50.00", last_hour)] * 2
    payments = spark_table(spark, [*copies, payment(2, 1, "refund", "refunded", "20.00", at(2025, 6, 30, 21)),
                                   payment(3, 1, "fee", "captured", "5.00")], "payments")
    got = reports.monthly_net_cash(payments).select("month_start", "payments", "captured_cash", "refunded_cash")
    assert rows(got.orderBy(F.col("month_start"))) == [(dt.date(2025, 6, 1), 1, D("0.00"), D("20.00")),
                                                       (dt.date(2025, 7, 1), 1, D("50.00"), D("0.00"))]
