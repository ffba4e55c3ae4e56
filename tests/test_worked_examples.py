"""Small inputs with results worked out by hand or with Python's own functions."""

import datetime as dt
import hashlib
import uuid
from decimal import Decimal as D

from staykit.operators import derive, load, reports

DAY = dt.date


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_surrogate_ids_are_digests_of_the_natural_key(spark):
    given = spark.createDataFrame([("GST-1", None), ("GST-2", "kept"), (None, None)], "guest_reference string, surrogate_id string")
    first = str(uuid.UUID(hashlib.md5(b"guests|GST-1").hexdigest()))
    assert rows(load.assign_ids(given, "guests", ["guest_reference"], keep_existing=True), "guest_reference", "surrogate_id") == [
        ("GST-1", first), ("GST-2", "kept"), (None, None)]


def test_codes_become_ids_and_unknown_ones_drop(spark):
    given = spark.createDataFrame([("a", "AMS"), ("b", "ams"), ("c", "UTR"), ("d", None), ("e", "UTR")], "row string, property_code string")
    hotels = spark.createDataFrame([(1, "AMS"), (2, "UTR"), (3, None)], "property_id long, property_code string")
    assert rows(load.resolve_keys(given, hotels, "property_code", "property_id"), "row", "property_id") == [("a", 1), ("c", 2), ("e", 2)]


def test_nights_and_revenue_of_every_booking(spark):
    given = spark.createDataFrame([(1, DAY(2024, 2, 28), DAY(2024, 3, 1), D("99.99")), (2, DAY(2024, 3, 1), DAY(2024, 3, 1), D("50.00")),
                                   (3, DAY(2024, 3, 2), DAY(2024, 3, 1), D("50.00"))],
                                  "booking_id long, check_in_date date, check_out_date date, agreed_nightly_rate decimal(12,2)")
    assert rows(load.derive_stay_columns(given), "booking_id", "stay_nights", "room_revenue_amount") == [
        (1, 2, D("199.98")), (2, 0, D("0.00")), (3, -1, D("-50.00"))]


def test_rooms_are_numbered_by_type_code_within_the_hotel(spark):
    types = spark.createDataFrame([(7, 1, "STE"), (8, 1, "DLX"), (9, 2, "STD")], "room_type_id long, property_id long, room_type_code string")
    got = rows(derive.expand_room_inventory(types, per_type=6), "property_id", "room_type_id", "room_number", "floor_number")
    assert len(got) == 18
    assert {r[2:] for r in got if r[1] == 8} == {(str(n), 1) for n in range(101, 107)}
    assert {r[2:] for r in got if r[1] == 7} == {("107", 1), ("108", 1), ("109", 1), ("110", 1), ("111", 2), ("112", 2)}
    assert {r[2:] for r in got if r[1] == 9} == {(str(n), 1) for n in range(101, 107)}


def test_slots_repeat_with_a_shift_per_room(spark):
    rooms = spark.createDataFrame([(1, "AA312"), (2, "7"), (3, "Suite")], "room_id long, room_number string")
    got = rows(derive.expand_recurring_slots(rooms, "2023-12-30", every_days=10, count=2, stagger=10), "room_id", "slot_index", "slot_date")
    assert got == [(1, 0, DAY(2024, 1, 1)), (1, 1, DAY(2024, 1, 11)), (2, 0, DAY(2024, 1, 6)), (2, 1, DAY(2024, 1, 16))]


def test_labels_follow_the_hash_and_the_season(spark):
    cuts = {1: (55, 82), 4: (68, 88), 7: (82, 94)}
    given = [(i, f"BKG-{i}", DAY(2024, (1, 4, 7)[i % 3], 5)) for i in range(90)]
    want = []
    for i, reference, day in given:
        bucket = int(hashlib.md5(reference.encode()).hexdigest()[:8], 16) % 100
        low, high = cuts[day.month]
        want.append((i, bucket, "checked_out" if bucket < low else "cancelled" if bucket < high else "no_show"))
    frame = spark.createDataFrame(given, "booking_id long, booking_reference string, check_in_date date")
    assert rows(derive.assign_by_hash(frame), "booking_id", "bucket", "label") == sorted(want, key=repr)


def test_measures_of_periods_hotels_and_months_are_ratios_of_sums(spark):
    days = [(DAY(2023, 1, 1), 1, "A", 4, 1, "100.00"), (DAY(2024, 1, 1), 1, "A", 4, 2, "100.01"), (DAY(2024, 1, 1), 2, "B", 2, 0, "0.00"),
            (DAY(2024, 7, 9), 2, "B", 2, 2, "301.00"), (DAY(2024, 7, 9), 3, "C", 0, 0, "0.00")]
    daily = spark.createDataFrame([(*d[:3], d[2], *d[3:5], D(d[5])) for d in days],
                                  "date_day date, property_id long, property_code string, property_name string, available_room_nights long, "
                                  "occupied_room_nights long, gross_room_revenue decimal(14,2)")
    measures = ["total_room_revenue", "occupancy_rate_pct", "adr", "revpar"]
    assert rows(reports.portfolio_kpis(daily, "2024-01-01", "2024-06-30"), *measures) == [(D("100.01"), D("33.33"), D("50.01"), D("16.67"))]
    hotels = [tuple(r[c] for c in ("property_code", *measures)) for r in reports.property_performance(daily).collect()]
    assert hotels == [("B", D("301.00"), D("50.00"), D("150.50"), D("75.25")), ("A", D("200.01"), D("37.50"), D("66.67"), D("25.00")),
                      ("C", D("0.00"), None, None, None)]
    assert rows(reports.monthly_seasonality(daily), "calendar_month", *measures) == [
        (1, D("200.01"), D("30.00"), D("66.67"), D("20.00")), (7, D("301.00"), D("100.00"), D("150.50"), D("150.50"))]
