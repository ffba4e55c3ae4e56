"""Name matching, curves, sketches, parties, prices, hidden demand and drift, worked by hand or by comparing everything."""

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from staykit.operators import (active_guests, availability, drift, knowledge, loyalty, matching, parties, pricing, survival,
                               unmet_demand)
from staykit.plans import runs, upkeep
from staykit.sources.tables import read_table
from tests.conftest import spark_table

START = dt.datetime(2025, 1, 1, 12)


def booking(id, guest=1, hotel=1, room=1, minutes=0.0, nights=2, status="confirmed", rate="100.00", cancelled_days=None, check_in=30,
            channel="direct", currency="EUR"):
    made = START + dt.timedelta(minutes=minutes)
    day = START.date() + dt.timedelta(days=check_in)
    gone = None if cancelled_days is None else made + dt.timedelta(days=cancelled_days)
    return (id, f"BKG-{id}", hotel, guest, room, made, day, day + dt.timedelta(days=nights), status, channel, 2, 1, currency,
            Decimal(rate), gone, None, None, made, made)


def one_slip(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    edits |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in set(b) for k in (0, 1)}
    return b in edits


def test_misspelt_names_equal_comparing_all_guests(spark):
    rng = random.Random(4)
    rows = []  # Made-up names of few letters, so that slips are common.
    for i in range(260):
        first, last = ("".join(rng.choice("aeéT") for _ in range(rng.randrange(1, 4))) for _ in range(2))
        rows.append((i, f"GST-{i}", rng.choice(["", " ", "\t"]) + first, last + rng.choice(["", "\n"]), None, None, None,
                     rng.choice(["NL", "nl ", "DE", None]), None, START, START))
    rows += [(900, "GST-900", None, "x", None, None, None, "NL", None, START, START), (901, "GST-901", " ", "x", None, None, None, "NL", None, START, START)]
    plain = {r[0]: (f"{r[2].strip()} {r[3].strip()}".lower(), r[7].strip().lower()) for r in rows if r[7] and r[2] and r[2].strip()}
    want = {(a, b, int(plain[a][0] != plain[b][0])) for a in plain for b in plain
            if a < b and plain[a][1] == plain[b][1] and (plain[a][0] == plain[b][0] or one_slip(plain[a][0], plain[b][0]))}
    got = [tuple(r) for r in matching.misspelt_guest_pairs(spark_table(spark, rows, "guests")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and {d for *_, d in want} == {0, 1}


def test_cancellation_curve_counts_open_bookings_while_followed(spark):
    rows = [booking(1, status="cancelled", cancelled_days=1), booking(2, status=" Cancelled", cancelled_days=3), booking(3, check_in=2),
            booking(4, check_in=5), booking(5, check_in=-4), booking(6, status="cancelled"), booking(7, status="cancelled", cancelled_days=0, channel=None)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in survival.cancellation_curve(spark_table(spark, rows, "bookings")).collect()}
    want = {("direct", 0): (5, 0, 1), ("direct", 1): (4, 1, 3 / 4), ("direct", 2): (3, 0, 3 / 4), ("direct", 3): (2, 1, 3 / 8),
            ("direct", 4): (1, 0, 3 / 8), ("direct", 5): (1, 0, 3 / 8), (None, 0): (1, 1, 0)}
    assert got.keys() == want.keys()
    for key, (at_risk, cancelled, kept) in want.items():
        assert got[key][:2] == (at_risk, cancelled) and math.isclose(got[key][2], kept, abs_tol=1e-12)


def test_stored_guest_days_answer_any_period(spark, sf001):
    bookings, store = read_table(spark, sf001, "bookings"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upkeep.write_guest_days(spark, store, bookings.where("check_in_date < '2024-03-10'"))
    upkeep.write_guest_days(spark, store, bookings.where("check_in_date >= '2024-03-01'"))
    days = upkeep.write_guest_days(spark, store, bookings.where("check_in_date between '2024-02-01' and '2024-05-31'"))
    rng = random.Random(9)
    spans = [sorted(dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(900)) for _ in range(2)) for _ in range(60)]
    got = active_guests.active_guests(days, spark.createDataFrame(spans, "period_start date, period_end date")).collect()
    stays = [(r[0], r[1]) for r in bookings.where("booking_status = 'checked_out'").select("check_in_date", "guest_id").collect()]
    assert len(got) == len({tuple(s) for s in spans})
    for r in got:
        inside = [guest for day, guest in stays if r["period_start"] <= day <= r["period_end"]]
        exact = len(set(inside) - {None})
        assert r["completed_bookings"] == len(inside)
        assert abs(r["active_guests_estimate"] - exact) <= max(5, 0.05 * exact)


def test_month_runs_cover_two_years(spark, sf001):
    rows = runs.active_guests_any_period(spark, sf001).collect()
    assert len(rows) == 300 and max(r["period_end"] for r in rows) == dt.date(2024, 12, 31)


@pytest.mark.parametrize("seed", range(3))
def test_knowledge_periods_equal_a_replay_of_the_feed(spark, seed):
    rng = random.Random(seed)
    hour = lambda n: START + dt.timedelta(hours=n)
    feed = []
    for change in range(60):
        b = booking(rng.randrange(6), rate=f"{change}.00")
        at, late = rng.randrange(12), rng.randrange(9)
        feed += [(change, b[0], "update", hour(at), hour(at + late + again)) + b[1:17] for again in ((0, 3) if change % 5 == 0 else (0,))]
    rows = knowledge.booking_knowledge_periods(spark_table(spark, feed, "booking_changes")).collect()
    assert all((r["known_to"] is None or r["known_from"] < r["known_to"]) and (r["valid_to"] is None or r["valid_from"] < r["valid_to"]) for r in rows)
    for known in range(24):
        for valid in range(14):
            states = {}
            for change, id, _, at, received, *_ in sorted(feed, key=lambda r: (r[3], r[0])):
                if received <= hour(known) and at <= hour(valid):
                    states[id] = change
            holds = [r for r in rows if r["known_from"] <= hour(known) and (r["known_to"] is None or hour(known) < r["known_to"])
                     and r["valid_from"] <= hour(valid) and (r["valid_to"] is None or hour(valid) < r["valid_to"])]
            assert len(holds) == len(states) and {r["booking_id"]: r["change_id"] for r in holds} == states


def test_last_sale_skips_the_same_instant_and_spans_months(spark):
    rooms = spark_table(spark, [(1, 1, 7, "1", 1, True), (2, 1, 7, "2", 1, True), (3, 1, 8, "3", 1, True)], "rooms")
    month = 60 * 24 * 31
    rows = [booking(1, rate="80.00", check_in=200), booking(2, room=2, rate="100.00", minutes=month, check_in=200),
            booking(3, room=2, rate="99.99", minutes=month, check_in=200), booking(4, rate="0.00", minutes=4 * month, check_in=201),
            booking(5, rate="50.00", minutes=4 * month + 1, check_in=200), booking(6, room=3, check_in=200),
            booking(7, minutes=9, currency="GBP", check_in=200), booking(8, room=99), booking(9, minutes=9, check_in=100)]
    got = {r[0]: (r[2], r[3], r[4]) for r in pricing.rate_against_last_sale(spark_table(spark, rows, "bookings"), rooms).collect()}
    money = Decimal
    assert got == {1: (None,) * 3, 2: (1, money("80.00"), money("25.00")), 3: (1, money("80.00"), money("24.99")),
                   4: (3, money("99.99"), money("-100.00")), 5: (4, money("0.00"), None), 6: (None,) * 3, 7: (None,) * 3, 9: (None,) * 3}


def test_parties_end_after_half_an_hour_without_a_booking(spark):
    rows = [booking(5), booking(4), booking(3, minutes=29.99), booking(2, minutes=59.98), booking(1, minutes=89.98), booking(6, hotel=2),
            booking(7, guest=None), booking(8, guest=None), booking(9, guest=2, nights=3, rate="10.50")]
    got = {r["first_booking_id"]: (r["bookings"], r["guests"], r["room_revenue"]) for r in parties.booking_parties(
        spark_table(spark, rows, "bookings")).collect()}
    two = Decimal("200.00")
    assert got == {4: (4, 12, 4 * two), 1: (1, 3, two), 6: (1, 3, two), 7: (1, 3, two), 8: (1, 3, two), 9: (1, 3, Decimal("31.50"))}


def test_hidden_demand_is_recovered(spark):
    rng = np.random.default_rng(2)
    wanted = rng.poisson(9.0, 3000)
    days = [(1, dt.date(2023 + i // 28 % 9, 3, 1 + i % 28), 8, int(min(8, n))) for i, n in enumerate(wanted)]
    days += [(2, dt.date(2023, 5, 1), 3, 3), (3, dt.date(2023, 5, 1), 4, 1), (3, dt.date(2024, 5, 1), 4, 2), (4, dt.date(2024, 5, 1), 0, 2)]
    daily = spark.createDataFrame(days, "property_id long, date_day date, available_room_nights long, occupied_room_nights long")
    got = {r["property_id"]: r for r in unmet_demand.demand_on_sold_out_nights(daily).collect()}
    assert abs(got[1]["mean_demand"] - 9) < 0.2 and abs(got[1]["lost_room_nights"] / np.maximum(wanted - 8, 0).sum() - 1) < 0.1
    assert (got[2]["mean_demand"], got[2]["lost_room_nights"], got[2]["sold_out_days"]) == (None, None, 1)
    assert (got[3]["mean_demand"], got[3]["lost_room_nights"]) == (1.5, 0) and 4 not in got


def test_mean_of_capped_counts_has_the_greatest_likelihood():
    occupied, sold_out, days = np.array([0, 2, 3, 5]), np.array([False, False, False, True]), np.array([1, 2, 4, 30])

    def likelihood(mean):
        chance = [math.exp(-mean) * mean ** k / math.factorial(k) for k in range(80)]
        return sum(n * math.log(sum(chance[k:]) if full else chance[k]) for k, full, n in zip(occupied, sold_out, days))

    best = unmet_demand.likeliest_mean(occupied, sold_out, days)
    assert all(likelihood(best) > likelihood(best * f) for f in (0.9, 0.999, 1.001, 1.1))


def test_drift_flags_a_shift_and_not_a_new_order(spark):
    rng = random.Random(7)
    stored = [booking(i, rate=f"{rng.randrange(50, 150)}.00", channel=rng.choice(["direct", "ota"])) for i in range(600)]
    shifted = [booking(i, rate=f"{rng.randrange(70, 170)}.00", channel=rng.choice(["direct", "ota"])) for i in range(400)]
    frames = [spark_table(spark, rows, "bookings") for rows in (stored, stored[::-1], shifted, [])]
    same = drift.booking_drift_check(frames[0], frames[1]).collect()
    assert len(same) == 7 and all(r["distance"] == 0 and not r["drifted"] for r in same)
    moved = {r["column_name"]: r["drifted"] for r in drift.booking_drift_check(frames[0], frames[2]).collect()}
    assert moved["agreed_nightly_rate"] and not moved["booking_channel"]
    none = drift.booking_drift_check(frames[0], frames[3]).where(F.col("distance").isNull() & F.col("drifted").isNull() & (F.col("new_rows") == 0))
    assert none.count() == 7


def test_free_rooms_need_one_gap_for_the_whole_stay(spark):
    hotels = spark_table(spark, [(1, "NL-A", "A", "A", "NL", None, "EUR", True, START, START),
                                 (2, "NL-B", "B", "B", "NL", None, "EUR", False, START, START)], "hotel_properties")
    types = spark_table(spark, [(1, 1, "STD", "Standard", Decimal(90), 2, True), (2, 1, "OLD", "Old", Decimal(50), 2, False),
                                (3, 2, "STD", "Standard", Decimal(90), 2, True)], "room_types")
    rooms = spark_table(spark, [(1, 1, 1, "1", 1, True), (2, 1, 1, "2", 1, True), (3, 1, 1, "3", 1, False), (4, 1, 2, "4", 1, True),
                                (5, 2, 3, "5", 1, True)], "rooms")
    first = dt.date(2025, 1, 1)
    # Room 1 is taken before the period, then on nights 2 and 3 by two stays at once; room 2 on night 5.  Others take nothing.
    stays = [booking(1, room=1, check_in=-5, nights=5), booking(2, room=1, check_in=2, nights=1), booking(3, room=1, check_in=2, nights=2, hotel=2),
             booking(4, room=2, check_in=5, nights=1), booking(5, room=2, check_in=3, nights=0), booking(6, room=2, check_in=1, status="cancelled")]
    out = availability.rooms_free_for_stay(hotels, types, rooms, spark_table(spark, stays, "bookings"), first, first + dt.timedelta(days=9))
    taken = {1: {2, 3}, 2: {5}}
    want = {(1, 1, first + dt.timedelta(days=day), n, 2, sum(not taken[room] & set(range(day, day + n)) for room in taken))
            for day in range(10) for n in range(1, 8)}
    got = [tuple(r) for r in out.collect()]
    assert set(got) == want and len(got) == len(want)


def test_chance_of_return_is_better_than_the_average_and_needs_no_later_rows(spark, sf001):
    rows = runs.guest_return_model(spark, sf001).toPandas()
    came, chance = rows["returned"].to_numpy(), rows["return_probability"].to_numpy()
    share = came.mean()
    assert rows["guest_id"].is_unique and (rows["completed_stays"] > 0).all() and 0 < chance.min() and chance.max() < 1
    assert -np.log(np.where(came, chance, 1 - chance)).mean() < 0.95 * -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_chance_of_return_without_earlier_years(spark):
    stays = [booking(1, guest=1, status="checked_out"), booking(2, guest=None, status="checked_out"), booking(3, guest=2)]
    got = loyalty.guest_return_model(spark_table(spark, stays, "bookings"), "2025-06-01").collect()
    assert [tuple(r) for r in got] == [(1, 1, 0.5)]
    assert loyalty.guest_return_model(spark_table(spark, [], "bookings"), "2025-06-01").collect() == []


def test_rates_far_from_the_usual_one_are_reported(spark):
    rooms = spark_table(spark, [(1, 1, 1, "1", 1, True), (2, 1, 2, "2", 1, True)], "rooms")
    stays = [*[booking(i, rate=str(98 + i)) for i in range(5)], booking(5, rate="10.00", nights=3), booking(6, rate="400"), booking(7, rate="120"),
             booking(8, rate="1", status="cancelled"), booking(9, rate="1", currency="GBP"), booking(10, rate="1", room=2), booking(11, rate="1", room=3)]
    got = pricing.room_rate_outliers(spark_table(spark, stays, "bookings"), rooms).collect()
    # The usual rate is 100.5; the distances from it are 0.5, 0.5, 1.5, 1.5, 2.5, 19.5, 90.5 and 299.5, so the least spread applies.
    assert {r["booking_id"]: (r["usual_rate"], r["spread"], r["lost_revenue"]) for r in got} == {
        5: (100.5, 100.5 * 0.05, 271.5), 6: (100.5, 100.5 * 0.05, -599.0)}


def test_ledger_in_buckets_is_reconciled_without_a_shuffle(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runs.reconcile_bucketed_ledger(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Exchange" in runs.payment_reconciliation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
