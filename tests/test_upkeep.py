"""Jobs that keep stored tables in order, against plain Python over the same rows and hand-worked cases."""

import datetime as dt
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from staykit.operators import audit, identity, repair, rooming
from staykit.plans import runs, upkeep
from staykit.plans.store import TableStore
from staykit.schema import SCHEMAS
from staykit.sources.tables import read_table
from tests.conftest import spark_table

NOW = dt.datetime(2026, 12, 1)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-store-", dir="/tmp")


def booking(id, room, booked, start, end, status="confirmed"):
    day = dt.date(2025, 3, 1)
    made = dt.datetime(2025, 1, 1) + dt.timedelta(hours=booked)
    return (id, f"BKG-{id}", 1, 1, room, made, day + dt.timedelta(days=start), day + dt.timedelta(days=end), status, "direct",
            2, 0, "EUR", Decimal("100.00"), None, None, None, made, made)


def rooming_by_hand(bookings, rooms):
    """Settle all bookings in one list, comparing each with all that hold a room."""
    stays = sorted((b for b in bookings if b["check_out_date"] > b["check_in_date"] and b["room_id"] is not None
                    and (b["booking_status"] or "").strip(" ").lower() not in ("cancelled", "no_show")),
                   key=lambda b: (b["booked_at"], b["booking_id"]))
    held = {}

    def free(room, stay):
        return all(o["check_out_date"] <= stay["check_in_date"] or o["check_in_date"] >= stay["check_out_date"]
                   for o in held.get(room, []))

    lost = []
    for s in stays:
        if free(s["room_id"], s):
            held.setdefault(s["room_id"], []).append(s)
        else:
            lost.append(s)
    kinds = {r["room_id"]: (r["property_id"], r["room_type_id"]) for r in rooms}
    out = {}
    for s in lost:
        options = sorted(r["room_id"] for r in rooms if r["is_active"] and kinds[r["room_id"]] == kinds.get(s["room_id"]))
        new = next((r for r in options if free(r, s)), None)
        if new is not None:
            held.setdefault(new, []).append(s)
        out[s["booking_id"]] = (s["room_id"], new)
    return out


def test_double_bookings_move_as_in_one_list(spark, odd):
    current = audit.apply_booking_changes(read_table(spark, odd, "bookings"), read_table(spark, odd, "booking_changes"))
    rooms = read_table(spark, odd, "rooms")
    got = {r[0]: (r[1], r[2]) for r in rooming.resolve_double_bookings(current, rooms).collect()}
    assert got == rooming_by_hand(current.collect(), rooms.collect())


def test_crowded_rooms_move_as_in_one_list(spark):
    rooms = spark_table(spark, [(r, 1, r % 2, str(r), 1, r != 3) for r in range(8)], "rooms")
    # Room 9 is not in the room table; stays run over month ends and link into long chains.
    rows = [booking(i, (i * 7) % 10, (i * 37) % 50, (i * 13) % 90, (i * 13) % 90 + i % 40, "Cancelled " if i % 11 == 0 else "confirmed")
            for i in range(200)]
    bookings = spark_table(spark, rows, "bookings")
    expected = rooming_by_hand(bookings.collect(), rooms.collect())
    got = {r[0]: (r[1], r[2]) for r in rooming.resolve_double_bookings(bookings, rooms).collect()}
    assert got == expected
    assert any(new is None for _, new in got.values()) and any(new is not None for _, new in got.values())


def test_moved_bookings_are_stamped_and_others_stay(spark):
    rooms = spark_table(spark, [(1, 1, 1, "1", 1, True), (2, 1, 1, "2", 1, True)], "rooms")
    bookings = spark_table(spark, [booking(1, 1, 5, 0, 3), booking(2, 1, 4, 2, 4), booking(3, 1, 1, 4, 5)], "bookings")
    store = fresh()
    lost = upkeep.resolve_double_bookings(spark, store, bookings, rooms, NOW).collect()
    assert [tuple(r) for r in lost] == [(1, 1, 2)]
    stored = {r["booking_id"]: r for r in TableStore(spark, store).read("bookings").collect()}
    assert [stored[i]["room_id"] for i in (1, 2, 3)] == [2, 1, 1]
    assert [stored[i]["updated_at"] == NOW for i in (1, 2, 3)] == [True, False, False]
    assert stored[1]["created_at"] == dt.datetime(2025, 1, 1, 5)


def test_merged_guests_take_the_newest_known_values(spark, odd):
    guests, bookings = read_table(spark, odd, "guests"), read_table(spark, odd, "bookings")
    store = fresh()
    merged = {r["guest_id"]: r for r in upkeep.merge_duplicate_guests(spark, store, guests, bookings, NOW).collect()}
    cluster = {r["guest_id"]: r["cluster_id"] for r in identity.guest_identity_clusters(guests).collect()}
    members = {}
    for g in guests.collect():
        members.setdefault(cluster[g["guest_id"]], []).append(g)
    assert merged.keys() == members.keys() and any(len(m) > 1 for m in members.values())
    booked = [r["guest_id"] for r in bookings.select("guest_id").collect()]
    for key, profiles in members.items():
        profiles.sort(key=lambda g: (g["updated_at"], g["guest_id"]))
        for field in identity.PROFILE_FIELDS:
            assert merged[key][field] == next((g[field] for g in reversed(profiles) if g[field] is not None), None)
        assert merged[key]["merged_profiles"] == len(profiles)
        assert merged[key]["updated_at"] == (NOW if len(profiles) > 1 else profiles[0]["updated_at"])
        assert merged[key]["guest_reference"] == next(g["guest_reference"] for g in profiles if g["guest_id"] == key)
    assert sum(r["bookings"] for r in merged.values()) == sum(g in cluster for g in booked)
    stored = {r["booking_id"]: r for r in TableStore(spark, store).read("bookings").collect()}
    for b in bookings.collect():
        owner = cluster.get(b["guest_id"], b["guest_id"])
        assert stored[b["booking_id"]]["guest_id"] == owner
        assert stored[b["booking_id"]]["updated_at"] == (b["updated_at"] if owner == b["guest_id"] else NOW)


def test_repairs_change_only_case_and_spacing(spark):
    made = dt.datetime(2025, 1, 1)
    # Made-up payments; ı is a dotless i, which is not an ASCII letter.
    values = [(1, "pay-1\n", " Credit Card", "eur"), (2, "PAY-2", "paypal", "EUR"), (2, "PAY-2", "paypal", "EUR"),
              (3, "PAY 3", None, "ınr"), (4, "pay-4", "cash", "EUR"), (4, "pay-4", "cash", "EUR")]
    rows = spark_table(spark, [(i, 1, ref, "deposit", method, "captured", Decimal("1.00"), cur, made, None, None, made, made)
                               for i, ref, method, cur in values], "payments")
    found = sorted(tuple(r)[1:] for r in repair.replaced_values("payments", rows).collect())
    assert found == [("1", "currency_code", "eur", "EUR"), ("1", "payment_method", " Credit Card", "credit_card"),
                     ("1", "payment_reference", "pay-1\n", "PAY-1"), ("4", "payment_reference", "pay-4", "PAY-4")]
    fixed = repair.standardise("payments", rows, NOW)
    assert {(r["payment_id"], r["updated_at"] == NOW) for r in fixed.collect()} == {(1, True), (2, False), (3, False), (4, True)}
    assert fixed.count() == rows.count() and repair.replaced_values("payments", fixed).count() == 0


def test_repaired_tables_have_nothing_left_to_repair(spark, odd):
    report = runs.standardise_core_tables(spark, odd).collect()
    assert report and all(re.sub(r"[\s_]", "", r["old_value"]).lower() == r["new_value"].replace("_", "").lower() for r in report)


def test_versions_skip_repeated_states_and_late_copies(spark):
    def change(id, hour, received, status):
        b = booking(1, 1, 0, 0, 2, status)
        return (id, 1, "update", dt.datetime(2025, 2, 1, hour), dt.datetime(2025, 2, received)) + b[1:17]

    stored = spark_table(spark, [booking(1, 1, 0, 0, 2, "pending")], "bookings")
    feed = spark_table(spark, [change(3, 5, 9, "cancelled"), change(1, 3, 2, "pending"), change(2, 4, 3, "confirmed"),
                               change(2, 4, 8, "no_show"), change(4, 5, 2, "checked_in")], "booking_changes")
    from staykit.operators.versions import booking_versions
    got = [(r["version_number"], r["booking_status"], r["valid_from"], r["valid_to"])
           for r in booking_versions(stored, feed).orderBy("version_number").collect()]
    at = [dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1, 4), dt.datetime(2025, 2, 1, 5)]
    assert got == [(1, "pending", at[0], at[1]), (2, "confirmed", at[1], at[2]), (3, "checked_in", at[2], None)]


def test_calendar_days_are_stored_once(spark):
    store = fresh()
    assert upkeep.extend_calendar(spark, store, dt.date(2023, 1, 1), dt.date(2023, 1, 5)).count() == 5
    assert upkeep.extend_calendar(spark, store, dt.date(2023, 1, 4), dt.date(2023, 1, 7)).count() == 4
    days = [r["date_day"] for r in TableStore(spark, store).read_log("dim_date").collect()]
    assert len(days) == len(set(days)) == 7


def test_erased_guests_lose_their_texts_once(spark, monkeypatch):
    old, since = dt.datetime(2020, 1, 1), dt.datetime(2024, 12, 1)
    guests = spark_table(spark, [
        (1, "GST-1", "Ann", "Lee", "ann@example.com", None, "Gent", "BE", True, old, old),
        (2, "GST-2", "Bo", "Roe", None, "+310000001", None, "NL", None, old, old),
        (3, "GST-3", "Cy", "Poe", None, None, None, None, False, since, since),
        (4, "GST-4", "Erased", "Erased", None, None, None, "NL", False, old, old)], "guests")

    def of(guest, id, start, text):
        row = booking(id, 1, 0, start, start + 2)
        return (*row[:3], guest, *row[4:16], text, *row[17:])

    rows = [of(1, 1, -400, "late arrival"), of(1, 2, -300, None), of(2, 3, -400, "cot"), of(2, 4, 0, None), of(None, 5, 0, "quiet room"),
            *[of(1, i, -i, "no feathers") for i in range(410, 420)]]
    bookings = spark_table(spark, rows, "bookings")
    none = spark.createDataFrame([], SCHEMAS["booking_changes"])
    for accounts in (2, upkeep.LARGE_ACCOUNTS):  # guest 1 has most bookings and is joined either way
        monkeypatch.setattr(upkeep, "LARGE_ACCOUNTS", accounts)
        store = fresh()
        after = {r["guest_id"]: r for r in upkeep.erase_inactive_guests(spark, store, guests, bookings, none, since, NOW).collect()}
        assert [after[i]["last_name"] for i in (1, 2, 3, 4)] == ["Erased", "Roe", "Poe", "Erased"]
        assert [after[i]["updated_at"] == NOW for i in (1, 2, 3, 4)] == [True, False, False, False]
        assert (after[1]["email"], after[1]["city"], after[1]["marketing_consent"], after[1]["country_code"]) == (None, None, False, "BE")
        stored = TableStore(spark, store).read("bookings")
        by_id = {r["booking_id"]: r for r in stored.collect()}
        assert len(by_id) == len(rows) == stored.count()
        assert [by_id[i]["special_requests"] for i in (1, 2, 3, 4, 5, 410)] == [None, None, "cot", None, "quiet room", None]
        assert [by_id[i]["updated_at"] == NOW for i in (1, 2, 3, 4, 5, 410)] == [True, False, False, False, False, True]
        again = upkeep.erase_inactive_guests(spark, store, TableStore(spark, store).read("guests"), stored, none, since, dt.datetime(2027, 1, 1))
        assert {r["guest_id"]: r for r in again.collect()} == after
        assert {r["booking_id"]: r for r in TableStore(spark, store).read("bookings").collect()} == by_id
