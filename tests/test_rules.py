"""Each integrity rule catches its bad row and passes clean and null values.

The rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staykit.operators import rules as R
from tests.conftest import spark_table
from tests.test_golden_case import _booking, _bookings, _guests, _pay, _payments, _props, _room_types, _rooms, T0

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def clean(spark):
    return {
        "hotel_properties": spark_table(spark, _props(), "hotel_properties"),
        "room_types": spark_table(spark, _room_types(), "room_types"),
        "rooms": spark_table(spark, _rooms(), "rooms"),
        "guests": spark_table(spark, _guests(), "guests"),
        "bookings": spark_table(spark, _bookings(), "bookings"),
        "payments": spark_table(spark, _payments(), "payments"),
    }


def rules_of(df):
    return sorted((r["table_name"], r["rule"], r["row_key"]) for r in df.collect())


def test_clean_tables_break_no_rule(clean):
    assert R.validate_core_tables(clean).count() == 0


def test_not_null(spark, clean):
    g = list(_guests()[0])
    g[2] = None
    guests = clean["guests"].unionByName(spark_table(spark, [tuple([9] + g[1:])], "guests"))
    assert rules_of(R.check_not_null({"guests": guests})) == [("guests", "not_null:first_name", "9")]


@pytest.mark.parametrize("country, broken", [("nl", True), ("NL\n", True), ("NL ", True), (None, False),
                                             ("NL", False)])
def test_country_format(spark, country, broken):
    g = list(_guests()[0])
    g[7] = country
    found = R.check_formats({"guests": spark_table(spark, [tuple(g)], "guests")}).count()
    assert found == (1 if broken else 0)


def test_email_format_ignores_case(spark):
    g = list(_guests()[0])
    g[4] = "Guest.One@Example.TEST"
    assert R.check_formats({"guests": spark_table(spark, [tuple(g)], "guests")}).count() == 0
    g[4] = "no-at-sign.example.test"
    assert rules_of(R.check_formats({"guests": spark_table(spark, [tuple(g)], "guests")})) == [
        ("guests", "format:email", "1")]


def test_domain_and_ranges(spark):
    b = list(_bookings()[0])
    b[9] = "phone"
    b[10] = 0
    bookings = spark_table(spark, [tuple(b)], "bookings")
    assert [(r["rule"], r["value"]) for r in R.check_domains({"bookings": bookings}).collect()] == [
        ("domain:booking_channel", "phone")]
    assert rules_of(R.check_ranges({"bookings": bookings})) == [("bookings", "range:guest_counts", "1")]
    p = list(_payments()[0])
    p[6] = p[6] * 0
    assert rules_of(R.check_ranges({"payments": spark_table(spark, [tuple(p)], "payments")})) == [
        ("payments", "range:amount", "1")]


def test_row_rules(spark):
    same_day = _booking(1, 101, 1, 1, T0, dt.date(2024, 1, 5), dt.date(2024, 1, 5), "checked_out", "direct", "1.00")
    no_show = _booking(2, 101, 1, 1, T0, dt.date(2024, 1, 6), dt.date(2024, 1, 7), "no_show", "direct", "1.00")
    bookings = spark_table(spark, [same_day, no_show], "bookings")
    assert rules_of(R.check_row_rules(bookings)) == [("bookings", "row:cancellation_details", "2"),
                                                     ("bookings", "row:stay_dates", "1")]


def test_unique_reference_and_email(spark, clean):
    dup = list(_bookings()[1])
    dup[1] = _bookings()[0][1]
    bookings = spark_table(spark, [_bookings()[0], tuple(dup)], "bookings")
    assert rules_of(R.check_unique({"bookings": bookings})) == [
        ("bookings", "unique:booking_reference", "1"), ("bookings", "unique:booking_reference", "2")]
    a, b, c, d = (list(g) for g in _guests())
    a[4], b[4], c[4], d[4] = "A@x.io", "a@X.io", None, None
    guests = spark_table(spark, [tuple(a), tuple(b), tuple(c), tuple(d)], "guests")
    assert sorted(r["guest_id"] for r in R.check_unique_email(guests).collect()) == [1, 2]


@pytest.mark.parametrize("check", [R.check_unique, R.check_foreign_keys, R.validate_core_tables])
def test_each_key_rule_joins_in_its_own_stage(clean, capsys, check):
    # In one stage with the other joins of a union, a join gets one or two tasks for all its keys.
    check(clean).explain()
    above, joins = [], 0
    for line in capsys.readouterr().out.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        above = [(d, o) for d, o in above if d < depth]
        if "Join " in operator:
            joins += 1
            assert next(o for _, o in reversed(above) if o.startswith(("Union", "Exchange", "BroadcastExchange", "SortMergeJoin",
                                                                        "BroadcastHashJoin"))) != "Union", operator
        above.append((depth, operator))
    assert joins >= 12


def test_composite_foreign_key(spark, clean):
    wrong = _booking(9, 201, 1, 1, T0, dt.date(2024, 3, 1), dt.date(2024, 3, 2), "confirmed", "direct", "1.00")
    tables = dict(clean, bookings=clean["bookings"].unionByName(spark_table(spark, [wrong], "bookings")))
    assert rules_of(R.check_foreign_keys(tables)) == [("bookings", "fk:property_id,room_id", "9")]


def test_null_foreign_key_passes(spark, clean):
    p = list(_payments()[0])
    p[0], p[2], p[10] = 99, "PAY-X-99", None
    tables = dict(clean, payments=clean["payments"].unionByName(spark_table(spark, [tuple(p)], "payments")))
    assert R.check_foreign_keys(tables).count() == 0


def test_overlap_flags_equal_pair_members(spark, sf001):
    from staykit.operators import quality
    from staykit.sources.tables import read_table
    bookings = read_table(spark, sf001, "bookings")
    pairs = quality.overlapping_stays(bookings)
    members = pairs.select(F.col("booking_id_a").alias("booking_id")).union(
        pairs.select(F.col("booking_id_b"))).distinct()
    flagged = R.check_no_overlap(bookings).select("booking_id")
    assert sorted(members.collect()) == sorted(flagged.collect())
    per_room = quality.overlap_pair_count_by_room(bookings).agg(F.sum("overlapping_pairs")).first()[0]
    assert per_room == pairs.count()


def test_self_reference_rejects_whole_chains(spark, clean):
    from staykit.plans.validation import RULES, validate

    def pay(pid, related, amount="10.00"):
        p = list(_pay(pid, 1, "refund", "refunded", amount, related))
        p[2] = f"PAY-CHAIN-{pid}"
        return tuple(p)

    # Made-up payments: 101 <- 102 are fine; 104 breaks a range rule, so 103 -> 104
    # and 105 -> 103 fall with it; 106 points at no payment and 107 -> 106; 109 is
    # a repeated key, so both copies and 110 -> 109 are rejected; 108 has no reference.
    rows = [pay(101, None), pay(102, 101), pay(103, 104), pay(104, None, "0.00"), pay(105, 103),
            pay(106, 999), pay(107, 106), pay(108, None), pay(109, None), pay(109, None), pay(110, 109)]
    verdicts = validate({"payments": spark_table(spark, rows, "payments")},
                        accepted_parents={"bookings": clean["bookings"]})
    got = sorted((r["payment_id"], "fk:related_payment_id" in r[RULES])
                 for r in verdicts["payments"].select("payment_id", RULES).collect())

    # Brute force: shrink the accepted set until every kept reference is kept.
    ids = [r[0] for r in rows]
    own_ok = {r[0] for r in rows if ids.count(r[0]) == 1 and r[6] > 0}
    kept = set(own_ok)
    while True:
        nxt = {r[0] for r in rows if r[0] in own_ok and (r[10] is None or r[10] in kept)}
        if nxt == kept:
            break
        kept = nxt
    expected = sorted((r[0], r[10] is not None and r[10] not in kept) for r in rows)
    assert got == expected
    assert sorted(accepted_ids for (accepted_ids,) in
                  verdicts["payments"].filter(F.size(RULES) == 0).select("payment_id").collect()) == [101, 102, 108]
