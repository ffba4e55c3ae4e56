"""The rules of the status history, checked appends of bookings, and refund alerts in any order of arrival."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staykit.operators import rules
from staykit.plans import jobs, runs
from staykit.plans.store import TableStore
from staykit.sources.tables import read_table, read_tables
from staykit.streaming import refunds
from tests.conftest import data_dir, duck, rows_of_spark, rows_of_sql, spark_table
from tests.test_guest_and_sales_reports import START, booking


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_planted_faults_of_the_status_history_are_reported(spark):
    rows = [(1, None, "pending", START, 1, "system", None), (1, "pending", "confirmed", START, 2, "system", None),
            (1, "confirmed", "confirmed", START, 3, "system", None), (1, "Confirmed", "cancelled ", START, 4, "system", None),
            (9, "pending", "no_show", START, 5, "system", None), (None, "pending", None, None, 6, None, None)]
    history = spark.createDataFrame(rows, "booking_id long, previous_status string, new_status string, changed_at timestamp, change_id long, "
                                          "change_source string, change_reason string")
    found = rules.check_status_history(history, spark.createDataFrame([(1,)], "booking_id long"))
    assert sorted((r["change_id"], r["rule"]) for r in found.collect()) == [
        (3, "row:status_change"), (4, "domain:new_status"), (4, "domain:previous_status"), (5, "fk:booking_id"),
        (6, "not_null:booking_id"), (6, "not_null:change_source"), (6, "not_null:changed_at"), (6, "not_null:new_status")]


def change(id, row, operation="insert", received=0):
    return (id, row[0], operation, row[5], row[5] + dt.timedelta(hours=received)) + row[1:17]


def parents(spark):
    code = ("H", "Hotel", "Town", "NL", None, "EUR", True, START, START)
    return {"hotel_properties": spark_table(spark, [(1, *code)], "hotel_properties"),
            "rooms": spark_table(spark, [(r, 1, 1, str(r), 1, True) for r in range(1, 6)], "rooms"),
            "guests": spark_table(spark, [(1, "GST-1", "A", "B", None, None, None, None, False, START, START)], "guests")}


def test_bookings_are_appended_only_if_they_keep_every_rule(spark):
    stored = [booking(1), booking(2, room=2), booking(3, room=2)]  # 2 and 3 share a room already
    new = [booking(10, room=3), booking(11, check_in=31), booking(12, room=4), booking(13, room=4), booking(14, room=5, guest=8),
           booking(15, room=5, hotel=2, check_in=90), booking(16, room=3, check_in=32), booking(17, room=1, nights=0, check_in=99),
           (18, "BKG-1", *booking(18, room=5, check_in=70)[2:])]
    feed = spark_table(spark, [change(i, row) for i, row in enumerate(new)] + [change(0, new[0], received=5), change(50, stored[0]),
                                                                              change(51, booking(19), "update")], "booking_changes")
    want = {11: "overlap:room_stay", 12: "overlap:room_stay", 13: "overlap:room_stay", 14: "fk:guest_id",
            15: "fk:property_id;fk:property_id,room_id", 17: "row:stay_dates", 18: "unique:booking_reference"}
    strict, lenient = fresh(), fresh()
    for store in (strict, lenient):
        TableStore(spark, store).append("bookings", spark_table(spark, stored, "bookings"))
    assert jobs.checked_append_bookings(spark, strict, feed, parents(spark)).count() == len(want)
    assert TableStore(spark, strict).read_log("bookings").count() == 3
    for _ in range(2):
        rejected = jobs.checked_append_bookings(spark, lenient, feed, parents(spark), on_error="quarantine").collect()
        assert {r["booking_id"]: r["rules"] for r in rejected} == want and len(rejected) == len(want)
        assert sorted(r["booking_id"] for r in TableStore(spark, lenient).read_log("bookings").collect()) == [1, 2, 3, 10, 16]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejected_bookings_equal_the_checks_over_all_rows(spark, request, folder):
    """Each rule, stated by the table-wide checks over stored and new rows together."""
    path = request.getfixturevalue(folder)
    got = {r["booking_id"]: set(r["rules"].split(";")) for r in runs.checked_append_bookings(spark, path).collect()}
    tables = read_tables(spark, path, "hotel_properties", "room_types", "rooms", "guests", "bookings")
    feed = read_table(spark, path, "booking_changes").where("operation = 'insert'")
    feed = feed.join(feed.groupBy("change_id").agg(F.min("received_at").alias("received_at")), ["change_id", "received_at"])
    new = feed.join(tables["bookings"], "booking_id", "left_anti").withColumns({"created_at": feed["changed_at"], "updated_at": feed["changed_at"]})
    ids = {r["booking_id"] for r in new.select("booking_id").collect()}
    together = tables["bookings"].unionByName(new.select(*tables["bookings"].columns))
    everything = {**tables, "bookings": together}
    found = [r for check in (rules.check_unique, rules.check_foreign_keys) for r in check(everything).where("table_name = 'bookings'").collect()]
    found += [r for r in rules._violations("bookings", together, rules.row_level_rules("bookings")).collect()]
    want = {}
    for r in found:
        want.setdefault(int(r["row_key"]), set()).add(r["rule"])
    for r in rules.check_no_overlap(together).collect():
        want.setdefault(r["booking_id"], set()).add("overlap:room_stay")
    assert got == {id: broken for id, broken in want.items() if id in ids} and got


def land(folder: str, name: str, rows: pa.Table, parts: int, start: int = 0) -> None:
    step = -(-rows.num_rows // parts)
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), f"{folder}/{name}/part-{start + i:03d}.parquet")


@pytest.mark.parametrize("payments_first", [True, False])
def test_refund_alerts_are_the_same_in_any_order_and_after_a_restart(spark, payments_first):
    source, folder, until = f"{data_dir()}/sf0.001", fresh(), "2025-01-01T00:00:00+00:00"
    tables = {t: pq.read_table(f"{source}/{t}.parquet") for t in ("bookings", "payments")}
    half = {t: rows.num_rows // 2 for t, rows in tables.items()}
    early, late = ("payments", "bookings") if payments_first else ("bookings", "payments")
    args = f"{folder}/bookings", f"{folder}/payments", f"{folder}/work", until, 1
    land(folder, early, tables[early], 3)
    land(folder, late, tables[late].slice(half[late]), 2)
    first = refunds.late_refund_alerts_stream(spark, *args).count()
    land(folder, late, tables[late].slice(0, half[late]), 2, start=5)
    got = refunds.late_refund_alerts_stream(spark, *args)
    expected = rows_of_sql(duck(source), refunds.LATE_REFUND_ALERTS_SQL, got.columns)
    assert rows_of_spark(got) == expected and expected and first
    log = TableStore(spark, f"{folder}/work").read_log(refunds.ALERTS)
    assert log.groupBy("booking_id", "withdrawn").count().where("count > 1").count() == 0
    assert (log.where("withdrawn").count() > 0) != payments_first
    assert rows_of_spark(refunds.late_refund_alerts_stream(spark, *args)) == expected


def test_a_refund_must_be_made_within_three_days(spark):
    rows = [booking(i, status="cancelled", cancelled_days=1) for i in range(6)] + [booking(6, status="Cancelled", cancelled_days=1), booking(7, status="cancelled")]
    due = START + dt.timedelta(days=4)

    def paid(id, booking_id, at, kind="refund", status="refunded"):
        return (id, booking_id, f"PAY-{id}", kind, "cash", status, Decimal("1.00"), "EUR", at, None, None, START, START)

    second = dt.timedelta(seconds=1)
    payments = [paid(1, 1, due), paid(2, 2, due + second), paid(3, 3, START - second), paid(4, 4, due, "deposit"), paid(5, 5, None)]
    cases = refunds.refund_cases(spark_table(spark, rows, "bookings"), spark_table(spark, payments, "payments"))
    store = TableStore(spark, fresh())
    assert refunds.update_alerts(store, cases, due).count() == 0
    assert sorted(r["booking_id"] for r in refunds.update_alerts(store, cases, due + second).collect()) == [0, 2, 4, 5]
