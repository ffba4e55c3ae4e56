"""Long chains of references, repeated runs, late publishes and the reports on stays to come."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from staykit.operators import derive, identity, receivables
from staykit.plans import jobs, runs
from staykit.plans.store import TableStore
from staykit.plans.validation import RULES, settle_self_reference
from staykit.schema import FOREIGN_KEYS
from staykit.sources.tables import read_table
from tests.conftest import spark_table

SELF_REFERENCE = next(fk for fk in FOREIGN_KEYS if fk.child == fk.parent == "payments")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_bad_payment_rejects_the_whole_chain_behind_it(spark):
    rng = random.Random(6)
    rows = [(i, i - 1 if i else None, i == 0) for i in range(200)]  # a chain behind a bad row
    rows += [(i, i - 1 if i > 300 else None, False) for i in range(300, 500)]  # a good chain
    rows += [(600, 601, False), (601, 600, False), (700, 999, False)]  # a ring, and a missing reference
    rows += [(i, rng.randrange(800, i) if i > 800 else None, rng.random() < 0.05) for i in range(800, 1000) if i != 999]
    accepted = {k for k, _, bad in rows if not bad}
    while True:
        kept = {k for k, ref, bad in rows if k in accepted and (ref is None or ref in accepted)}
        if kept == accepted:
            break
        accepted = kept
    judged = spark.createDataFrame(rows, "payment_id long, related_payment_id long, bad boolean").withColumn(
        RULES, F.when(F.col("bad"), F.array(F.lit("other"))).otherwise(F.array().cast("array<string>")))
    settled = settle_self_reference(SELF_REFERENCE, judged)
    assert {r["payment_id"] for r in settled.where(F.size(RULES) == 0).collect()} == accepted


def test_guests_linked_in_a_long_chain_are_one_cluster(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)  # neighbours in the chain share an email or a phone number in turn
    rows = [(g, f"m{(n + 1) // 2}@x.test", f"0612{n // 2:06d}") for n, g in enumerate(ids)]
    guests = spark.createDataFrame(rows, "guest_id long, email string, phone_number string")
    clusters = identity.guest_identity_clusters(guests).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in clusters] == [(0, 1000)]


def test_repeated_ingest_leaves_quarantine_unchanged(spark, odd):
    store, counts = fresh(), []
    for _ in range(2):
        jobs.ingest_booking_changes_checked(spark, store, read_table(spark, odd, "booking_changes"),
                                            *(read_table(spark, odd, t) for t in ("hotel_properties", "rooms", "guests")))
        counts.append([spark.read.parquet(path).count() for path in (
            TableStore(spark, store).quarantine_path("booking_changes"), TableStore(spark, store).log_path("booking_changes"))])
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_the_last_published_version_is_current_and_lost_updates_fail(spark):
    store = TableStore(spark, fresh())
    assert store.current_version() is None
    long_job, short_job = "2025-a", "2025-b"
    store.publish(short_job, {"t": store.write_table(short_job, "t", spark.range(1))})
    store.publish(long_job, {"t": store.write_table(long_job, "t", spark.range(2))})
    assert store.current_version() == long_job and store.read("t").count() == 2
    with pytest.raises(RuntimeError):
        store.write_version({"u": spark.range(1)}, keep_from=short_job)


def test_payment_ledger_is_appended_once(spark, sf001):
    store, ledger = fresh(), derive.derive_payment_ledger(read_table(spark, sf001, "bookings"))
    first = jobs.append_payment_ledger(spark, store, ledger).count()
    assert first == ledger.count() == jobs.append_payment_ledger(spark, store, ledger).count()


def test_undated_deposits_are_refunded_last(spark):
    at = dt.datetime(2024, 1, 2)
    bookings = spark_table(spark, [], "bookings").select("booking_id", "booking_reference", "booking_status", "cancelled_at")
    bookings = spark.createDataFrame([(1, "BKG-1", "cancelled", at)], bookings.schema)
    payments = spark.createDataFrame(
        [(5, 1, "a", "deposit", "captured", None, 1), (6, 1, "b", "deposit", "captured", at, 2)],
        "payment_id long, booking_id long, payment_reference string, payment_type string, payment_status string, "
        "processed_at timestamp, amount int")
    assert derive.refund_events(bookings, payments).first()["related_payment_id"] == 6


def test_outstanding_balance_by_hand(spark):
    day = dt.date(2025, 3, 5)
    bookings = spark.createDataFrame(
        [(1, "confirmed", day, 2), (2, "confirmed", day, 2), (3, "confirmed", day, 1), (4, "pending", day, 1)],
        "booking_id long, booking_status string, check_in_date date, n int").select(
        "*", F.expr("date_add(check_in_date, n)").alias("check_out_date"), F.expr("100.00").alias("agreed_nightly_rate"))
    payments = spark.createDataFrame([(1, 1, "captured", 50), (1, 1, "captured", 50), (2, 2, "captured", 300), (3, 3, "failed", 100)],
                                     "payment_id long, booking_id long, payment_status string, amount int")
    row = receivables.outstanding_balance_by_arrival(bookings, payments.withColumn("amount", F.expr("cast(amount as decimal(12,2))"))).collect()
    assert [tuple(map(str, r)) for r in row] == [("2025-03-03", "3", "2", "500.00", "350.00", "250.00")]


def test_booking_pace_equals_a_count_per_day(spark, sf001):
    bookings = read_table(spark, sf001, "bookings")
    got = {(r["stay_month"], r["days_before"]): r for r in receivables.booking_pace_by_stay_month(bookings).collect()}
    rows = bookings.select("check_in_date", "booking_status", F.expr("to_date(from_utc_timestamp(booked_at, 'Europe/Amsterdam'))"),
                           F.expr("to_date(from_utc_timestamp(cancelled_at, 'Europe/Amsterdam'))")).collect()
    for month in (dt.date(2023, 7, 1), dt.date(2024, 7, 1), dt.date(2025, 2, 1)):
        for days in (0, 1, 30, 200, 365):
            n = 0
            for arrival, status, booked, cancelled in rows:
                on = arrival - dt.timedelta(days)
                ended = status.strip().lower() in ("cancelled", "no_show")
                n += (arrival.replace(day=1) == month and min(booked, arrival) <= on
                      and not (ended and (cancelled is None or cancelled <= on)))
            assert got[month, days]["bookings"] == n
    assert got[dt.date(2024, 7, 1), 30]["prior_year_bookings"] == got[dt.date(2023, 7, 1), 30]["bookings"]
