"""Jobs without a plain-SQL statement: checked against brute force, exact bounds,
round trips and held-out accuracy."""

import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staykit.operators import audit, derive, identity, reports, risk
from staykit.plans import jobs
from staykit.plans.store import TableStore
from staykit.sources.tables import read_table
from tests.conftest import rows_of_spark


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-store-", dir="/tmp")


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for gid, email, phone in rows:
        find(gid)
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e" + email.strip().lower())
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit())
            if digits.startswith("0"):
                digits = "31" + digits[1:]
            if len(digits) >= 8:
                keys.append("p" + digits)
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(gid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = gid
    members = {}
    for gid in parent:
        members.setdefault(find(gid), []).append(gid)
    out = {}
    for group in members.values():
        for gid in group:
            out[gid] = (min(group), len(group))
    return out


def test_identity_clusters_equal_union_find(spark, odd):
    guests = read_table(spark, odd, "guests")
    got = {r["guest_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.guest_identity_clusters(guests).collect()}
    expected = union_find_clusters([(r["guest_id"], r["email"], r["phone_number"])
                                    for r in guests.select("guest_id", "email", "phone_number").collect()])
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_approx_distinct_guests_within_bound(spark, sf001):
    bookings = read_table(spark, sf001, "bookings")
    approx = reports.approx_active_guests_by_month(bookings)
    exact = (bookings.filter("booking_status = 'checked_out'")
             .groupBy(F.trunc("check_in_date", "month").alias("month_start"))
             .agg(F.count_distinct("guest_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in approx.join(exact, "month_start").collect():
        assert r["completed_bookings"] == r["n"]
        allowed = 5 if r["exact"] <= 100 else 0.05 * r["exact"]
        assert abs(r["active_guests_estimate"] - r["exact"]) <= allowed


def test_approx_quantiles_within_rank_bound(spark, sf001):
    bookings = read_table(spark, sf001, "bookings")
    approx = {r["booking_channel"]: r for r in reports.approx_lead_time_quantiles(bookings).collect()}
    leads = reports.lead_time_cohorts(bookings).select("booking_channel", "lead_time_days").collect()
    by_channel = {}
    for r in leads:
        by_channel.setdefault(r["booking_channel"], []).append(r["lead_time_days"])
    for channel, values in by_channel.items():
        values.sort()
        n = len(values)
        row = approx[channel]
        assert row["bookings"] == n
        for q, col in ((0.5, "median_lead_days"), (0.9, "p90_lead_days")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(1, 0.01 * n)


def test_risk_model_beats_the_base_rate_on_held_out_bookings(spark, sf001):
    current = audit.apply_booking_changes(read_table(spark, sf001, "bookings"),
                                          read_table(spark, sf001, "booking_changes"))
    resolved = risk.risk_features(current).filter(F.col("booking_status").isin(*risk.RESOLVED))
    train = resolved.filter(F.col("booking_id") % 5 != 0)
    test = resolved.filter(F.col("booking_id") % 5 == 0)
    model = risk.risk_pipeline().fit(train)
    base_rate = train.agg(F.avg("label")).first()[0]
    scored = risk.score(model, test)

    def log_loss(p):
        p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))

    model_loss = scored.agg(log_loss(F.col("cancel_probability"))).first()[0]
    base_loss = scored.agg(log_loss(F.lit(base_rate))).first()[0]
    assert model_loss < base_loss
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert auc > 0.5
    out = risk.cancellation_risk_model(current)
    assert out.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    assert out.count() == current.filter(F.col("booking_status").isin(*risk.OPEN)).count()


def test_load_core_tables_accounts_for_every_row_and_reruns_identically(spark, odd):
    first, second = fresh(), fresh()
    counts = {r["table_name"]: r for r in jobs.load_core_tables(spark, odd, first, "2025-01-01T00:00:00Z").collect()}
    jobs.load_core_tables(spark, odd, second, "2025-01-01T00:00:00Z")
    for t, r in counts.items():
        assert r["rows_loaded"] + r["rows_quarantined"] == r["rows_read"]
        assert r["rows_read"] == read_table(spark, odd, t).count()
        a, b = TableStore(spark, first).read(t), TableStore(spark, second).read(t)
        assert rows_of_spark(a) == rows_of_spark(b)
        assert a.count() == r["rows_loaded"]
    from staykit.operators import rules as R
    loaded = {t: TableStore(spark, first).read(t) for t in counts}
    loaded["bookings"] = loaded["bookings"].drop("stay_nights", "room_revenue_amount")
    assert R.validate_core_tables(loaded).count() == 0


def test_refresh_publishes_a_whole_new_version(spark, sf001):
    store = fresh()
    jobs.load_core_tables(spark, sf001, store)
    before = TableStore(spark, store).current_version()
    out = {r["table_name"]: r["rows_written"] for r in jobs.refresh_bookings_and_payments(
        spark, store, read_table(spark, sf001, "bookings"), read_table(spark, sf001, "payments")).collect()}
    s = TableStore(spark, store)
    after = s.current_version()
    assert after != before
    assert out["bookings"] == out["booking_status_history"] == s.read("bookings").count()
    assert s.table_paths(after)["guests"] == s.table_paths(before)["guests"]
    assert s.read("bookings", before).count() == out["bookings"]


def test_strict_append_writes_nothing_on_failure(spark, sf001):
    store = fresh()
    payments, bookings = read_table(spark, sf001, "payments"), read_table(spark, sf001, "bookings")
    failures = jobs.checked_append_payments(spark, store, payments, bookings, on_error="reject")
    assert failures.count() > 0
    assert TableStore(spark, store).read_log("payments", payments.schema).count() == 0
    good = payments
    for _ in range(5):
        bad = jobs.checked_append_payments(spark, store, good, bookings, on_error="reject")
        if bad.count() == 0:
            break
        assert TableStore(spark, store).read_log("payments", payments.schema).count() == 0
        good = good.join(bad.select("payment_id"), "payment_id", "left_anti")
    assert TableStore(spark, store).read_log("payments", payments.schema).count() == good.count()


def test_ingest_is_idempotent(spark, sf001):
    store = fresh()
    args = [read_table(spark, sf001, t) for t in ("booking_changes", "hotel_properties", "rooms", "guests")]
    jobs.ingest_booking_changes_checked(spark, store, *args)
    n = TableStore(spark, store).read_log("booking_changes").count()
    jobs.ingest_booking_changes_checked(spark, store, *args)
    assert TableStore(spark, store).read_log("booking_changes").count() == n


def test_insert_ignore_twice_equals_once(spark, sf001):
    store = fresh()
    TableStore(spark, store).append("bookings", read_table(spark, sf001, "bookings"))
    incoming = read_table(spark, sf001, "booking_changes").filter("operation = 'insert'")
    once = jobs.insert_new_bookings(spark, store, incoming).count()
    assert jobs.insert_new_bookings(spark, store, incoming).count() == once


def test_references_are_gap_free_in_order(spark, sf001):
    bookings = read_table(spark, sf001, "bookings")
    refs = derive.assign_references(bookings.repartition(7), ["check_in_date", "room_id", "booking_id"])
    got = [r["booking_id"] for r in refs.orderBy("seq_no").collect()]
    expected = [r["booking_id"] for r in bookings.orderBy("check_in_date", "room_id", "booking_id").collect()]
    assert got == expected
    seqs = [r["seq_no"] for r in refs.orderBy("seq_no").collect()]
    assert seqs == list(range(1, len(seqs) + 1))
