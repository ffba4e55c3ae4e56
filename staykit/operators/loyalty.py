"""The chance that a past guest comes back, learned from the same half-years of earlier years."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.time import as_instant, instant_literal
from staykit.schema import CANCELLED_STATUSES, COMPLETED
from staykit.session import pin

HORIZON_MONTHS = 6
# Earlier years whose half-year is replayed to learn from.
REPLAYS = 2
FEATURES = ["any_booked", "more_booked", "log_stays", "log_recent", "years_since"]
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-4


def _stays_in(start: _dt.date):
    """Whether a check-in lies in the half-year from ``start``."""
    return (F.col("check_in_date") >= F.lit(start)) & (F.col("check_in_date") < F.add_months(F.lit(start), HORIZON_MONTHS))


def returning_guests(bookings: DataFrame, start: _dt.date) -> DataFrame:
    """Ids of guests with a completed stay that begins in the half-year from ``start``."""
    return bookings.where((F.col("booking_status") == COMPLETED) & _stays_in(start)).select("guest_id").distinct()


def guest_history(known: DataFrame, start: _dt.date) -> DataFrame:
    """Guests with completed stays before ``start``, with what their bookings told on that day.

    A booking for the coming half-year counts if it was made and not yet called off by then; ``returned`` tells whether
    one was completed as far as ``known`` goes.  Everything is one aggregation by guest with partial sums, so an account
    with very many bookings is a few rows when it is shuffled.
    """
    then = instant_literal(_dt.datetime.combine(start, _dt.time()))
    completed = F.col("booking_status") == COMPLETED
    past = completed & (F.col("check_in_date") < F.lit(start))
    called_off = F.col("booking_status").isin(*CANCELLED_STATUSES) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") < then))
    booked = _stays_in(start) & (F.col("booked_at") < then) & ~called_off
    recent = past & (F.col("check_in_date") >= F.add_months(F.lit(start), -12))
    rows = known.where("guest_id is not null").groupBy("guest_id").agg(
        F.count_if(past).alias("completed_stays"), F.count_if(recent).alias("recent"), F.count_if(booked).alias("booked"),
        F.max(F.when(past, F.col("check_in_date"))).alias("last_stay"),
        F.coalesce(F.bool_or(completed & _stays_in(start)), F.lit(False)).alias("returned")).where("completed_stays > 0")
    return rows.select(
        "guest_id", "completed_stays", "returned", (F.col("booked") > 0).cast("double").alias("any_booked"),
        F.log1p(F.greatest(F.col("booked") - 1, F.lit(0))).alias("more_booked"), F.log("completed_stays").alias("log_stays"),
        F.log1p("recent").alias("log_recent"), (F.datediff(F.lit(start), "last_stay") / 365).alias("years_since"))


def guest_return_model(known: DataFrame, cutoff) -> DataFrame:
    """``guest_id``, ``completed_stays`` and ``return_probability`` of every guest with a completed stay before ``cutoff``.

    ``known`` is the booking table as known at ``cutoff``.  A logistic model learns from the same half-year of the
    ``REPLAYS`` years before, each seen from its first day.  If nobody or everybody came back then, that share is
    the chance of all.
    """
    today = as_instant(cutoff).date()
    known = pin(known.select("guest_id", "booking_status", "booked_at", "cancelled_at", "check_in_date"))
    replays = [guest_history(known, today.replace(year=today.year - years)) for years in range(1, REPLAYS + 1)]
    seen = replays[0]
    for replay in replays[1:]:
        seen = seen.unionByName(replay)
    seen = pin(seen.withColumn("label", F.col("returned").cast("double")))
    now = guest_history(known, today).drop("returned")
    share = seen.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        chance = F.lit(0.5 if share is None else share)
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=1e-4, maxIter=50)]).fit(seen)
        now, chance = model.transform(now), vector_to_array("probability")[1]
    return now.select("guest_id", "completed_stays",
                      F.greatest(F.least(chance, F.lit(1 - MARGIN)), F.lit(MARGIN)).alias("return_probability"))
