"""Cancellation risk: a logistic model of the chance that a booking is cancelled.

Features are the booking channel, lead time, check-in season, stay length,
party size and nightly rate.  The model is trained on bookings whose outcome
is known (checked out, cancelled or no-show) in the current booking table
(the snapshot with the change feed merged in) and scores the open bookings
(pending or confirmed).  Training and scoring are Spark ML stages, so the
work is distributed and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.time import lead_time_days, nights, season
from staykit.schema import CANCELLED, DEFAULT_ZONE
from staykit.session import pin

RESOLVED = ("checked_out", "cancelled", "no_show")
OPEN = ("pending", "confirmed")
NUMERIC = ["lead_days", "stay_nights", "party_size", "rate"]


def risk_features(bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    return bookings.select(
        "booking_id", "booking_status",
        F.coalesce(F.col("booking_channel"), F.lit("unknown")).alias("channel"),
        season(F.month("check_in_date")).alias("season"),
        lead_time_days(F.col("booked_at"), F.col("check_in_date"), tz).cast("double").alias("lead_days"),
        nights(F.col("check_in_date"), F.col("check_out_date")).cast("double").alias("stay_nights"),
        (F.coalesce(F.col("adults_count"), F.lit(0)) + F.coalesce(F.col("children_count"), F.lit(0)))
        .cast("double").alias("party_size"),
        F.col("agreed_nightly_rate").cast("double").alias("rate"),
        (F.col("booking_status") == CANCELLED).cast("double").alias("label"),
    ).na.fill(0.0, subset=NUMERIC)


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["channel", "season"], outputCols=["channel_ix", "season_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "season_ix"], outputCols=["channel_vec", "season_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["channel_vec", "season_vec", *NUMERIC], outputCol="raw"),
        LogisticRegression(featuresCol="raw", labelCol="label", regParam=reg_param, standardization=True,
                           maxIter=50),
    ])


def train_risk_model(features: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(features.filter(F.col("booking_status").isin(*RESOLVED)))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("booking_id", "booking_status", "label",
                         vector_to_array("probability")[1].alias("cancel_probability"))


def cancellation_risk_model(current_bookings: DataFrame, tz=DEFAULT_ZONE) -> DataFrame:
    """Cancellation probability of every open booking, from a model of resolved ones.

    The narrow features are stored once; fitting reads them many times.
    """
    features = pin(risk_features(current_bookings, tz))
    open_ = features.filter(F.col("booking_status").isin(*OPEN))
    return score(train_risk_model(features), open_).select("booking_id", "booking_status", "cancel_probability")
