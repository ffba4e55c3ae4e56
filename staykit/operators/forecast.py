"""Forecast of occupied room nights per hotel and day from bookings on the books and past seasons."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.time import as_instant, instant_literal, local_midnight
from staykit.schema import CANCELLED_STATUSES, COMPLETED

HORIZON = 90
# Earlier forecasts replayed to learn from; together they cover nearly a year.
REPLAYS = 4
# Check-outs can reach the feed this many days late, so later days are not yet complete.
SETTLED_AFTER = 14

FEATURES = ["on_books", "season", "level", "on_books_far", "season_far", "level_far"]


def forecast_features(known: DataFrame, hotels: DataFrame, cutoff) -> DataFrame:
    """Hotel days of the forecast and of its replays, with what was known when each was made.

    ``known`` is the booking table as known at ``cutoff``.  ``on_books`` counts
    the nights booked and not cancelled when the (replayed) forecast was
    made, ``season`` is the mean of the four weeks around the day a year before
    and ``level`` that of a whole year which ended before the forecast.  The
    ``_far`` columns grow with the days ahead.  ``is_replay`` marks days whose
    ``actual`` nights are known.
    """
    today = as_instant(cutoff).date()
    settled = today - _dt.timedelta(days=SETTLED_AFTER)
    first = settled - _dt.timedelta(days=REPLAYS * HORIZON)
    # The means look back up to this many days.
    back = HORIZON + SETTLED_AFTER + 364
    start, end = first - _dt.timedelta(days=back), today + _dt.timedelta(days=HORIZON - 1)

    day, replay = F.col("date_day"), F.col("date_day") < F.lit(settled)
    days_ahead = F.when(replay, F.pmod(F.datediff(day, F.lit(first)), F.lit(HORIZON))).otherwise(F.datediff(day, F.lit(today)))
    made_on = local_midnight(F.date_sub(day, days_ahead), "UTC")
    stays = known.where((F.col("check_out_date") > F.lit(start)) & (F.col("check_in_date") <= F.lit(end))
                        & (F.col("check_out_date") > F.col("check_in_date")))
    nights = stays.select("property_id", "booking_status", "booked_at", "cancelled_at", F.explode(F.sequence(
        F.greatest("check_in_date", F.lit(start)), F.least(F.date_sub("check_out_date", 1), F.lit(end)))).alias("date_day"))
    called_off = F.col("booking_status").isin(*CANCELLED_STATUSES) & (
        F.col("cancelled_at").isNull() | (F.col("cancelled_at") < made_on))
    counts = nights.groupBy("property_id", "date_day").agg(
        F.count_if(F.col("booking_status") == COMPLETED).alias("actual"),
        F.count_if((F.col("booked_at") < made_on) & ~called_off).alias("on_books"))

    grid = hotels.select("property_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day"))
    by_day = Window.partitionBy("property_id").orderBy("date_day")
    far = days_ahead / F.lit(HORIZON)
    rows = grid.join(counts, ["property_id", "date_day"], "left").na.fill(0, ["actual", "on_books"]).select(
        "property_id", "date_day", "actual", "on_books", replay.alias("is_replay"), far.alias("far"),
        F.avg("actual").over(by_day.rowsBetween(-364 - 14, -364 + 14)).alias("season"),
        F.avg("actual").over(by_day.rowsBetween(-back, -back + 363)).alias("level"))
    return rows.where((day >= F.lit(today)) | (replay & (day >= F.lit(first)))).select(
        "*", *[(F.col(c) * F.col("far")).alias(f"{c}_far") for c in ("on_books", "season", "level")])


def forecast_room_nights(known: DataFrame, hotels: DataFrame, cutoff) -> DataFrame:
    """Expected occupied room nights per hotel for the ``HORIZON`` days from ``cutoff``, never negative.

    A linear model learns from replayed forecasts how bookings on the books,
    the season and the hotel's level turn into occupied nights.
    """
    rows = forecast_features(known, hotels, cutoff).cache()
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(labelCol="actual", regParam=0.01)]).fit(rows.where("is_replay"))
    return model.transform(rows.where("not is_replay")).select(
        "property_id", "date_day", F.greatest("prediction", F.lit(0.0)).alias("forecast_room_nights"))


def known_at(changes: DataFrame, cutoff) -> DataFrame:
    """The feed rows that had arrived before ``cutoff``."""
    return changes.where(F.col("received_at") < instant_literal(cutoff))
