"""Demand that sold-out hotels turned away."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = ("property_id long, calendar_month int, days long, sold_out_days long, occupied_room_nights long, "
          "mean_demand double, lost_room_nights double")


def expected_at_least(low: np.ndarray, mean: float) -> np.ndarray:
    """Expected value of a Poisson number with this mean, given that it is at least ``low`` (1 or more).

    It is ``mean + low / s``, where ``s`` is the chance of ``low`` or more over that of exactly ``low``.
    """
    term, total, k = np.ones(len(low)), np.ones(len(low)), 0
    while (term > 1e-17 * total).any():
        k += 1
        term = term * mean / (low + k)
        total += term
    return mean + low / total


def likeliest_mean(occupied: np.ndarray, sold_out: np.ndarray, days: np.ndarray) -> float | None:
    """The Poisson mean that explains the days best, where sold-out ones only show the least that was wanted.

    Expectation-maximisation replaces what sold-out days show by what the current mean lets expect there, and takes the
    mean of all days again.  Its fixed point is found by halving an interval, as plain repetition is slow
    where most days are sold out.
    """
    if sold_out.all():
        return None
    known, full, n = (occupied * days)[~sold_out].sum(), occupied[sold_out], days.sum()

    def next_mean(mean: float) -> float:
        return (known + (expected_at_least(full, mean) * days[sold_out]).sum()) / n

    low = (occupied * days).sum() / n
    if not len(full):
        return float(low)
    high = 2 * low
    while next_mean(high) > high:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if next_mean(middle) > middle else (low, middle)
    return float((low + high) / 2)


def _estimate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    occupied, sold_out, days = rows["occupied"].to_numpy(np.int64), rows["sold_out"].to_numpy(bool), rows["days"].to_numpy(np.int64)
    mean = likeliest_mean(occupied, sold_out, days)
    lost = None if mean is None else float(((expected_at_least(occupied[sold_out], mean) - occupied[sold_out]) * days[sold_out]).sum())
    return pd.DataFrame([(*key, days.sum(), days[sold_out].sum(), (occupied * days).sum(), mean, lost)],
                        columns=[c.split()[0] for c in RESULT.split(", ")])


def demand_on_sold_out_nights(daily: DataFrame) -> DataFrame:
    """Mean daily demand and room nights lost on sold-out days, per hotel and calendar month with all years pooled.

    ``daily`` is the daily performance table.  Days with equal figures are counted first, so a group holds one
    row for each number of occupied rooms.
    """
    counts = (daily.where("available_room_nights > 0")
              .groupBy("property_id", F.month("date_day").alias("calendar_month"), F.col("occupied_room_nights").alias("occupied"),
                       (F.col("occupied_room_nights") >= F.col("available_room_nights")).alias("sold_out"))
              .agg(F.count("*").alias("days")))
    return counts.groupBy("property_id", "calendar_month").applyInPandas(_estimate, RESULT)
