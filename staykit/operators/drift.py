"""Comparison of new bookings with stored ones, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.functions.time import lead_time_days, nights
from staykit.operators.audit import _DISTINCT_CHANGES, latest_change

NUMBERS = {
    "property_id": F.col,
    "adults_count": F.col,
    "children_count": F.col,
    "agreed_nightly_rate": F.col,
    "stay_nights": lambda _: nights(F.col("check_in_date"), F.col("check_out_date")),
    "lead_time_days": lambda _: lead_time_days(F.col("booked_at"), F.col("check_in_date")),
}
TEXTS = ["booking_channel"]
SOURCE_COLUMNS = ["property_id", "booking_channel", "adults_count", "children_count", "agreed_nightly_rate", "check_in_date",
                  "check_out_date", "booked_at"]

# Factor of the 1 % level of the two-sample Kolmogorov-Smirnov test.
LEVEL = 1.63


def new_bookings(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """The latest state of the bookings that only the change feed has."""
    return latest_change(changes, columns=SOURCE_COLUMNS).join(bookings.select("booking_id"), "booking_id", "left_anti")


def booking_drift_check(stored: DataFrame, new: DataFrame, level: float = LEVEL) -> DataFrame:
    """How far the values of each column lie apart in two sets of bookings, and whether that is more than chance.

    ``distance`` is the largest difference between the shares of both sides up to any value.  The values are counted
    first, so the comparison goes through different values and not through bookings.
    """
    number, text = "decimal(22,2)", "string"

    def values(rows: DataFrame, side: str) -> DataFrame:
        columns = [F.struct(F.lit(name).alias("column_name"), value(name).cast(number).alias("number"), F.lit(None).cast(text).alias("text"))
                   for name, value in NUMBERS.items()]
        columns += [F.struct(F.lit(name).alias("column_name"), F.lit(None).cast(number).alias("number"), F.col(name).alias("text"))
                    for name in TEXTS]
        counted = rows.select(F.inline(F.array(*columns))).groupBy("column_name", "number", "text").agg(F.count("*").alias("n"))
        return counted.where("number is not null or text is not null").select(
            "column_name", "number", "text", *[F.when(F.lit(s == side), F.col("n")).otherwise(0).alias(s) for s in ("stored", "new")])

    counts = (values(stored, "stored").union(values(new, "new")).groupBy("column_name", "number", "text")
              .agg(F.sum("stored").alias("stored"), F.sum("new").alias("new")))
    each = Window.partitionBy("column_name")

    def share(side: str) -> Column:
        total = F.sum(side).over(each)
        return F.when(total > 0, F.sum(side).over(each.orderBy("number", "text")) / total)

    apart = (counts.select("column_name", "stored", "new", F.abs(share("stored") - share("new")).alias("gap"))
             .groupBy("column_name").agg(F.sum("stored").alias("stored_rows"), F.sum("new").alias("new_rows"), F.max("gap").alias("distance")))
    names = stored.sparkSession.createDataFrame([(name,) for name in (*NUMBERS, *TEXTS)], "column_name string")
    chance = level * F.sqrt((F.col("stored_rows") + F.col("new_rows")) / F.nullif(
        F.col("stored_rows").cast("double") * F.col("new_rows"), F.lit(0.0)))
    return names.join(apart, "column_name", "left").na.fill(0, ["stored_rows", "new_rows"]).select(
        "column_name", "stored_rows", "new_rows", "distance", (F.col("distance") > chance).alias("drifted"))


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

def _column_sql(name: str, value: str) -> str:
    return f"""
SELECT '{name}' AS column_name, (SELECT count({value}) FROM bookings) AS stored_rows, (SELECT count({value}) FROM fresh) AS new_rows,
       (SELECT max(abs(s - n)) FROM (
          SELECT sum(a) OVER (ORDER BY v) / nullif(sum(a) OVER (), 0) AS s, sum(b) OVER (ORDER BY v) / nullif(sum(b) OVER (), 0) AS n
          FROM (SELECT v, count(*) FILTER (stored) AS a, count(*) FILTER (NOT stored) AS b
                FROM (SELECT {value} AS v, true AS stored FROM bookings UNION ALL SELECT {value}, false FROM fresh)
                WHERE v IS NOT NULL GROUP BY v))) AS distance"""


_VALUES = {**{name: name for name in (*TEXTS, *NUMBERS)}, "stay_nights": "check_out_date - check_in_date",
           "lead_time_days": "check_in_date - CAST(booked_at AT TIME ZONE 'Europe/Amsterdam' AS DATE)"}

BOOKING_DRIFT_CHECK_SQL = f"""
WITH {_DISTINCT_CHANGES},
fresh AS (SELECT * FROM dc WHERE booking_id NOT IN (SELECT booking_id FROM bookings)
          QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1),
d AS ({" UNION ALL ".join(_column_sql(name, value) for name, value in _VALUES.items())})
SELECT *, distance > 1.63 * sqrt((stored_rows + new_rows) / (stored_rows * new_rows)) AS drifted FROM d
"""
