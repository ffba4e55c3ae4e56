"""Guest profiles whose names are equal or differ by a typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\r\n"


def _plain(text: str) -> Column:
    value = F.lower(F.btrim(text, F.lit(BLANKS)))
    return F.when(value != "", value)


def one_letter_less(name: Column) -> Column:
    """``name`` and every text that is left when one of its characters is taken out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), shorter))


def is_one_slip(a: Column, b: Column) -> Column:
    """Whether one character added, removed or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def misspelt_guest_pairs(guests: DataFrame) -> DataFrame:
    """Pairs of guests from one country with the same name (distance 0) or names one slip apart (1).

    Two names one slip apart become equal when the right character is taken out of one or both, so each different
    name is filed under itself and all its forms with a character less, and only names that share a form are compared.
    A name that very many guests have is compared once.  Case and outer white space don't matter.  Guests without
    first name, last name or country match nobody.
    """
    named = guests.select("guest_id", F.concat(_plain("first_name"), F.lit(" "), _plain("last_name")).alias("name"),
                          _plain("country_code").alias("country")).where("name is not null and country is not null")
    names = named.select("country", "name").distinct()
    filed = names.select("country", "name", F.explode(one_letter_less(F.col("name"))).alias("form")).select(
        "country", "name", F.xxhash64("country", "form").alias("form"))
    other = filed.withColumnRenamed("name", "other_name")
    near = (filed.join(other, ["country", "form"]).where("name < other_name").select("country", "name", "other_name").distinct()
            .where(is_one_slip(F.col("name"), F.col("other_name"))).withColumn("name_distance", F.lit(1)))
    same = names.select("country", "name", F.col("name").alias("other_name"), F.lit(0).alias("name_distance"))
    second = named.select("country", F.col("name").alias("other_name"), F.col("guest_id").alias("other_guest_id"))
    pairs = near.union(same).join(named, ["country", "name"]).join(second, ["country", "other_name"])
    return pairs.where("name_distance = 1 or guest_id < other_guest_id").select(
        F.least("guest_id", "other_guest_id").alias("guest_id"), F.greatest("guest_id", "other_guest_id").alias("other_guest_id"),
        "name_distance")


# --- SQL twin (DuckDB), used as an independent check of the function above ---------------

MISSPELT_GUEST_PAIRS_SQL = r"""
WITH n AS (
  SELECT guest_id, lower(trim(first_name, chr(32) || chr(9) || chr(10) || chr(13))) AS f,
         lower(trim(last_name, chr(32) || chr(9) || chr(10) || chr(13))) AS l,
         lower(trim(country_code, chr(32) || chr(9) || chr(10) || chr(13))) AS country FROM guests),
g AS (SELECT guest_id, f || ' ' || l AS name, country FROM n WHERE f <> '' AND l <> '' AND country <> '')
SELECT a.guest_id, b.guest_id AS other_guest_id, CAST(a.name <> b.name AS INTEGER) AS name_distance
FROM g a JOIN g b ON a.country = b.country AND a.guest_id < b.guest_id
 AND abs(length(a.name) - length(b.name)) <= 1 AND damerau_levenshtein(a.name, b.name) <= 1
"""
