"""Guest identity resolution: connected groups of guest records.

Two guest records are linked when their normalised emails or phone numbers
are equal; clusters are the connected components of those links.  Every guest
is linked to the first guest with the same contact value, so no pairs of guests
are formed and a value shared by a large share of the guests adds one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.time import instant_literal
from staykit.operators.components import connected_components


def normalized_email(email: Column) -> Column:
    """Trimmed, lower-cased email; empty means none."""
    value = F.lower(F.trim(email))
    return F.when(value != "", value)


def normalized_phone(phone: Column, min_digits: int = 8) -> Column:
    """Digits only, a leading 0 replaced by the country code 31; too short means none."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    value = F.when(digits.startswith("0"), F.concat(F.lit("31"), F.substring(digits, 2, 1 << 30))) \
        .otherwise(digits)
    return F.when(F.length(value) >= min_digits, value)


def contact_links(guests: DataFrame) -> DataFrame:
    """(guest_id, contact) for every usable email and phone of a guest."""
    email = guests.select("guest_id", F.concat(F.lit("email:"), normalized_email(F.col("email"))).alias("contact"))
    phone = guests.select("guest_id", F.concat(F.lit("phone:"), normalized_phone(F.col("phone_number")))
                          .alias("contact"))
    return email.unionByName(phone).filter(F.col("contact").isNotNull()).distinct()


def guest_identity_clusters(guests: DataFrame) -> DataFrame:
    """One row per guest: cluster_id (smallest guest_id of its cluster) and cluster_size."""
    links = contact_links(guests)
    first = links.groupBy("contact").agg(F.min("guest_id").alias("first_guest"))
    clusters = connected_components(links.join(first, "contact"), "guest_id", "first_guest")
    everyone = guests.select("guest_id").distinct().join(
        clusters.withColumnRenamed("node", "guest_id"), "guest_id", "left").select(
        "guest_id", F.coalesce(F.col("component"), F.col("guest_id")).alias("cluster_id"))
    sizes = everyone.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return everyone.join(sizes, "cluster_id").select("guest_id", "cluster_id", "cluster_size")


PROFILE_FIELDS = ["first_name", "last_name", "email", "phone_number", "city", "country_code", "marketing_consent"]


def merge_guests(guests: DataFrame, clusters: DataFrame, bookings: DataFrame, now) -> DataFrame:
    """One profile per cluster of guest records, under the cluster's smallest id and that record's reference.

    Each field comes from the record updated last among those that have it
    (the greatest guest_id on a tie).  ``merged_profiles`` counts the records
    and ``bookings`` the bookings of all of them.  Only merged profiles are
    stamped with ``now``.  Bookings are counted per guest before they meet the
    profiles, so a guest with very many costs one row.
    """
    counts = bookings.groupBy("guest_id").agg(F.count("*").alias("bookings"))
    newest = F.struct("updated_at", "guest_id")
    merged = (guests.join(clusters.select("guest_id", "cluster_id"), "guest_id").join(counts, "guest_id", "left")
              .groupBy("cluster_id")
              .agg(F.min_by("guest_reference", "guest_id").alias("guest_reference"),
                   *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in PROFILE_FIELDS],
                   F.count("*").alias("merged_profiles"), F.coalesce(F.sum("bookings"), F.lit(0)).alias("bookings"),
                   F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at")))
    stamped = F.when(F.col("merged_profiles") > 1, instant_literal(now)).otherwise(F.col("updated_at"))
    return merged.withColumn("updated_at", stamped).withColumnRenamed("cluster_id", "guest_id")
