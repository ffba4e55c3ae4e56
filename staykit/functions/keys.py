"""Repeatable keys derived from data: hash buckets, surrogate ids, references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(value: Column, buckets: int = 100) -> Column:
    """The first 8 hex digits of md5(value), read unsigned, modulo ``buckets``."""
    head = F.substring(F.md5(value), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def uuid_from_key(table: str, *key: Column) -> Column:
    """md5 of 'table|k1|k2...' laid out as an 8-4-4-4-12 UUID string.

    Equal keys give equal ids on every run; a null key part gives a null id.
    """
    digest = F.md5(F.concat(F.lit(table), *[F.concat(F.lit("|"), k.cast("string")) for k in key]))
    return F.when(digest.isNotNull(), F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    ))


def padded_reference(prefix: str, number: Column, width: int) -> Column:
    """prefix + number zero-padded to ``width``; longer numbers are kept whole."""
    text = number.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(text) >= width, text)
                    .otherwise(F.lpad(text, width, "0")))


def reference_tail(reference: Column, prefix: str = "BKG-") -> Column:
    """A reference with every occurrence of ``prefix`` removed."""
    return F.replace(reference, F.lit(prefix), F.lit(""))


def whole_match(value: Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when the whole value matches; ``\\z`` rejects a trailing newline."""
    flags = "(?i)" if ignore_case else ""
    return value.rlike(f"{flags}^(?:{pattern})\\z")
