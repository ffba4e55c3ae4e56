"""Repair of codes and list values that differ from the declared form only in case or spacing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.keys import whole_match
from staykit.functions.time import instant_literal
from staykit.schema import DOMAINS, FORMATS, SCHEMAS


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def repairs(table: str) -> dict[str, Column]:
    """Per checked column the value to store instead, null where the stored one stays.

    Codes become upper case and list values lower case with ``_`` for inner
    spaces; only ASCII letters change.  Emails are left alone, as their case is free.
    """
    out = {}
    for f in FORMATS.get(table, ()):
        if not f.ignore_case:
            fixed = F.translate(_trimmed(F.col(f.column)), ascii_lowercase, ascii_uppercase)
            out[f.column] = F.when(~whole_match(F.col(f.column), f.pattern) & whole_match(fixed, f.pattern), fixed)
    for column, values in DOMAINS.get(table, ()):
        fixed = F.translate(_trimmed(F.col(column)), ascii_uppercase + " ", ascii_lowercase + "_")
        out[column] = F.when(~F.col(column).isin(*values) & fixed.isin(*values), fixed)
    return out


def replaced_values(table: str, rows: DataFrame) -> DataFrame:
    """One row per value that :func:`standardise` replaces; copies of a row count once."""
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value"))
                      for c, new in repairs(table).items()])
    key = F.col(SCHEMAS[table].fields[0].name).cast("string")
    return (rows.select(key.alias("row_key"), F.explode(F.filter(found, lambda r: r["new_value"].isNotNull())).alias("r"))
            .select(F.lit(table).alias("table_name"), "row_key", "r.*").distinct())


def standardise(table: str, rows: DataFrame, now) -> DataFrame:
    """The table with repaired values; only rows that change get ``updated_at = now``."""
    new = repairs(table)
    values = {c: F.coalesce(fixed, F.col(c)) for c, fixed in new.items()}
    changed = F.coalesce(*new.values()).isNotNull()
    return rows.withColumns({**values, "updated_at": F.when(changed, instant_literal(now)).otherwise(F.col("updated_at"))})
