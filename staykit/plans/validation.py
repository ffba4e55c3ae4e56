"""Row-by-row verdicts for loading: which rules each incoming row breaks.

Every row gets a ``_rules`` array.  Row-level rules are predicates.  For unique keys,
case-insensitive email, overlapping stays and foreign keys, the few key values at
fault are found on the key columns alone and stored.  The wide rows then meet only these
small tables, which Spark broadcasts while their files are small, so they are not shuffled.
Foreign keys are checked against the *accepted* parents, so a child of a rejected parent is rejected as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.operators import rules as R
from staykit.schema import CORE_TABLES, FOREIGN_KEYS, UNIQUE_KEYS, ForeignKey
from staykit.session import pin, scratch_path

RULES = "_rules"

# Columns on which rows of a table are compared with each other.
KEY_COLUMNS = {table: {c for key in keys for c in key} for table, keys in UNIQUE_KEYS.items()}
KEY_COLUMNS["guests"] |= {"email"}
KEY_COLUMNS["bookings"] |= {"booking_status", "room_id", "check_in_date", "check_out_date"}


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that its size is known to the plans that use it."""
    path = scratch_path(df.sparkSession, "faults")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _flag_by_key(df: DataFrame, bad_keys: DataFrame, key: list[str], rule: str) -> DataFrame:
    """Adds ``rule`` to the rows that hold one of the distinct ``bad_keys``."""
    flag = "_flag_" + re.sub(r"[^0-9A-Za-z]+", "_", rule)
    joined = df.join(bad_keys.select(*key, F.lit(True).alias(flag)), key, "left")
    names = F.when(F.col(flag), F.array(F.lit(rule))).otherwise(F.array().cast("array<string>"))
    return joined.withColumn(RULES, F.concat(RULES, names)).drop(flag)


def mark(judged: DataFrame, faults: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Adds to the rules of ``judged`` those of ``faults``, which gives for each the key columns and the keys that break it."""
    found = _stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                           [keys.select(*key, F.lit(rule).alias("rule")) for rule, (key, keys) in faults.items()]))
    for rule, (key, _) in faults.items():
        judged = _flag_by_key(judged, found.where(F.col("rule") == rule), key, rule)
    return judged


def judge(table: str, df: DataFrame, parents: dict[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """``df`` with the rules each row breaks.

    With ``stored``, the table that ``df`` is to be added to, keys must be unique and rooms free over both together, and
    a reference into the table itself may go to either.  Without it, such references are not judged here.
    """
    together = df
    if stored is not None:
        columns = [c for c in df.columns if c in KEY_COLUMNS[table]]
        together = stored.select(*columns).unionByName(df.select(*columns))
        parents = {**parents, table: together}
    faults = {R.unique_rule(key): (list(key), R.duplicate_keys(together, key)) for key in UNIQUE_KEYS.get(table, ())}
    if table == "guests":
        faults["unique:lower(email)"] = ["_email"], R.duplicate_emails(together)
    if table == "bookings":
        faults["overlap:room_stay"] = ["booking_id"], R.check_no_overlap(together).select("booking_id").distinct()
    for fk in FOREIGN_KEYS:
        if fk.child == table and fk.parent in parents and (fk.parent != table or stored is not None):
            faults[fk.rule] = list(fk.columns), R.missing_keys(fk, df, parents[fk.parent])
    judged = df.withColumn(RULES, R.failed_rules(R.row_level_rules(table)))
    if table == "guests":
        judged = judged.withColumn("_email", F.lower("email"))
    return mark(judged, faults).select(*df.columns, RULES)


def settle_self_reference(fk: ForeignKey, judged: DataFrame) -> DataFrame:
    """Flag rows whose reference into their own table has no accepted row.

    A row is accepted when it breaks no other rule and its reference, if any, points at an accepted row, so
    a bad row rejects the whole chain behind it.  Chains are followed on a narrow table of the rows that
    have a reference.  Each round takes over the verdict of the row pointed at, or else points to where
    that one points, which halves all chains.  When a round settles nothing, only rings of references
    remain; no row of a ring is missing, so they are accepted.
    """
    present = F.lit(True)
    for c in fk.columns:
        present = present & F.col(c).isNotNull()
    clean = judged.filter(F.size(RULES) == 0).select(
        F.struct(*[F.col(p).alias(f"k{i}") for i, p in enumerate(fk.parent_columns)]).alias("key"),
        F.when(present, F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(fk.columns)])).alias("ref"))
    known = clean.select(F.col("key").alias("ref"), F.col("ref").isNull().alias("ends")).distinct()
    chains = pin(clean.filter("ref is not null").join(known, "ref", "left")
                 .select("key", "ref", F.when(F.col("ends").isNull(), False).when(F.col("ends"), True).alias("good")))
    open_rows, before = chains.filter("good is null").count(), None
    while open_rows and open_rows != before:
        ahead = chains.select(F.col("key").alias("ref"), F.col("ref").alias("next"), F.col("good").alias("found"))
        chains = pin(chains.join(ahead, "ref", "left").select(
            "key", F.when(F.col("good").isNull(), F.col("next")).otherwise(F.col("ref")).alias("ref"),
            F.coalesce("good", "found").alias("good")))
        before, open_rows = open_rows, chains.filter("good is null").count()
    settled = clean.join(chains.filter(~F.col("good")).select("key"), "key", "left_anti").select(
        *[F.col(f"key.k{i}").alias(p) for i, p in enumerate(fk.parent_columns)])
    return _flag_by_key(judged, _stored(R.missing_keys(fk, judged, settled)), list(fk.columns), fk.rule)


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.size(RULES) == 0).drop(RULES)


def rule_names(table: str) -> list[str]:
    """Every rule that ``judge`` and ``settle_self_reference`` may find broken in a table, in a fixed order."""
    names = [name for name, _ in R.row_level_rules(table)] + [R.unique_rule(key) for key in UNIQUE_KEYS.get(table, ())]
    names += ["unique:lower(email)"] if table == "guests" else ["overlap:room_stay"] if table == "bookings" else []
    return names + [fk.rule for fk in FOREIGN_KEYS if fk.child == table]


def verdict_number(table: str) -> Column:
    """The broken rules of a row as a number with a bit for each of ``rule_names``; 0 means accepted."""
    bits = [F.when(F.array_contains(RULES, name), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, name in enumerate(rule_names(table))]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def verdict_rules(table: str, number: str) -> Column:
    """The rules that a verdict number stands for."""
    names = F.array(*[F.lit(name) for name in rule_names(table)])
    return F.filter(names, lambda _, i: F.call_function("shiftrightunsigned", F.col(number), i.cast("int")).bitwiseAND(F.lit(1)) == 1)


def validate(tables: dict[str, DataFrame], accepted_parents: dict[str, DataFrame] | None = None,
             keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Verdicts for each given table, parents first.

    ``accepted_parents`` supplies already-validated parent tables (for
    example stored master data) for tables not in ``tables``.  The payment
    self-reference is settled by :func:`settle_self_reference`.  ``keep`` may store each judged table and return
    what it stored, so that neither later tables nor the caller judge it again.
    """
    parents = dict(accepted_parents or {})
    verdicts: dict[str, DataFrame] = {}
    for table in CORE_TABLES:
        if table not in tables:
            continue
        judged = judge(table, tables[table], parents)
        for fk in FOREIGN_KEYS:
            if fk.child == fk.parent == table:
                judged = settle_self_reference(fk, judged)
        judged = keep(table, judged) if keep else judged
        verdicts[table] = judged
        parents[table] = accepted(judged)
    return verdicts
