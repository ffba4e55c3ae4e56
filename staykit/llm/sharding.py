"""Stable sharding of rows by key with a jump consistent hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.session import pin

# A key makes about ln(shards) jumps; more than this many has a chance below 1e-15 even for a
# million shards, and a key that did would still keep its shard as shards are added.
MAX_JUMPS = 64

# Rows of a shard are numbered in this many slices at once.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of each key.

    A key starts in shard 0 and jumps ahead to later shards; its shard is the
    last one it reaches below ``shards``.  Each jump is drawn from a hash of
    the key and the jump's number, so one more shard changes nothing except for
    the keys whose next jump lands on it.  Null keys share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.struct(state["next"].alias("at"),
                         F.floor((state["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(state["next"] < shards, ahead).otherwise(state)

    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.reduce(steps, start, jump, lambda state: state["at"].cast("int"))


def number_within_shards(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``: the row's place in its shard, from 0 without gaps.

    A shard may hold any number of rows, so it is numbered in slices: each slice
    counts its own rows and starts after the slices before it.  The rows are
    checkpointed first, because both counts must see the same rows in the same
    partitions; pass narrow rows.  An existing ``slot`` column is replaced.
    """
    names = [c for c in rows.columns if c != "slot"]
    placed = pin(rows.select(F.col(shard).alias("shard"), F.struct(*names).alias("row")))
    placed = (placed.withColumn("place", F.monotonically_increasing_id())
              .withColumn("slice", F.expr(f"cast(shiftrightunsigned(place, 33) % {SLICES} as int)")))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
               .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "slice").orderBy("place")
    return (placed.withColumn("nth", F.row_number().over(order))
            .join(offsets, (placed["shard"] == offsets["shard"]) & (placed["slice"] == offsets["slice"]))
            .select("row.*", (F.col("offset") + F.col("nth") - 1).alias("slot")))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place, size and checksum of every document in ``shards`` shards keyed by ``doc_id``.

    ``size`` is the text's UTF-8 length plus one separator byte; a null text
    counts as empty.  ``grown_shard`` is the shard after one more is appended.
    Repeated ids share a shard and get slots of their own; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return number_within_shards(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")))
