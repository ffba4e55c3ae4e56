"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.operators.components import connected_components
from staykit.session import pin

BITS = 64
SEED = 42

# Fingerprints of a bucket that are compared in one task at once; larger buckets are cut into tiles.
TILE = 8192

# Shingle hashes whose bits are unpacked at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z counts as lower case, and every
    shingle counts as often as it occurs.  A bit is set if over half of the
    shingles' hashes set it.  A text of fewer words is one shingle; one without words gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())),
                             np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        octets = hashes[i:i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; see ``fingerprint``."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(compute, f"doc_id {kind}, fingerprint long")


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` differing bits.

    ``nodes`` holds distinct ``fingerprint`` values.  Two fingerprints within the
    radius agree on at least one of ``radius + 1`` blocks of bits, so only those that share a
    block meet.  A bucket of more than ``TILE`` fingerprints is cut into tiles by
    population count, and two tiles meet only if their counts differ by no more than the radius.
    Within a bucket the links form a forest: as many groups as with all pairs, but fewer rows
    than fingerprints.
    """
    width = -(-BITS // (radius + 1))
    block = F.expr(f"transform(sequence(0, {radius}), b -> shiftleft(shiftrightunsigned(fingerprint, b * {width})"
                   f", {BITS - width}))")
    keyed = (nodes.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.posexplode(block))
             .toDF("fingerprint", "ones", "block", "bits"))
    large = (keyed.groupBy("block", "bits").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
             .select("block", "bits", F.ceil(F.col("n") / TILE).cast("int").alias("cuts")))
    own = "ones * cuts + cast(pmod(xxhash64(fingerprint), cuts) as int)"
    others = f"sequence(greatest(0, ones - {radius}) * cuts, (ones + {radius} + 1) * cuts - 1)"
    tiles = F.expr(f"""case when cuts is null then array(struct(0 as low, 0 as high)) else
        transform({others}, t -> struct(least(t, {own}) as low, greatest(t, {own}) as high)) end""")
    met = (keyed.join(large, ["block", "bits"], "left").withColumn("tile", F.explode(tiles))
           .select("fingerprint", "ones", "block", "bits", "tile.low", "tile.high"))
    keys = ["block", "bits", "low", "high"]
    return (met.repartition(*keys).sortWithinPartitions(*keys, "ones")
            .mapInPandas(_linker(keys, radius), "a long, b long"))


def _linker(keys: list[str], radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            group = rows.groupby(keys, sort=False).ngroup().to_numpy()
            values = rows["fingerprint"].to_numpy()
            left, right = compare(values, rows["ones"].to_numpy(), group, radius)
            yield pd.DataFrame({"a": values[left], "b": values[right]})
    return link


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroups sorted batches so that no group of equal ``keys`` is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = int(last.argmax())
        if start or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def compare(fingerprint: np.ndarray, ones: np.ndarray, group: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Row numbers of pairs within the radius, enough to connect every group.

    Rows are sorted by group and population count.  Each pass compares all rows with those a fixed
    distance further on; a row leaves once its partner is in another group or has too
    many more bits, since all later partners would be as well.
    """
    root = np.arange(len(group))
    left: list[int] = []
    right: list[int] = []

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    rows, step = np.arange(len(group)), 0
    while len(rows):
        step += 1
        rows = rows[:np.searchsorted(rows, len(group) - step)]
        rows = rows[(group[rows + step] == group[rows]) & (ones[rows + step] - ones[rows] <= radius)]
        near = rows[np.bitwise_count((fingerprint[rows] ^ fingerprint[rows + step]).view(np.uint64)) <= radius]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        while len(near) and (root != root[root]).any():
            root = root[root]
    return left, right


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits belong together, as do those
    linked through others; ``component_id`` is the smallest ``doc_id`` of the group.  Equal
    fingerprints are compared once.  Null and blank texts share the fingerprint 0.
    A row without ``doc_id`` stays, in the group of its fingerprint, and so does each row of a repeated id.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = pin(fingerprints(docs, shingle_words))
    nodes = pin(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = (connected_components(near_links(nodes, radius), "a", "b")
              .join(nodes, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "first"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = linked.join(smallest, "component").select("fingerprint", "smallest")
    named = nodes.join(groups, "fingerprint", "left").select(
        F.col("fingerprint").alias("own"), F.coalesce("smallest", "first").alias("component_id"))
    return (rows.join(named, rows["fingerprint"] == named["own"])
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
