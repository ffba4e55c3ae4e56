"""Approximate nearest neighbours by counting collisions on random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows and queries that one task compares.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048

PROJECTIONS = 128
SEED = 17


class CollisionIndex:
    """Sorted projections of unit vectors, searched by windows around each query.

    Every vector is projected on ``projections`` random directions and each
    projection is kept as a sorted array.  A query opens a window around its own
    projection in every array and counts how often it meets each vector.
    Windows widen by a constant factor until enough vectors collide with the
    query in ``threshold`` of the arrays; those are the candidates.
    """

    def __init__(self, units: np.ndarray, projections: int = PROJECTIONS, seed: int = SEED):
        self.directions = np.random.default_rng(seed).standard_normal((units.shape[1], projections))
        lines = (units @ self.directions).T
        self.order = np.argsort(lines, axis=1, kind="stable").astype(np.int32)
        self.lines = np.take_along_axis(lines, self.order, axis=1)

    def candidates(self, unit: np.ndarray, wanted: int, width: float = 1.0, widen: float = 1.1,
                   threshold: float = 0.6) -> np.ndarray:
        """Positions of at least ``wanted`` vectors that collide often with ``unit``, or of all."""
        size = self.order.shape[1]
        if wanted >= size:
            return np.arange(size)
        centres = unit @ self.directions
        counts = np.zeros(size, np.int32)
        needed = int(np.ceil(threshold * len(centres)))
        low = high = None
        while True:
            before = low, high
            low = [np.searchsorted(line, c - width, "left") for line, c in zip(self.lines, centres)]
            high = [np.searchsorted(line, c + width, "right") for line, c in zip(self.lines, centres)]
            if before[0] is None:
                met = [order[a:b] for order, a, b in zip(self.order, low, high)]
            else:
                met = [order[a:b] for order, a, b in zip(self.order, low, before[0])]
                met += [order[a:b] for order, a, b in zip(self.order, before[1], high)]
            counts += np.bincount(np.concatenate(met), minlength=size).astype(np.int32)
            found = np.flatnonzero(counts >= needed)
            if len(found) >= wanted:
                return found
            width *= widen


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``query`` in double precision; equal rows get equal values."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def nearest_neighbours(vectors: DataFrame, query_filter: str, k: int = 5, verified_share: float = 0.2,
                       projections: int = PROJECTIONS) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``query_filter`` selects.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the exact cosine, with ties going to the smaller id.  All rows are searched, in
    blocks of rows against blocks of queries.  At least ``verified_share`` of each block is compared
    exactly: higher finds more of the true neighbours and takes longer.

    Rows without an id, and vectors that are null, zero, or hold null or non-finite components, take no
    part; repeated rows count once; vectors of different lengths are never compared.  A query without
    other rows has no result, and an empty table gives none.  Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & usable & F.exists("embedding", lambda x: x != 0)).distinct())
    queries = rows.where(query_filter)
    counts = rows.agg(F.count("*"), F.count_if(F.expr(query_filter))).first()
    row_blocks, query_blocks = counts[0] // BLOCK_ROWS + 1, counts[1] // BLOCK_QUERIES + 1

    def dealt(side: DataFrame, own: str, n: int, other: str, n_other: int, is_query: bool) -> DataFrame:
        return side.select(
            F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
            F.lit(is_query).alias("is_query"), "vec_id", "embedding").select(
            "length", "row_block", "query_block", "is_query", "vec_id", "embedding")

    met = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).union(
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks, True))
    found = met.groupBy("length", "row_block", "query_block").applyInPandas(
        _searcher(k, verified_share, projections), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(k: int, verified_share: float, projections: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked = block["is_query"].to_numpy()
        found = list(_search(block[~asked], block[asked], k, verified_share, projections))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return search


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, verified_share: float,
            projections: int) -> Iterator[tuple[int, int, float]]:
    if rows.empty or queries.empty:
        return
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
    index = CollisionIndex(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), projections)
    wanted = max(20 * k, int(verified_share * len(ids)))
    for query_id, query in zip(queries["vec_id"], queries["embedding"]):
        near = index.candidates(query / np.linalg.norm(query), wanted)
        near = near[ids[near] != query_id]
        scores = cosines(vectors[near], query)
        for i in np.lexsort((ids[near], -scores))[:k]:
            yield query_id, ids[near[i]], scores[i]
