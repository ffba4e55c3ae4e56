"""The trie of conversation prefixes, with totals over its subtrees."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.session import pin

# The turns of a conversation are put in order in stretches of so many turn numbers.
STRETCH = 1024

# Ids of conversations that end together are joined in ranges of 2 ** ID_BITS.
ID_BITS = 12


def _with_earlier(rows: DataFrame, combine: Callable[[str], Column], columns: list[str]) -> DataFrame:
    """``rows`` with ``earlier_<column>``: all that the earlier stretches of the conversation hold."""
    each = rows.groupBy("conv_id", "stretch").agg(*[combine(c).alias(c) for c in columns])
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(each.select("conv_id", "stretch", *[
        F.coalesce(combine(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in columns]), ["conv_id", "stretch"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that each conversation passes from the root on: ``(conv_id, depth, node, parent, chars, ahead)``.

    ``node`` is a digest of the turns so far, so conversations that begin with the same turns pass the same nodes.
    ``chars`` is the length of the last of them, and ``ahead`` counts the nodes from here to the end.  Only hashes
    of the turns are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)).alias("stretch"), "turn",
        F.length(text).alias("chars"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    order = Window.partitionBy("conv_id", "stretch").orderBy("turn", "a", "b")
    numbered = _with_earlier(said.select("*", F.lit(1).alias("n"), F.row_number().over(order).alias("nth")), F.sum, ["n"])
    depth = (F.col("earlier_n") + F.col("nth")).cast("int")
    hashed = _with_earlier(numbered.select("conv_id", "stretch", "chars", depth.alias("depth"), F.xxhash64(depth, "a", "b").alias("a"),
                                           F.xxhash64(depth, "b", "a").alias("b")), F.bit_xor, ["a", "b"])
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")

    def digest(*parts: Column) -> Column:
        return F.concat_ws(".", *map(F.hex, parts))

    nodes = hashed.select("*", *[F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"earlier_{c}")).alias(f"all_{c}") for c in "ab"])
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    lengths = said.groupBy("conv_id").agg(F.count("*").alias("length"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), digest(zero, zero).alias("node"),
                                  F.lit(None).cast("string").alias("parent"), F.lit(0).alias("chars"))
    below = nodes.select("conv_id", "depth", digest(F.col("all_a"), F.col("all_b")).alias("node"), digest(
        *[F.col(f"all_{c}").bitwiseXOR(F.col(c)) for c in "ab"]).alias("parent"), "chars")
    return (roots.union(below).join(lengths, "conv_id", "left")
            .select("conv_id", "depth", "node", "parent", "chars", (F.coalesce("length", zero) - F.col("depth") + 1).alias("ahead")))


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over the subtree of each node of a forest, by centroid decomposition.

    ``parent`` holds the position of each node's parent, or -1.  ``weight`` is larger for a node than for all its
    children together.  Every tree is parted at its centroid, the lowest node with half of the tree's weight.
    What lies under the centroid falls into parts of their own; their totals make up that of the centroid, which is
    then added to every node on its way to the top.  Each part has at most half the weight and is treated in
    the same way, all parts at once, so there are only as many rounds as the weight has binary digits.
    """
    n = len(parent)
    self = np.arange(n)
    up, weight = np.where(parent < 0, self, parent), weight.astype(np.int64)
    totals, todo, top = np.zeros_like(values), self, _tops(np.where(parent < 0, self, parent))
    while len(todo):
        heavy = todo[2 * weight[todo] >= weight[top[todo]]]
        heavy = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centroid = heavy[np.diff(top[heavy], prepend=-1) != 0]
        taken = np.zeros(n, bool)
        taken[centroid] = True
        todo = todo[~taken[todo]]
        children = todo[taken[up[todo]]]
        owners, above = up[children], up[centroid]
        up[children], up[centroid] = children, centroid
        top = _tops(up)
        part, under = np.zeros_like(values), np.zeros_like(values)
        np.add.at(part, top[todo], values[todo])
        under[centroid] = values[centroid]
        np.add.at(under, owners, part[children])
        totals[centroid] += under[centroid]
        climbing = above != centroid
        source, at = centroid[climbing], above[climbing]
        while len(at):
            totals[at] += under[source]
            weight[at] -= weight[source]
            climbing = up[at] != at
            source, at = source[climbing], up[at[climbing]]
    return totals


def _tops(up: np.ndarray) -> np.ndarray:
    """The top of each node's tree, where the top is its own parent."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def _total_clusters(columns: list[str]):
    """A function that replaces ``columns`` by their subtree totals within each cluster, for rows sorted by cluster."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        parent = pd.Index(rows["node"]).get_indexer(rows["parent"])
        cluster = pd.factorize(rows["cluster"])[0]
        parent[cluster[parent] != cluster] = -1
        totals = subtree_totals(parent, rows["weight"].to_numpy(), rows[columns].to_numpy(np.int64))
        return rows.assign(**{c: totals[:, i] for i, c in enumerate(columns)})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):
                open_ = rows["cluster"] == rows["cluster"].iloc[-1]
                held = rows[open_].reset_index(drop=True)
                if not open_.all():
                    yield settle(rows[~open_].reset_index(drop=True))
        if held is not None:
            yield settle(held)
    return total


def roll_up(nodes: DataFrame, columns: list[str], cluster_weight: int) -> DataFrame:
    """``nodes`` with each of ``columns`` summed over the node's subtree.

    ``nodes`` has ``node``, ``parent``, ``weight`` (as in ``subtree_totals``) and ``cluster``, the highest node
    above with the same ``weight div cluster_weight`` on the whole way.  Clusters have at most
    ``cluster_weight`` nodes, so each is totalled in one task.  Clusters of the lowest weight have none below them.  The
    others, at most about four for each ``cluster_weight`` of the forest's weight, form a smaller forest, which is
    totalled first, as a cluster of its own.
    """
    sums = [F.sum(c).alias(c) for c in columns]
    total = _total_clusters(columns)

    def hang(rows: DataFrame, totals: DataFrame) -> DataFrame:
        """``rows`` with the totals of the clusters below them added."""
        below = totals.groupBy(F.col("parent").alias("node")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
        return rows.join(below, "node", "left").withColumns(
            {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in columns}).select(*nodes.columns)

    def by_cluster(rows: DataFrame) -> DataFrame:
        head = F.max_by(F.struct("parent", "weight"), "weight").alias("head")
        return rows.groupBy("cluster").agg(head, *sums).select(F.col("cluster").alias("node"), "head.*", *columns)

    light = F.col("weight") < cluster_weight
    full = pin(hang(nodes, by_cluster(nodes.where(light))))
    heavy = full.where(~light)
    places = heavy.select(F.col("node").alias("parent"), F.col("cluster").alias("over"))
    tops = by_cluster(heavy).join(places, "parent", "left").select(
        "node", F.col("over").alias("parent"), F.col("parent").alias("above"), "weight", F.lit("").alias("cluster"), *columns)
    settled = tops.repartition(1).mapInPandas(total, tops.schema).select(F.col("above").alias("parent"), *columns)
    return (hang(full, settled).repartition("cluster").sortWithinPartitions("cluster")
            .mapInPandas(total, nodes.schema))


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.node != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = row.node, hashlib.sha256(row.ids.encode())
            else:
                digest.update(b"," + row.ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations: one row for each different way to begin.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list ids without turns.  A node is
    named by ``conv_id``, the smallest of its ``n_convs`` members, and ``depth``, its number of turns; ``parent_conv_id``
    names the node one turn up.  ``n_leaves`` counts the nodes of its subtree without children, and ``saved_chars`` the
    characters that the subtree stores once instead of for every member.  ``ends_sha256`` digests the ids of the
    conversations that end here, in ascending order with commas between.

    Turns are ordered by ``turn``, null first; equal ones in an order that their content fixes.  Null roles and
    texts count as empty, rows without ``conv_id`` are left out, and repeated rows are repeated turns.  Other
    columns are ignored.  Without conversations there are no nodes, not even the root.
    """
    paths = pin(conversation_paths(turns, conversations))
    nodes = pin(paths.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.sum("ahead").alias("weight")))
    weight = nodes.agg(F.sum("n_convs")).first()[0] or 0
    cluster_weight = max(2, int(weight ** 0.5))

    # A conversation's weights fall along its path, so nodes of a cluster are neighbours there.
    level = F.expr(f"weight div {cluster_weight}")
    run = Window.partitionBy("conv_id", "level").orderBy("depth")
    clusters = (paths.select("conv_id", "node").join(nodes.select("node", "depth", "first", "weight"), "node")
                .withColumn("level", level).withColumn("cluster", F.first("node").over(run))
                .where(F.col("conv_id") == F.col("first")).select("node", "cluster"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    ends = (paths.where("ahead = 1").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("range"))
            .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
            .repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInPandas(_digest_ends, "node string, ends_sha256 string"))
    rows = (nodes.join(clusters, "node").join(children, "node", "left").join(parents, "parent", "left").join(ends, "node", "left")
            .select("node", "parent", "weight", "cluster", F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
                    ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    return roll_up(rows, ["n_leaves", "saved_chars"], cluster_weight).drop("node", "parent", "weight", "cluster")
