"""Random forests as tables of nodes: many forests grow side by side, and one serves every smaller depth and size.

Each tree grows in one task on its own sample of rows, so trees, folds and
settings all run in parallel and no level of a tree needs a job of its own.
Every node keeps its class weights.  Cut off at a depth, a tree is the tree that
this depth limit would have grown; the first trees of a forest are a smaller one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = 5
BINS = 32
# Rows that one tree sees at most; a larger training table is sampled anew for every crew of trees.
ROWS_PER_TREE = 200_000
CREWS = 8
CHUNK = 100_000
TREE = ("forest int, tree int, feature array<int>, threshold array<double>, child array<int>, depth array<int>, gain array<double>, weight array<double>")
ARRAYS = ("feature", "threshold", "child", "depth", "gain", "weight")
INTS, DOUBLES = pa.list_(pa.int32()), pa.list_(pa.float64())
TREE_SCHEMA = pa.schema([("forest", pa.int32()), ("tree", pa.int32()), *zip(ARRAYS, (INTS, DOUBLES, INTS, INTS, DOUBLES, DOUBLES))])


@dataclass(frozen=True)
class Growth:
    """Settings of one forest."""

    n_trees: int = 300
    max_depth: int = 12
    min_leaf: int = 5


def binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each row and feature, and the upper edge of each feature's bins: its values if few, else quantiles."""
    edges = np.full((x.shape[1], BINS), np.inf)
    for edge, column in zip(edges, x.T):
        values = np.unique(column)
        upper = values[:-1] if len(values) <= BINS else np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
        edge[: len(upper)] = upper
    return np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T)], 1), edges


def grow_tree(place: np.ndarray, edges: np.ndarray, label: np.ndarray, weight: np.ndarray, times: np.ndarray, growth: Growth, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """One tree, level by level, over binned features; a node's right child follows its left one.

    ``place`` holds the bin of each row and feature, ``edges`` the upper edge of each
    bin, ``times`` how often each row was drawn.
    """
    rows, node = np.flatnonzero(times), np.zeros(np.count_nonzero(times), np.int64)
    tries = max(1, int(np.sqrt(place.shape[1])))
    levels: list[list[np.ndarray]] = []
    nodes, made = 1, 1
    for depth in range(growth.max_depth + 1):
        drawn = weight[rows] * times[rows]
        total = np.bincount(node * CLASSES + label[rows], drawn, nodes * CLASSES).reshape(nodes, CLASSES)
        feature, threshold = np.full(nodes, -1), np.zeros(nodes)
        child, gain = np.full(nodes, -1), np.zeros(nodes)
        levels.append([feature, threshold, child, np.full(nodes, depth), gain, total])
        if depth == growth.max_depth or not len(rows):
            break
        tried = np.argpartition(rng.random((nodes, place.shape[1])), tries - 1)[:, :tries]
        at = (node[:, None] * tries + np.arange(tries)) * BINS + place[rows[:, None], tried[node]]
        size = nodes * tries * BINS
        left = np.bincount((at * CLASSES + label[rows, None]).ravel(), np.repeat(drawn, tries), size * CLASSES).reshape(nodes, tries, BINS, CLASSES).cumsum(2)
        count = np.bincount(at.ravel(), np.repeat(times[rows], tries), size).reshape(nodes, tries, BINS).cumsum(2)
        right, purity = total[:, None, None] - left, lambda w: (w**2).sum(-1) / np.maximum(w.sum(-1), 1e-12)
        better = purity(left) + purity(right) - purity(total)[:, None, None]
        fits = (count >= growth.min_leaf) & (count[:, :, -1:] - count >= growth.min_leaf)
        better = np.where(fits, better, 0).reshape(nodes, -1)
        best = better.argmax(1)
        gain[:] = better[np.arange(nodes), best]
        splits = gain > 1e-9 * total.sum(1)
        own, cut = tried[np.arange(nodes), best // BINS], best % BINS
        feature[splits], threshold[splits] = own[splits], edges[own, cut][splits]
        first = 2 * (np.cumsum(splits) - 1)
        child[splits] = made + first[splits]
        goes = splits[node]
        rows, node = rows[goes], node[goes]
        node = first[node] + (place[rows, own[node]] > cut[node])
        nodes = 2 * int(splits.sum())
        made += nodes
    return {name: np.concatenate(parts) if name != "weight" else np.concatenate(parts).ravel() for name, parts in zip(ARRAYS, zip(*levels))}


def feature_matrix(rows: pa.Table) -> np.ndarray:
    features = rows.column("features").combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def grow_forests(rows: DataFrame, growths: dict[int, Growth], seed: int = 42, rows_per_tree: int = ROWS_PER_TREE) -> DataFrame:
    """Grow a forest for each key of ``growths``; returns one row per tree (columns: TREE).

    ``rows`` holds forest, id (a hash of the row's key), label (0 to 4) and features
    (array of double); a row may come once for each forest.  Classes weigh the same
    in total.  A forest depends on its rows and the seed, not on their order.  If a
    forest has more than ``rows_per_tree`` rows, each crew of trees draws about that
    many.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy("forest").agg((F.lit(float(rows_per_tree)) / F.count(F.lit(1))).alias("share"))  # a row per forest
    chance = F.pmod(F.xxhash64("id", "crew"), F.lit(1 << 30)) / float(1 << 30)
    crews = rows.join(F.broadcast(sizes), "forest").withColumn("crew", F.explode(F.sequence(F.lit(0), F.lit(CREWS - 1)))).where(chance < F.col("share"))

    def grow(key: tuple, part: pa.Table) -> pa.Table:
        forest, crew = (k.as_py() for k in key)
        part = part.sort_by("id")
        x, label = feature_matrix(part), part.column("label").to_numpy().astype(np.int64)
        place, edges = binned(x)
        share = np.bincount(label, minlength=CLASSES)
        weight = (len(label) / np.maximum(share * np.count_nonzero(share), 1))[label]
        trees = []
        for tree in range(crew, growths[forest].n_trees, CREWS):
            rng = np.random.default_rng((seed, tree))
            trees.append({"forest": forest, "tree": tree} | grow_tree(place, edges, label, weight, rng.poisson(1.0, len(label)), growths[forest], rng))
        return pa.Table.from_pylist(trees, schema=TREE_SCHEMA)

    return crews.select("forest", "crew", "id", "label", "features").groupBy("forest", "crew").applyInArrow(grow, TREE) if growths else spark.createDataFrame([], TREE)


def votes(x: np.ndarray, tree: dict[str, np.ndarray], depths: list[int], shares: bool = True) -> np.ndarray:
    """Class shares (or plain weights) of each row (depth, row, class) where the tree is cut off at each of ``depths`` (ascending)."""
    at, found = np.zeros(len(x), np.int64), []
    share = tree["weight"].reshape(-1, CLASSES)
    share = share / np.maximum(share.sum(1, keepdims=True), 1e-12) if shares else share
    every = np.arange(len(x))
    for depth in range(depths[-1] + 1):
        if depth in depths:
            found.append(share[at])
        inner = tree["child"][at]
        at = np.where(inner >= 0, inner + (x[every, tree["feature"][at]] > tree["threshold"][at]), at)
    return np.stack(found)


def tree_arrays(tree: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The nodes of a tree that stands in one row; copied, so that the other rows can go."""
    return {name: tree.column(name).flatten().to_numpy(zero_copy_only=False).copy() for name in ARRAYS}


class Forest:
    """One forest's trees in memory; their size is bounded by the settings, not by the data.

    The trees of an ``additive`` one sum up scores instead of voting with class shares.
    """

    def __init__(self, trees: DataFrame, additive: bool = False):
        self.additive = additive
        # as Arrow: a Python object for every number of a node takes many times the room
        self.trees = [tree_arrays(tree) for tree in trees.orderBy("tree").select(*ARRAYS).toArrow().to_batches(1)]

    def probabilities(self, features: Column) -> Column:
        """Class probabilities from the leaves that a row's features lead to."""
        trees, additive = self.trees, self.additive

        def chances(x: np.ndarray) -> np.ndarray:
            total = sum((votes(x, tree, [tree["depth"][-1]], not additive)[0] for tree in trees), np.zeros((len(x), CLASSES)))
            total = np.exp(total - total.max(1, keepdims=True)) if additive else total
            return total / total.sum(1, keepdims=True)

        @F.pandas_udf("array<double>")
        def shares(column: pd.Series) -> pd.Series:
            return pd.Series([*chances(np.vstack(column.to_numpy()))] if len(column) else [], dtype=object)

        return shares(features)

    def importances(self, n: int) -> np.ndarray:
        """Share of each of ``n`` features in the purity that the splits of a tree gain, averaged over trees."""
        each = np.array([np.bincount(t["feature"][t["child"] >= 0], t["gain"][t["child"] >= 0], n) for t in self.trees])
        mean = (each / np.maximum(each.sum(1, keepdims=True), 1e-12)).mean(0)
        return mean / max(mean.sum(), 1e-12)


def count_predictions(rows: DataFrame, trees: DataFrame, depths: list[int], sizes: list[int]) -> DataFrame:
    """How often each true class gets each predicted one, for every depth limit and number of trees.

    ``rows`` holds forest, part (any label), id, label and features.  Returns forest,
    part, max_depth, n_trees, label, predicted and n.  Rows meet the trees of their
    forest in chunks of about CHUNK.
    """
    chunks = rows.groupBy("forest").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))  # a row per forest
    dealt = rows.join(F.broadcast(chunks), "forest").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks"))).drop("chunks")
    copies = trees.join(F.broadcast(chunks), "forest").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1))).drop("chunks")

    def count(part: pa.Table, forest: pa.Table) -> pa.Table:
        out = []
        if len(part) and len(forest):
            x, label = feature_matrix(part), part.column("label").to_numpy().astype(np.int64)
            names, group = np.unique(part.column("part").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            total = np.zeros((len(depths), len(x), CLASSES))
            for k, tree in enumerate(forest.sort_by("tree").select(ARRAYS).to_batches(1), 1):
                total += votes(x, tree_arrays(tree), depths)
                if k in sizes:
                    for depth, chosen in zip(depths, total.argmax(2)):
                        cells = np.bincount((group * CLASSES + label) * CLASSES + chosen, minlength=len(names) * CLASSES**2)
                        out += [(part.column("forest")[0].as_py(), str(names[c // CLASSES**2]), depth, k, c // CLASSES % CLASSES, c % CLASSES, int(cells[c])) for c in np.flatnonzero(cells).tolist()]
        return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in out], schema=schema)

    schema = pa.schema([("forest", pa.int32()), ("part", pa.string()), *((n, pa.int32()) for n in ("max_depth", "n_trees", "label", "predicted")), ("n", pa.int64())])
    keys = ["forest", "chunk"]
    found = dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(count, "forest int, part string, max_depth int, n_trees int, label int, predicted int, n bigint")
    return found.groupBy("forest", "part", "max_depth", "n_trees", "label", "predicted").agg(F.sum("n").alias("n"))


def weighted_f1_of(counts: DataFrame, by: list[str]) -> DataFrame:
    """F1 of each class weighted by its number of true rows, from counts per (``by``, label, predicted); and those rows."""
    hit = F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0))
    true = counts.groupBy(*by, F.col("label").alias("class")).agg(F.sum("n").alias("true"), hit.alias("hit"))
    said = counts.groupBy(*by, F.col("predicted").alias("class")).agg(F.sum("n").alias("said"))
    f1 = 2 * F.col("hit") / (F.col("true") + F.coalesce("said", F.lit(0)))
    return true.join(said, [*by, "class"], "left").groupBy(*by).agg((F.sum(F.col("true") * f1) / F.sum("true")).alias("f1"), F.sum("true").alias("rows"))
