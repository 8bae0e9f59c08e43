"""Boosted trees and stumps: rounds run in one task on a bounded sample, and each tree adds to the classes' scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forest import ARRAYS, BINS, CLASSES, TREE, TREE_SCHEMA, binned, feature_matrix

# Rows that a boosted model sees at most; a larger table is sampled by the hash of its keys.
ROWS_PER_MODEL = 200_000
MIN_LEAF = 5


def regression_tree(place: np.ndarray, edges: np.ndarray, slope: np.ndarray, bend: np.ndarray, max_depth: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A tree whose leaves hold the Newton step (sum of slopes by sum of bends), and each row's step."""
    n, width = place.shape
    rows, node, leaf = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    levels, nodes, made = [], 1, 1
    for depth in range(max_depth + 1):
        total = [np.bincount(node, values[rows], nodes) for values in (slope, bend)]
        feature, threshold, child, gain = np.full(nodes, -1), np.zeros(nodes), np.full(nodes, -1), np.zeros(nodes)
        levels.append([feature, threshold, child, np.full(nodes, depth), gain, total[0] / np.maximum(total[1], 1e-9)])
        if depth == max_depth or not len(rows):
            break
        at = ((node[:, None] * width + np.arange(width)) * BINS + place[rows]).ravel()
        left = [np.bincount(at, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for v in (slope[rows], bend[rows], np.ones(len(rows)))]
        right = [part[:, :, -1:] - part for part in left]
        better = sum(part[0] ** 2 / np.maximum(part[1], 1e-9) for part in (left, right)) - (total[0] ** 2 / np.maximum(total[1], 1e-9))[:, None, None]
        better = np.where((left[2] >= MIN_LEAF) & (right[2] >= MIN_LEAF), better, 0).reshape(nodes, -1)
        best = better.argmax(1)
        gain[:] = better[np.arange(nodes), best]
        splits, own, cut = gain > 1e-9, best // BINS, best % BINS
        feature[splits], threshold[splits] = own[splits], edges[own, cut][splits]
        first = 2 * (np.cumsum(splits) - 1)
        child[splits] = made + first[splits]
        goes = splits[node]
        rows, node = rows[goes], node[goes]
        node = first[node] + (place[rows, own[node]] > cut[node])
        leaf[rows] = made + node
        nodes = 2 * int(splits.sum())
        made += nodes
    tree = {name: np.concatenate(parts) for name, parts in zip(ARRAYS, zip(*levels))}
    return tree, tree["weight"][leaf]


def boosted_trees(x: np.ndarray, label: np.ndarray, rounds: int, max_depth: int, rate: float, rng: np.random.Generator) -> list[dict[str, np.ndarray]]:
    """Gradient boosting of the multinomial loss: one tree per class and round, on a third of the features each."""
    place, edges = binned(x)
    score, truth, trees = np.zeros((len(x), CLASSES)), np.eye(CLASSES)[label], []
    for _ in range(rounds):
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        for k in np.unique(label):
            tried = np.sort(rng.choice(x.shape[1], -(-x.shape[1] // 3), replace=False))
            tree, step = regression_tree(place[:, tried], edges[tried], truth[:, k] - chance[:, k], chance[:, k] * (1 - chance[:, k]), max_depth)
            size = rate * (CLASSES - 1) / CLASSES
            score[:, k] += size * step
            tree["feature"] = np.where(tree["feature"] >= 0, tried[tree["feature"]], -1)
            tree["weight"] = (size * tree["weight"][:, None] * np.eye(CLASSES)[k]).ravel()
            trees.append(tree)
    return trees


def boosted_stumps(x: np.ndarray, label: np.ndarray, rounds: int, rate: float) -> list[dict[str, np.ndarray]]:
    """AdaBoost for several classes (SAMME): each round takes the best stump by weighted class histograms of all features."""
    place, edges = binned(x)
    n, width = place.shape
    at = ((np.arange(width) * BINS + place) * CLASSES + label[:, None]).ravel()
    weight, trees = np.full(n, 1 / n), []
    for _ in range(rounds):
        left = np.bincount(at, np.repeat(weight, width), width * BINS * CLASSES).reshape(width, BINS, CLASSES).cumsum(1)
        sides = left, left[:, -1:] - left
        feature, cut = np.unravel_index(sum(side.max(2) for side in sides).argmax(), (width, BINS))
        says = [int(side[feature, cut].argmax()) for side in sides]
        wrong = np.where(place[:, feature] > cut, says[1], says[0]) != label
        error = max(float(weight[wrong].sum()), 1e-12)
        if error >= 1 - 1 / CLASSES:
            break
        size = rate * (np.log((1 - error) / error) + np.log(CLASSES - 1))
        trees.append({
            "feature": np.array([feature, -1, -1]), "threshold": np.array([edges[feature, cut], 0, 0]), "child": np.array([1, -1, -1]), "depth": np.array([0, 1, 1]),
            "gain": np.array([1 - error, 0, 0]), "weight": np.concatenate((np.zeros(CLASSES), *(size * np.eye(CLASSES)[k] for k in says)))})
        if error <= 1e-12:
            break
        weight = weight * np.exp(size * wrong)
        weight /= weight.sum()
    return trees


def grow_boosted(rows: DataFrame, params: dict, seed: int = 42, rows_per_model: int = ROWS_PER_MODEL) -> DataFrame:
    """Boost trees (or stumps, if ``params`` names no depth) on ``rows`` (id, label, features); one row per tree.

    A model takes its rounds in turn, so it grows in one task; this sees at most about
    ``rows_per_model`` rows.
    """
    share = F.broadcast(rows.agg((F.lit(float(rows_per_model)) / F.count(F.lit(1))).alias("share")))
    taken = rows.crossJoin(share).where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) < F.col("share"))

    def grow(part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        x, label = feature_matrix(part), part.column("label").to_numpy().astype(np.int64)
        if "max_depth" in params:
            trees = boosted_trees(x, label, params["n_rounds"], params["max_depth"], params["rate"], np.random.default_rng(seed))
        else:
            trees = boosted_stumps(x, label, params["n_rounds"], params["rate"])
        return pa.Table.from_pylist([{"forest": 0, "tree": k} | tree for k, tree in enumerate(trees)], schema=TREE_SCHEMA)

    return taken.select(F.lit(0).alias("model"), "id", "label", "features").groupBy("model").applyInArrow(grow, TREE)
