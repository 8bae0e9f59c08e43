"""Node-table forests, boosting and blocked neighbour search against plain versions on random rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyweave.operators import forest as fo
from surveyweave.operators import models as md
from surveyweave.operators.neighbours import nearest_in_blocks


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(3)
    label = draw.integers(0, 5, 400)
    x = np.column_stack([label + draw.normal(0, 0.8, 400), draw.integers(0, 2, 400), draw.normal(0, 1, 400), -label + draw.normal(0, 1.5, 400)])
    return spark.createDataFrame([(f"h{i}", 1 + i % 5, int(y) + 1, [float(v) for v in row]) for i, (y, row) in enumerate(zip(label, x))],
                                 "household_id string, wave int, cons_quint int, features array<double>")


def grown(rows, growths, **settings):
    copies = md.forest_rows(rows).withColumn("forest", F.explode(F.array(*map(F.lit, growths))))
    return {(r.forest, r.tree): r for r in fo.grow_forests(copies, growths, **settings).collect()}


def test_one_forest_serves_smaller_depths(rows):
    trees = grown(rows, {0: fo.Growth(6, 7), 1: fo.Growth(3, 3)})
    x = np.array([r.features for r in rows.collect()])
    for tree in range(3):
        deep, flat = ({name: np.array(trees[forest, tree][name]) for name in fo.ARRAYS} for forest in (0, 1))
        assert np.allclose(fo.votes(x, deep, [1, 3])[1], fo.votes(x, flat, [3])[0])
    assert sorted(trees) == [*((0, t) for t in range(6)), *((1, t) for t in range(3))]


def test_leaves_hold_what_reaches_them(rows):
    trees = grown(rows.repartition(7), {0: fo.Growth(2, 5, 10)})
    for row in trees.values():
        child, weight = np.array(row.child), np.array(row.weight).reshape(-1, fo.CLASSES)
        inner = np.flatnonzero(child >= 0)
        assert len(inner) and np.allclose(weight[inner], weight[child[inner]] + weight[child[inner] + 1])
    assert {k: v.threshold for k, v in trees.items()} == {k: v.threshold for k, v in grown(rows, {0: fo.Growth(2, 5, 10)}).items()}


def test_larger_tables_are_sampled_for_each_tree(rows):
    trees = grown(rows, {0: fo.Growth(8, 2)}, rows_per_tree=100)
    assert len(trees) == 8 and len({tuple(t.weight[: fo.CLASSES]) for t in trees.values()}) == 8


def test_counts_of_predictions_give_the_weighted_f1(rows):
    labelled = md.forest_rows(rows).withColumn("forest", F.lit(0))
    trees = fo.grow_forests(labelled, {0: fo.Growth(9, 4)})
    counts = fo.count_predictions(labelled.withColumn("part", F.lit("all")), trees, [2, 4], [5, 9])
    got = {(r.max_depth, r.n_trees): r for r in fo.weighted_f1_of(counts, ["max_depth", "n_trees"]).collect()}
    model = md.fit("forest", rows, {"n_trees": 9, "max_depth": 4})
    pairs = np.array([(r.cons_quint, r.pred_quintile) for r in model.predict(rows).collect()])
    f1 = 0
    for c in range(1, 6):
        true, said = pairs[:, 0] == c, pairs[:, 1] == c
        f1 += true.mean() * 2 * (true & said).sum() / max(true.sum() + said.sum(), 1)
    assert set(got) == {(2, 5), (2, 9), (4, 5), (4, 9)} and got[4, 9].rows == 400
    assert got[4, 9].f1 == pytest.approx(f1)


@pytest.mark.parametrize("name", ["forest", "boosted", "adaboost"])
def test_tree_models_survive_saving(spark, rows, tmp_path, name):
    model = md.fit(name, rows, {"n_trees": 5} if name == "forest" else {"n_rounds": 15})
    model.save(spark, str(tmp_path / "model"))
    order = lambda m: [(r.household_id, r.pred_quintile, r.probs) for r in m.predict(rows).orderBy("household_id").collect()]
    before = order(model)
    assert before == order(md.load_model(spark, str(tmp_path / "model")))
    truth = {r.household_id: r.cons_quint for r in rows.collect()}
    assert np.mean([truth[h] == p for h, p, _ in before]) > 0.45 and all(abs(sum(p) - 1) < 1e-9 for *_, p in before)


def test_nearest_in_blocks_equals_all_distances(spark, rows, monkeypatch):
    from surveyweave.operators import neighbours
    monkeypatch.setattr(neighbours, "BLOCK", 90)
    copies = rows.unionByName(rows.limit(30).withColumn("wave", F.lit(9)))  # ties
    side = copies.select("household_id", "wave", F.col("features").alias("v"), "cons_quint")
    known = side.collect()
    x = np.array([r.v for r in known])
    found = {}
    for r in nearest_in_blocks(side.drop("cons_quint"), side, 4, ["household_id", "wave"], "cons_quint").collect():
        found.setdefault((r.household_id, r.wave), {})[r.rank] = (r.dist, r.cons_quint)
    for row in known:
        dist = np.sqrt(((x - np.array(row.v)) ** 2).sum(1))
        best = sorted(range(len(known)), key=lambda i: (dist[i], known[i].household_id, known[i].wave))[:4]
        assert [found[row.household_id, row.wave][k] for k in range(1, 5)] == [(pytest.approx(dist[i]), known[i].cons_quint) for i in best]
