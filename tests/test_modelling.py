import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyweave.operators import evaluate as ev
from surveyweave.operators import models as md
from surveyweave.operators.encode import class_weights, fit_encoder, smote, stratified_folds, stratified_split
from surveyweave.operators.forest import Growth
from surveyweave.operators.leakage import LeakageError
from surveyweave.plans import modelling


def _labelled(spark, n=500, seed=0):
    rng = np.random.default_rng(seed)
    y = rng.integers(1, 6, n)
    x = y[:, None] + rng.normal(0, 0.7, (n, 3))
    pdf = pd.DataFrame({"household_id": [f"h{i:05d}" for i in range(n)], "wave": rng.integers(1, 6, n),
                        "cons_quint": y, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})
    return spark.createDataFrame(pdf)


def test_split_sizes_and_determinism(spark):
    df = _labelled(spark)
    s1 = stratified_split(df, seed=42).toPandas()
    s2 = stratified_split(df.repartition(7), seed=42).toPandas()
    m = s1.merge(s2, on=["household_id", "wave"])
    assert (m.split_x == m.split_y).all()
    for _, g in s1.groupby("cons_quint"):
        n = len(g)
        assert abs((g.split == "test").sum() - round(0.2 * n)) <= 1
        assert abs((g.split == "validation").sum() - round(0.15 * n)) <= 1


def test_folds_balanced(spark):
    f = stratified_folds(_labelled(spark), k=5).toPandas()
    counts = f.groupby(["cons_quint", "fold"]).size().unstack()
    assert (counts.max(1) - counts.min(1) <= 1).all()


def test_class_weights_law(spark):
    w = class_weights(_labelled(spark)).toPandas()
    assert (w.n_c * w.weight).sum() == pytest.approx(w.n_c.sum())


def test_encoder_uses_training_rows_only_and_rejects_leaks(spark):
    df = _labelled(spark)
    train = df.filter(F.col("wave") <= 3)
    enc = fit_encoder(train, ["a"], ["b"], [], [])
    assert enc.stats["med_a"] == pytest.approx(train.select(F.percentile("a", 0.5)).first()[0])
    with pytest.raises(LeakageError):
        fit_encoder(train, ["total_cons_ann"], [], [], [])


def test_smote_laws(spark):
    df = _labelled(spark, 200).filter((F.col("cons_quint") != 5) | (F.col("wave") == 1))
    feats = df.select("household_id", "wave", "cons_quint", F.array("a", "b", "c").alias("features"))
    out = smote(feats, k=3).toPandas()
    sizes = out.groupby("cons_quint").size()
    assert sizes.nunique() == 1
    orig = out[~out.synthetic]
    assert len(orig) == feats.count() and out[out.synthetic].household_id.isna().all()


SMALL = {"logistic": {"max_iter": 50}, "adaboost": {"n_rounds": 100}, "forest": {"n_trees": 20}}


@pytest.mark.parametrize("name", ["logistic", "tree", "naive_bayes", "knn", "adaboost", "forest"])
def test_models_predict_quintiles_with_probabilities(spark, name):
    df = _labelled(spark, 300).select("household_id", "wave", "cons_quint", F.array("a", "b", "c").alias("features"))
    model = md.fit(name, df.filter(F.col("wave") != 5), SMALL.get(name))
    pred = model.predict(df.filter(F.col("wave") == 5)).toPandas()
    assert set(pred.pred_quintile) <= {1, 2, 3, 4, 5}
    probs = np.vstack(pred.probs)
    assert np.allclose(probs.sum(1), 1.0, atol=1e-6)
    assert (pred.pred_quintile == pred.cons_quint).mean() > 0.4


def test_unknown_model_is_an_error(spark):
    with pytest.raises(md.UnknownModelError):
        md.fit("xgb", _labelled(spark, 20))


def test_fold_metrics_equal_those_of_single_forests_without_loading_trees(spark, monkeypatch):
    class Frame:
        seed = 42
        rows = _labelled(spark, 200).select("household_id", "wave", "cons_quint", F.array("a", "b", "c").alias("features"))
        folds = lambda self, k: stratified_folds(self.rows, k=k)

    fitted = md.fit("forest", Frame().folds(2).where("fold <> 1"), {"n_trees": 8})
    expected = ev.summary_metrics(fitted.predict(Frame().folds(2).where("fold = 1")), "cons_quint", "pred_quintile").first()
    monkeypatch.setattr(modelling, "model_frame", lambda *args: Frame())
    monkeypatch.setattr(md, "Forest", None)
    rows = {(r["fold"], r["part"]): r for r in modelling.multi_metric_cv(spark, "", 2, Growth(n_trees=8)).collect()}
    assert sorted(rows) == [(1, "test"), (1, "train"), (2, "test"), (2, "train")]
    assert [rows[1, "test"][c] for c in ("accuracy", "f1_w", "f1_macro")] == pytest.approx([expected[c] for c in ("accuracy", "f1_w", "f1_macro")])


def test_split_keeps_rows_whose_key_comes_twice(spark):
    rows = spark.range(40).select(F.concat(F.lit("h"), F.floor(F.col("id") / 2)).alias("household_id"), F.lit(1).alias("wave"), (F.col("id") % 4 > 1).cast("int").alias("cons_quint"), "id")
    split = stratified_split(rows).collect()
    assert sorted(r.id for r in split) == list(range(40))
    assert {r.split for r in split} == {"train", "validation", "test"}
