"""Quintile classifiers on encoded feature arrays.

Built-in ``pyspark.ml`` estimators cover logistic regression, single trees,
naive Bayes and linear SVMs (on random Fourier features, a published
approximation of the radial kernel).  Forests, boosted trees and AdaBoost
(SAMME) are tables of nodes (:mod:`.forest`, :mod:`.boosting`).  The
k-nearest-neighbour vote searches exactly.  Labels are fitted as 0..4 and
always decoded back to quintiles 1..5.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import classification as C
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import cut_lineage
from .boosting import grow_boosted
from .encode import KEY, class_weights
from .forest import Forest, Growth, grow_forests
from .neighbours import nearest_in_blocks

MODEL_NAMES = ["logistic", "tree", "forest", "knn", "naive_bayes", "boosted", "adaboost", "svm"]
N_CLASSES = 5
TREES = ("forest", "boosted", "adaboost")

DEFAULTS = {
    "logistic": {"max_iter": 1000},
    "tree": {"max_depth": 12, "min_leaf": 5},
    "forest": {"n_trees": 300, "max_depth": 12, "min_leaf": 5},
    "knn": {"k": 7},
    "naive_bayes": {},
    "boosted": {"n_rounds": 200, "max_depth": 5, "rate": 0.05},
    "adaboost": {"n_rounds": 200, "rate": 0.1},
    "svm": {"n_components": 200, "reg": 0.01, "max_iter": 100},
}


class UnknownModelError(ValueError):
    """The model name is not in the registry."""


def prepare(df: DataFrame, label: str = "cons_quint", features: str = "features", weights: DataFrame | None = None
            ) -> DataFrame:
    """Add ``fv`` (ML vector), ``label_idx`` (quintile − 1) and ``w`` (balanced class weight)."""
    out = df.withColumn("fv", array_to_vector(F.col(features)))
    if label in df.columns:
        out = out.withColumn("label_idx", (F.col(label) - 1).cast("double"))
    if weights is not None:
        out = out.join(F.broadcast(weights.select(label, F.col("weight").alias("w"))), label, "left")
    return out


def forest_rows(df: DataFrame, label: str = "cons_quint") -> DataFrame:
    """The columns that forests learn from, and all others but the features' sources."""
    return df.withColumn("id", F.xxhash64(*KEY)).withColumn("label", (F.col(label) - 1).cast("int"))


@dataclass
class FittedModel:
    name: str
    params: dict
    model: object = None
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_quintile`` (1..5) and ``probs`` (array of 5 class probabilities)."""
        if self.name == "knn":
            return _knn_predict(self, df)
        if self.name in TREES:
            best = F.array_position("probs", F.array_max("probs")).cast("int")
            return df.withColumn("probs", self.model.probabilities(F.col("features"))).withColumn("pred_quintile", best)
        x = df if "fv" in df.columns else df.withColumn("fv", array_to_vector(F.col("features")))
        if self.name == "svm":
            x = _rff(x, self.extra["W"], self.extra["b"])
        out = self.model.transform(x)
        if "probability" in out.columns:
            probs = vector_to_array(F.col("probability"))
        else:
            raw = vector_to_array(F.col("rawPrediction"))
            mx = F.array_max(raw)
            ex = F.transform(raw, lambda v: F.exp(v - mx))
            tot = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
            probs = F.transform(ex, lambda v: v / tot)
        out = out.withColumn("probs", probs)
        drop = [c for c in ("rawPrediction", "probability", "fv_rff") if c in out.columns]
        return out.withColumn("pred_quintile", (F.col("prediction") + 1).cast("int")).drop("prediction", *drop)

    def save(self, spark, path: str) -> None:
        meta = {"name": self.name, "params": self.params}
        if self.name in TREES:
            self.extra["trees"].write.mode("errorifexists").parquet(f"{path}/trees")
        elif self.name == "knn":
            self.extra["train"].write.mode("errorifexists").parquet(f"{path}/train")
        else:
            self.model.write().save(f"{path}/model")
            if self.name == "svm":
                meta["W"] = self.extra["W"].tolist()
                meta["b"] = self.extra["b"].tolist()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    def importances(self, names: list[str]) -> list[tuple[str, float]]:
        """Impurity importances of tree models, or mean |coefficient| over classes of linear ones."""
        m = self.model
        if self.name in TREES:
            imp = m.importances(len(names))
        elif hasattr(m, "featureImportances"):
            imp = m.featureImportances.toArray()
        elif hasattr(m, "coefficientMatrix"):
            imp = np.abs(m.coefficientMatrix.toArray()).mean(axis=0)
        else:
            raise TypeError(f"model '{self.name}' has neither feature importances nor coefficients")
        return [(n, float(v)) for n, v in zip(names, imp)]


def load_model(spark, path: str) -> FittedModel:
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    name = meta["name"]
    if name == "knn":
        return FittedModel(name, meta["params"], extra={"train": spark.read.parquet(f"{path}/train")})
    if name in TREES:
        trees = spark.read.parquet(f"{path}/trees")
        return FittedModel(name, meta["params"], Forest(trees, additive=name != "forest"), {"trees": trees})
    loaders = {"logistic": C.LogisticRegressionModel, "tree": C.DecisionTreeClassificationModel,
               "naive_bayes": C.NaiveBayesModel,
               "svm": C.OneVsRestModel}
    model = loaders[name].load(f"{path}/model")
    extra = {"W": np.array(meta["W"]), "b": np.array(meta["b"])} if name == "svm" else {}
    return FittedModel(name, meta["params"], model, extra)


def fit(name: str, train: DataFrame, params: dict | None = None, seed: int = 42,
        label: str = "cons_quint") -> FittedModel:
    """Fit one registry model on ``train`` (columns: key, ``label``, ``features`` array)."""
    if name not in DEFAULTS:
        raise UnknownModelError(f"unknown model '{name}'; choose one of {MODEL_NAMES}")
    p = {**DEFAULTS[name], **(params or {})}
    if name in TREES:
        rows = forest_rows(train, label)
        if name == "forest":
            grown = grow_forests(rows.withColumn("forest", F.lit(0)), {0: Growth(p["n_trees"], p["max_depth"], p["min_leaf"])}, seed)
        else:
            grown = grow_boosted(rows, p, seed)
        trees = cut_lineage(grown)
        return FittedModel(name, p, Forest(trees, additive=name != "forest"), {"trees": trees})
    weights = class_weights(train, label)
    data = prepare(train, label, weights=weights)
    common = {"featuresCol": "fv", "labelCol": "label_idx"}
    if name == "logistic":
        est = C.LogisticRegression(family="multinomial", maxIter=p["max_iter"], weightCol="w", **common)
    elif name == "tree":
        est = C.DecisionTreeClassifier(maxDepth=p["max_depth"], minInstancesPerNode=p["min_leaf"], weightCol="w",
                                       seed=seed, **common)
    elif name == "naive_bayes":
        est = C.NaiveBayes(modelType="gaussian", **common)
    elif name == "svm":
        return _fit_svm(data, p, seed)
    else:
        return FittedModel(name, p, extra={"train": train.select("household_id", "wave", label, "features")})
    return FittedModel(name, p, est.fit(data))


# --------------------------------------------------------------------------- SVM on random Fourier features

def _rff(df: DataFrame, W: np.ndarray, b: np.ndarray) -> DataFrame:
    scale = math.sqrt(2.0 / W.shape[0])

    @F.pandas_udf("array<double>")
    def feats(v: pd.Series) -> pd.Series:
        X = np.vstack(v.to_numpy()) if len(v) else np.zeros((0, W.shape[1]))
        Z = scale * np.cos(X @ W.T + b)
        return pd.Series(list(Z))

    src = "features" if "features" in df.columns else None
    arr = F.col(src) if src else vector_to_array(F.col("fv"))
    return df.withColumn("fv_rff", array_to_vector(feats(arr)))


def _fit_svm(data: DataFrame, p: dict, seed: int) -> FittedModel:
    d = len(data.select("features").first()["features"])
    var = data.select(F.explode("features").alias("x")).agg(F.var_pop("x")).first()[0] or 1.0
    gamma = 1.0 / (d * var) if d and var else 1.0
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(p["n_components"], d))
    b = rng.uniform(0.0, 2 * math.pi, size=p["n_components"])
    x = _rff(data, W, b)
    svc = C.LinearSVC(regParam=p["reg"], maxIter=p["max_iter"])
    est = C.OneVsRest(classifier=svc, featuresCol="fv_rff", labelCol="label_idx", weightCol="w",
                      parallelism=N_CLASSES)
    model = est.fit(x)
    model.setFeaturesCol("fv_rff")
    return FittedModel("svm", p, model, {"W": W, "b": b})


# --------------------------------------------------------------------------- k nearest neighbours

def _knn_predict(m: FittedModel, df: DataFrame, k: int | None = None) -> DataFrame:
    votes = knn_votes(m, df, k or m.params["k"])
    return df.join(votes, ["household_id", "wave"], "left")


def knn_neighbours(m: FittedModel, df: DataFrame, k: int) -> DataFrame:
    train = m.extra["train"]
    q = df.select("household_id", "wave", F.col("features").alias("v"))
    pts = train.select("household_id", "wave", F.col("features").alias("v"), F.col("cons_quint").alias("__y"))
    return nearest_in_blocks(q, pts, k, KEY, "__y")


def knn_votes(m: FittedModel, df: DataFrame, k: int, neighbours: DataFrame | None = None) -> DataFrame:
    """Inverse-distance vote of the k nearest training rows; exact matches decide alone."""
    nb = neighbours if neighbours is not None else knn_neighbours(m, df, k)
    nb = nb.filter(F.col("rank") <= k)
    key = ["household_id", "wave"]
    zero = nb.groupBy(*key).agg(F.max((F.col("dist") == 0).cast("int")).alias("__z"))
    nb = nb.join(zero, key)
    wgt = F.when(F.col("__z") == 1, (F.col("dist") == 0).cast("double")).otherwise(1.0 / F.col("dist"))
    per = nb.groupBy(*key, "__y").agg(F.sum(wgt).alias("__s"))
    tot = per.groupBy(*key).agg(F.sum("__s").alias("__t"),
                                F.max(F.struct("__s", (-F.col("__y")).alias("__neg"))).alias("__best"))
    probs = per.join(tot, key).groupBy(*key).agg(*[
        F.sum(F.when(F.col("__y") == c, F.col("__s") / F.col("__t")).otherwise(0.0)).alias(f"__p{c}")
        for c in range(1, N_CLASSES + 1)])
    best = tot.select(*key, (-F.col("__best.__neg")).cast("int").alias("pred_quintile"))
    return best.join(probs, key).select(*key, "pred_quintile",
                                        F.array(*[F.col(f"__p{c}") for c in range(1, N_CLASSES + 1)]).alias("probs"))
