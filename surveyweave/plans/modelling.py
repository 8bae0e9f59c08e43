"""Modelling queries: splits, encoders, class weights, SMOTE, the quintile models and their evaluation.

The model frame is the labelled household table, split 65/15/20 by class.  The
seven-step imputation and the encoder learn from the training part alone.  It is materialised once per
query, in shared storage, because every fit reads it many times.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import cut_lineage
from ..operators import encode as en
from ..operators import evaluate as ev
from ..operators import features as fe
from ..operators import forest as fo
from ..operators import models as md
from ..operators.assemble import KEY, Household
from ..operators.impute import MODE_COLS
from ..operators.imputer import fit_imputer
from ..operators.leakage import column_reason
from ..session import run_dir
from ..sources.sections import SurveySource

SEED = 42
ENCODE_CONTINUOUS = ["hh_size", "adulteq", "head_age", "rooms"]
ENCODE_BINARY = ["has_electricity", "owns_phone", "owns_tv", "owns_fridge"]
ENCODE_ORDINAL = ["head_edu_level", "floor"]
ENCODE_NOMINAL = ["region"]

# Numeric codes whose order means something; other numbers are 0/1 answers or amounts.
CODES = (*MODE_COLS, "head_edu_level", "settlement", "wave")
AREAS = ("zone_id",)


def feature_kinds(train: DataFrame) -> tuple[list[str], list[str], list[str], list[str]]:
    """The columns that may be features, as amounts, 0/1 answers, ordered codes and names.

    The schema and the values of the training rows decide; ids of households and
    areas, the target and what defines it are left out.
    """
    allowed = [f for f in train.schema.fields if column_reason(f.name) == "ok" and f.name not in (*AREAS, "split")]
    names = [f.name for f in allowed if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in allowed if isinstance(f.dataType, T.NumericType) and f.name not in CODES]
    amounts = train.agg(*[F.coalesce(F.max(~F.col(c).isin(0, 1)), F.lit(False)).alias(c) for c in numbers]).first()
    return [c for c in numbers if amounts[c]], [c for c in numbers if not amounts[c]], [f.name for f in allowed if f.name in CODES], names


def _hh(spark, data_dir) -> Household:
    return Household(SurveySource(spark, data_dir))


# --------------------------------------------------------------------------- split, encode, weights, SMOTE

def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.20, validation: float = 0.15,
                     seed: int = SEED) -> DataFrame:
    geo = _hh(spark, data_dir).geo
    return en.stratified_split(geo, "cons_quint", KEY, test, validation, seed).select(*KEY, "cons_quint", "split")


def _encode_frame(spark, data_dir) -> DataFrame:
    hh = _hh(spark, data_dir)
    df = hh.frame("housing", "head")
    split = en.stratified_split(hh.geo, "cons_quint", KEY, 0.20, 0.15, SEED).select(*KEY, "split")
    return cut_lineage(df.join(split, KEY, "left"))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every household with encoders fitted on the training part only."""
    df = _encode_frame(spark, data_dir)
    enc = en.fit_encoder(df.filter(F.col("split") == "train"), ENCODE_CONTINUOUS, ENCODE_BINARY,
                         ENCODE_ORDINAL, ENCODE_NOMINAL)
    return enc.transform(df).select(*KEY, "split", "features")


def encoder_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that enter the fitted encoder per feature group, the vector positions they take, and examples."""
    train = _encode_frame(spark, data_dir).filter(F.col("split") == "train")
    enc = en.fit_encoder(train, ENCODE_CONTINUOUS, ENCODE_BINARY, ENCODE_ORDINAL, ENCODE_NOMINAL)
    rows = []
    for group in ("continuous", "binary", "ordinal", "nominal"):
        cols = getattr(enc, group)
        size = sum(len(enc.nominal_levels[c][1:]) for c in cols) if group == "nominal" else len(cols)
        rows.append((group.capitalize(), len(cols), size, ", ".join(cols[:5]) + ("…" if len(cols) > 5 else "")))
    return spark.createDataFrame(rows, "group string, n_defined int, n_encoded int, sample_features string").coalesce(1)


def class_weights(spark: SparkSession, data_dir: str, part: str = "train") -> DataFrame:
    df = stratified_split(spark, data_dir)
    if part != "all":
        df = df.filter(F.col("split") == part)
    return en.class_weights(df).select("cons_quint", F.col("n_c").cast("long").alias("n_c"), "weight")


def smote_balance(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    df = _encode_frame(spark, data_dir)
    enc = en.fit_encoder(df.filter(F.col("split") == "train"), ENCODE_CONTINUOUS, ENCODE_BINARY,
                         ENCODE_ORDINAL, ENCODE_NOMINAL)
    train = enc.transform(df.filter(F.col("split") == "train")).select(*KEY, "cons_quint", "features")
    out = en.smote(cut_lineage(train), "cons_quint", "features", KEY, k, seed)
    return out.select("household_id", "cons_quint", "synthetic", "features")


# --------------------------------------------------------------------------- model frame

class ModelFrame:
    """Labelled households, split first; gaps are then filled and features encoded by what the training part taught."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SEED):
        hh = _hh(spark, data_dir)
        labelled = cut_lineage(hh.full().filter(F.col("cons_quint").isNotNull()))
        split = en.stratified_split(labelled, "cons_quint", KEY, 0.20, 0.15, seed)
        self.imputer = fit_imputer(split.filter(F.col("split") == "train").drop("split"))
        split = cut_lineage(fe.engineer_all(self.imputer.transform(split), fe.region_sets(hh.src.region_codes)))
        train = split.filter(F.col("split") == "train")
        self.encoder = en.fit_encoder(train, *feature_kinds(train))
        enc = self.encoder.transform(split).select(*KEY, "region", "cons_quint", "split", "features")
        self.data = cut_lineage(enc)
        self.spark = spark
        self.seed = seed

    @property
    def train(self) -> DataFrame:
        return self.data.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.filter(F.col("split") == "test")

    def folds(self, k: int = 5, stratified: bool = True) -> DataFrame:
        return cut_lineage(en.stratified_folds(self.train, "cons_quint", k, KEY, self.seed, stratified))


_FRAMES: dict = {}


def model_frame(spark: SparkSession, data_dir: str, seed: int = SEED) -> ModelFrame:
    """The model frame of ``data_dir``, built once per Spark application and reused.

    It is a pure function of the section tables; its data lies in shared
    storage, so later queries of the same application (models, folds,
    curves, grids) start from the materialised frame instead of re-imputing.
    """
    key = (spark.sparkContext.applicationId, data_dir, seed)
    if key not in _FRAMES:
        _FRAMES[key] = ModelFrame(spark, data_dir, seed)
    return _FRAMES[key]


def weighted_f1(pred: DataFrame) -> float:
    row = ev.summary_metrics(pred, "cons_quint", "pred_quintile").first()
    return float(row["f1_w"]) if row else 0.0


def _model_query(spark, data_dir, name: str, params: dict | None = None) -> DataFrame:
    mf = model_frame(spark, data_dir)
    model = md.fit(name, mf.train, params, mf.seed)
    path = run_dir(spark, f"models/{name}")
    mf.imputer.save(f"{path}/imputer")
    mf.encoder.save(spark, f"{path}/encoder")
    model.save(spark, f"{path}/model")
    pred = model.predict(mf.test)
    return pred.select(*KEY, "cons_quint", "pred_quintile")


def logistic_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "logistic")


def tree_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "tree")


def forest_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "forest")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC curve of each quintile from the forest's class probabilities on the test households."""
    mf = model_frame(spark, data_dir)
    scored = md.fit("forest", mf.train, None, mf.seed).predict(mf.test).select("cons_quint", F.posexplode("probs").alias("at", "score"))
    scored = scored.select("cons_quint", (F.col("at") + 1).alias("class"), "score")
    return ev.roc_points(cut_lineage(scored), "cons_quint", "score")


def knn_quintile_model(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    return _model_query(spark, data_dir, "knn", {"k": k})


def naive_bayes_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "naive_bayes")


def boosted_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "boosted")


def adaboost_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "adaboost")


def svm_quintile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "svm")


def knn_k_sweep(spark: SparkSession, data_dir: str, k_max: int = 20) -> DataFrame:
    """Test accuracy and weighted F1 of the k-nearest-neighbour vote for k = 1..k_max (one neighbour search)."""
    mf = model_frame(spark, data_dir)
    model = md.fit("knn", mf.train, {"k": k_max}, mf.seed)
    test = mf.test
    nb = cut_lineage(md.knn_neighbours(model, test, k_max))
    parts = []
    for k in range(1, k_max + 1):
        pred = test.join(md.knn_votes(model, test, k, nb), KEY)
        m = ev.summary_metrics(pred, "cons_quint", "pred_quintile")
        parts.append(m.select(F.lit(k).alias("k"), "accuracy", F.col("f1_w").alias("weighted_f1")))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- cross-validation family

def _cv_predictions(model_name: str, folded: DataFrame, params: dict | None, seed: int, fold: int) -> tuple[DataFrame, DataFrame]:
    fit_rows, held = folded.filter(F.col("fold") != fold), folded.filter(F.col("fold") == fold)
    model = md.fit(model_name, fit_rows, params, seed)
    return model.predict(fit_rows), model.predict(held)


def forest_fold_counts(mf: ModelFrame, k: int, growths: list[fo.Growth], fractions: list[float] = [1.0],
                       depths: list[int] | None = None, sizes: list[int] | None = None) -> DataFrame:
    """How forests class fitting and held-out rows, for every setting, fraction of the fitting rows and fold.

    All forests grow side by side and their trees stay in Spark.  A smaller
    fraction's rows are part of a larger one's.  Depths and numbers of trees below
    the grown ones are read from the same nodes.  Columns: those of
    ``count_predictions``; forest is (growth * fractions + fraction) * k + fold - 1.
    """
    folds = md.forest_rows(mf.folds(k)).select(*KEY, "fold", "id", "label", "features")
    copies = folds.withColumn("held", F.explode(F.sequence(F.lit(1), F.lit(k))))
    shares = F.posexplode(F.array(*map(F.lit, fractions))).alias("fraction", "share")
    fitting = copies.where("fold <> held")
    if min(fractions) < 1:
        ranked = en.class_ranks(fitting.withColumn("every", F.lit(0)), "every", KEY, mf.seed + 1, by=["held"])
        fitting = ranked.select("*", shares).where(F.col("__pos") < F.bround(F.col("__n") * F.col("share"), 0))
    else:
        fitting = fitting.select("*", shares)
    held = copies.where("fold = held").select("*", shares)
    columns = ["held", "fraction", "id", "label", "features"]
    rows = fitting.select(F.lit("train").alias("part"), *columns).unionByName(held.select(F.lit("held").alias("part"), *columns))
    rows = rows.withColumn("growth", F.explode(F.sequence(F.lit(0), F.lit(len(growths) - 1))))
    number = (F.col("growth") * len(fractions) + F.col("fraction")) * k + F.col("held") - 1
    rows = cut_lineage(rows.select(number.cast("int").alias("forest"), "part", "id", "label", "features"))
    settings = {i: growth for i, growth in enumerate(growth for growth in growths for _ in range(k * len(fractions)))}
    trees = cut_lineage(fo.grow_forests(rows.where("part = 'train'"), settings, mf.seed))
    depths, sizes = depths or sorted({g.max_depth for g in growths}), sizes or sorted({g.n_trees for g in growths})
    return fo.count_predictions(rows, trees, depths, sizes)


def forest_fold_scores(mf: ModelFrame, k: int, growths: list[fo.Growth], fractions: list[float] = [1.0],
                       depths: list[int] | None = None, sizes: list[int] | None = None) -> pd.DataFrame:
    """Weighted F1 on fitting and held-out rows of the forests of :func:`forest_fold_counts`.

    Columns: growth and fraction (positions), fold, part, max_depth, n_trees, f1, rows.
    """
    # a row per forest, part, depth and size
    counts = forest_fold_counts(mf, k, growths, fractions, depths, sizes)
    found = fo.weighted_f1_of(counts, ["forest", "part", "max_depth", "n_trees"]).toPandas()
    found["fold"] = found.forest % k + 1
    found["fraction"], found["growth"] = found.forest // k % len(fractions), found.forest // k // len(fractions)
    return found


def _train_and_held(scores: pd.DataFrame) -> tuple[float, float, float, float]:
    """Mean and population deviation over folds of the F1 on fitting rows, then on held-out rows."""
    return tuple(float(x) for part in ("train", "held") for f1 in [scores.f1[scores.part == part]] for x in (f1.mean(), f1.std(ddof=0)))


def _parallel(tasks, workers: int = 4):
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda f: f(), tasks))


def cross_validation_scores(spark: SparkSession, data_dir: str, model: str = "forest", k: int = 5,
                            stratified: bool = True) -> DataFrame:
    mf = model_frame(spark, data_dir)
    folded = mf.folds(k, stratified)
    scores = _parallel([lambda f=f: weighted_f1(_cv_predictions(model, folded, None, mf.seed, f)[1])
                        for f in range(1, k + 1)])
    rows = [(str(f), s) for f, s in zip(range(1, k + 1), scores)]
    mean = sum(scores) / k
    std = (sum((s - mean) ** 2 for s in scores) / k) ** 0.5
    rows += [("MEAN", mean), ("STD", std)]
    return spark.createDataFrame(rows, "fold string, score double")


def multi_metric_cv(spark: SparkSession, data_dir: str, k: int = 5, growth: fo.Growth = fo.Growth()) -> DataFrame:
    """Accuracy, weighted and macro F1 of the forest on fitting and held-out rows of each fold."""
    counts = forest_fold_counts(model_frame(spark, data_dir), k, [growth])
    counts = counts.select((F.col("forest") + 1).alias("fold"), F.when(F.col("part") == "held", "test").otherwise("train").alias("part"),
                           (F.col("label") + 1).alias("y"), (F.col("predicted") + 1).alias("pred"), "n")
    return cut_lineage(ev.summary_of_counts(counts, ["fold", "part"]).select("fold", "part", "accuracy", "f1_w", "f1_macro"))


def _pop_std(xs):
    m = sum(xs) / len(xs)
    return (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5


LEARNING_SIZES = [round(0.1 + 0.1 * i, 1) for i in range(10)]


def learning_curve(spark: SparkSession, data_dir: str, k: int = 5, growth: fo.Growth = fo.Growth()) -> DataFrame:
    """Weighted F1 of the forest on fitting and held-out rows as the number of fitting rows grows."""
    found = forest_fold_scores(model_frame(spark, data_dir), k, [growth], LEARNING_SIZES)
    rows = [(round(float(part.rows[part.part == "train"].mean())), *_train_and_held(part)) for _, part in found.groupby("fraction")]
    return spark.createDataFrame(rows, "n_train long, train_mean double, train_std double, val_mean double, val_std double")


VALIDATION_DEPTHS = [3, 5, 7, 10, 12, 15, 20]


def validation_curve(spark: SparkSession, data_dir: str, k: int = 5, n_trees: int = 300) -> DataFrame:
    """Weighted F1 of the forest on fitting and held-out rows for each depth limit, from one forest per fold."""
    found = forest_fold_scores(model_frame(spark, data_dir), k, [fo.Growth(n_trees, max(VALIDATION_DEPTHS))], depths=VALIDATION_DEPTHS)
    rows = [(int(depth), *_train_and_held(part)) for depth, part in found.groupby("max_depth")]
    return spark.createDataFrame(rows, "max_depth int, train_mean double, train_std double, val_mean double, val_std double")


CV_MODELS = ["logistic", "tree", "forest", "boosted", "knn"]


def model_cv_comparison(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    mf = model_frame(spark, data_dir)
    folded = mf.folds(k)
    res = _parallel([lambda m=m, f=f: (m, f, weighted_f1(_cv_predictions(m, folded, None, mf.seed, f)[1]))
                     for m in CV_MODELS for f in range(1, k + 1)])
    return spark.createDataFrame(res, "model string, fold int, score double")


def fit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    lc = learning_curve(spark, data_dir)
    last = lc.orderBy(F.col("n_train").desc()).limit(1)
    gap = F.col("train_mean") - F.col("val_mean")
    verdict = F.when(gap > 0.10, "overfit").when(F.col("val_mean") < 0.50, "underfit").otherwise("good")
    return last.select("train_mean", "val_mean", gap.alias("gap"), verdict.alias("verdict"))


GRIDS = {
    "forest": {"n_trees": [200, 400], "max_depth": [8, 12, 16], "min_leaf": [3, 5, 10]},
    "tree": {"max_depth": [6, 10, 15], "min_leaf": [3, 5, 10]},
    "boosted": {"n_rounds": [100, 200], "max_depth": [3, 5], "rate": [0.05, 0.1]},
}


def tune_forest(spark: SparkSession, data_dir: str, model: str = "forest", k: int = 3) -> DataFrame:
    """Grid search by k-fold weighted F1 on the training part; ranked grid (ties share the smallest rank)."""
    if model not in GRIDS:
        raise md.UnknownModelError(f"no grid for model '{model}'; choose one of {sorted(GRIDS)}")
    mf, grid = model_frame(spark, data_dir), GRIDS[model]
    names = list(grid)
    if model == "forest":
        growths = [fo.Growth(max(grid["n_trees"]), max(grid["max_depth"]), leaf) for leaf in grid["min_leaf"]]
        found = forest_fold_scores(mf, k, growths, depths=grid["max_depth"], sizes=grid["n_trees"])
        parts = found[found.part == "held"].groupby(["n_trees", "max_depth", "growth"]).f1
        rows = [(int(n), int(depth), grid["min_leaf"][leaf], float(f1.mean()), float(f1.std(ddof=0))) for (n, depth, leaf), f1 in parts]
    else:
        folded = mf.folds(k)
        points = [dict(zip(names, vals)) for vals in itertools.product(*grid.values())]
        res = _parallel([lambda p=p, f=f: (tuple(p.values()), weighted_f1(_cv_predictions(model, folded, p, mf.seed, f)[1]))
                         for p in points for f in range(1, k + 1)])
        rows = []
        for p in points:
            sc = [s for key, s in res if key == tuple(p.values())]
            rows.append((*p.values(), sum(sc) / len(sc), _pop_std(sc)))
    cols = ", ".join(f"{n} {'double' if n == 'rate' else 'int'}" for n in names)
    out = spark.createDataFrame(rows, f"{cols}, mean_f1 double, std_f1 double")
    # One row per grid point: ranking over a short table.
    w = Window.orderBy(F.col("mean_f1").desc())
    return out.withColumn("rank", F.rank().over(w).cast("int"))


def feature_importance(spark: SparkSession, data_dir: str, model: str = "forest", region: str | None = None,
                       top_n: int = 20) -> DataFrame:
    mf = model_frame(spark, data_dir)
    train = mf.train if region is None else mf.train.filter(F.col("region") == region.strip().upper())
    fitted = md.fit(model, train, None, mf.seed)
    names = [n if not n.startswith("region_") else "region_" + n[len("region_"):].upper() for n in mf.encoder.names]
    rows = fitted.importances(names)
    rows = sorted(rows, key=lambda r: (-r[1], r[0]))[:top_n]
    return spark.createDataFrame(rows, "feature string, importance double")
