"""Classification and ordinal metrics from (true, predicted) pairs.

Everything is derived from the confusion counts ``groupBy(y, pred).count``
(at most classes² rows), so the metrics cost one aggregate over the
predictions however large they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranks import running_counts

CLASSES = [1, 2, 3, 4, 5]


def _per_n(c: str):
    """``c / n`` with 0 for an empty set (0/0 counts as 0)."""
    return F.when(F.col("n") > 0, F.col(c) / F.col("n")).otherwise(0.0)


def confusion_counts(pairs: DataFrame, y: str = "y", pred: str = "pred", by: list[str] | None = None) -> DataFrame:
    by = by or []
    return pairs.groupBy(*by, F.col(y).alias("y"), F.col(pred).alias("pred")).agg(F.count(F.lit(1)).alias("n"))


def per_class(conf: DataFrame, classes: list[int] | None = None, by: list[str] | None = None) -> DataFrame:
    """tp, predicted, true, precision, recall, f1 per class (0/0 gives 0).

    Classes are the values present in y or pred, or the fixed ``classes``.
    """
    by = by or []
    true_c = conf.groupBy(*by, F.col("y").alias("cls")).agg(F.sum("n").alias("n_true"))
    pred_c = conf.groupBy(*by, F.col("pred").alias("cls")).agg(F.sum("n").alias("n_pred"))
    tp = conf.filter(F.col("y") == F.col("pred")).groupBy(*by, F.col("y").alias("cls")).agg(F.sum("n").alias("tp"))
    if classes is None:
        base = true_c.select(*by, "cls").union(pred_c.select(*by, "cls")).distinct()
    else:
        spark = conf.sparkSession
        cls = spark.createDataFrame([(c,) for c in classes], "cls int")
        groups = conf.select(*by).distinct() if by else None
        base = groups.crossJoin(F.broadcast(cls)) if groups is not None else cls
    out = (base.join(true_c, [*by, "cls"], "left").join(pred_c, [*by, "cls"], "left").join(tp, [*by, "cls"], "left")
           .fillna(0, ["n_true", "n_pred", "tp"]))
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    out = out.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def summary_metrics(pairs: DataFrame, y: str = "y", pred: str = "pred", by: list[str] | None = None) -> DataFrame:
    """n, accuracy, support-weighted precision/recall/F1 and macro F1 (per ``by`` group)."""
    return summary_of_counts(confusion_counts(pairs, y, pred, by), by)


def summary_of_counts(conf: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The metrics of :func:`summary_metrics` from counts ``n`` per (``by``, y, pred)."""
    by = by or []
    pc = per_class(conf, None, by)
    agg = pc.groupBy(*by).agg(
        F.sum("n_true").alias("n"), F.sum("tp").alias("tp"),
        F.sum(F.col("precision") * F.col("n_true")).alias("pw"), F.sum(F.col("recall") * F.col("n_true")).alias("rw"),
        F.sum(F.col("f1") * F.col("n_true")).alias("fw"), F.avg("f1").alias("f1_macro"))
    n = F.col("n")
    safe = _per_n
    return agg.select(*by, n.cast("long").alias("n"), safe("tp").alias("accuracy"), safe("pw").alias("precision_w"),
                      safe("rw").alias("recall_w"), safe("fw").alias("f1_w"), "f1_macro")


def report(pairs: DataFrame, y: str = "y", pred: str = "pred", classes: list[int] = CLASSES) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    conf = confusion_counts(pairs, y, pred)
    pc = per_class(conf, classes)
    per = pc.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                    F.col("n_true").cast("long").alias("support"), F.col("cls").alias("__o"))
    tot = pc.agg(F.sum("n_true").alias("n"), F.sum("tp").alias("tp"),
                 F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                 F.sum(F.col("precision") * F.col("n_true")).alias("wp"),
                 F.sum(F.col("recall") * F.col("n_true")).alias("wr"),
                 F.sum(F.col("f1") * F.col("n_true")).alias("wf"))
    n = F.col("n")
    div = _per_n
    acc = tot.select(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), div("tp").alias("f1"),
                     n.cast("long").alias("support"), F.lit(100).alias("__o"))
    macro = tot.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                       F.col("mf").alias("f1"), n.cast("long").alias("support"), F.lit(101).alias("__o"))
    weighted = tot.select(F.lit("weighted avg").alias("label"), div("wp").alias("precision"),
                          div("wr").alias("recall"), div("wf").alias("f1"), n.cast("long").alias("support"),
                          F.lit(102).alias("__o"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted).orderBy("__o").drop("__o")


def confusion_matrix(pairs: DataFrame, y: str = "y", pred: str = "pred", classes: list[int] = CLASSES) -> DataFrame:
    """All classes × classes cells with counts and row percentages (zero-filled)."""
    spark = pairs.sparkSession
    conf = confusion_counts(pairs, y, pred)
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "y int, pred int")
    out = F.broadcast(grid).join(conf, ["y", "pred"], "left").fillna(0, ["n"])
    row_tot = F.sum("n").over(Window.partitionBy("y"))
    # grid has classes² rows: a window over it is trivially small.
    return out.select("y", "pred", F.col("n").cast("long").alias("n"),
                      F.when(row_tot > 0, 100.0 * F.col("n") / row_tot).otherwise(0.0).alias("row_pct"))


def ordinal_errors(pairs: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    """n, MAE, RMSE and R² of predictions treated as numbers."""
    e = F.col(pred).cast("double") - F.col(y).cast("double")
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                    F.sum(e * e).alias("sse"), F.var_pop(F.col(y).cast("double")).alias("vy"))
    sst = F.col("vy") * F.col("n")
    return agg.select("n", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def roc_points(scored: DataFrame, y: str, score: str, cls: str = "class") -> DataFrame:
    """(class, threshold, n_predicted, tpr, fpr) for every distinct score of (y, class, score) rows.

    Equal scores enter together.  Classes without positives or without others have no curve.
    """
    counts = scored.groupBy(cls, (-F.col(score)).alias("falling")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == F.col(cls)).alias("pos"))
    upto = running_counts(counts, "falling", "n", by=[cls]).withColumn("n_predicted", F.col("__before") + F.col("n")).drop("__before")
    upto = running_counts(upto, "falling", "pos", by=[cls]).withColumn("hits", F.col("__before") + F.col("pos"))
    total = counts.groupBy(cls).agg(F.sum("n").alias("all"), F.sum("pos").alias("positives")).where("positives > 0 AND all > positives")
    return upto.join(total, cls).select(
        F.col(cls).alias("class"), (-F.col("falling")).alias("threshold"), "n_predicted", (F.col("hits") / F.col("positives")).alias("tpr"),
        ((F.col("n_predicted") - F.col("hits")) / (F.col("all") - F.col("positives"))).alias("fpr"))


def auc_one_vs_rest(scored: DataFrame, y: str, score_col: str, cls_col: str = "class") -> DataFrame:
    """ROC area per class from (y, class, score) rows; ties count one half.

    ``scored`` has one row per (example, class) with that class's score.
    Computed from value counts with distributed running sums.
    """
    lab = (F.col(y) == F.col(cls_col)).cast("int")
    counts = scored.groupBy(cls_col, score_col).agg(F.sum(lab).alias("pos"),
                                                    F.sum(1 - lab).alias("neg"))
    ranked = running_counts(counts, score_col, "neg", by=[cls_col])
    part = counts.join(ranked.select(cls_col, score_col, F.col("__before").alias("neg_below")), [cls_col, score_col])
    agg = part.groupBy(cls_col).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(F.col(cls_col).alias("class"), F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"), auc.alias("auc"))
