"""Evaluation, regional and statistical-test queries.

The metric queries score a stand-in predictor built from the panel itself:
a household's quintile in the earlier wave of its panel pair predicts its
quintile in the later wave.  This exercises every metric on real rows before
any model is trained; the same operators score model predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clip
from ..operators import evaluate as ev
from ..operators import hypothesis as hy
from ..operators import regions as rg
from ..operators.assemble import KEY, Household, region_lookup
from ..sources.sections import SurveySource


def _hh(spark, data_dir) -> Household:
    return Household(SurveySource(spark, data_dir))


def panel_pairs(geo: DataFrame) -> DataFrame:
    """(household_id, wave, region, y, pred): later-wave quintile against the earlier wave's.

    Wave-2 rows pair with the wave-1 household named in household_id_w1;
    wave-5 rows pair with the same id in wave 4.  Earlier rows are unique
    per id, so each later row yields at most one pair.
    """
    early = geo.select(F.col("household_id").alias("__eid"), F.col("wave").alias("__ew"),
                       F.col("cons_quint").alias("pred"))
    late = geo.filter(F.col("wave").isin(2, 5)).withColumn(
        "__link", F.when(F.col("wave") == 2, F.col("household_id_w1")).otherwise(F.col("household_id"))) \
        .withColumn("__lw", F.when(F.col("wave") == 2, 1).otherwise(4))
    j = late.join(early, (F.col("__link") == F.col("__eid")) & (F.col("__lw") == F.col("__ew")))
    return j.select(*KEY, "region", F.col("cons_quint").alias("y"), "pred") \
        .filter(F.col("y").isNotNull() & F.col("pred").isNotNull())


def _pairs(spark, data_dir) -> DataFrame:
    return panel_pairs(_hh(spark, data_dir).geo)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.summary_metrics(_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.report(_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_pairs(spark, data_dir))


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per quintile with score −|pred − c|, plus a class-0 row holding the macro mean."""
    pairs = _pairs(spark, data_dir)
    classes = F.array(*[F.lit(c) for c in ev.CLASSES])
    scored = pairs.select("y", "pred", F.explode(classes).alias("class")) \
        .withColumn("s", -F.abs(F.col("pred") - F.col("class")).cast("double"))
    per = ev.auc_one_vs_rest(scored, "y", "s", "class")
    spark_ = pairs.sparkSession
    grid = spark_.createDataFrame([(c,) for c in ev.CLASSES], "class int")
    per = F.broadcast(grid).join(per, "class", "left").select(
        "class", F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"), "auc")
    macro = per.agg(F.lit(0).alias("class"), F.sum("n_pos").cast("long").alias("n_pos"),
                    F.sum("n_neg").cast("long").alias("n_neg"), F.avg("auc").alias("auc"))
    return per.unionByName(macro)


def ordinal_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ordinal_errors(_pairs(spark, data_dir))


def regional_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.regional_ranking(_pairs(spark, data_dir))


def region_pair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.pair_gaps(regional_ranking(spark, data_dir))


def compare_two_regions(spark: SparkSession, data_dir: str, region_a: str = "CAPITAL CITY",
                        region_b: str = "GREAT RIFT") -> DataFrame:
    return rg.compare_two(_pairs(spark, data_dir), region_a, region_b)


def heuristic_frame(hh: Household) -> DataFrame:
    return hh.frame("housing", "score", "head", "labour", "enterprise", "shocks")


def z(c: str):
    """Numeric column with NULL counted as 0."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def heuristic_scores(df: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Rule-based score and quintile (used when no trained model exists); NULL terms count 0."""
    regions = F.broadcast(region_lookup(region_codes))
    j = df.join(regions, df["region"] == regions["__rname"], "left")
    score = (2.5 * z("housing_score") + 0.4 * (z("owns_phone") + 2 * z("owns_tv") + 3 * z("owns_fridge"))
             + 0.6 * z("has_electricity") + 0.25 * F.coalesce(F.col("head_edu_level") - 1, F.lit(0.0))
             + 0.4 * z("hh_any_wage_earner") + 0.3 * z("has_nonfarm_enterprise")
             + 0.5 * F.coalesce((F.col("settlement") == 0).cast("double"), F.lit(0.0))
             + 0.8 * F.coalesce((F.col("__is_capital") == 1).cast("double"), F.lit(0.0))
             - 0.3 * z("experienced_crop_loss") - 0.2 * z("experienced_drought")
             - F.coalesce(F.greatest(F.lit(0.0), 0.05 * (F.col("hh_size") - 5)), F.lit(0.0)))
    j = j.withColumn("score", score)
    pred = F.bround(clip(1.6 * F.col("score"), 1, 5), 0).cast("int")
    return j.withColumn("pred_quintile", pred)


def heuristic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = _hh(spark, data_dir)
    return heuristic_scores(heuristic_frame(hh), hh.src.region_codes).select(*KEY, "score", "pred_quintile")


def kruskal_wallis_test(spark: SparkSession, data_dir: str, feature: str = "hh_size") -> DataFrame:
    geo = _hh(spark, data_dir).geo
    return hy.kruskal_wallis(geo.filter(F.col("cons_quint").isNotNull()), feature, "cons_quint")


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms larger in urban and town households (settlement ≠ 1) than in rural ones?"""
    hh = _hh(spark, data_dir)
    df = hh.frame("housing", how="inner").filter(F.col("rooms").isNotNull())
    df = df.withColumn("__first", (F.col("settlement") != 1).cast("int"))
    return hy.mann_whitney_greater(df, "rooms", "__first")


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = _hh(spark, data_dir).geo.filter(F.col("cons_quint").isNotNull())
    return hy.chi_square_independence(geo, "settlement", "cons_quint")


def paired_score_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region accuracy of the panel predictor against the heuristic score, tested pairwise."""
    hh = _hh(spark, data_dir)
    pairs = panel_pairs(hh.geo).filter(F.col("region").isNotNull())
    heur = heuristic_scores(heuristic_frame(hh), hh.src.region_codes).select(*KEY, "pred_quintile")
    j = pairs.join(heur, KEY, "left")
    per = j.groupBy("region").agg(F.avg((F.col("pred") == F.col("y")).cast("double")).alias("acc_a"),
                                  F.avg(F.coalesce((F.col("pred_quintile") == F.col("y")).cast("double"),
                                                   F.lit(0.0))).alias("acc_b"))
    return hy.paired_tests(per.withColumn("d", F.col("acc_a") - F.col("acc_b")))
