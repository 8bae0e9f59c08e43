"""Cleaning reports and the feature queries of the household table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as cl
from ..operators import features as fe
from ..operators.assemble import KEY, Household, region_lookup
from ..operators.profile import numeric_columns
from ..sources.sections import SurveySource

OUTLIER_COLUMNS = ["head_age", "rooms", "hh_n_workers", "enterprise_asset_count", "housing_score", "n_shocks"]


def _hh(spark, data_dir) -> Household:
    return Household(SurveySource(spark, data_dir))


def outlier_frame(hh: Household) -> DataFrame:
    return hh.frame("housing", "score", "head", "labour", "enterprise", "shocks")


def outlier_report(spark: SparkSession, data_dir: str, multiplier: float = 3.0) -> DataFrame:
    """Per wave and column: values outside the IQR fences and the fences themselves."""
    return cl.outlier_report(outlier_frame(_hh(spark, data_dir)), OUTLIER_COLUMNS, multiplier)


def outlier_clip_by_wave(spark: SparkSession, data_dir: str, multiplier: float = 3.0) -> DataFrame:
    """Winsorise the outlier columns per wave; n_capped counts changed cells over the table."""
    df = outlier_frame(_hh(spark, data_dir)).select(*KEY, *OUTLIER_COLUMNS)
    clipped, counts = cl.clip_by_fences(df, OUTLIER_COLUMNS, multiplier)
    out = clipped.crossJoin(F.broadcast(counts))
    return out.select(*KEY, *[F.col(c).cast("double").alias(c) for c in OUTLIER_COLUMNS], "n_capped")


def zscore_outlier_flags(spark: SparkSession, data_dir: str, feature: str = "hh_size",
                         threshold: float = 3.0) -> DataFrame:
    return cl.zscore_flags(_hh(spark, data_dir).geo, feature, threshold).select(*KEY, "z", "is_outlier")


def drop_zero_variance(spark: SparkSession, data_dir: str, threshold: float = 1e-4) -> DataFrame:
    """Population variance (NULL as 0) of every numeric household column and whether cleaning keeps it."""
    hh = _hh(spark, data_dir)
    df = outlier_frame(hh).join(hh.derived, KEY, "left")
    cols = [c for c in numeric_columns(df) if c not in ("cons_quint", "wave")]
    return cl.variance_report(df, cols, threshold)


# --------------------------------------------------------------------------- features

def _feature_query(df: DataFrame, names: list[str], ctx: dict | None = None) -> DataFrame:
    exprs = fe.feature_columns(df, None, ctx)
    return df.select(*KEY, *[exprs[n].alias(n) for n in names])


def composition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).geo, ["adults_ratio", "is_large_hh", "is_single_person"])


def housing_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).housing, ["roof_quality", "floor_quality", "improved_water",
                                                         "improved_sanitation", "clean_fuel", "housing_quality_idx"])


def asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).housing, ["modern_asset_score", "has_any_modern_asset"])


def labour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).frame("labour"), ["labour_intensity", "is_fully_dependent"])


def shock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).frame("shocks"), ["shock_breadth", "is_multi_shock"])


def geographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban, capital, remote-region and urban-by-conflict flags (region lookup joined, not collected)."""
    hh = _hh(spark, data_dir)
    df = hh.derived.join(hh.geo, KEY)
    regions = F.broadcast(region_lookup(hh.src.region_codes))
    df = df.join(regions, df["region"] == regions["__rname"], "left")
    urban = (F.col("settlement") == 0).cast("int")
    return df.select(*KEY, F.coalesce(urban, F.lit(0)).alias("is_urban"),
                     F.coalesce((F.col("__is_capital") == 1).cast("int"), F.lit(0)).alias("is_capital"),
                     F.coalesce((F.col("__is_remote") == 1).cast("int"), F.lit(0)).alias("is_peripheral"),
                     (F.coalesce(urban, F.lit(0)) * F.col("is_conflict")).alias("urban_conflict"))


def head_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(_hh(spark, data_dir).head, ["head_prime_working_age", "head_elderly", "educated_prime_head"])
