"""Profiling and data-quality reports over the raw sections and the household table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as prof
from ..operators.assemble import KEY, Household
from ..sources.sections import SECTIONS, SurveySource

QUINTILE_LABELS = {1: "Q1 Poorest 20%", 2: "Q2", 3: "Q3", 4: "Q4", 5: "Q5 Wealthiest 20%"}
QUINTILES = [1, 2, 3, 4, 5]


def _hh(spark, data_dir) -> Household:
    return Household(SurveySource(spark, data_dir))


def _labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("cons_quint").isNotNull())


def _non_key(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY]


def profile_frame(spark, data_dir) -> DataFrame:
    """Cover record joined to housing, head and labour: the frame the gap reports profile."""
    return _hh(spark, data_dir).frame("housing", "head", "labour")


def correlation_frame(spark, data_dir) -> DataFrame:
    return _hh(spark, data_dir).frame("housing", "head", "labour", "shocks")


# --------------------------------------------------------------------------- per wave

def wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households, percent rural, mean percent of missing cells and mean target per wave."""
    geo = _hh(spark, data_dir).geo
    cols = ["region", "settlement", "zone_id", "hh_size", "adulteq", "survey_weight", "cons_quint",
            "household_id_w1"]
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return (geo.groupBy("wave").agg(
        F.count(F.lit(1)).alias("n_households"),
        (100.0 * F.avg((F.col("settlement") == 1).cast("double"))).alias("pct_rural"),
        (100.0 * F.avg(nulls / len(cols))).alias("pct_missing"),
        F.avg("cons_quint").alias("mean_target")).orderBy("wave"))


def missing_report(spark: SparkSession, data_dir: str, wave: int | None = None) -> DataFrame:
    """Null counts for every column of every raw section (optionally one wave), worst first."""
    src = SurveySource(spark, data_dir)
    parts = []
    for t in SECTIONS:
        df = src.stored(t)
        if wave is not None:
            df = df.filter(F.col("wave") == wave)
        parts.append(prof.missing_by_column(df, t))
    out = reduce(DataFrame.unionByName, parts)
    return (out.select("table_name", "column_name", "n_rows", "n_missing", "pct_missing")
            .orderBy(F.col("pct_missing").desc(), "table_name", "column_name"))


STRATEGY_BINARY = ("has_electricity", "owns_phone", "owns_tv", "owns_fridge")
STRATEGY_MODE_BY_SETTLEMENT = ("roof", "wall", "floor", "water", "toilet", "fuel", "settlement")
STRATEGY_GROUP_MEDIAN = ("head_age", "rooms", "head_edu_level")


def missing_strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps, their counts and the imputation strategy the cleaning job uses."""
    df = profile_frame(spark, data_dir)
    cols = _non_key(df)
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    miss = prof.missing_by_column(df.select(*cols)).filter(F.col("n_missing") > 0)
    nd = prof.distinct_counts(df, cols)
    out = miss.join(nd, "column_name", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    c = F.col("column_name")
    strategy = (F.when((F.col("n_distinct") <= 2) | c.isin(*STRATEGY_BINARY), "flag_and_fill")
                .when(c.isin(*STRATEGY_MODE_BY_SETTLEMENT), "mode_by_settlement")
                .when(c.isin(*STRATEGY_GROUP_MEDIAN), "group_median")
                .when(c == "hh_avg_weeks_worked", "zero_then_group_median")
                .when(c.isin(*sorted(strings)) if strings else F.lit(False), "mode")
                .otherwise("knn_or_median"))
    return (out.select("column_name", "n_missing", "pct_missing", F.col("n_distinct").cast("long"),
                       strategy.alias("strategy"))
            .orderBy(F.col("pct_missing").desc(), "column_name"))


def wave_gap_report(spark: SparkSession, data_dir: str, wave: int = 2) -> DataFrame:
    """Null rate of each household column in one wave against the other waves."""
    df = profile_frame(spark, data_dir)
    cols = _non_key(df)
    inside = F.col("wave") == wave
    aggs = []
    for i, c in enumerate(cols):
        nul = F.col(c).isNull().cast("double")
        aggs += [(100.0 * F.avg(F.when(inside, nul))).alias(f"pct_in_{i}"),
                 (100.0 * F.avg(F.when(~inside, nul))).alias(f"pct_out_{i}")]
    long = prof.wide_to_long(df.agg(*aggs), [], cols, ["pct_in", "pct_out"])
    return (long.withColumn("gap", F.col("pct_in") - F.col("pct_out"))
            .orderBy(F.col("gap").desc_nulls_last(), "column_name"))


def compare_waves_stat(spark: SparkSession, data_dir: str, feature: str = "hh_size") -> DataFrame:
    """Count, mean, median, sample std, extremes, total and percent missing of a feature by wave."""
    geo = _hh(spark, data_dir).geo
    x = F.col(feature).cast("double")
    return (geo.groupBy("wave").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        (100.0 * F.avg(x.isNull().cast("double"))).alias("pct_missing")).orderBy("wave"))


def region_target_summary(spark: SparkSession, data_dir: str, wave: int | None = None) -> DataFrame:
    """Mean and spread of the target quintile and household count per region, poorest first."""
    df = _labelled(_hh(spark, data_dir).geo).filter(F.col("region").isNotNull())
    if wave is not None:
        df = df.filter(F.col("wave") == wave)
    return (df.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.avg("cons_quint").alias("mean_quintile"),
                                     F.stddev_samp("cons_quint").alias("std_quintile"))
            .orderBy("mean_quintile", "region"))


def feature_coverage_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of households with a value, per housing column and wave, plus an all-waves row."""
    df = _hh(spark, data_dir).housing
    cols = _non_key(df)
    aggs = [(100.0 * F.avg(F.col(c).isNotNull().cast("double"))).alias(f"pct_present_{i}")
            for i, c in enumerate(cols)]
    wide = df.rollup("wave").agg(*aggs, F.grouping_id().alias("__g"))
    long = prof.wide_to_long(wide, ["wave"], cols, ["pct_present"])
    return long.select("column_name", "wave", "pct_present")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric non-key cover column."""
    geo = _hh(spark, data_dir).geo
    cols = [c for c in prof.numeric_columns(geo) if c not in KEY]
    return prof.describe_long(geo, cols)


def quintile_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = _labelled(_hh(spark, data_dir).geo)
    return prof.label_frequency(geo, "cons_quint", QUINTILE_LABELS).select("cons_quint", "n", "pct", "cum_pct", "label")


def quintile_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of wave × quintile and settlement × quintile in one table."""
    geo = _labelled(_hh(spark, data_dir).geo)
    parts = []
    for dim in ("wave", "settlement"):
        t = prof.conditional_counts(geo, F.col(dim).cast("string"), "cons_quint", QUINTILES)
        parts.append(t.select(F.lit(dim).alias("dimension"), "level", *[f"q{v}" for v in QUINTILES], "total"))
    return reduce(DataFrame.unionByName, parts)


PREVALENCE_INDICATORS = ["has_electricity", "owns_phone", "owns_tv", "owns_fridge", "experienced_drought",
                         "experienced_illness", "experienced_death", "experienced_crop_loss"]


def indicator_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of households with each binary indicator, highest first."""
    hh = _hh(spark, data_dir)
    df = hh.housing.join(hh.shocks, KEY, "full")
    aggs = []
    for i, c in enumerate(PREVALENCE_INDICATORS):
        aggs += [F.count(c).alias(f"n_{i}"), prof.percent_mean(c).alias(f"pct_{i}")]
    long = prof.wide_to_long(df.agg(*aggs), [], PREVALENCE_INDICATORS, ["n", "pct"], out_name="indicator")
    return long.orderBy(F.col("pct").desc_nulls_last(), "indicator")


def _rate_frame(spark, data_dir) -> DataFrame:
    hh = _hh(spark, data_dir)
    return hh.geo.join(hh.housing, KEY, "inner").join(hh.shocks, KEY, "left")


def asset_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership and drought rates (percent) by quintile and by region."""
    df = _rate_frame(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")] + [prof.percent_mean(c).alias(n) for c, n in [
        ("has_electricity", "pct_electricity"), ("owns_phone", "pct_phone"), ("owns_tv", "pct_tv"),
        ("owns_fridge", "pct_fridge"), ("experienced_drought", "pct_drought")]]
    parts = []
    for dim, col in (("quintile", "cons_quint"), ("region", "region")):
        t = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("level")).agg(*aggs)
        parts.append(t.select(F.lit(dim).alias("dimension"), "*"))
    return reduce(DataFrame.unionByName, parts)


def region_settlement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quintile per region for each settlement type 0..3."""
    df = _labelled(_hh(spark, data_dir).geo).filter(F.col("region").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.when(F.col("settlement") == s, F.col("cons_quint"))).alias(f"mean_s{s}") for s in range(4)]
    return df.groupBy("region").agg(*aggs)


def indicator_trend_by_wave(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Living-standard indicators in percent by wave, for all regions or one."""
    df = _rate_frame(spark, data_dir)
    if region is not None:
        df = df.filter(F.col("region") == region.strip().upper())
    return (df.groupBy("wave").agg(
        F.count(F.lit(1)).alias("n"), prof.percent_mean("has_electricity").alias("pct_electricity"),
        prof.percent_mean("owns_phone").alias("pct_phone"), prof.percent_mean("experienced_drought").alias("pct_drought"),
        prof.percent_mean("experienced_illness").alias("pct_illness")).orderBy("wave"))


def correlation_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric household feature with the target, strongest first."""
    df = correlation_frame(spark, data_dir)
    feats = [c for c in prof.numeric_columns(df) if c not in KEY and c != "cons_quint"]
    out = prof.pairwise_corr(df, [(f, "cons_quint") for f in feats])
    return (out.select(F.col("feature_a").alias("feature"), "n", "corr", F.abs("corr").alias("abs_corr"))
            .orderBy(F.col("abs_corr").desc_nulls_last(), "feature"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form Pearson matrix of the numeric household features (both orders and the diagonal)."""
    df = correlation_frame(spark, data_dir)
    feats = [c for c in prof.numeric_columns(df) if c not in KEY]
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    half = prof.pairwise_corr(df, pairs)
    mirror = half.filter(F.col("feature_a") != F.col("feature_b")).select(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "n", "corr")
    return half.unionByName(mirror)


def histogram_by_quintile(spark: SparkSession, data_dir: str, feature: str = "hh_size", bins: int = 25) -> DataFrame:
    geo = _hh(spark, data_dir).geo
    return prof.histogram(geo, "cons_quint", feature, bins)


def boxplot_stats_by_quintile(spark: SparkSession, data_dir: str, feature: str = "hh_size") -> DataFrame:
    geo = _hh(spark, data_dir).geo
    return prof.box_stats(geo, "cons_quint", feature)


def dataset_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, waves, regions, feature count, null cells and labelled rows of the household table."""
    hh = _hh(spark, data_dir)
    df = hh.frame("housing")
    feats = [c for c in _non_key(df) if c != "cons_quint"]
    nulls = sum((F.col(c).isNull().cast("long") for c in feats), F.lit(0).cast("long"))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("wave").alias("n_waves"),
        F.count_distinct("region").alias("n_regions"), F.lit(len(feats)).cast("long").alias("n_features"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_cells"),
        F.count("cons_quint").alias("labelled"))


def class_balance(spark: SparkSession, data_dir: str, wave: int | None = None) -> DataFrame:
    """Share of each target class; flags imbalance when the smallest share is below 15 percent."""
    df = _labelled(_hh(spark, data_dir).geo)
    if wave is not None:
        df = df.filter(F.col("wave") == wave)
    freq = prof.label_frequency(df, "cons_quint")
    out = freq.withColumn("min_pct", F.min("pct").over(prof._whole()))
    return out.select("cons_quint", "n", "pct", "min_pct", (F.col("min_pct") < 15).alias("imbalanced"))


def median_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = _hh(spark, data_dir)
    df = _labelled(hh.geo.join(hh.housing, KEY, "inner"))
    cols = ["hh_size", "adulteq", "rooms", "asset_count"]
    return (df.groupBy("cons_quint").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.median(c).alias(c) for c in cols]).orderBy("cons_quint"))


APPROX_QUANTILE_FEATURES = ["hh_size", "adulteq", "survey_weight", "rooms", "housing_score"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_quantile_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per feature and wave (rank error about 1/accuracy of n; bounded memory)."""
    hh = _hh(spark, data_dir)
    df = hh.geo.join(hh.housing, KEY, "inner").join(hh.score, KEY, "inner")
    long = df.select("wave", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in APPROX_QUANTILE_FEATURES
    ])).alias("kv")).select("wave", "kv.*")
    agg = long.groupBy("feature", "wave").agg(F.count("x").alias("n"),
                                              F.percentile_approx("x", DECILES, accuracy).alias("q"))
    out = agg.select("feature", "wave", "n", F.posexplode_outer(F.col("q")).alias("i", "value"))
    probs = F.array(*[F.lit(p) for p in DECILES])
    grid = agg.select("feature", "wave", "n", F.posexplode(probs).alias("i", "p"))
    return (grid.join(out.select("feature", "wave", "i", "value"), ["feature", "wave", "i"], "left")
            .select("feature", "wave", "p", "n", F.when(F.col("n") > 0, F.col("value")).alias("value")))


def approx_distinct_profile(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Exact row counts and sketched distinct counts for every column of every section.

    A HyperLogLog sketch of 2**14 buckets has a standard error below 1 %; each
    column's state is one binary value.
    """
    src = SurveySource(spark, data_dir)
    parts = []
    for t in SECTIONS:
        df = src.stored(t)
        cols = df.columns
        kept = {"string", "int", "bigint", "binary"}
        value = {c: F.col(c) if kind in kept else F.col(c).cast("string") for c, kind in df.dtypes}
        # an empty text is a value, which sketches leave out
        value = {c: F.concat(F.lit("="), v) if kind == "string" else v for (c, v), (_, kind) in zip(value.items(), df.dtypes)}
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        aggs += [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value[c], log_buckets)), F.lit(0)).alias(f"n_distinct_{i}") for i, c in enumerate(cols)]
        long = prof.wide_to_long(df.agg(*aggs), ["n_rows"], cols, ["n_distinct"])
        parts.append(long.select(F.lit(t).alias("table_name"), "column_name", "n_rows", "n_distinct"))
    return reduce(DataFrame.unionByName, parts)
