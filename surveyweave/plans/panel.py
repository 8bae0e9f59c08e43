"""The saved household table and what analysts read from it; change and loss of panel households between waves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.assemble import KEY, Household, latest_submissions
from ..operators.profile import missing_by_column
from ..session import run_dir
from ..sources.household_table import read_household_table, save_household_table
from ..sources.sections import SurveySource

# wave of the first interview -> wave that revisits its households
REVISITS = {1: 2, 4: 5}
SHOCKS = {"drought": "experienced_drought", "illness": "experienced_illness", "death": "experienced_death",
          "crop_loss": "experienced_crop_loss", "any": "n_shocks"}
PREVIEW_COLUMNS = ("household_id", "wave", "region", "settlement", "hh_size", "head_age", "housing_score", "cons_quint")


class SubmissionsUntil(SurveySource):
    """The sections as they stood at a time: covers uploaded later are left out."""

    def __init__(self, spark: SparkSession, data_dir: str, until: datetime):
        super().__init__(spark, data_dir)
        self.until = until

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return df.where(F.col("upload_ts") <= F.lit(self.until)) if name == "hh_consumption" else df


def update_household_table(spark: SparkSession, data_dir: str, folder: str, until: datetime | None = None) -> list[int]:
    """Assemble the household table (as of ``until``, if given) and save what changed; return the changed waves."""
    source = SubmissionsUntil(spark, data_dir, until) if until else SurveySource(spark, data_dir)
    return save_household_table(Household(source).full(), folder)


def household_table_snapshot(spark: SparkSession, data_dir: str, wave: int | None = None) -> DataFrame:
    """Assemble the household table in two runs and read the saved state back.

    The first run sees the submissions uploaded by about the middle of all; the
    second brings the rest and every correction.
    """
    folder = run_dir(spark, "saved_household_table")
    uploads = SurveySource(spark, data_dir).consumption.select(F.unix_micros(F.col("upload_ts").cast("timestamp")).alias("at"))
    middle = uploads.agg(F.timestamp_micros(F.percentile_approx("at", 0.5)).cast("timestamp_ntz")).first()[0]
    if middle:
        update_household_table(spark, data_dir, folder, until=middle)
    update_household_table(spark, data_dir, folder)
    return read_household_table(spark, folder, wave)


def saved_household_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household table of ``data_dir``, saved once and read back."""
    folder = run_dir(spark, "saved_household_table")
    update_household_table(spark, data_dir, folder)
    return read_household_table(spark, folder)


def household_preview(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = PREVIEW_COLUMNS,
                      wave: int | None = None, n: int = 50) -> DataFrame:
    """The first ``n`` households by wave and id, with the columns asked for; an unknown column is an error."""
    table = Household(SurveySource(spark, data_dir)).full()
    unknown = [c for c in columns if c not in table.columns]
    if unknown:
        raise ValueError(f"the household table has no columns {unknown}")
    if wave is not None:
        table = table.where(F.col("wave") == wave)
    return table.orderBy("wave", "household_id").limit(n).select(*columns)


def cumulative_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the household table with gaps, worst first, with a running total and a severity."""
    gaps = missing_by_column(saved_household_table(spark, data_dir)).where("n_missing > 0")
    share = F.col("pct_missing")
    # one row per column: the window is over a few dozen rows
    upto = Window.orderBy(F.desc("pct_missing"), "column_name").rowsBetween(Window.unboundedPreceding, 0)
    severity = F.when(share > 50, "high").when(share > 20, "medium").otherwise("low")
    return gaps.select("column_name", F.col("n_missing").cast("bigint").alias("n_missing"), "pct_missing",
                       F.sum("pct_missing").over(upto).alias("cumulative_pct"), severity.alias("severity")) \
        .orderBy(F.desc("pct_missing"), "column_name")


# --------------------------------------------------------------------------- panel households

def revisit_links(geo: DataFrame) -> DataFrame:
    """Later rows with the wave and id of the household they revisit (base_wave, base_id, household_id, wave, later_quint)."""
    named = F.when(F.col("wave") == 2, F.col("household_id_w1")).otherwise(F.col("household_id"))
    base = F.create_map(*[F.lit(x) for first, later in REVISITS.items() for x in (later, first)])
    later = geo.where(F.col("wave").isin(*REVISITS.values()))
    return later.select(F.try_element_at(base, "wave").alias("base_wave"), named.alias("base_id"), *KEY,
                        F.col("cons_quint").alias("later_quint")).where("base_id IS NOT NULL")


def panel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel households lost before the next visit, per region, and how poor the lost and the followed were."""
    geo = Household(SurveySource(spark, data_dir)).geo
    seen = revisit_links(geo).select(F.col("base_wave").alias("wave"), F.col("base_id").alias("household_id")).distinct()
    base = geo.where(F.col("wave").isin(*REVISITS)).join(seen.withColumn("followed", F.lit(True)), KEY, "left")
    followed = F.col("followed").isNotNull()
    out = base.groupBy(F.col("wave").alias("base_wave"), "region").agg(
        F.count("wave").alias("n_households"), F.count_if(followed).alias("n_followed"),
        F.avg(F.when(followed, F.col("cons_quint"))).alias("quintile_followed"),
        F.avg(F.when(~followed, F.col("cons_quint"))).alias("quintile_lost"))
    lost = 100.0 * (F.col("n_households") - F.col("n_followed")) / F.col("n_households")
    return out.select("base_wave", "region", "n_households", "n_followed", lost.alias("pct_lost"), "quintile_followed", "quintile_lost")


def shock_quintile_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change of quintile between visits for households hit by each kind of shock and for the others."""
    hh = Household(SurveySource(spark, data_dir))
    first = hh.geo.select(F.col("wave").alias("base_wave"), F.col("household_id").alias("base_id"), F.col("cons_quint").alias("early_quint"))
    pairs = revisit_links(hh.geo).join(first, ["base_wave", "base_id"]).join(hh.shocks, KEY)
    pairs = pairs.withColumn("change", F.col("later_quint") - F.col("early_quint")).where("change IS NOT NULL")
    kinds = F.array(*[F.struct(F.lit(name).alias("shock"), (F.coalesce(F.col(c), F.lit(0)) > 0).alias("hit")) for name, c in SHOCKS.items()])
    found = pairs.select("wave", "change", F.explode(kinds).alias("kind")).groupBy("wave", "kind.shock").agg(
        F.count_if("kind.hit").alias("n_hit"), F.count_if(~F.col("kind.hit")).alias("n_spared"),
        F.avg(F.when(F.col("kind.hit"), F.col("change"))).alias("change_hit"),
        F.avg(F.when(~F.col("kind.hit"), F.col("change"))).alias("change_spared"))
    every = spark.createDataFrame([(w, s) for w in REVISITS.values() for s in SHOCKS], "wave int, shock string")
    return every.join(found, ["wave", "shock"], "left").fillna(0, ["n_hit", "n_spared"]) \
        .withColumn("gap", F.col("change_hit") - F.col("change_spared"))


# --------------------------------------------------------------------------- population estimates

def wealth_band(mean: Column) -> Column:
    """Band of a mean quintile."""
    return F.when(mean >= 4, "q5").when(mean >= 3.2, "q4").when(mean >= 2.5, "q3").when(mean >= 1.8, "q2").otherwise("q1")


def weighted_regional_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean quintile per wave and region with its standard error over enumeration areas, shares, rank and band."""
    hh = Household(SurveySource(spark, data_dir))
    areas = latest_submissions(hh.src.consumption.select(*KEY, "upload_ts", "ea_id"))
    areas = areas.select(*KEY, F.coalesce(F.trim("ea_id"), F.lit("")).alias("area"))
    rows = hh.geo.where("region IS NOT NULL AND cons_quint IS NOT NULL AND survey_weight > 0").join(areas, KEY)
    weight, group = F.col("survey_weight"), ["wave", "region"]
    part = lambda q: F.sum(F.when(F.col("cons_quint") == q, weight).otherwise(0.0))
    clusters = rows.groupBy(*group, "area").agg(
        F.count("area").alias("n"), F.sum(weight).alias("w"), F.sum(weight * F.col("cons_quint")).alias("wy"),
        part(1).alias("poor"), part(5).alias("rich"))
    total = clusters.groupBy(*group).agg(
        F.sum("n").alias("n_households"), F.sum("w").alias("population"), (F.sum("wy") / F.sum("w")).alias("mean_quintile"),
        (100 * F.sum("poor") / F.sum("w")).alias("pct_poorest"), (100 * F.sum("rich") / F.sum("w")).alias("pct_wealthiest"),
        F.count("area").alias("m"))
    off = F.col("wy") - F.col("mean_quintile") * F.col("w")
    spread = clusters.join(total.select(*group, "mean_quintile"), group).groupBy(*group).agg(F.sum(off * off).alias("squares"))
    error = F.when(F.col("m") > 1, F.sqrt(F.col("m") / (F.col("m") - 1) * F.col("squares")) / F.col("population"))
    mean = F.round("mean_quintile", 3)
    place = F.row_number().over(Window.partitionBy("wave").orderBy(mean.desc(), "region"))
    return total.join(spread, group).select(
        *group, "n_households", "population", "mean_quintile", error.alias("se_mean"), "pct_poorest", "pct_wealthiest",
        place.alias("wealth_rank"), wealth_band(mean).alias("band"))
