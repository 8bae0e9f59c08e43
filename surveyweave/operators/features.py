"""Engineered household features with a registry of names, inputs and rationale.

Each feature is a Column expression over the household table.  A feature
group is added only if all of its inputs exist, so the same registry serves
raw, cleaned and partial tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clip, indicator, row_mean


@dataclass(frozen=True)
class Feature:
    name: str
    group: str
    inputs: tuple[str, ...]
    rationale: str
    expr: object  # callable(ctx) -> Column


def _c(name: str) -> Column:
    return F.col(name).cast("double")


def _zero(name: str) -> Column:
    return F.coalesce(_c(name), F.lit(0.0))


def _adults_ratio(_):
    size = _c("hh_size")
    return F.when(size.isNull() | (size == 0) | _c("adulteq").isNull(), F.lit(None).cast("double")) \
        .otherwise(clip(_c("adulteq") / size, 0, 1))


# Floor material code -> quality score; any other code scores 0.25.
FLOOR_QUALITY = {1: 0.0, 2: 0.25, 3: 0.0, 4: 1.0, 5: 1.0, 6: 0.5}


def _floor_quality(_):
    expr = None
    for k, v in FLOOR_QUALITY.items():
        expr = F.when(_c("floor") == k, v) if expr is None else expr.when(_c("floor") == k, v)
    return expr.otherwise(0.25)


def _at_most(col: str, limit: float):
    return lambda _: F.when(_c(col).isNull(), F.lit(None).cast("double")).otherwise((_c(col) <= limit).cast("double"))


def _roof_quality(_):
    return F.when(_c("roof").isNull(), F.lit(None).cast("double")).otherwise((6 - clip(_c("roof"), 1, 6)) / 5)


def _housing_idx(_):
    return row_mean([_roof_quality(None), _floor_quality(None), _at_most("water", 4)(None),
                     _at_most("toilet", 3)(None), _at_most("fuel", 3)(None)])


def _asset_score(_):
    return 1 * _zero("owns_phone") + 2 * _zero("owns_tv") + 3 * _zero("owns_fridge")


def _labour_intensity(_):
    size = _c("hh_size")
    return F.when(size.isNull() | (size == 0) | _c("hh_n_workers").isNull(), 0.0) \
        .otherwise(clip(_c("hh_n_workers") / size, 0, 1))


def _breadth(_):
    return (_zero("experienced_drought") + _zero("experienced_illness") + _zero("experienced_death")
            + _zero("experienced_crop_loss")).cast("int")


def _prime(_):
    return indicator(F.col("head_age").between(25, 55))


REGISTRY: list[Feature] = [
    Feature("adults_ratio", "composition", ("hh_size", "adulteq"),
            "Share of adult equivalents: fewer dependants per earner raises consumption per head.", _adults_ratio),
    Feature("is_large_hh", "composition", ("hh_size",),
            "Seven or more members: large households are poorer per head.", lambda _: indicator(_c("hh_size") >= 7)),
    Feature("is_single_person", "composition", ("hh_size",),
            "Single-person households have distinct consumption patterns.", lambda _: indicator(_c("hh_size") == 1)),
    Feature("roof_quality", "housing", ("roof",), "Durable roofing (lower code) signals wealth.", _roof_quality),
    Feature("floor_quality", "housing", ("floor",), "Finished floors signal wealth.", _floor_quality),
    Feature("improved_water", "housing", ("water",), "Piped or protected water source.", _at_most("water", 4)),
    Feature("improved_sanitation", "housing", ("toilet",), "Improved toilet facility.", _at_most("toilet", 3)),
    Feature("clean_fuel", "housing", ("fuel",), "Electricity or gas for cooking.", _at_most("fuel", 3)),
    Feature("housing_quality_idx", "housing", ("roof", "floor", "water", "toilet", "fuel"),
            "Mean of the available dwelling quality scores.", _housing_idx),
    Feature("modern_asset_score", "assets", ("owns_phone", "owns_tv", "owns_fridge"),
            "Phone, television and fridge weighted by typical cost (1, 2, 3).", _asset_score),
    Feature("has_any_modern_asset", "assets", ("owns_phone", "owns_tv", "owns_fridge"),
            "Owning any modern asset at all.", lambda _: indicator(_asset_score(None) > 0)),
    Feature("labour_intensity", "labour", ("hh_n_workers", "hh_size"),
            "Share of members earning wages.", _labour_intensity),
    Feature("is_fully_dependent", "labour", ("hh_any_wage_earner",),
            "No member earns a wage.", lambda _: indicator(_c("hh_any_wage_earner") == 0)),
    Feature("shock_breadth", "shocks", ("experienced_drought", "experienced_illness", "experienced_death",
                                        "experienced_crop_loss"),
            "How many of four shock kinds hit the household.", _breadth),
    Feature("is_multi_shock", "shocks", ("experienced_drought", "experienced_illness", "experienced_death",
                                         "experienced_crop_loss"),
            "Two or more shock kinds compound vulnerability.", lambda _: indicator(_breadth(None) >= 2)),
    Feature("is_urban", "geography", ("settlement",), "Urban settlement.",
            lambda _: indicator(F.col("settlement") == 0)),
    Feature("is_capital", "geography", ("region",), "Capital-city region.",
            lambda ctx: indicator(F.col("region").isin(*ctx["capitals"])) if ctx["capitals"] else F.lit(0)),
    Feature("is_peripheral", "geography", ("region",), "Remote, low-infrastructure region.",
            lambda ctx: indicator(F.col("region").isin(*ctx["remote"])) if ctx["remote"] else F.lit(0)),
    Feature("urban_conflict", "geography", ("settlement", "is_conflict"), "Urban household in a conflict region.",
            lambda _: indicator(F.col("settlement") == 0) * F.coalesce(F.col("is_conflict"), F.lit(0))),
    Feature("head_prime_working_age", "head", ("head_age",), "Head aged 25-55.", _prime),
    Feature("head_elderly", "head", ("head_age",), "Head aged 60 or more.",
            lambda _: indicator(F.col("head_age") >= 60)),
    Feature("educated_prime_head", "head", ("head_age", "head_edu_level"),
            "Prime-age head with at least secondary education.",
            lambda _: indicator((F.col("head_edu_level") >= 3) & F.col("head_age").between(25, 55))),
]

GROUPS = ["composition", "housing", "assets", "labour", "shocks", "geography", "head"]


def region_sets(region_codes: DataFrame) -> dict:
    """Capital and remote region names from the fixed region lookup (a handful of rows)."""
    rows = region_codes.select("region_name", "is_capital", "is_remote").collect()
    return {"capitals": sorted({r["region_name"] for r in rows if r["is_capital"] == 1}),
            "remote": sorted({r["region_name"] for r in rows if r["is_remote"] == 1})}


def feature_columns(df: DataFrame, groups: list[str] | None = None, ctx: dict | None = None) -> dict[str, Column]:
    """Expressions of every registered feature whose inputs are present."""
    ctx = ctx or {"capitals": [], "remote": []}
    have = set(df.columns)
    out = {}
    for f in REGISTRY:
        if groups is not None and f.group not in groups:
            continue
        if all(i in have for i in f.inputs):
            out[f.name] = f.expr(ctx)
    return out


def engineer_all(df: DataFrame, ctx: dict | None = None) -> DataFrame:
    """Add every applicable engineered feature in one projection."""
    return df.withColumns(feature_columns(df, None, ctx))


def feature_summary(spark) -> DataFrame:
    """Table of feature name, group, inputs and rationale."""
    rows = [(f.name, f.group, ", ".join(f.inputs), f.rationale) for f in REGISTRY]
    return spark.createDataFrame(rows, "feature string, feature_group string, inputs string, rationale string")
