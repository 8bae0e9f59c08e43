"""Guard against consumption-defining columns leaking into model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TARGET = "cons_quint"
IDENTIFIERS = ("household_id", "household_id_w1", "upload_ts", "interview_ts", "ea_id")
# Name endings / fragments of consumption aggregates that define the target.
LEAK_SUFFIXES = ("_cons_ann", "_cons_aeq")
LEAK_FRAGMENTS = ("totcons",)


class LeakageError(ValueError):
    """A feature list contains the target or a column that defines it."""


def column_reason(name: str) -> str:
    n = name.lower()
    if n.endswith(LEAK_SUFFIXES) or any(f in n for f in LEAK_FRAGMENTS):
        return "leak"
    if n == TARGET:
        return "target"
    if n in IDENTIFIERS:
        return "identifier"
    return "ok"


def assert_no_leakage(features: list[str]) -> list[str]:
    """Raise :class:`LeakageError` if any feature is the target or a consumption column."""
    bad = [f for f in features if column_reason(f) in ("leak", "target")]
    if bad:
        raise LeakageError(f"features contain the target or consumption columns: {bad}")
    return list(features)


def leakage_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` (schema only): allowed as a feature, and why."""
    rows = [(c, column_reason(c) == "ok", column_reason(c)) for c in df.columns]
    return spark.createDataFrame(rows, "column_name string, allowed boolean, reason string")
