"""Cleaning operators: IQR fences per wave, winsorising, z-scores, variance filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import bounded_broadcast
from .profile import wide_to_long


def iqr_fences(df: DataFrame, columns: list[str], multiplier: float = 3.0, group: str = "wave") -> DataFrame:
    """Per group, exact quartiles of every column in one aggregate -> wide fences.

    Columns ``lo_<i>``/``hi_<i>`` hold q1 − m·IQR and q3 + m·IQR of column i.
    """
    aggs = [F.percentile(F.col(c).cast("double"), [0.25, 0.75]).alias(f"__q_{i}") for i, c in enumerate(columns)]
    q = df.groupBy(group).agg(*aggs)
    out = []
    for i in range(len(columns)):
        q1, q3 = F.col(f"__q_{i}")[0], F.col(f"__q_{i}")[1]
        out += [(q1 - multiplier * (q3 - q1)).alias(f"lo_{i}"), (q3 + multiplier * (q3 - q1)).alias(f"hi_{i}")]
    return q.select(group, *out)


def outlier_report(df: DataFrame, columns: list[str], multiplier: float = 3.0, group: str = "wave") -> DataFrame:
    """(column_name, wave, n_outliers, lower_bound, upper_bound) for cells strictly outside the fences."""
    fences = bounded_broadcast(iqr_fences(df, columns, multiplier, group))
    j = df.join(fences, group)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count_if((x < F.col(f"lo_{i}")) | (x > F.col(f"hi_{i}"))).alias(f"n_outliers_{i}"),
                 F.first(f"lo_{i}").alias(f"lower_bound_{i}"), F.first(f"hi_{i}").alias(f"upper_bound_{i}")]
    wide = j.groupBy(group).agg(*aggs)
    long = wide_to_long(wide, [group], columns, ["n_outliers", "lower_bound", "upper_bound"])
    return (long.filter(F.col("n_outliers") > 0)
            .select("column_name", group, "n_outliers", "lower_bound", "upper_bound"))


def clip_by_fences(df: DataFrame, columns: list[str], multiplier: float = 3.0, group: str = "wave",
                   fences: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Winsorise each column at its group's fences; also return a one-row count of capped cells.

    With equal quartiles the fences collapse and every value of that group
    becomes the quartile (kept on purpose: it is the survey's convention).
    Pass ``fences`` to clip with statistics fitted elsewhere.
    """
    f = bounded_broadcast(fences if fences is not None else iqr_fences(df, columns, multiplier, group))
    j = df.join(f, group, "left")
    clipped = {}
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        clipped[c] = F.when(x.isNull() | F.col(f"lo_{i}").isNull(), x).otherwise(
            F.least(F.greatest(x, F.col(f"lo_{i}")), F.col(f"hi_{i}")))
    changed = sum((F.coalesce((F.col(c).cast("double") != clipped[c]).cast("long"), F.lit(0)) for c in columns),
                  F.lit(0).cast("long"))
    staged = j.withColumn("__changed", changed).withColumns(clipped)
    drops = [f"lo_{i}" for i in range(len(columns))] + [f"hi_{i}" for i in range(len(columns))]
    staged = staged.drop(*drops)
    counts = staged.agg(F.coalesce(F.sum("__changed"), F.lit(0)).cast("long").alias("n_capped"))
    return staged.drop("__changed"), counts


def zscore_flags(df: DataFrame, feature: str, threshold: float = 3.0) -> DataFrame:
    """z against the population mean/std of the feature, and |z| > threshold flags."""
    x = F.col(feature).cast("double")
    stats = F.broadcast(df.agg(F.avg(x).alias("__mu"), F.stddev_pop(x).alias("__sd")))
    j = df.crossJoin(stats)
    z = F.when(x.isNotNull() & (F.col("__sd") > 0), (x - F.col("__mu")) / F.col("__sd"))
    return j.withColumn("z", z).withColumn("is_outlier", F.coalesce((F.abs("z") > threshold).cast("int"), F.lit(0))) \
        .drop("__mu", "__sd")


def variance_report(df: DataFrame, columns: list[str], threshold: float = 1e-4) -> DataFrame:
    """Population variance of each column with NULL counted as 0, and whether it passes the threshold."""
    aggs = [F.var_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"variance_{i}")
            for i, c in enumerate(columns)]
    long = wide_to_long(df.agg(*aggs), [], columns, ["variance"])
    return long.withColumn("kept", F.col("variance") > threshold)


def drop_low_variance(df: DataFrame, columns: list[str], threshold: float = 1e-4) -> tuple[DataFrame, list[str]]:
    """Drop columns whose variance (NULL as 0) is at most the threshold; one aggregate action."""
    rows = variance_report(df, columns, threshold).collect()
    dropped = [r["column_name"] for r in rows if not r["kept"]]
    return df.drop(*dropped), dropped
