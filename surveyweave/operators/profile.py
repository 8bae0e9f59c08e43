"""Profiling reports: missing values, coverage, distributions, cross-tabs, correlations.

Every report computes the statistics of all requested columns in one
aggregate pass and reshapes the single wide row into a long table with
``stack`` (no loop of one job per column).  Group statistics are small
aggregates; they are joined back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import bounded_broadcast


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def stack_expr(names: list[str], value_fmt: str, out: str = "column_name, value") -> str:
    """``stack`` expression turning per-column aggregate fields into rows."""
    body = ", ".join(f"'{n}', {value_fmt.format(i=i, n=n)}" for i, n in enumerate(names))
    return f"stack({len(names)}, {body}) as ({out})"


def wide_to_long(wide: DataFrame, keep: list[str], names: list[str], fields: list[str],
                 out_name: str = "column_name") -> DataFrame:
    """Reshape ``<field>_<i>`` aggregate columns into one row per name."""
    parts = []
    for i, n in enumerate(names):
        parts.append(f"'{n}'")
        parts += [f"`{f}_{i}`" for f in fields]
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({out_name}, {', '.join(fields)})"
    return wide.selectExpr(*[f"`{k}`" for k in keep], expr)


# --------------------------------------------------------------------------- missing values

def missing_by_column(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """n_rows, n_missing and pct_missing of every column of ``df`` in one pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_missing_{i}") for i, c in enumerate(cols)]
    long = wide_to_long(df.agg(*aggs), ["n_rows"], cols, ["n_missing"])
    long = long.withColumn("pct_missing", F.when(F.col("n_rows") > 0, 100.0 * F.col("n_missing") / F.col("n_rows"))
                           .otherwise(0.0))
    if table_name is not None:
        long = long.withColumn("table_name", F.lit(table_name))
    return long


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact number of distinct non-null values per column (column_name, n_distinct).

    Values are unpivoted to (column, value) and de-duplicated with a partial
    aggregate, so each task only ships its own distinct values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    return (long.distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))


# --------------------------------------------------------------------------- summaries

def describe_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count_{i}"), F.avg(x).alias(f"mean_{i}"), F.stddev_samp(x).alias(f"std_{i}"),
                 F.min(x).alias(f"min_{i}"), F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q_{i}"),
                 F.max(x).alias(f"max_{i}")]
    long = wide_to_long(df.agg(*aggs), [], cols, ["count", "mean", "std", "min", "q", "max"])
    return long.select("column_name", "count", "mean", "std", "min",
                       F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def label_frequency(df: DataFrame, col: str, labels: dict | None = None, default_label: str = "Unknown") -> DataFrame:
    """Count, percent and cumulative percent per value of ``col`` (ascending)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # The aggregate has one row per distinct value of a categorical column:
    # a window without partitioning over it is cheap.
    w_all = _whole()
    out = counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(w_all))
    out = out.withColumn("cum_pct", F.sum("pct").over(
        _ordered(col).rowsBetween(_unbounded(), 0)))
    if labels is not None:
        lab = None
        for k, v in labels.items():
            lab = F.when(F.col(col) == k, v) if lab is None else lab.when(F.col(col) == k, v)
        out = out.withColumn("label", lab.otherwise(default_label))
    return out.orderBy(col)


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def _ordered(col: str):
    from pyspark.sql import Window
    return Window.orderBy(col)


def _unbounded():
    from pyspark.sql import Window
    return Window.unboundedPreceding


def conditional_counts(df: DataFrame, by: Column, target: str, values: list[int], prefix: str = "q") -> DataFrame:
    """Zero-filled counts of ``target`` values per group (a pivot with fixed columns)."""
    aggs = [F.count_if(F.col(target) == v).alias(f"{prefix}{v}") for v in values]
    out = df.groupBy(by.alias("level")).agg(*aggs)
    return out.withColumn("total", sum((F.col(f"{prefix}{v}") for v in values), F.lit(0)).cast("long"))


def percent_mean(c: str) -> Column:
    """100 × mean of the non-null values (NULL if none)."""
    return 100.0 * F.avg(F.col(c).cast("double"))


# --------------------------------------------------------------------------- correlations

def pairwise_corr(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation over pairwise-complete rows for many column pairs in one pass.

    Each task reduces its rows to small per-pair sums (count, sums, sums of
    squares and cross products of mean-shifted values, computed as d x d
    matrix products with numpy); a grouped sum adds the task partials.  The
    shift by the column mean keeps the sums well conditioned.  Output
    (feature_a, feature_b, n, corr); corr is NULL when fewer than two
    complete rows or either side has zero variance.
    """
    import numpy as np
    import pandas as pd

    cols = sorted({c for p in pairs for c in p})
    idx = {c: i for i, c in enumerate(cols)}
    pa = np.array([idx[a] for a, _ in pairs])
    pb = np.array([idx[b] for _, b in pairs])
    names_a = [a for a, _ in pairs]
    names_b = [b for _, b in pairs]
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    shift_row = x.agg(*[F.avg(c).alias(c) for c in cols])
    shifted = x.crossJoin(F.broadcast(shift_row.select(*[F.col(c).alias(f"__s_{c}") for c in cols]))).select(
        *[(F.col(c) - F.coalesce(F.col(f"__s_{c}"), F.lit(0.0))).alias(c) for c in cols])

    def partial(batches):
        d = len(cols)
        n = np.zeros((d, d)); sx = np.zeros((d, d)); sxx = np.zeros((d, d)); sxy = np.zeros((d, d))
        for pdf in batches:
            v = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            m = (~np.isnan(v)).astype(float)
            z = np.where(m > 0, v, 0.0)
            n += m.T @ m
            sx += z.T @ m
            sxx += (z * z).T @ m
            sxy += z.T @ z
        yield pd.DataFrame({
            "feature_a": names_a, "feature_b": names_b, "n": n[pa, pb].astype("int64"),
            "sx": sx[pa, pb], "sy": sx[pb, pa], "sxx": sxx[pa, pb], "syy": sxx[pb, pa], "sxy": sxy[pa, pb]})

    schema = ("feature_a string, feature_b string, n long, sx double, sy double, sxx double, syy double, "
              "sxy double")
    parts = shifted.mapInPandas(partial, schema)
    tot = parts.groupBy("feature_a", "feature_b").agg(*[F.sum(c).alias(c) for c in
                                                        ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (n >= 2) & (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))
    corr = F.when(ok, F.least(F.greatest(cxy / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    full = F.broadcast(df.sparkSession.createDataFrame(list(zip(names_a, names_b)), "feature_a string, feature_b string"))
    return (full.join(tot, ["feature_a", "feature_b"], "left")
            .select("feature_a", "feature_b", F.coalesce(n, F.lit(0)).cast("long").alias("n"), corr.alias("corr")))


# --------------------------------------------------------------------------- distributions

def histogram(df: DataFrame, group: str, value: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` within each ``group``; empty bins included.

    Bin b holds lo + b·w <= x < lo + (b+1)·w, the last bin also x = hi; a
    degenerate group (hi = lo) puts everything in bin 0 with width 1.
    """
    x = F.col(value).cast("double")
    base = df.filter(F.col(group).isNotNull() & x.isNotNull()).select(group, x.alias("__x"))
    stats = base.groupBy(group).agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"),
                                    F.count(F.lit(1)).alias("n_group"))
    stats = stats.withColumn("width", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins)
                             .otherwise(1.0))
    stats = bounded_broadcast(stats)
    j = base.join(stats, group)
    raw = F.floor((F.col("__x") - F.col("lo")) / F.col("width")).cast("int")
    fixed = (F.when(F.col("__x") < F.col("lo") + raw * F.col("width"), raw - 1)
             .when(F.col("__x") >= F.col("lo") + (raw + 1) * F.col("width"), raw + 1).otherwise(raw))
    b = F.when(F.col("hi") <= F.col("lo"), 0).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = j.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(group, "lo", "width", "n_group", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(
        group, "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / (F.col("n_group") * F.col("width"))).alias("density"))


def box_stats(df: DataFrame, group: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside 1.5 IQR fences) and outlier counts per group."""
    x = F.col(value).cast("double")
    base = df.filter(F.col(group).isNotNull() & x.isNotNull()).select(group, x.alias("__x"))
    q = base.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.percentile("__x", [0.25, 0.5, 0.75]).alias("__q"))
    q = q.select(group, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = bounded_broadcast(q)
    j = base.join(q, group)
    lo_f = F.col("q1") - whisker * F.col("iqr")
    hi_f = F.col("q3") + whisker * F.col("iqr")
    # Values outside the fences are exactly those beyond the whiskers.
    wk = j.groupBy(group).agg(F.min(F.when(F.col("__x") >= lo_f, F.col("__x"))).alias("whisker_lo"),
                              F.max(F.when(F.col("__x") <= hi_f, F.col("__x"))).alias("whisker_hi"),
                              F.count_if((F.col("__x") < lo_f) | (F.col("__x") > hi_f)).alias("n_outliers"))
    return (q.join(wk, group)
            .select(group, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers"))
