"""Imputation operators: statistics fills, group fills, cross-wave donors, panel fills.

Statistics are fitted as small DataFrames (one row, or one row per group) and
applied with a broadcast join plus ``coalesce``; the fitted object can be
reused on new rows.  Medians are exact (linear interpolation between the two
middle values) unless ``approx=True``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import bounded_broadcast, cut_lineage

KEY = ["household_id", "wave"]


def median_of(c: str | Column, approx: bool = False) -> Column:
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.percentile_approx(x, 0.5, 10_000).cast("double") if approx else F.percentile(x, 0.5)


STATS = {
    "median": lambda c: median_of(c),
    "median_approx": lambda c: median_of(c, approx=True),
    "mean": lambda c: F.avg(F.col(c).cast("double")),
    "mode": lambda c: F.mode(F.col(c), True).cast("double"),
}


@dataclass
class FillModel:
    """Fitted fill values: a one-row DataFrame with one column per filled column."""

    columns: list[str]
    stats: DataFrame
    log: list = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        s = F.broadcast(self.stats.select(*[F.col(c).alias(f"__fill_{c}") for c in self.columns]))
        out = df.crossJoin(s)
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__fill_{c}")) for c in self.columns})
        return out.drop(*[f"__fill_{c}" for c in self.columns])


def fit_fill(df: DataFrame, columns: list[str], strategy: str = "median") -> FillModel:
    """Fit one statistic per column (median, mean, mode) over its non-null values."""
    fn = STATS[strategy]
    return FillModel(columns, df.agg(*[fn(c).alias(c) for c in columns]))


class UnknownMethodError(ValueError):
    """There is no imputation method of this name."""


def impute(df: DataFrame, columns: list[str], method: str, k: int = 5) -> DataFrame:
    """Fill the gaps of ``columns`` by the method named: one of STATS, ``constant`` (0) or ``knn``."""
    if method in STATS:
        return fit_fill(df, columns, method).transform(df)
    if method == "constant":
        return constant_fill(df, columns)
    if method == "knn":
        from .neighbours import knn_fill
        return knn_fill(df, columns, k)
    raise UnknownMethodError(f"unknown imputation method '{method}'; choose one of {[*STATS, 'constant', 'knn']}")


def recovery_errors(df: DataFrame, columns: list[str], methods: list[str], share: float = 0.1, seed: int = 42) -> DataFrame:
    """How well each method recovers known cells that were hidden from it.

    A seeded hash of key and column hides ``share`` of the non-null cells, the same for
    every method.  Returns method, column_name, n_hidden, n_remaining (gaps left), mae
    and rmse (null if nothing was hidden).
    """
    chance = lambda c: F.pmod(F.xxhash64(F.lit(seed), F.lit(c), *KEY), F.lit(1 << 30)) / float(1 << 30)
    hidden = {f"__hidden_{c}": F.when(F.col(c).isNotNull() & (chance(c) < share), F.col(c).cast("double")) for c in columns}
    masked = df.select(*KEY, *columns).withColumns(hidden)
    masked = cut_lineage(masked.withColumns({c: F.when(F.col(f"__hidden_{c}").isNull(), F.col(c).cast("double")) for c in columns}))

    def errors(method: str) -> DataFrame:
        off = lambda c: F.col(c) - F.col(f"__hidden_{c}")
        each = [F.struct(
            F.lit(c).alias("column_name"), F.count(f"__hidden_{c}").alias("n_hidden"), F.count_if(F.col(c).isNull()).alias("n_remaining"),
            F.avg(F.abs(off(c))).alias("mae"), F.sqrt(F.avg(off(c) * off(c))).alias("rmse")) for c in columns]
        return impute(masked, columns, method).agg(F.array(*each).alias("each")).select(F.lit(method).alias("method"), F.inline("each"))

    return reduce(DataFrame.unionByName, map(errors, methods))


def constant_fill(df: DataFrame, columns: list[str], value: float = 0.0) -> DataFrame:
    """Replace NULLs in ``columns`` with a constant (questions not asked count as ``value``)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(value))) for c in columns})


def group_fill(df: DataFrame, column: str, stats_by: DataFrame, keys: list[str]) -> DataFrame:
    """Fill NULLs of ``column`` from a per-group statistic ``stats_by(keys..., __v)``.

    Group keys match exactly (NULL keys match nothing)."""
    s = bounded_broadcast(stats_by.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__v"))
    cond = None
    for k in keys:
        c = df[k] == s[f"__k_{k}"]
        cond = c if cond is None else cond & c
    out = df.join(s, cond, "left")
    out = out.withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("__v")))
    return out.drop("__v", *[f"__k_{k}" for k in keys])


def hierarchical_median_fill(df: DataFrame, column: str, levels: list[list[str]], approx: bool = False) -> DataFrame:
    """Fill NULLs level by level: the median of the finest group first, then coarser ones.

    Each later level's medians are computed on the column as already filled
    by the earlier levels.  An empty key list means the whole table.  Rows
    whose keys at a level contain a NULL get nothing at that level.
    """
    out = df
    for keys in levels:
        src = out.filter(F.col(column).isNotNull())
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
        stats = src.groupBy(*keys).agg(median_of(column, approx).alias("__v"))
        if keys:
            out = group_fill(out, column, stats, keys)
        else:
            out = out.crossJoin(F.broadcast(stats)).withColumn(
                column, F.coalesce(F.col(column).cast("double"), F.col("__v"))).drop("__v")
    return out


def mode_fill(df: DataFrame, columns: list[str], group: str | None = None) -> DataFrame:
    """Fill NULLs with the most frequent value (smallest on ties), per group then overall.

    A NULL group value forms its own group.  A column with no mode at all
    falls back to its median, which is NULL as well, so the gap stays.
    """
    out = df
    if group is not None:
        per_group = df.groupBy(group).agg(*[F.mode(F.col(c), True).cast("double").alias(f"__g_{c}") for c in columns])
        g = bounded_broadcast(per_group.withColumnRenamed(group, "__grp"))
        out = out.join(g, out[group].eqNullSafe(g["__grp"]), "left").drop("__grp")
    overall = df.agg(*[F.mode(F.col(c), True).cast("double").alias(f"__o_{c}") for c in columns],
                     *[median_of(c).alias(f"__m_{c}") for c in columns])
    out = out.crossJoin(F.broadcast(overall))
    fills = {}
    for c in columns:
        chain = [F.col(c).cast("double")]
        if group is not None:
            chain.append(F.col(f"__g_{c}"))
        chain += [F.col(f"__o_{c}"), F.col(f"__m_{c}")]
        fills[c] = F.coalesce(*chain)
    out = out.withColumns(fills)
    drop = [f"__o_{c}" for c in columns] + [f"__m_{c}" for c in columns]
    if group is not None:
        drop += [f"__g_{c}" for c in columns]
    return out.drop(*drop)


def columns_with_nulls(df: DataFrame, columns: list[str]) -> list[str]:
    """Which of ``columns`` contain at least one NULL (one aggregate action)."""
    if not columns:
        return []
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in columns]).first()
    return [c for c in columns if row[c]]


def flag_and_fill(df: DataFrame, columns: list[str], value: float = 0.0) -> DataFrame:
    """Add ``<col>_was_missing`` for every listed column that has a gap, then fill with ``value``.

    Which flags exist depends on the data, so one aggregate decides the schema.
    """
    flagged = set(columns_with_nulls(df, columns))
    out = df
    for c in columns:
        if c in flagged:
            out = out.withColumn(f"{c}_was_missing", F.col(c).isNull().cast("int"))
    return constant_fill(out, columns, value)


def donor_fill(df: DataFrame, columns: list[str], target_wave: int, donor_waves: list[int],
               group: list[str], zero_cols: tuple[str, ...] = ()) -> DataFrame:
    """Fill one wave's gaps from donor waves: group medians of donors, then the donor median.

    ``zero_cols`` are set to 0 in the target wave first (for example weeks
    worked of households without workers).  Rows of other waves are untouched.
    """
    tgt = F.col("wave") == target_wave
    out = df.withColumns({c: F.when(tgt, F.coalesce(F.col(c).cast("double"), F.lit(0.0))).otherwise(F.col(c))
                          for c in zero_cols})
    donors = df.filter(F.col("wave").isin(*donor_waves))
    by_group = donors.filter(F.col(group[0]).isNotNull())
    for g in group[1:]:
        by_group = by_group.filter(F.col(g).isNotNull())
    gstats = bounded_broadcast(by_group.groupBy(*group).agg(*[median_of(c).alias(f"__g_{c}") for c in columns])
                               .select(*[F.col(g).alias(f"__k_{g}") for g in group], *[f"__g_{c}" for c in columns]))
    overall = F.broadcast(donors.agg(*[median_of(c).alias(f"__o_{c}") for c in columns]))
    cond = None
    for g in group:
        c = out[g] == gstats[f"__k_{g}"]
        cond = c if cond is None else cond & c
    out = out.join(gstats, cond, "left").crossJoin(overall)
    out = out.withColumns({c: F.when(tgt, F.coalesce(F.col(c).cast("double"), F.col(f"__g_{c}"), F.col(f"__o_{c}")))
                           .otherwise(F.col(c).cast("double")) for c in columns})
    return out.drop(*[f"__k_{g}" for g in group], *[f"__g_{c}" for c in columns], *[f"__o_{c}" for c in columns])


def panel_fill(df: DataFrame, panel: str, columns: list[str], direction: str = "forward") -> DataFrame:
    """Carry the last (or next) observed value of a panel unit across waves.

    Values are first reduced to one per (panel, wave) - the one of the
    largest household id among non-null values - so the window runs over at
    most one row per wave of a unit, never over a large group of rows.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    per_wave = df.groupBy(panel, "wave").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("household_id"))).alias(f"__v_{c}") for c in columns])
    w = Window.partitionBy(panel).orderBy("wave")
    if direction == "forward":
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
        carried = {f"__c_{c}": F.last(f"__v_{c}", ignorenulls=True).over(frame) for c in columns}
    else:
        frame = w.rowsBetween(1, Window.unboundedFollowing)
        carried = {f"__c_{c}": F.first(f"__v_{c}", ignorenulls=True).over(frame) for c in columns}
    carry = per_wave.withColumns(carried).select(panel, "wave", *carried.keys())
    out = df.join(carry, [panel, "wave"], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__c_{c}")) for c in columns})
    return out.drop(*carried.keys())


def interpolate_series(df: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """Linear interpolation by position within each group's ordered series.

    Gaps between two observed points are blended by row position; leading
    gaps stay NULL, trailing gaps take the last observed value.  Meant for
    short aggregated series (one row per group and wave).
    """
    w = Window.partitionBy(group).orderBy(order)
    pos = F.row_number().over(w)
    df = df.withColumn("__pos", pos)
    w_prev = w.rowsBetween(Window.unboundedPreceding, 0)
    w_next = w.rowsBetween(0, Window.unboundedFollowing)
    df = df.withColumns({
        "__pv": F.last(value, ignorenulls=True).over(w_prev),
        "__pp": F.last(F.when(F.col(value).isNotNull(), F.col("__pos")), ignorenulls=True).over(w_prev),
        "__nv": F.first(value, ignorenulls=True).over(w_next),
        "__np": F.first(F.when(F.col(value).isNotNull(), F.col("__pos")), ignorenulls=True).over(w_next),
    })
    interp = F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (F.col("__pos") - F.col("__pp")) / (
        F.col("__np") - F.col("__pp"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("__pv").isNotNull() & F.col("__nv").isNotNull(), interp)
              .when(F.col("__pv").isNotNull(), F.col("__pv")))
    return df.withColumn("filled", filled).drop("__pos", "__pv", "__pp", "__nv", "__np")


# --------------------------------------------------------------------------- the seven-step pipeline

COVERAGE_COLS = ["owns_phone", "owns_tv", "owns_fridge", "has_electricity", "hh_any_wage_earner", "hh_n_workers",
                 "has_nonfarm_enterprise", "enterprise_asset_count", "experienced_drought", "experienced_illness",
                 "experienced_death", "experienced_crop_loss", "n_shocks"]
FLAG_COLS = ["has_electricity", "enterprise_asset_count", "has_nonfarm_enterprise"]
DONOR_COLS = ["head_age", "head_age_sq", "head_edu_level", "rooms", "housing_score", "hh_n_workers"]
GROUP_MEDIAN_COLS = ["head_age", "head_edu_level", "rooms", "housing_score"]
MODE_COLS = ["roof", "wall", "floor", "water", "toilet", "fuel"]
NEIGHBOUR_COLS = ["head_age", "head_age_sq", "head_edu_level", "rooms", "housing_score"]


def iterative_fill(df: DataFrame, columns: list[str], rounds: int = 10, n_trees: int = 50, seed: int = 42,
                   tol: float = 1e-3, key: list[str] | None = None) -> DataFrame:
    """Chained-equation imputation: each incomplete column predicted from the others by a forest.

    Starts from column means; every round refits a ``n_trees`` regression
    forest per incomplete column on the rows where it was observed and
    replaces only its originally-missing cells.  Stops early when the
    largest change is below ``tol`` of the column's observed range.  Forest
    predictions average observed values, so fills stay in the observed range.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    key = key or KEY
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.avg(c).alias(f"mu_{c}") for c in columns],
                   *[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns],
                   *[F.count(c).alias(f"n_{c}") for c in columns]).first()
    present = [c for c in columns if stats[f"n_{c}"]]
    todo = [c for c in present if stats[f"n_{c}"] < stats["__rows"]]
    cur = df.select(*key, *[F.col(c).cast("double").alias(c) for c in columns])
    cur = cur.withColumns({f"__m_{c}": F.col(c).isNull() for c in columns})
    cur = cut_lineage(cur.withColumns({c: F.coalesce(F.col(c), F.lit(float(stats[f"mu_{c}"]))) for c in present}))
    for r in range(rounds):
        biggest = 0.0
        for c in todo:
            others = [o for o in present if o != c]
            if not others:
                continue
            x = VectorAssembler(inputCols=others, outputCol="__fv").transform(cur)
            model = RandomForestRegressor(numTrees=n_trees, featuresCol="__fv", labelCol=c, seed=seed + r,
                                          predictionCol="__pred").fit(x.filter(~F.col(f"__m_{c}")))
            upd = model.transform(x).withColumn("__new", F.when(F.col(f"__m_{c}"), F.col("__pred")).otherwise(F.col(c)))
            upd = cut_lineage(upd.withColumn("__chg", F.abs(F.col("__new") - F.col(c))).drop("__fv", "__pred"))
            change = upd.agg(F.max("__chg")).first()[0] or 0.0
            span = float(stats[f"hi_{c}"] - stats[f"lo_{c}"]) or 1.0
            biggest = max(biggest, change / span)
            cur = upd.withColumn(c, F.col("__new")).drop("__new", "__chg")
        if biggest < tol:
            break
    out = df.drop(*columns).join(cur.select(*key, *columns), key)
    return out.select(*df.columns)
