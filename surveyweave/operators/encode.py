"""Stratified splits, train-only feature encoders, class weights and SMOTE oversampling.

Splits and folds are decided by a seeded hash of the household key and the
row's exact rank within its class.  Ranks come from distributed running
counts (:mod:`.ranks`), so they are independent of partitioning and row
order and never need one task to see a whole class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import bounded_broadcast, cut_lineage
from .leakage import assert_no_leakage
from .ranks import running_counts

KEY = ["household_id", "wave"]


def _hash_order(key: list[str], seed: int) -> Column:
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k).cast("string") for k in key])
    return F.struct(h.alias("h"), *[F.col(k).alias(k) for k in key])


def class_ranks(df: DataFrame, label: str, key: list[str] = KEY, seed: int = 42,
                by: list[str] | None = None) -> DataFrame:
    """Add ``__pos`` (0-based rank of the row within its class by seeded hash) and ``__n`` (class size)."""
    by = by or []
    rows = df.withColumn("__o", _hash_order(key, seed)).withColumn("__one", F.lit(1))
    ranked = running_counts(rows.select(*by, label, "__o", "__one"), "__o", "__one", by=[*by, label])
    sizes = bounded_broadcast(rows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("__n")))
    out = rows.join(ranked.select(*by, label, "__o", F.col("__before").alias("__pos")), [*by, label, "__o"])
    return out.join(sizes, [*by, label]).drop("__o", "__one")


def stratified_split(df: DataFrame, label: str = "cons_quint", key: list[str] = KEY, test: float = 0.20,
                     validation: float = 0.15, seed: int = 42, by: list[str] | None = None) -> DataFrame:
    """Add ``split`` in train/validation/test with round(share·n) rows of every class.

    Depends only on the seed and the key, never on partitioning.  A class of
    a single row goes to train.  Only keys are ranked; the rows learn where in
    that order each part of their class ends, and stay where they are.
    """
    group = [*(by or []), label]
    rows = df.filter(F.col(label).isNotNull()).withColumn("__o", _hash_order(key, seed))
    ranked = running_counts(rows.select(*group, "__o", F.lit(1).alias("__one")), "__o", "__one", by=group)
    sizes = bounded_broadcast(ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("__n")))
    n_test = F.when(F.col("__n") > 1, F.bround(F.col("__n") * test, 0)).otherwise(0)
    n_val = F.when(F.col("__n") > 1, F.bround(F.col("__n") * validation, 0)).otherwise(0)
    first_from = lambda place: F.min(F.when(F.col("__before") >= place, F.col("__o")))
    ends = cut_lineage(ranked.join(sizes, group).groupBy(*group).agg(first_from(n_test).alias("__test"), first_from(n_test + n_val).alias("__validation")))
    before = lambda end: F.col(end).isNull() | (F.col("__o") < F.col(end))
    split = F.when(before("__test"), "test").when(before("__validation"), "validation").otherwise("train")
    return rows.join(bounded_broadcast(ends), group).withColumn("split", split).drop("__o", "__test", "__validation")


def stratified_folds(df: DataFrame, label: str = "cons_quint", k: int = 5, key: list[str] = KEY, seed: int = 42,
                     stratified: bool = True) -> DataFrame:
    """Add ``fold`` in 1..k; per class the fold sizes differ by at most one."""
    if stratified:
        r = class_ranks(df, label, key, seed)
    else:
        r = class_ranks(df.withColumn("__all", F.lit(0)), "__all", key, seed).drop("__all")
    return r.withColumn("fold", (F.col("__pos") % k + 1).cast("int")).drop("__pos", "__n")


def class_weights(df: DataFrame, label: str = "cons_quint") -> DataFrame:
    """Balanced weights n / (k · n_c) per class present."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    tot = counts.agg(F.sum("n_c").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.crossJoin(F.broadcast(tot)).select(
        label, "n_c", (F.col("__n") / (F.col("__k") * F.col("n_c"))).alias("weight"))


# --------------------------------------------------------------------------- encoders

MAX_CATEGORIES = 10_000


@dataclass
class FeatureEncoder:
    """Train-only statistics and category lists; ``transform`` builds ``features`` (array<double>)."""

    continuous: list[str]
    binary: list[str]
    ordinal: list[str]
    nominal: list[str]
    stats: dict
    ordinal_levels: dict
    nominal_levels: dict

    @property
    def names(self) -> list[str]:
        out = list(self.continuous) + list(self.binary) + list(self.ordinal)
        for c in self.nominal:
            out += [f"{c}_{v}" for v in self.nominal_levels[c][1:]]
        return out

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        parts = []
        for c in self.continuous:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.stats[f"med_{c}"]))
            sd = self.stats[f"sd_{c}"]
            parts.append((x - F.lit(self.stats[f"mu_{c}"])) / F.lit(sd) if sd else x - F.lit(self.stats[f"mu_{c}"]))
        for c in self.binary:
            parts.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        for c in self.ordinal:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.stats[f"mode_{c}"]))
            levels = self.ordinal_levels[c]
            expr = F.lit(-1.0)
            for i, v in reversed(list(enumerate(levels))):
                expr = F.when(x == F.lit(v), F.lit(float(i))).otherwise(expr)
            parts.append(expr)
        for c in self.nominal:
            x = F.coalesce(F.col(c).cast("string"), F.lit(self.stats[f"mode_{c}"]))
            for v in self.nominal_levels[c][1:]:
                parts.append(F.coalesce((x == F.lit(v)).cast("double"), F.lit(0.0)))
        return df.withColumn(out, F.array(*parts) if parts else F.array().cast("array<double>"))

    def save(self, spark, path: str) -> None:
        import json
        meta = {"continuous": self.continuous, "binary": self.binary, "ordinal": self.ordinal,
                "nominal": self.nominal, "stats": self.stats, "ordinal_levels": self.ordinal_levels,
                "nominal_levels": self.nominal_levels}
        spark.createDataFrame([(json.dumps(meta),)], "encoder string").write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark, path: str) -> "FeatureEncoder":
        import json
        meta = json.loads(spark.read.json(path).first()["encoder"])
        return FeatureEncoder(**meta)


def _levels(df: DataFrame, c: str, as_string: bool) -> list:
    col = F.col(c).cast("string") if as_string else F.col(c).cast("double")
    d = df.select(col.alias("v")).filter(F.col("v").isNotNull()).distinct()
    rows = d.limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"column {c} has more than {MAX_CATEGORIES} categories; encode it as continuous")
    return sorted(r["v"] for r in rows)


def fit_encoder(train: DataFrame, continuous: list[str], binary: list[str], ordinal: list[str],
                nominal: list[str]) -> FeatureEncoder:
    """Fit medians, means, population stds, modes and sorted categories on training rows only."""
    assert_no_leakage(continuous + binary + ordinal + nominal)
    aggs = [F.percentile(F.col(c).cast("double"), 0.5).alias(f"med_{c}") for c in continuous]
    aggs += [F.mode(F.col(c).cast("double"), True).alias(f"mode_{c}") for c in ordinal]
    aggs += [F.mode(F.col(c).cast("string"), True).alias(f"mode_{c}") for c in nominal]
    first = train.agg(*aggs).first().asDict() if aggs else {}
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(first[f"med_{c}"])).alias(c)
                            for c in continuous])
    mom = filled.agg(*[F.avg(c).alias(f"mu_{c}") for c in continuous],
                     *[F.stddev_pop(c).alias(f"sd_{c}") for c in continuous]).first().asDict() if continuous else {}
    stats = {**first, **mom}
    stats = {k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v) for k, v in stats.items()}
    ord_train = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(stats[f"mode_{c}"])).alias(c) for c in ordinal])
    nom_train = train.select(*[F.coalesce(F.col(c).cast("string"), F.lit(stats[f"mode_{c}"])).alias(c) for c in nominal])
    ordinal_levels = {c: _levels(ord_train, c, False) for c in ordinal}
    nominal_levels = {c: _levels(nom_train, c, True) for c in nominal}
    return FeatureEncoder(continuous, binary, ordinal, nominal, stats, ordinal_levels, nominal_levels)


# --------------------------------------------------------------------------- SMOTE

def smote(train: DataFrame, label: str = "cons_quint", features: str = "features", key: list[str] = KEY,
          k: int = 5, seed: int = 42) -> DataFrame:
    """Oversample every class to the largest class size with interpolated synthetic rows.

    Row p (0-based hash rank) of a class with n rows and deficit D = M − n
    is the base of D // n + (1 if p < D % n) synthetic rows; each picks one of
    its min(k, n − 1) nearest same-class neighbours and a fraction λ in [0, 1)
    from a seeded hash.  Output: key (NULL for synthetic rows), label,
    synthetic flag, features.
    """
    from .neighbours import knn_join

    base = train.select(*key, label, features)
    ranked = class_ranks(base, label, key, seed)
    biggest = ranked.agg(F.max("__n").alias("__m"))
    ranked = cut_lineage(ranked.crossJoin(F.broadcast(biggest)))
    deficit = F.col("__m") - F.col("__n")
    reps = (F.floor(deficit / F.col("__n")) + F.when(F.col("__pos") < deficit % F.col("__n"), 1).otherwise(0)).cast("int")
    gen = ranked.withColumn("__reps", reps).filter(F.col("__reps") > 0) \
        .withColumn("__s", F.explode(F.sequence(F.lit(0), F.col("__reps") - 1)))
    kk = F.least(F.lit(k), F.col("__n") - 1)
    h1 = F.xxhash64(F.lit(seed), F.lit("nb"), *[F.col(c) for c in key], F.col("__s"))
    h2 = F.xxhash64(F.lit(seed), F.lit("lambda"), *[F.col(c) for c in key], F.col("__s"))
    gen = gen.withColumn("__j", F.when(kk > 0, (F.abs(h1) % kk) + 1).otherwise(F.lit(0)).cast("int")) \
        .withColumn("__lam", (F.abs(h2) % F.lit(1 << 53)).cast("double") / float(1 << 53))
    nb = knn_join(base.select(*key, label, F.col(features).alias("v")),
                  base.select(*key, label, F.col(features).alias("v"), F.col(features).alias("__nbv")),
                  k, key, key, "v", by=[label], payload=["__nbv"], exclude_self=True)
    nb = nb.select(*key, label, F.col("rank").alias("__j"), "__nbv")
    syn = gen.join(nb, [*key, label, "__j"], "left")
    x, y = F.col(features), F.coalesce(F.col("__nbv"), F.col(features))
    vec = F.zip_with(x, y, lambda a, b: a + F.col("__lam") * (b - a))
    syn = syn.select(*[F.lit(None).cast(train.schema[c].dataType).alias(c) for c in key], label,
                     F.lit(True).alias("synthetic"), vec.alias(features))
    orig = base.select(*key, label, F.lit(False).alias("synthetic"), features)
    return orig.unionByName(syn)
