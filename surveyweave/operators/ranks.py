"""Distributed average ranks over value counts.

Ranks for rank tests and ROC areas are computed on value counts, not rows:
rows are first reduced to (value, counts) with a partial aggregate, the
distinct values are range-partitioned, each partition's total is summed into
a small offset table, and a window *inside* each range partition finishes the
running count.  No window ever spans the whole data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import cut_lineage


def running_counts(counts: DataFrame, value: str, count: str, partitions: int | None = None,
                   by: list[str] | None = None) -> DataFrame:
    """Add ``__before`` = total ``count`` of strictly smaller values (within ``by`` groups).

    ``counts`` has one row per (by..., value).
    """
    by = by or []
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, *[F.col(b) for b in by], F.col(value)) \
        .withColumn("__pid", F.spark_partition_id())
    # Written once: offsets and places must see the same range partitions.
    ranged = cut_lineage(ranged)
    w_in = Window.partitionBy("__pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("__local", F.coalesce(F.sum(count).over(w_in), F.lit(0)))
    totals = ranged.groupBy(*by, "__pid").agg(F.sum(count).alias("__tot"))
    # One row per (group, partition): a tiny table, so a window over it is cheap.
    w_off = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(w_off), F.lit(0))).drop("__tot")
    out = ranged.join(F.broadcast(offsets), [*by, "__pid"])
    return out.withColumn("__before", F.col("__off") + F.col("__local")).drop("__pid", "__off", "__local")


def average_ranks(df: DataFrame, value: str, group: str, by: list[str] | None = None) -> DataFrame:
    """Joint average ranks of ``value`` with group-wise counts.

    Returns one row per (by..., value, group) with ``n`` (rows), ``t`` (rows
    sharing the value over all groups) and ``avg_rank``.
    """
    by = by or []
    per = df.groupBy(*by, value, group).agg(F.count(F.lit(1)).alias("n"))
    tot = per.groupBy(*by, value).agg(F.sum("n").alias("t"))
    ranked = running_counts(tot, value, "t", by=by)
    ranked = ranked.withColumn("avg_rank", F.col("__before") + (F.col("t") + 1) / 2.0).drop("__before")
    return per.join(ranked, [*by, value])
