"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch

BINS = 4096


def numbered(values: DataFrame, column: str, scratch: Scratch) -> DataFrame:
    """Add ``place``, counted from 0 in ascending order, nulls last, to a table of distinct values."""
    parts = values.repartitionByRange(F.asc_nulls_last(column)).withColumn("part", F.spark_partition_id())
    parts = scratch.keep(parts, "values")
    sizes = parts.groupBy("part").agg(F.count("part").alias("n")).orderBy("part").collect()
    before, total = [], 0
    for part, n in sizes:
        before.append((part, total))
        total += n
    offsets = values.sparkSession.createDataFrame(before or [(0, 0)], "part int, before bigint")
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last(column)))
    return parts.withColumn("inside", inside).join(F.broadcast(offsets), "part").select(column, (F.col("before") + F.col("inside") - 1).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float, scratch: Scratch) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times all words by them.  No target passes ``most`` times its
    source's size; what it can't take goes to the others by weight, until none
    is above.  The level (words per unit of weight) is found by sums over the
    table of sources, one pass for each round of such sources.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = scratch.keep(total, "sizes")
    places = numbered(total.select("source"), "source", scratch).withColumnRenamed("source", "named")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod("place", F.lit(len(weights))).cast("int"))
    total = total.join(places, F.col("source").eqNullSafe(F.col("named"))).select(
        "source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    total = scratch.keep(total, "weights")
    wanted = share * (total.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= level * F.col("weight")
        n, fixed, free = total.agg(F.count_if(capped), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not free:
            break
        level, full = (wanted - (fixed or 0)) / free, n
    target = F.col("cap") if not free else F.least("cap", level * F.col("weight"))
    return total.select("source", "source_size", target.alias("target"))


def source_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """Choose how often each document enters a mix in which sources have set shares.

    Needs doc_id, text and source; others are ignored.  Returns one row per input
    row: key (hash of id and text), doc_id, size (words of the text, 0 for null),
    source_size, target (see ``source_targets``), copies, and taken (copies *
    size).

    A source whose target is r times its size gets floor(r) whole copies of each
    document for certain.  The rest is a Pareto order sample: documents are ranked
    by the odds of a random number divided by the odds of their inclusion, and
    enter in this order as long as that brings the source nearer to its target.
    Inclusion odds grow with the square root of a document's size.  Documents
    without words count as the smallest of their source.

    The random number comes from the key and ``seed``, so reruns agree and rows
    with equal id and text share a fate.  Ranks are cut into bins whose sums find
    the place where a source's sample ends, so no task sorts a whole source.  A
    source without a rest has only certain copies and is not ranked.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    slim = docs.select(row_key().alias("key"), F.col("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size"))
    slim = scratch.keep(slim, "words")
    targets = source_targets(slim, weights, share, most, scratch)
    roots = slim.groupBy(F.col("source").alias("named")).agg(F.try_divide(F.sum(F.pow("size", F.lit(1.5))), F.sum("size")).alias("root"))
    targets = scratch.keep(targets.join(roots, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(rate).cast("bigint"))
    targets = targets.withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
    units = slim.groupBy("source", "key", "size").agg(F.count("key").alias("rows")).withColumnRenamed("source", "own")
    units = units.join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    sampled = F.col("rest") > 0
    certain = units.where(~sampled).withColumn("copies", F.col("certain"))
    units = units.where(sampled)
    odds = lambda p: p / (1 - p)
    chance = F.col("rest") / F.greatest("source_size", F.lit(1)) * F.sqrt(F.greatest("size", F.lit(1))) / F.coalesce("root", F.lit(1.0))
    random = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    units = units.withColumn("rank", odds(random) / odds(F.least(F.greatest(chance, F.lit(1e-9)), F.lit(0.99))))
    units = units.withColumn("bin", F.floor(BINS * F.col("rank") / (1 + F.col("rank"))))
    units = scratch.keep(units, "units")

    mass = F.col("rows") * F.col("size")
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = units.groupBy("source", "bin").agg(F.sum(mass).alias("words")).withColumn("below", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    bins = bins.select(F.col("source").alias("named"), F.col("bin").alias("slot"), "below")
    units = units.join(bins, F.col("source").eqNullSafe(F.col("named")) & (F.col("bin") == F.col("slot")))
    inside = Window.partitionBy("source", "bin").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("below") + F.coalesce(F.sum(mass).over(inside), F.lit(0))
    units = units.withColumn("copies", F.col("certain") + F.when(before + mass / 2 < F.col("rest"), 1).otherwise(0))
    chosen = units.unionByName(certain, allowMissingColumns=True).select("key", "source_size", "target", "copies")
    return slim.join(chosen.dropDuplicates(["key"]), "key").select(
        "key", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def row_key() -> Column:
    """Hash of a document's id, source and text."""
    return F.xxhash64("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("\0")), F.coalesce(F.col("text").cast("string"), F.lit("")))


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The documents of the mix ``source_mix`` chooses, repeated by their copies.

    All columns stay as they are, whatever their names; nulls and repeated rows are
    treated as ``source_mix`` says.
    """
    chosen = source_mix(docs, **how).where("copies > 0").select("key", "copies").dropDuplicates(["key"])
    chosen = chosen.select(F.col("key").alias("mix_key"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("mix_copy"))
    return docs.join(chosen, row_key() == chosen["mix_key"]).select(*(docs[c] for c in docs.columns))
