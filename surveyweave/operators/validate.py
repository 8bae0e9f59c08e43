"""Structural checks of raw section rows, and quarantine of the rows that fail them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import bounded_broadcast, cut_lineage

WAVES = (1, 2, 3, 4, 5)


def _row_key(section: str) -> Column:
    base = F.concat(F.trim("household_id"), F.lit("|"), F.col("wave").cast("string"))
    if section in ("hh_roster", "hh_labour"):
        return F.concat(base, F.lit("|"), F.col("individual_id"))
    if section == "hh_shocks":
        return F.concat(base, F.lit("|"), F.coalesce(F.col("hh_s8q00").cast("string"), F.upper(F.trim("shock_type")), F.lit("")))
    return base


def _out_of(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def flag_rules(section: str, df: DataFrame, orphans: DataFrame | None) -> DataFrame:
    """Add ``__rules`` (array of violated rule names) to every row of one section; ``orphans`` comes from :func:`orphan_keys`."""
    rules = [F.when(F.coalesce(F.trim("household_id"), F.lit("")) == "", F.lit("blank_id")),
             F.when(~F.coalesce(F.col("wave").isin(*WAVES), F.lit(False)), F.lit("bad_wave"))]
    out = df
    if section == "hh_enterprise":
        rules.append(F.when(F.col("wave").isin(4, 5), F.lit("enterprise_wave")))
    if section == "hh_consumption":
        rules.append(F.when(_out_of("cons_quint", 1, 5), F.lit("bad_target")))
        rules.append(F.when(F.col("hh_size").isNotNull() & (F.col("hh_size") < 1), F.lit("bad_size")))
    if section == "hh_housing":
        rules.append(F.when(_out_of("hh_s9q02_a", 1, 30) | _out_of("s8q02a", 1, 30), F.lit("bad_rooms")))
    if orphans is not None:
        k = orphans.select(F.col("household_id").alias("__ck"), F.col("wave").alias("__cw"), F.lit(True).alias("__orphan"))
        out = out.join(k, F.trim(out["household_id"]).eqNullSafe(k["__ck"]) & out["wave"].eqNullSafe(k["__cw"]), "left") \
            .drop("__ck", "__cw")
        rules.append(F.when(F.col("__orphan"), F.lit("orphan")))
    out = out.withColumn("__rules", F.filter(F.array(*rules), lambda r: r.isNotNull()))
    return out.drop("__orphan")


def keys_of(section: DataFrame) -> DataFrame:
    """Distinct trimmed (household_id, wave) of a section's rows."""
    return section.select(F.trim("household_id").alias("household_id"), "wave").distinct()


def orphan_keys(sections: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For every section but the cover: the (household_id, wave) of its rows that no cover submission has.

    Only keys travel for this.  They are written once; as few rows are orphans, the
    sections' own rows then meet them without being shuffled.
    """
    if "hh_consumption" not in sections:
        return {}
    cover = keys_of(sections["hh_consumption"])
    missing = {name: keys_of(df).join(cover, ["household_id", "wave"], "left_anti") for name, df in sections.items() if name != "hh_consumption"}
    return {name: bounded_broadcast(cut_lineage(keys, "orphans")) for name, keys in missing.items()}


def violation_report(sections: dict[str, DataFrame], orphans: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per (section, row_key, rule) with the number of offending input rows."""
    orphans = orphan_keys(sections) if orphans is None else orphans
    parts = []
    for name, df in sections.items():
        flagged = flag_rules(name, df, orphans.get(name))
        parts.append(flagged.select(F.lit(name).alias("section"), _row_key(name).alias("row_key"),
                                    F.explode("__rules").alias("rule")))
    allv = reduce(DataFrame.unionByName, parts)
    return allv.groupBy("section", "row_key", "rule").agg(F.count(F.lit(1)).alias("n_rows"))


def split_valid(name: str, df: DataFrame, orphans: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their rule list)."""
    flagged = flag_rules(name, df, orphans)
    valid = flagged.filter(F.size("__rules") == 0).select(*df.columns)
    bad = flagged.filter(F.size("__rules") > 0).withColumnRenamed("__rules", "violations")
    return valid, bad
