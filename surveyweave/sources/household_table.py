"""The saved household table: one version per wave, rewritten only where its rows changed.

``<folder>/rows/version=N/wave=W`` holds the rows of one save.  ``<folder>/log``
lists which version of each wave is current, with a digest of its rows and its
state (``assembled`` or ``cleaned``); it is written last, so a save that fails half-way leaves the earlier table as it was.
A wave is the unit of change because housing scores are normalised within it:
one new submission can alter any row of its wave, and none of another.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import cut_lineage

LOG = "wave int, version int, rows bigint, digest decimal(38,0), state string"
ASSEMBLED, CLEANED = "assembled", "cleaned"


class NoSavedTableError(FileNotFoundError):
    """No household table has been saved in the folder yet."""


def current_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """Current version, row count, digest and state of each wave; None if nothing was ever saved."""
    try:
        log = spark.read.schema(LOG).parquet(f"{folder}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = F.max_by(F.struct("version", "rows", "digest", "state"), "version")
    return log.groupBy("wave").agg(latest.alias("now")).select("wave", "now.*")


def row_digest(table: DataFrame):
    """Sum of row hashes: equal for equal rows in any order; doubles count to nine decimals, as sums may differ beyond."""
    kinds = dict(table.dtypes)
    cells = [F.round(c, 9) if kinds[c] == "double" else F.col(c) for c in sorted(table.columns)]
    # xxhash64 skips nulls, so the null pattern and the column names are hashed too
    gaps = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in sorted(table.columns)])
    return F.sum(F.xxhash64(F.lit(",".join(sorted(table.columns))), gaps, *cells).cast("decimal(38,0)"))


def save_household_table(table: DataFrame, folder: str, state: str = ASSEMBLED) -> list[int]:
    """Make ``table`` the saved state of its waves; return the waves whose rows changed.

    Only these are written.  Waves that ``table`` lacks keep their saved rows.
    Expects one writer at a time.
    """
    spark, table = table.sparkSession, cut_lineage(table)
    old = current_versions(spark, folder)
    new = table.groupBy("wave").agg(F.count("wave").alias("rows"), row_digest(table).alias("digest"))
    if old is not None:
        new = new.join(old.select("wave", "rows", "digest"), ["wave", "rows", "digest"], "left_anti")
    changed = new.collect()  # one row per wave
    if not changed:
        return []
    version = 1 if old is None else old.agg(F.max("version")).first()[0] + 1
    while _exists(spark, f"{folder}/rows/version={version}"):  # of a save that didn't finish
        version += 1
    table.where(F.col("wave").isin([r.wave for r in changed])).write.partitionBy("wave").parquet(f"{folder}/rows/version={version}")
    spark.createDataFrame([(r.wave, version, r.rows, r.digest, state) for r in changed], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return sorted(r.wave for r in changed)


def is_clean(spark: SparkSession, folder: str) -> bool:
    """Whether every wave of the saved table is a cleaned one."""
    versions = current_versions(spark, folder)
    return versions is not None and versions.where(~F.col("state").eqNullSafe(CLEANED)).isEmpty()


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_household_table(spark: SparkSession, folder: str, wave: int | None = None) -> DataFrame:
    """The saved table, or one wave of it; an error if none was saved."""
    versions = current_versions(spark, folder)
    if versions is None:
        raise NoSavedTableError(f"no household table saved in {folder}")
    parts = [(r.version, r.wave) for r in versions.orderBy("wave").collect() if wave in (None, r.wave)]
    if not parts:
        raise NoSavedTableError(f"wave {wave} was never saved in {folder}")
    reader = spark.read.option("basePath", f"{folder}/rows")
    df = reader.parquet(*[f"{folder}/rows/version={v}/wave={w}" for v, w in parts])
    others = [c for c in df.columns if c not in ("household_id", "wave", "version")]
    return df.select("household_id", "wave", *others)
