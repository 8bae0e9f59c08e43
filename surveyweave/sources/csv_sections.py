"""Questionnaire sections delivered as CSV, one file (or folder of part files) per section and wave."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sections import SECTION_SCHEMAS, SECTIONS

WAVES = (1, 2, 3, 4, 5)
# quotes are doubled inside quoted text; line breaks may stand in it
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True}


class NoSectionFileError(FileNotFoundError):
    """A delivery holds no file of a section."""


def read_csv_wave(spark: SparkSession, path: str, section: str) -> DataFrame | None:
    """One file in the section's declared columns and types, matched by name; None if there is no file.

    Columns that the file lacks are null, and so are empty fields.
    """
    try:
        raw = spark.read.options(**CSV_FORMAT).csv(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    cell = lambda f: F.nullif(F.col(f"`{f.name}`"), F.lit("")) if f.name in raw.columns else F.lit(None)
    return raw.select(*[cell(f).cast(f.dataType).alias(f.name) for f in SECTION_SCHEMAS[section].fields])


def stack_csv_section(spark: SparkSession, folder: str, section: str, waves: tuple[int, ...] = WAVES) -> DataFrame:
    """All waves of ``<folder>/<section>_w<wave>.csv`` in one table; wave 2, which links the panel, always included."""
    files = [read_csv_wave(spark, f"{folder}/{section}_w{w}.csv", section) for w in sorted({*waves, 2})]
    found = [df for df in files if df is not None]
    if not found:
        raise NoSectionFileError(f"no file of {section} in {folder}")
    return reduce(DataFrame.unionByName, found)


def ingest_csv_sections(spark: SparkSession, folder: str, out: str, waves: tuple[int, ...] = WAVES) -> None:
    """Write every section of a delivery as ``<out>/<section>.parquet``, the form that all jobs read."""
    for section in SECTIONS:
        stack_csv_section(spark, folder, section, waves).write.parquet(f"{out}/{section}.parquet")
