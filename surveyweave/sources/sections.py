"""Declared schemas of the raw questionnaire sections and their readers.

Every section is stored with all waves stacked; a column that a wave did not
ask is NULL there.  Reading with a declared schema avoids schema inference and
keeps projection/filter push-down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SECTION_SCHEMAS: dict[str, T.StructType] = {
    "hh_consumption": _schema(
        ("household_id", S), ("wave", I), ("saq01", S), ("rural", I), ("saq14", S), ("ea_id", S),
        ("hh_size", D), ("adulteq", D), ("pw", D), ("pw_w3", D), ("pw_w4", D), ("pw_w5", D),
        ("cons_quint", I), ("total_cons_ann", D), ("nom_totcons_aeq", D), ("household_id_w1", S),
        ("interview_ts", TS), ("upload_ts", TS)),
    "hh_roster": _schema(
        ("household_id", S), ("wave", I), ("individual_id", S), ("ea_id", S), ("hh_s1q02", I),
        ("hh_s1q03", I), ("hh_s1q04_a", D), ("hh_s1q04", D), ("hh_s1q04a", D), ("hh_s1q07", I),
        ("s1q01", S), ("s1q02", S), ("s1q03a", D), ("s1q07", S)),
    "hh_labour": _schema(
        ("household_id", S), ("wave", I), ("individual_id", S), ("ea_id", S), ("hh_s3q18", I),
        ("hh_s3q21_a", D), ("hh_s3q21", D), ("s3q14", S), ("s3q18", D)),
    "hh_enterprise": _schema(
        ("household_id", S), ("wave", I), ("ea_id", S), ("hh_s7q01", I),
        *[(f"hh_s7q02_{x}", D) for x in "abcdefgh"]),
    "hh_housing": _schema(
        ("household_id", S), ("wave", I), ("ea_id", S), ("hh_s9q02_a", D), ("hh_s9q04", D),
        ("hh_s9q05", D), ("hh_s9q06", D), ("hh_s9q07", D), ("hh_s9q08", D), ("hh_s9q10", D),
        ("hh_s9q11", D), ("hh_s9q13", D), ("hh_s9q15", I), ("hh_s9q16", I), ("hh_s9q16_a", I),
        ("hh_s9q17", I), ("s8q02a", D), ("s8q03a", D), ("s8q04", D), ("s8q06", S)),
    "hh_shocks": _schema(
        ("household_id", S), ("wave", I), ("ea_id", S), ("hh_s8q00", I), ("hh_s8q01", I),
        ("shock_type", S), ("s9q01", S), ("shock_other", S)),
    "region_codes": _schema(
        ("region_code", I), ("region_name", S), ("is_capital", I), ("is_remote", I),
        ("conflict_from_wave", I)),
}

SECTIONS = ["hh_consumption", "hh_roster", "hh_labour", "hh_enterprise", "hh_housing", "hh_shocks"]


def read_section(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one section table (``<data_dir>/<name>.parquet``) with its declared schema.

    A section that was never delivered has no rows; the cover records must exist.
    """
    try:
        return spark.read.schema(SECTION_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or name == "hh_consumption":
            raise
        return spark.createDataFrame([], SECTION_SCHEMAS[name])


class SurveySource:
    """Lazy access to the raw section tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_section(self.spark, self.data_dir, name)

    def of_wave(self, wave: int) -> dict[str, DataFrame]:
        """All sections of one wave, by name."""
        return {name: self.table(name).where(F.col("wave") == wave) for name in SECTIONS}

    def stored(self, name: str) -> DataFrame:
        """A section with the columns its files really have, for reports on them."""
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    consumption = property(lambda self: self.table("hh_consumption"))
    roster = property(lambda self: self.table("hh_roster"))
    labour = property(lambda self: self.table("hh_labour"))
    enterprise = property(lambda self: self.table("hh_enterprise"))
    housing = property(lambda self: self.table("hh_housing"))
    shocks = property(lambda self: self.table("hh_shocks"))
    region_codes = property(lambda self: self.table("region_codes"))
