"""The survey's seven-step imputation as a fitted object: learned on some rows, saved, applied to any others."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .impute import COVERAGE_COLS, DONOR_COLS, FLAG_COLS, GROUP_MEDIAN_COLS, KEY, MODE_COLS, NEIGHBOUR_COLS, median_of
from .neighbours import knn_fill
from .profile import numeric_columns

GAP_WAVE, DONOR_WAVES = 2, (1, 3)
WEEKS = "hh_avg_weeks_worked"
NOT_FILLED = ("wave", "cons_quint")
TABLES = ("donors", "all_donors", "groups", "settlements", "all_settlements", "neighbours", "medians")
STEPS = range(1, 8)


def filled_by(column: str) -> str:
    return f"__step_{column}"


@dataclass
class SurveyImputer:
    """What the seven steps learned; each table lies below ``folder``.

    1 Questions that a wave did not ask count as 0.  2 So does what is left of the
    electricity and enterprise answers.  3 Wave 2 takes medians of waves 1 and 3, by
    region and settlement, then overall.  4 Medians by wave and region.  5 Most
    frequent dwelling codes by settlement, then overall.  6 Means of the most similar
    households.  7 Medians.  A column without any value to learn from keeps its gaps.
    """

    folder: str
    tables: dict[str, DataFrame]

    def transform(self, rows: DataFrame, audit: bool = False) -> DataFrame:
        """Fill the gaps of ``rows``, using nothing but what was learned; needs the columns it was fitted on.

        With ``audit``, a column per numeric one tells the step that filled the cell.
        """
        if audit:
            rows = rows.withColumns({filled_by(c): F.lit(None).cast("int") for c in numeric_columns(rows, NOT_FILLED)})
        for step in STEPS:
            rows = self.apply(step, rows, audit)
        return rows

    def apply(self, step: int, rows: DataFrame, audit: bool = False) -> DataFrame:
        have = lambda columns: [c for c in columns if c in rows.columns]
        gap, zero = F.col("wave") == GAP_WAVE, F.lit(0.0)
        if step in (1, 2):
            return put(rows, {c: zero for c in have(COVERAGE_COLS if step == 1 else FLAG_COLS)}, step, audit)
        if step == 3:
            rows = looked_up(looked_up(rows, self.tables["donors"], ["region", "settlement"]), self.tables["all_donors"], [])
            values = {c: F.when(gap, F.coalesce(f"__g_{c}", f"__o_{c}")) for c in have(DONOR_COLS)} | {c: F.when(gap, zero) for c in have([WEEKS])}
        elif step == 4:
            rows = looked_up(rows, self.tables["groups"], ["wave", "region"])
            values = {c: F.col(f"__g_{c}") for c in have(GROUP_MEDIAN_COLS)}
        elif step == 5:
            rows = looked_up(looked_up(rows, self.tables["settlements"], ["settlement"], null_is_group=True), self.tables["all_settlements"], [])
            values = {c: F.coalesce(f"__g_{c}", f"__o_{c}") for c in have(MODE_COLS)}
        elif step == 6:
            columns = have(NEIGHBOUR_COLS)
            lacking = reduce(Column.__or__, [F.col(c).isNull() for c in columns])
            found = knn_fill(rows.select(*KEY, *columns).where(lacking), columns, k=5, donors=self.tables["neighbours"])
            # whole rows are wide: only those with gaps travel to meet their values
            met = rows.where(lacking).join(found.select(*KEY, *[F.col(c).alias(f"__g_{c}") for c in columns]), KEY, "left")
            rows = met.unionByName(rows.where(~lacking).withColumns({f"__g_{c}": F.lit(None).cast("double") for c in columns}))
            values = {c: F.col(f"__g_{c}") for c in columns}
        else:
            rows = looked_up(rows, self.tables["medians"], [])
            values = {c: F.col(f"__o_{c}") for c in have(self.tables["medians"].columns)}
        filled = put(rows, values, step, audit)
        return filled.drop(*[c for c in filled.columns if c.startswith(("__g_", "__o_"))])

    def save(self, folder: str) -> None:
        """Copy the learned tables to ``folder``."""
        for name, table in self.tables.items():
            table.write.mode("errorifexists").parquet(f"{folder}/{name}")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> SurveyImputer:
        return SurveyImputer(folder, {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES})


def put(rows: DataFrame, values: dict[str, Column], step: int, audit: bool) -> DataFrame:
    """Fill the nulls of each column with its value."""
    new = {c: F.coalesce(F.col(c).cast("double"), value.cast("double")) for c, value in values.items()}
    if audit:
        new |= {filled_by(c): F.when(F.col(c).isNull() & value.isNotNull(), step).otherwise(F.col(filled_by(c))) for c, value in values.items()}
    return rows.withColumns(new)


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], null_is_group: bool = False) -> DataFrame:
    """Add the learned values of each row's group as ``__g_<column>``, or of all rows as ``__o_<column>``."""
    others = [c for c in table.columns if c not in keys]
    if not keys:
        return rows.crossJoin(F.broadcast(table.select(*[F.col(c).alias(f"__o_{c}") for c in others])))
    found = table.select(*[F.col(k).alias(f"__g___{k}") for k in keys], *[F.col(c).alias(f"__g_{c}") for c in others])
    same = [F.col(k).eqNullSafe(F.col(f"__g___{k}")) if null_is_group else F.col(k) == F.col(f"__g___{k}") for k in keys]
    return rows.join(found, reduce(Column.__and__, same), "left")


def fit_imputer(rows: DataFrame, folder: str | None = None) -> SurveyImputer:
    """Learn the seven steps from ``rows`` (the household table or part of it), each on what the earlier ones left.

    ``rows`` are read once for each step, so they should be stored.  Every step writes what it learned below ``folder``, by default a fresh one in the
    shared folder, so nothing is computed twice and a lost executor costs one step.
    """
    spark, folder = rows.sparkSession, folder or run_dir(spark=rows.sparkSession, job="imputer")
    imputer = SurveyImputer(folder, {})
    have = lambda columns: [c for c in columns if c in rows.columns]

    def learn(name: str, table: DataFrame) -> None:
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
        imputer.tables[name] = spark.read.parquet(f"{folder}/{name}")

    medians = lambda columns: [median_of(c).alias(c) for c in columns] or [F.lit(None).cast("double").alias("nothing")]
    now = imputer.apply(2, imputer.apply(1, rows))
    donors = now.where(F.col("wave").isin(*DONOR_WAVES))
    learn("donors", donors.where("region IS NOT NULL AND settlement IS NOT NULL").groupBy("region", "settlement").agg(*medians(have(DONOR_COLS))))
    learn("all_donors", donors.agg(*medians(have(DONOR_COLS))))
    now = imputer.apply(3, now)
    learn("groups", now.where("region IS NOT NULL").groupBy("wave", "region").agg(*medians(have(GROUP_MEDIAN_COLS))))
    now = imputer.apply(4, now)
    modes = [F.mode(F.col(c), True).cast("double").alias(c) for c in have(MODE_COLS)] or medians([])
    learn("settlements", now.groupBy("settlement").agg(*modes))
    learn("all_settlements", now.agg(*modes))
    now = imputer.apply(5, now)
    learn("neighbours", now.select(*KEY, *have(NEIGHBOUR_COLS)))
    # similar households fill only columns that then have no gaps left for the medians
    learn("medians", now.agg(*medians(numeric_columns(rows, NOT_FILLED))))
    return imputer


def imputation_log(audited: DataFrame) -> DataFrame:
    """Cells that each step filled and left, from the rows of ``transform(audit=True)``.

    One row per (step, column_name) that filled a null: filled, and remaining (nulls
    left in the column; for step 3 in wave 2, the only one it fills).
    """
    columns = [c for c in audited.columns if filled_by(c) in audited.columns]
    step = lambda c: F.coalesce(F.col(filled_by(c)), F.when(F.col(c).isNull(), len(STEPS) + 1))
    cells = F.filter(F.array(*[F.struct(F.lit(c).alias("column_name"), step(c).alias("by")) for c in columns]), lambda x: x["by"].isNotNull())
    counts = audited.select((F.col("wave") == GAP_WAVE).alias("gap"), F.inline(cells)).groupBy("column_name", "by", "gap").agg(F.count(F.lit(1)).alias("n"))
    # from here on a few rows per column
    steps = counts.crossJoin(F.broadcast(audited.sparkSession.range(1, len(STEPS) + 1).select(F.col("id").cast("int").alias("step"))))
    left = (F.col("by") > F.col("step")) & (F.col("gap") | (F.col("step") != 3))
    amount = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return steps.groupBy("step", "column_name").agg(amount(F.col("by") == F.col("step")).alias("filled"), amount(left).alias("remaining")).where("filled > 0")
