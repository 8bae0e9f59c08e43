"""The fitted seven-step imputation, and the saved table that is cleaned once."""

import pytest
from pyspark.sql import functions as F

from surveyweave.operators.assemble import Household
from surveyweave.operators.impute import UnknownMethodError, impute, recovery_errors
from surveyweave.operators.imputer import TABLES, SurveyImputer, fit_imputer, imputation_log
from surveyweave.operators.profile import numeric_columns
from surveyweave.sources.sections import SurveySource


@pytest.fixture(scope="module")
def households(spark, data_root):
    return Household(SurveySource(spark, f"{data_root}/sf0.001")).full().checkpoint()


def test_other_rows_change_nothing_that_was_learned(spark, households, tmp_path):
    apart = F.pmod(F.xxhash64("household_id"), F.lit(4)) == 0
    train, test = households.where(~apart), households.where(apart)
    imputer = fit_imputer(train)
    imputer.save(str(tmp_path / "imputer"))
    shifted = test.withColumns({c: F.col(c) * 100 for c in ("head_age", "rooms", "hh_size")})
    known = SurveyImputer.load(spark, str(tmp_path / "imputer")).transform(train.unionByName(shifted, allowMissingColumns=True)).where(~apart)
    alone = imputer.transform(train)
    assert alone.exceptAll(known.select(alone.columns)).isEmpty() and known.count() == train.count()
    filled = imputer.transform(test)
    assert filled.agg(F.max(F.greatest(*[F.col(c).isNull() for c in numeric_columns(filled, ("cons_quint",))]))).first()[0] is False


def test_fitting_stores_what_was_learned_and_no_copy_of_the_rows(households, tmp_path):
    fit_imputer(households, str(tmp_path / "imputer"))
    assert sorted(p.name for p in (tmp_path / "imputer").iterdir()) == sorted(TABLES)


def test_household_table_reads_the_cover_records_once(spark, data_root):
    table = Household(SurveySource(spark, f"{data_root}/sf0.001")).full()
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "upload_ts" in line for line in plan.splitlines()) == 1


def test_log_counts_the_filled_cells(households):
    audited = fit_imputer(households).transform(households, audit=True).checkpoint()
    columns = numeric_columns(households, ("wave", "cons_quint"))
    gaps = households.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    log = imputation_log(audited).collect()
    filled = {c: sum(r.filled for r in log if r.column_name == c) for c in columns}
    assert filled == gaps
    for c in columns:
        last = max((r for r in log if r.column_name == c), key=lambda r: r.step, default=None)
        assert last is None or last.remaining == 0 and all(r.filled > 0 for r in log)


def test_hidden_cells_and_errors_by_method(spark, households):
    found = {(r.method, r.column_name): r for r in recovery_errors(households, ["head_age", "rooms"], ["mean", "median", "knn"], share=0.5).collect()}
    assert len(found) == 6
    for column in ("head_age", "rooms"):
        rows = [found[m, column] for m in ("mean", "median", "knn")]
        assert len({r.n_hidden for r in rows}) == 1 and rows[0].n_hidden > 150
        assert all(r.n_remaining == 0 and 0 < r.mae <= r.rmse for r in rows) and rows[1].mae <= 1.05 * rows[0].mae
    with pytest.raises(UnknownMethodError, match="guess"):
        impute(households, ["rooms"], "guess")


def test_sections_of_a_wave_and_missing_sections(spark, data_root, tmp_path):
    source = SurveySource(spark, f"{data_root}/sf0.001")
    assert {(r.wave) for r in source.of_wave(3)["hh_roster"].select("wave").distinct().collect()} == {3}
    source.consumption.write.parquet(str(tmp_path / "hh_consumption.parquet"))
    few = SurveySource(spark, str(tmp_path))
    assert few.roster.isEmpty() and few.roster.schema == source.roster.schema and not few.consumption.isEmpty()
