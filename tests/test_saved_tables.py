"""The saved household table, CSV deliveries, ROC points and streams over tables stored as folders."""

import pytest
from pyspark.sql import functions as F

from surveyweave.operators.evaluate import roc_points
from surveyweave.operators.validate import orphan_keys, violation_report
from surveyweave.plans import panel, reports
from surveyweave.sources.csv_sections import NoSectionFileError, stack_csv_section
from surveyweave.sources.household_table import NoSavedTableError, read_household_table, save_household_table


def test_saved_table_changes_only_where_rows_do(spark, tmp_path):
    folder = f"{tmp_path}/table"
    with pytest.raises(NoSavedTableError):
        read_household_table(spark, folder)
    rows = [("a", 1, 1.0), ("b", 1, None), ("a", 2, 3.0)]
    kind = "household_id string, wave int, rooms double"
    table = spark.createDataFrame(rows, kind)
    assert save_household_table(table, folder) == [1, 2]
    assert save_household_table(table.repartition(3), folder) == []
    assert save_household_table(spark.createDataFrame([*rows[:2], ("a", 2, 4.0)], kind), folder) == [2]
    assert sorted(map(tuple, read_household_table(spark, folder).collect()), key=str) == [("a", 1, 1.0), ("a", 2, 4.0), ("b", 1, None)]
    assert read_household_table(spark, folder, 2).count() == 1


def test_snapshot_in_two_runs_equals_one(spark, data_root):
    data = f"{data_root}/sf0.001"
    twice, once = panel.household_table_snapshot(spark, data), panel.saved_household_table(spark, data)
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes])
    assert twice.columns == once.columns and twice.count() == once.count() == once.select("household_id", "wave").distinct().count()
    assert rounded(twice).exceptAll(rounded(once)).isEmpty()


def test_preview_order_and_unknown_column(spark, data_root):
    data = f"{data_root}/odd"
    few, more = (panel.household_preview(spark, data, n=n).collect() for n in (5, 20))
    assert more[:5] == few and [(r.wave, r.household_id) for r in more] == sorted((r.wave, r.household_id) for r in more)
    with pytest.raises(ValueError, match="no_such_column"):
        panel.household_preview(spark, data, columns=("household_id", "no_such_column"))


def test_missing_report_is_ordered_and_adds_up(spark, data_root):
    rows = panel.cumulative_missing_report(spark, f"{data_root}/sf0.001").collect()
    assert [(-r.pct_missing, r.column_name) for r in rows] == sorted((-r.pct_missing, r.column_name) for r in rows)
    assert rows[-1].cumulative_pct == pytest.approx(sum(r.pct_missing for r in rows))


def test_csv_waves_stack_by_name(spark, tmp_path):
    # made-up deliveries with reordered and missing columns
    (tmp_path / "hh_shocks_w1.csv").write_text('wave,household_id,hh_s8q00\n1,"001",106\n1," 2, ""x""\n é",\n', encoding="utf-8")
    (tmp_path / "hh_shocks_w4.csv").write_text('household_id,shock_type,wave\n7,Drought,4\n7,Drought,4\n', encoding="utf-8")
    rows = stack_csv_section(spark, str(tmp_path), "hh_shocks").select("household_id", "wave", "hh_s8q00", "shock_type").collect()
    assert sorted(map(tuple, rows)) == [(' 2, "x"\n é', 1, None, None), ("001", 1, 106, None), ("7", 4, None, "Drought"), ("7", 4, None, "Drought")]
    with pytest.raises(NoSectionFileError):
        stack_csv_section(spark, str(tmp_path), "hh_roster")


def test_roc_points_equal_direct_counts(spark):
    scores = [(1 + i % 2, 1, [0.1, 0.4, 0.4, 0.8, 0.9][i % 5]) for i in range(23)]
    got = roc_points(spark.createDataFrame([*scores, (1, 2, 0.5)], "y int, class int, score double"), "y", "score").orderBy(F.desc("threshold")).collect()
    hits, others = [s for y, _, s in scores if y == 1], [s for y, _, s in scores if y != 1]
    assert [(r["class"], r.threshold, r.n_predicted) for r in got] == [(1, t, sum(s >= t for _, _, s in scores)) for t in (0.9, 0.8, 0.4, 0.1)]
    for r in got:
        assert r.tpr == pytest.approx(sum(s >= r.threshold for s in hits) / len(hits))
        assert r.fpr == pytest.approx(sum(s >= r.threshold for s in others) / len(others))


def test_orphans_are_found_by_their_keys_alone(spark):
    rows = lambda *keys: spark.createDataFrame(keys, "household_id string, wave int")
    cover = rows(("a", 1), ("b", 2)).withColumns({"cons_quint": F.lit(1), "hh_size": F.lit(4.0)})
    sections = {"hh_consumption": cover, "hh_enterprise": rows((" a ", 1), ("a", 2), ("a", 2), (None, 1), ("b", None))}
    found = [tuple(r) for r in orphan_keys(sections)["hh_enterprise"].collect()]
    assert sorted(found, key=str) == sorted([("a", 2), (None, 1), ("b", None)], key=str)
    orphans = violation_report(sections).where("rule = 'orphan'").agg(F.sum("n_rows")).first()[0]
    assert orphans == 4


def test_distinct_counts_within_two_percent(spark, data_root):
    got = reports.approx_distinct_profile(spark, f"{data_root}/sf0.001").where("table_name = 'hh_roster'").collect()
    table = spark.read.parquet(f"{data_root}/sf0.001/hh_roster.parquet")
    exact = table.agg(*[F.count_distinct(c).alias(c) for c in table.columns]).first()
    assert {r.column_name for r in got} == set(table.columns)
    assert all(r.n_distinct == pytest.approx(exact[r.column_name], rel=0.02) for r in got)
