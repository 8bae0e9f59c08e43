import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from surveyweave.functions.columns import clip, code_flag, row_mean, text_flag
from surveyweave.functions.distributions import chi2_sf, normal_sf, t_two_sided
from surveyweave.functions.frames import cut_lineage
from surveyweave.operators.leakage import LeakageError, assert_no_leakage, column_reason


def test_text_and_code_flags(spark):
    df = spark.createDataFrame([(" 1. YES", 1), ("2. NO", 2), (None, None), ("10. Non-relative", 10)], "t string, c int")
    rows = df.select(text_flag("t").alias("t"), code_flag("c").alias("c")).collect()
    assert [(r.t, r.c) for r in rows] == [(1.0, 1.0), (0.0, 0.0), (None, None), (1.0, 0.0)]


def test_clip_keeps_null_and_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(0.5, None, 2.0), (None, None, None), (12.0, 4.0, None)], "a double, b double, c double")
    rows = df.select(clip(F.col("a"), 1, 10).alias("x"),
                     row_mean([F.col("a"), F.col("b"), F.col("c")]).alias("m")).collect()
    assert [r.x for r in rows] == [1.0, None, 10.0]
    assert rows[0].m == pytest.approx(1.25) and rows[1].m is None and rows[2].m == pytest.approx(8.0)


def test_tail_probabilities():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(9.487729036781154, 4) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, abs=1e-9)
    assert normal_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-12)
    assert math.isnan(chi2_sf(1.0, 0))


def test_leakage_guard():
    assert column_reason("total_cons_ann") == "leak"
    assert column_reason("NOM_TOTCONS_AEQ") == "leak"
    assert column_reason("cons_quint") == "target"
    assert column_reason("ea_id") == "identifier"
    assert column_reason("hh_size") == "ok"
    with pytest.raises(LeakageError):
        assert_no_leakage(["hh_size", "nom_totcons_aeq"])
    with pytest.raises(LeakageError):
        assert_no_leakage(["cons_quint"])


def test_a_lineage_cut_takes_less_disk_than_its_rows_in_memory(spark):
    wide = spark.range(20_000).select("id", *[(F.col("id") % (i + 2)).cast("double").alias(f"answer {i}") for i in range(40)])
    cut = cut_lineage(wide)
    files = [Path(f.removeprefix("file://")) for f in cut.inputFiles()]
    assert cut.columns == wide.columns and cut.exceptAll(wide).isEmpty() and cut.count() == 20_000
    assert 0 < sum(f.stat().st_size for f in files) < 20_000 * 41 * 8 / 4
