import struct

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyweave.operators import impute as im


def _frame(spark):
    rows = [("a", 1, "R1", 1.0, None), ("b", 1, "R1", 3.0, 2.0), ("c", 1, None, None, 4.0),
            ("d", 2, "R2", None, 6.0), ("e", 2, "R2", 8.0, None), ("f", 2, "R2", 10.0, 10.0)]
    return spark.createDataFrame(rows, "household_id string, wave int, region string, x double, y double")


def test_median_fill_is_idempotent_and_reusable(spark):
    df = _frame(spark)
    model = im.fit_fill(df, ["x", "y"], "median")
    once = model.transform(df)
    twice = model.transform(once)
    assert once.orderBy("household_id").collect() == twice.orderBy("household_id").collect()
    assert {r.x for r in once.collect()} == {1.0, 3.0, 5.5, 8.0, 10.0}


def test_hierarchical_median_fallback(spark):
    out = im.hierarchical_median_fill(_frame(spark), "x", [["wave", "region"], ["wave"], []])
    got = {r.household_id: r.x for r in out.collect()}
    assert got["c"] == 2.0 and got["d"] == 9.0


def test_flag_and_fill_schema_depends_on_data(spark):
    out = im.flag_and_fill(_frame(spark).withColumn("z", F.lit(1.0)), ["x", "z"])
    assert "x_was_missing" in out.columns and "z_was_missing" not in out.columns
    assert out.filter(F.col("x").isNull()).count() == 0


def test_iterative_fill_laws(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    pdf = pd.DataFrame({"household_id": [f"h{i}" for i in range(200)], "wave": 1, "a": a,
                        "b": 2 * a + rng.normal(0, 0.1, 200)})
    pdf.loc[::9, "b"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pd.notna(pdf), None),
                               "household_id string, wave int, a double, b double")
    out = im.iterative_fill(df, ["a", "b"], rounds=3, n_trees=10).toPandas().set_index("household_id")
    out = out.reindex(pdf.household_id)
    src = pdf.set_index("household_id")
    assert out.b.notna().all()
    known = src.b.notna()
    assert np.allclose(out.b[known], src.b[known])
    assert out.b.min() >= src.b.min() and out.b.max() <= src.b.max()


def test_interpolation_by_position(spark):
    df = spark.createDataFrame([("r", 1, None), ("r", 2, 0.2), ("r", 3, None), ("r", 4, 0.6), ("r", 5, None)],
                               "region string, wave int, raw double")
    got = [r.filled for r in im.interpolate_series(df, "region", "wave", "raw").orderBy("wave").collect()]
    assert got[0] is None and got[1:] == pytest.approx([0.2, 0.4, 0.6, 0.6])


def _sav(names, rows, compressed=True):
    """A tiny system file written by the test itself: numeric columns only."""
    head = b"$FL2" + b"test".ljust(60) + struct.pack("<iiiii", 2, len(names), 1 if compressed else 0, 0, len(rows))
    head += struct.pack("<d", 100.0) + b"".ljust(9 + 8 + 64 + 3)
    for n in names:
        head += struct.pack("<iiiiii", 2, 0, 0, 0, (5 << 16) | (8 << 8), (5 << 16) | (8 << 8)) + n.encode().ljust(8)
    head += struct.pack("<ii", 999, 0)
    if not compressed:
        return head + b"".join(struct.pack("<d", -1.7976931348623157e308 if v is None else v) for r in rows for v in r)
    codes, raws, body = [], [], b""
    for r in rows:
        for v in r:
            if v is None:
                codes.append(255)
            elif float(v).is_integer() and -100 < v <= 151:
                codes.append(int(v) + 100)
            else:
                codes.append(253)
                raws.append(struct.pack("<d", v))
            if len(codes) == 8:
                body += bytes(codes) + b"".join(raws)
                codes, raws = [], []
    codes.append(252)
    body += bytes(codes + [0] * (8 - len(codes))) + b"".join(raws)
    return head + body
