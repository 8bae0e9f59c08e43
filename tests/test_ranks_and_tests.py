import numpy as np
import pandas as pd
import pytest

from surveyweave.operators.evaluate import auc_one_vs_rest
from surveyweave.operators.ranks import average_ranks


def _frame(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"v": rng.integers(0, 20, n).astype(float), "g": rng.integers(1, 4, n)})
    return pdf, spark.createDataFrame(pdf)


def test_average_ranks_match_pandas(spark):
    pdf, df = _frame(spark)
    got = average_ranks(df, "v", "g").select("v", "avg_rank").distinct().toPandas().set_index("v")["avg_rank"]
    exp = pdf.assign(r=pdf["v"].rank(method="average")).groupby("v")["r"].first()
    assert np.allclose(got.sort_index().to_numpy(), exp.sort_index().to_numpy())


def test_auc_equals_pairwise_probability(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"y": rng.integers(1, 3, 200), "s": rng.integers(0, 6, 200).astype(float)})
    pdf["class"] = 1
    got = auc_one_vs_rest(spark.createDataFrame(pdf), "y", "s", "class").first().auc
    pos, neg = pdf.s[pdf.y == 1].to_numpy(), pdf.s[pdf.y != 1].to_numpy()
    exp = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert got == pytest.approx(exp)
