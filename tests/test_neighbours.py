import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from surveyweave.operators.neighbours import knn_fill, knn_join, nearest_in_cells


def test_knn_join_matches_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 6, size=(400, 3)).astype(float)  # many exact ties and duplicate vectors
    grp = rng.integers(0, 2, 400)
    pdf = pd.DataFrame({"g": grp, "id": np.arange(400), "v": list(pts)})
    df = spark.createDataFrame(pdf, "g long, id long, v array<double>")
    q = df.filter(F.col("id") % 7 == 0)
    got = knn_join(q, df, 4, ["id"], ["id"], "v", by=["g"], exclude_self=True).toPandas()
    for qid in q.select("id").toPandas().id:
        same = pdf[(pdf.g == pdf.g[qid]) & (pdf.id != qid)]
        d = np.sqrt(((np.vstack(same.v) - pts[qid]) ** 2).sum(1))
        order = sorted(zip(d, same.id))[:4]
        mine = got[got.id == qid].sort_values("rank")
        assert list(mine.nb_id) == [i for _, i in order]
        assert np.allclose(mine.dist, [x for x, _ in order])


def test_knn_fill_nan_euclidean(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(120, 3)).round(1)
    X[rng.random((120, 3)) < 0.2] = np.nan
    pdf = pd.DataFrame(X, columns=["a", "b", "c"])
    pdf["household_id"] = [f"h{i:03d}" for i in range(120)]
    pdf["wave"] = 1
    df = spark.createDataFrame(pdf.astype(object).where(pd.notna(pdf), None),
                               "a double, b double, c double, household_id string, wave int")
    got = knn_fill(df, ["a", "b", "c"], k=3).toPandas().sort_values("household_id").reset_index(drop=True)
    M = ~np.isnan(X)
    exp = X.copy()
    for i in range(120):
        both = M & M[i]
        m = both.sum(1)
        dist = np.where(m > 0, 3 / np.maximum(m, 1) * np.where(both, (X - np.nan_to_num(X[i])) ** 2, 0).sum(1), np.inf)
        for c in np.where(~M[i])[0]:
            idx = [j for j in range(120) if M[j, c] and m[j] > 0]
            idx = sorted(idx, key=lambda j: (dist[j], j))[:3]
            exp[i, c] = X[idx, c].mean() if idx else np.nanmean(X[:, c])
    assert np.allclose(got[["a", "b", "c"]].to_numpy(dtype=float), exp)


def test_knn_join_exact_in_many_dimensions(spark):
    """Vectors longer than eight use principal-direction cells; results stay exact."""
    rng = np.random.default_rng(9)
    pts = rng.normal(size=(300, 12)).round(1)
    pts[:20] = pts[0]  # a block of identical vectors
    pdf = pd.DataFrame({"id": np.arange(300), "v": list(pts)})
    df = spark.createDataFrame(pdf, "id long, v array<double>")
    q = df.filter(F.col("id") < 40)
    got = knn_join(q, df, 5, ["id"], ["id"], "v", exclude_self=True).toPandas()
    for qid in range(40):
        d = np.sqrt(((pts - pts[qid]) ** 2).sum(1))
        best = sorted(d[i] for i in range(300) if i != qid)[:5]
        mine = got[got.id == qid].sort_values("rank")
        # Exact ties may order differently in the last bit of the sum; the k distances must agree.
        assert np.allclose(sorted(mine.dist), best, atol=1e-9)
        assert all(np.isclose(d[int(i)], x, atol=1e-9) for i, x in zip(mine.nb_id, mine.dist))


def test_nearest_in_cells_visits_every_cell_that_can_hold_a_neighbour(spark):
    rng = np.random.default_rng(3)
    pts = np.column_stack([rng.integers(0, 9, 3000), rng.exponential(3, 3000).round(1)]).astype(float)
    pts[:900] = pts[0]  # equal vectors: only the smallest keys count
    pdf = pd.DataFrame({"id": np.arange(3000), "group": 1, "v": list(pts)})
    df = spark.createDataFrame(pdf, "id long, group long, v array<double>")
    found = nearest_in_cells(df.where("id % 10 = 0"), df.withColumn("also", F.col("id") + 1), 4, ["id"], ["also"], cell=300)
    got = found.toPandas()
    assert len(got) < 8 * 1200  # few cells answer, however dense the points
    got = got.sort_values(["id", "dist2", "nb_id"]).groupby("id").head(4)
    assert got.also.eq(got.nb_id + 1).all() and len(got) == 1200
    for i, part in got.groupby("id"):
        square = (pts[:, 0] - pts[i, 0]) ** 2 + (pts[:, 1] - pts[i, 1]) ** 2
        assert list(part.nb_id) == list(np.lexsort((np.arange(3000), square))[:4])
