"""Exact nearest-neighbour search as Spark joins, without comparing all pairs.

Every vector is described by a few projections: its dot products with the
unit directions along which its group spreads most (leading principal axes).  Points are bucketed into cells of
width ``w`` on those projections; a query is compared only with points in
its own and the adjacent cells.  A projection never exceeds the distance
(|u·x − u·y| ≤ ‖x − y‖ for a unit vector u), so a point outside those cells is farther than ``w``
from the query, and once a query has ``k`` candidates within ``w`` its k
nearest are final.  Unresolved queries are retried with a doubled width,
until the width spans the whole group (then all points are candidates).
Work per query tracks the local density instead of the table size.

Identical point vectors are first reduced to the ``k`` smallest keys each
(salted two-stage, so a hot duplicate does not land in one task).
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import cut_lineage, write_snapshot


def _sqdist(a: Column, b: Column) -> Column:
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)


def _dist(a: Column, b: Column) -> Column:
    return F.sqrt(_sqdist(a, b))


def dedupe_vectors(points: DataFrame, vec: str, pkey: list[str], by: list[str], k: int,
                   salts: int = 64) -> DataFrame:
    """Keep the k smallest keys of every identical vector (within ``by``), in two salted stages."""
    salt = F.abs(F.xxhash64(*pkey)) % salts
    order = [F.col(c) for c in pkey]
    w1 = Window.partitionBy(*by, vec, "__salt").orderBy(*order)
    s1 = points.withColumn("__salt", salt).withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k)
    w2 = Window.partitionBy(*by, vec).orderBy(*order)
    return s1.withColumn("__r", F.row_number().over(w2)).filter(F.col("__r") <= k).drop("__salt", "__r")


# Up to this vector length raw coordinates are used as axes; beyond it, principal directions.
COORDINATE_AXES_MAX_DIM = 8


def group_coordinate_axes(points: DataFrame, vec: str, by: list[str], n_axes: int = 3) -> DataFrame:
    """Per ``by`` group: unit vectors of the ``n_axes`` coordinates with the largest variance.

    Best for short vectors: a grid on the raw coordinates follows discrete
    values (counts, codes) exactly.
    """
    long = points.select(*by, F.posexplode(vec).alias("__j", "__x"))
    var = long.groupBy(*by, "__j").agg(F.var_pop("__x").alias("__var"), F.max("__j").alias("__dim"))
    top = var.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("__var")).alias("nv"), "__j"))).alias("__s"),
        (F.max("__dim") + 1).alias("__d"))
    idx = F.slice(F.transform("__s", lambda t: t["__j"]), 1, n_axes)
    onehot = F.transform(idx, lambda j: F.transform(F.sequence(F.lit(0), F.col("__d") - 1),
                                                    lambda i: F.when(i == j, 1.0).otherwise(0.0)))
    return top.select(*by, onehot.alias("__axes"))


def group_axes(points: DataFrame, vec: str, by: list[str], n_axes: int = 3) -> DataFrame:
    """Per ``by`` group: the ``n_axes`` leading principal directions (unit vectors) of its points.

    Projection on a unit vector never exceeds the distance
    (|u·x − u·y| ≤ ‖x − y‖), so a grid on the directions of largest spread
    prunes exactly and as sharply as any three projections can.  Each task
    reduces its rows to per-group count, sums and cross-product matrices
    (numpy); a grouped sum adds the partials, and only the d × d covariance
    of each group reaches the driver for the eigen-decomposition.
    """
    spark = points.sparkSession
    keyed = points.select(F.to_json(F.struct(*[F.col(b) for b in by])).alias("__g") if by else F.lit("{}").alias("__g"),
                          F.col(vec).alias("__v"))

    def partial(batches):
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby("__g"):
                X = np.vstack(part["__v"].to_numpy()).astype(float)
                n, s, m = acc.get(g, (0, 0.0, 0.0))
                acc[g] = (n + len(X), s + X.sum(0), m + X.T @ X)
        for g, (n, s, m) in acc.items():
            yield pd.DataFrame({"__g": [g], "n": [n], "s": [list(s)], "m": [list(np.asarray(m).ravel())]})

    parts = keyed.mapInPandas(partial, "__g string, n long, s array<double>, m array<double>")
    summed = parts.groupBy("__g").agg(F.sum("n").alias("n"),
                                      F.array_agg("s").alias("s"), F.array_agg("m").alias("m")).collect()
    rows = []
    for r in summed:
        n = r["n"]
        s = np.sum([np.array(x) for x in r["s"]], axis=0)
        d = len(s)
        m = np.sum([np.array(x) for x in r["m"]], axis=0).reshape(d, d)
        cov = m / n - np.outer(s / n, s / n)
        vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
        order = np.argsort(vals)[::-1][:n_axes]
        axes = [[float(v) for v in vecs[:, j]] for j in order]
        rows.append((r["__g"], axes))
    gdf = spark.createDataFrame(rows, "__g string, __axes array<array<double>>")
    if not by:
        return gdf.select("__axes")
    schema = ", ".join(f"`{b}` {points.schema[b].dataType.simpleString()}" for b in by)
    return gdf.select(F.from_json("__g", schema).alias("__k"), "__axes") \
        .select(*[F.col(f"__k.{b}").alias(b) for b in by], "__axes")


def _project(v: Column, n: int) -> Column:
    """Dot products of ``v`` with the group's unit axes, padded with constant 0 projections."""
    dots = F.transform(F.col("__axes"), lambda u: F.aggregate(F.zip_with(v, u, lambda a, b: a * b),
                                                              F.lit(0.0), lambda acc, x: acc + x))
    return F.slice(F.concat(dots, F.array_repeat(F.lit(0.0), n)), 1, n)


def _with_group(df: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    return df.join(F.broadcast(groups), by) if by else df.crossJoin(F.broadcast(groups))


def knn_join(queries: DataFrame, points: DataFrame, k: int, qkey: list[str], pkey: list[str],
             vec: str = "v", by: list[str] | None = None, payload: list[str] | None = None,
             n_pivots: int = 3, exclude_self: bool = False, dedupe: bool = True) -> DataFrame:
    """The k nearest points of every query (Euclidean on array column ``vec``).

    ``queries``: by..., qkey..., vec.  ``points``: by..., pkey..., vec, payload...
    Vectors within one ``by`` group must have equal length.  Ties in
    distance go to the smaller point key.  Output: by..., qkey..., pkey
    columns prefixed ``nb_``, ``dist``, ``dist2`` (its square), ``rank`` (1..k) and payload columns.
    With ``exclude_self`` a point whose key equals the query key is skipped
    (``qkey`` and ``pkey`` name the same columns then).  Every ``by`` group
    gets its own pivots and starting cell width, so groups of very
    different scale do not slow each other down.
    """
    by = by or []
    payload = payload or []
    p = points.select(*by, *[F.col(c).alias(f"nb_{c}") for c in pkey], F.col(vec).alias("__pv"),
                      *[F.col(c).alias(c) for c in payload])
    if dedupe:
        p = dedupe_vectors(p, "__pv", [f"nb_{c}" for c in pkey], by, k + (1 if exclude_self else 0))
    p = cut_lineage(p)
    dim = p.select(F.max(F.size("__pv"))).first()[0] or 0
    axes = (group_coordinate_axes if dim <= COORDINATE_AXES_MAX_DIM else group_axes)(p, "__pv", by, n_pivots)
    # Pad to n_pivots projections (a constant 0 projection never prunes wrongly).
    p = cut_lineage(_with_group(p, axes, by).withColumn("__pd", _project(F.col("__pv"), n_pivots))
                    .drop("__axes"))
    q = queries.select(*by, *qkey, F.col(vec).alias("__qv"))
    q = _with_group(q, axes, by).withColumn("__qd", _project(F.col("__qv"), n_pivots)).drop("__axes")
    # Per group: point count, span of every pivot distance (points and queries), starting width.
    spans_p = p.select(*by, F.col("__pd").alias("__d"))
    spans_q = q.select(*by, F.col("__qd").alias("__d"))
    both = spans_p.unionByName(spans_q)
    span = F.greatest(*[F.max(F.col("__d")[j]) - F.min(F.col("__d")[j]) for j in range(n_pivots)]) \
        if n_pivots > 1 else F.max(F.col("__d")[0]) - F.min(F.col("__d")[0])
    gstats = both.groupBy(*by).agg(span.alias("__span"))
    npts = p.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    gstats = gstats.join(npts, by, "left") if by else gstats.crossJoin(npts)
    gstats = gstats.select(*by, F.greatest(F.col("__span"), F.lit(1e-12)).alias("__span"),
                           F.coalesce(F.col("__n"), F.lit(0)).alias("__n"))
    # Start narrow: 1/1024 of the span or the uniform-density guess, whichever is smaller.  Each
    # round doubles the width only for unresolved queries, so a query stops at about twice
    # its k-th neighbour distance and its candidate set stays proportional to local density.
    guess = 0.25 * F.col("__span") * F.pow(F.lit(float(max(k, 1))) / F.greatest(F.col("__n"), F.lit(1)),
                                           F.lit(1.0 / n_pivots))
    gstats = gstats.withColumn("__w0", F.greatest(F.least(guess, F.col("__span") / 1024.0),
                                                  F.col("__span") * 1e-9))
    gstats = cut_lineage(gstats)
    p = p.join(F.broadcast(gstats.select(*by, "__w0")), by) if by else p.crossJoin(F.broadcast(gstats.select("__w0")))
    q = cut_lineage(_with_group(q, gstats.select(*by, "__span", "__w0"), by))
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=n_pivots)])
    results = []
    pending = q
    r = 0
    while True:
        scale = float(2 ** r)
        w = F.col("__w0") * scale
        pk = p.withColumn("__cell", F.transform("__pd", lambda x: F.floor(x / w).cast("long")))
        qx = pending.withColumn("__final", w >= F.col("__span")) \
            .withColumn("__base", F.transform("__qd", lambda x: F.floor(x / w).cast("long"))) \
            .withColumn("__off", F.explode(offsets)) \
            .withColumn("__cell", F.zip_with("__base", "__off", lambda a, b: a + b)).drop("__base", "__off")
        cand = qx.join(pk.drop("__w0"), [*by, "__cell"])
        if exclude_self:
            cond = None
            for a, b in zip(qkey, pkey):
                c = F.col(a) == F.col(f"nb_{b}")
                cond = c if cond is None else cond & c
            cand = cand.filter(~cond)
        cand = cand.withColumn("dist2", _sqdist(F.col("__qv"), F.col("__pv"))).withColumn("dist", F.sqrt("dist2"))
        wq = Window.partitionBy(*by, *qkey)
        ranked = cand.withColumn("rank", F.row_number().over(wq.orderBy("dist2", *[f"nb_{c}" for c in pkey]))) \
            .withColumn("__within", F.count_if(F.col("dist") <= w).over(wq))
        done = ranked.filter((F.col("rank") <= k) & ((F.col("__within") >= k) | F.col("__final")))
        done = cut_lineage(done.select(*by, *qkey, *[f"nb_{c}" for c in pkey], "dist", "dist2", "rank", *payload))
        results.append(done)
        resolved = done.select(*by, *qkey).distinct()
        # Queries whose width already spans the group are final even with no candidate at all.
        pending = pending.filter(F.col("__w0") * scale < F.col("__span"))
        pending = cut_lineage(pending.join(resolved, [*by, *qkey], "left_anti"))
        if pending.isEmpty():
            break
        r += 1
    out = results[0]
    for x in results[1:]:
        out = out.unionByName(x)
    return out


CELL = 100_000
SAMPLED = 200
LEAF = 512


def cut_in_halves(points: np.ndarray, rows: np.ndarray, most: int, least: int, leaves: list[np.ndarray]):
    """Tree of halving cuts (axis, value, below, rest) down to ``most`` rows; a number stands for that entry of ``leaves``.

    A leaf stays larger where no cut leaves ``least`` rows on both sides.
    """
    if len(rows) > most:
        x = points[rows]
        for axis in np.argsort(-x.std(0), kind="stable"):
            values = np.sort(x[:, axis])
            middle = values[len(values) // 2]
            cut = max(np.searchsorted(values, middle), np.searchsorted(values, middle, "right"), key=lambda at: min(at, len(values) - at))
            below = x[:, axis] < values[min(cut, len(values) - 1)]
            if least <= below.sum() <= len(rows) - least:
                return int(axis), float(values[cut]), *(cut_in_halves(points, rows[side], most, least, leaves) for side in (below, ~below))
    leaves.append(rows)
    return len(leaves) - 1


def leaf_of(x: np.ndarray, tree) -> np.ndarray:
    """Leaf of the tree in which each vector lies."""
    found, todo = np.zeros(len(x), np.int64), [(tree, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            found[rows] = node
        else:
            axis, value, below, rest = node
            left = x[rows, axis] < value
            todo += [(below, rows[left]), (rest, rows[~left])]
    return found


def squares(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every vector of ``x`` to every box; a point is a box whose corners are equal."""
    total = np.zeros((len(x), len(low)))
    for a, lo, hi in zip(x.T, low.T, high.T):
        off = np.maximum(np.maximum(lo - a[:, None], a[:, None] - hi), 0)
        total += off * off
    return total


def reach_in(x: np.ndarray, y: np.ndarray, k: int, tree, leaves: list[np.ndarray]) -> np.ndarray:
    """Squared distance within which each vector of ``x`` has k points of ``y``: the k-th of its own leaf."""
    reach, home = np.full(len(x), np.inf), leaf_of(x, tree)
    order = np.argsort(home, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        near = y[leaves[home[rows[0]]]] if len(rows) else y[:0]
        for part in np.split(rows, range(4096, len(rows), 4096)) if len(near) >= k else []:
            reach[part] = np.partition(squares(x[part], near, near), k - 1, 1)[:, k - 1]
    return reach


def nearest(x: np.ndarray, y: np.ndarray, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest ``y`` of each ``x`` up to its squared distance ``limit``: positions in both and squared distance.

    Equally near ones count in the order of ``y``.
    """
    leaves = []
    tree = cut_in_halves(y, np.arange(len(y)), LEAF, k, leaves)
    limit = np.minimum(limit, reach_in(x, y, k, tree, leaves))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for leaf in leaves:
        points = y[leaf]
        rows = np.flatnonzero(squares(x, points.min(0)[None], points.max(0)[None])[:, 0] <= limit)
        for part in np.split(rows, range(4096, len(rows), 4096)):
            square = squares(x[part], points, points)
            query, point = np.nonzero(square <= limit[part, None])
            found.append((part[query], leaf[point], square[query, point]))
    own, near, square = map(np.concatenate, zip(*found))
    order = np.lexsort((near, square, own))
    own, near, square = own[order], near[order], square[order]
    first = np.arange(len(own)) - np.searchsorted(own, own) < k
    return own[first], near[first], square[first]


def vectors(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), float).reshape(len(table), -1) if len(table) else np.zeros((0, 1))


def nearest_in_cells(queries: DataFrame, points: DataFrame, k: int, key: list[str], payload: list[str], cell: int = CELL) -> DataFrame:
    """The k nearest ``points`` of every query of the same ``group``, exactly, for vectors of few dimensions.

    Both frames hold ``key``, ``group`` (a bigint with few values) and the vector
    ``v``; points also ``payload``.  Each group's space is cut into cells of about
    ``cell`` points, at the medians of a sample, which decides nothing but their
    sizes.  A query first learns from its own cell how far its k nearest can be, then
    visits the cells that near.  So every point travels twice, however dense the data.
    Returns key, the other columns of the query, ``nb_`` keys, payload and ``dist2``
    (squared distance): up to k rows for each cell visited, the k nearest among them.
    Of equally near points the smaller keys count.
    """
    spark, near_key = queries.sparkSession, [f"nb_{c}" for c in key]
    points = points.select("group", *[F.col(c).alias(f"nb_{c}") for c in key], F.col("v").alias("point"), *payload)
    # of equal vectors only the k smallest keys can count; each task drops the others before they travel
    copies = Window.partitionBy("group", "point").orderBy(*near_key)
    points = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy")
    points = spark.read.parquet(write_snapshot(points, "neighbours/points"))
    sizes = {r["group"]: r["n"] for r in points.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    several = [g for g, n in sizes.items() if n > cell]
    chosen = F.pmod(F.xxhash64("group", *near_key), F.lit(max(cell // SAMPLED, 1))) == 0
    sample = points.where(F.col("group").isin(several) & chosen).select("group", "point").toPandas() if several else None
    trees, cells = {}, 0
    for g in sizes:
        leaves, tree = [], 0
        if g in several:
            part = sample["point"][sample["group"] == g]
            tree = cut_in_halves(np.stack(part), np.arange(len(part)), SAMPLED, SAMPLED // 10, leaves) if len(part) else 0
        trees[g], cells = (cells, tree), cells + max(len(leaves), 1)

    def placed(vector: str):
        """Arrow function that adds the cell of each row's own vector."""

        def place(batches):
            for batch in batches:
                group, x, at = np.asarray(batch.column("group")), vectors(batch, vector), np.full(len(batch), -1, np.int64)
                for g in np.unique(group):
                    if g in trees:
                        first, tree = trees[g]
                        at[group == g] = first + leaf_of(x[group == g], tree)
                yield batch.append_column("cell", pa.array(at))

        return place

    with_cell = lambda df, vector: df.mapInArrow(placed(vector), T.StructType([*df.schema.fields, T.StructField("cell", T.LongType())]))
    known = with_cell(points, "point")

    def meet(asked: DataFrame, known: DataFrame, search, schema: T.StructType) -> DataFrame:
        """Bring queries and points of a cell together, in chunks where many ask for one cell."""
        chunks = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("chunks")))
        left = asked.join(chunks, "cell").withColumn("chunk", F.pmod(F.xxhash64(*key), "chunks")).drop("chunks")
        right = known.join(chunks, "cell").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1))).drop("chunks")
        return left.groupBy("cell", "chunk").cogroup(right.groupBy("cell", "chunk")).applyInArrow(search, schema)

    columns = queries.columns
    asking = T.StructType([*queries.schema.fields, T.StructField("reach", T.DoubleType())])

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        x, y, leaves = vectors(left, "v"), vectors(right, "point"), []
        reach = np.full(len(x), np.inf)
        if len(x) and len(y):
            reach = reach_in(x, y, k, cut_in_halves(y, np.arange(len(y)), LEAF, k, leaves), leaves)
        return left.select(columns).append_column("reach", pa.array(reach))

    alone = ~F.col("group").isin(several) if several else F.lit(True)
    asked = queries.where(alone).withColumn("reach", F.lit(float("inf")))
    if several:
        asked = asked.unionByName(meet(with_cell(queries.where(~alone), "v"), known.select("cell", "point"), measure, asking))
    asked = spark.read.parquet(write_snapshot(asked, "neighbours/queries"))

    edges = [f(F.get("point", F.lit(j))) for f in (F.min, F.max) for j in range(points.select(F.max(F.size("point"))).first()[0] or 0)]
    boxes = known.groupBy("group", "cell").agg(F.array(*edges).alias("box")).toPandas()  # a row per cell
    boxes = {g: (part["cell"].to_numpy(), *np.split(np.stack(part["box"]).astype(float), 2, axis=1)) for g, part in boxes.groupby("group")}

    def visit(batches):
        for batch in batches:
            group, x, reach = np.asarray(batch.column("group")), vectors(batch, "v"), np.asarray(batch.column("reach"))
            for g in np.unique(group):
                if g in boxes:
                    rows, (cell, low, high) = np.flatnonzero(group == g), boxes[g]
                    query, at = np.nonzero(squares(x[rows], low, high) <= reach[rows, None])
                    yield batch.take(pa.array(rows[query])).append_column("cell", pa.array(cell[at]))

    visits = asked.mapInArrow(visit, T.StructType([*asking.fields, T.StructField("cell", T.LongType())]))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.take(pc.sort_indices(right, [(c, "ascending") for c in near_key], null_placement="at_start"))
        x, y = vectors(left, "v"), vectors(right, "point")
        own, near, square = nearest(x, y, k, np.asarray(left.column("reach"))) if len(x) and len(y) else (np.zeros(0, np.int64),) * 3
        found = left.select([c for c in columns if c != "v"]).take(pa.array(own))
        for c in (*near_key, *payload):
            found = found.append_column(c, right.column(c).take(pa.array(near)))
        return found.append_column("dist2", pa.array(square.astype(float)))

    schema = T.StructType([f for f in queries.schema if f.name != "v"] + [points.schema[c] for c in (*near_key, *payload)] + [T.StructField("dist2", T.DoubleType())])
    return meet(visits, known, search, schema)


def knn_fill(df: DataFrame, columns: list[str], k: int = 5, key: list[str] | None = None, donors: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``columns`` from the mean of the k most similar rows of ``donors`` (by default ``df`` itself).

    Distance between rows a and b uses the m columns present in both:
    ``sqrt(len(columns)/m · Σ (a − b)²)`` (undefined if m = 0).  For each
    row and each of its NULL columns c, donors are rows with c present and a
    defined distance; ties go to the smaller key; with no donor the column
    mean is used.  Rows are grouped by which columns they have (a handful
    of patterns).  Each donor pattern and set of shared columns is an exact
    Euclidean search, whose lists merge into the final k per (row, column).
    """
    key = key or ["household_id", "wave"]
    d = len(columns)
    bits = [F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)]
    pat = sum(bits[1:], bits[0])
    full = (1 << d) - 1
    patterned = lambda rows: cut_lineage(rows.select(*key, *[F.col(c).cast("double").alias(c) for c in columns]).withColumn("__pat", pat))
    patterns = lambda rows: sorted(r["__pat"] for r in rows.select("__pat").distinct().collect())
    base = patterned(df)
    pool = base if donors is None else patterned(donors)
    pats = patterns(pool)
    qpats = [x for x in patterns(base) if x != full]
    if not qpats:
        return df
    pairs = [(qp, dp) for qp in qpats for dp in pats if dp & ~qp and dp & qp]
    if pairs:
        # A group: the columns that both rows have, and those of the donor.
        def grouped(rows: DataFrame, groups: dict[int, set[tuple[int, int]]]) -> DataFrame:
            """A row for each group of its pattern, with the vector of the shared columns (0 elsewhere: the same distances)."""
            listed = F.create_map(*[x for p, found in groups.items() for x in (F.lit(p), F.array(*[F.lit((s << d) + dp).cast("bigint") for s, dp in sorted(found)]))])
            rows = rows.where(F.col("__pat").isin(list(groups))).withColumn("group", F.explode(F.element_at(listed, F.col("__pat"))))
            return rows.withColumn("v", F.array(*[F.when(F.col("group").bitwiseAND(F.lit(1 << (d + i))) != 0, F.col(c)).otherwise(0.0) for i, c in enumerate(columns)]))

        # equal donors are equally near to any row, so only the k smallest keys can count
        copies = Window.partitionBy("__pat", *columns).orderBy(*key)
        donors = pool.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy")
        asking = {qp: {(qp & dp, dp) for q, dp in pairs if q == qp} for qp, _ in pairs}
        giving = {dp: {(qp & dp, dp) for qp, p in pairs if p == dp} for _, dp in pairs}
        near = nearest_in_cells(
            grouped(base, asking).select(*key, "__pat", "group", "v"),
            grouped(donors, giving).select(*key, "group", "v", *[F.col(c).alias(f"__val_{c}") for c in columns]), k, key, [f"__val_{c}" for c in columns])
        # Scale by d/m: sqrt(d/m · Σ(a − b)²) orders as d/m · Σ(a − b)².
        near = near.withColumn("dist", F.lit(float(d)) / F.bit_count(F.shiftright("group", d)) * F.col("dist2"))
        gaps = F.array(*[F.struct(F.lit(c).alias("col"), F.when(F.col("__pat").bitwiseAND(F.lit(1 << i)) == 0, F.col(f"__val_{c}")).alias("val")) for i, c in enumerate(columns)])
        cand = near.select(*key, "dist", *[f"nb_{c}" for c in key], F.inline(F.filter(gaps, lambda x: x["val"].isNotNull())))
        w = Window.partitionBy(*key, "col").orderBy("dist", *[f"nb_{c}" for c in key])
        top = cand.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k)
        fills = top.groupBy(*key).pivot("col", columns).agg(F.avg("val"))
        fills = fills.select(*key, *[F.col(c).alias(f"__knn_{c}") for c in columns])
    else:
        fills = base.select(*key, *[F.lit(None).cast("double").alias(f"__knn_{c}") for c in columns]).limit(0)
    means = F.broadcast(pool.agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns]))
    out = df.join(fills, key, "left").crossJoin(means)
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__knn_{c}"), F.col(f"__mean_{c}"))
                           for c in columns})
    return out.drop(*[f"__knn_{c}" for c in columns], *[f"__mean_{c}" for c in columns])


BLOCK = 20_000


def nearest_in_blocks(queries: DataFrame, points: DataFrame, k: int, key: list[str], label: str) -> DataFrame:
    """The k nearest ``points`` of every query by Euclidean distance in vectors of many dimensions.

    There no cell or tree rules out much, so blocks of queries meet blocks of points
    as matrix products; the work is queries times points.  Distances near the k-th
    are then taken exactly; ties go to the smaller key.  Both frames hold ``key`` and
    the vector ``v``, points also ``label``.  Returns key, dist, rank and label.
    """
    count = lambda df: df.agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n"))
    at = lambda n: F.pmod(F.xxhash64(*key), F.greatest(n, F.lit(1)))
    sizes = F.broadcast(count(queries).select(F.col("n").alias("chunks")).crossJoin(count(points).select(F.col("n").alias("blocks"))))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(n, F.lit(1)) - 1))
    asked = queries.crossJoin(sizes).select(at(F.col("chunks")).alias("chunk"), every(F.col("blocks")).alias("block"), *key, "v")
    known = points.crossJoin(sizes).select(at(F.col("blocks")).alias("block"), every(F.col("chunks")).alias("chunk"), *[F.col(c).alias(f"nb_{c}") for c in key], F.col(label).alias(label), F.col("v").alias("point"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([(f"nb_{c}", "ascending") for c in key])
        x, y = (np.asarray(t.column(name).combine_chunks().flatten()).reshape(len(t), -1) if len(t) else np.zeros((0, 0)) for t, name in ((left, "v"), (right, "point")))
        own, near, far = [], [], []
        if len(x) and len(y):
            most, norm = min(k, len(y)), (y * y).sum(1)
            for lo in range(0, len(x), 256):
                part = x[lo : lo + 256]
                square = (part * part).sum(1)[:, None] + norm - 2 * part @ y.T
                limit = np.partition(square, most - 1, 1)[:, most - 1] + 1e-9 * (1 + norm.max() + (part * part).sum(1))
                query, point = np.nonzero(square <= limit[:, None])
                dist = np.sqrt(((part[query] - y[point]) ** 2).sum(1))
                order = np.lexsort((point, dist, query))
                place = np.arange(len(order)) - np.searchsorted(query, query[order])
                order = order[place < most]
                own, near, far = own + [lo + query[order]], near + [point[order]], far + [dist[order]]
        own, near = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in (own, near))
        found = left.select(key).take(pa.array(own))
        for c in key:
            found = found.append_column(f"nb_{c}", right.column(f"nb_{c}").take(pa.array(near)))
        return found.append_column(label, right.column(label).take(pa.array(near))).append_column("dist", pa.array(np.concatenate(far) if far else np.zeros(0)))

    schema = T.StructType([queries.schema[c] for c in key] + [T.StructField(f"nb_{c}", points.schema[c].dataType) for c in key]
                          + [points.schema[label], T.StructField("dist", T.DoubleType())])
    found = asked.groupBy("chunk", "block").cogroup(known.groupBy("chunk", "block")).applyInArrow(search, schema)
    order = Window.partitionBy(*key).orderBy("dist", *[f"nb_{c}" for c in key])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*key, "dist", "rank", label)
