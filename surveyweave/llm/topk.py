"""Exact inner-product search with sorted per-dimension lists and a stopping bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .embeddings import vectors

BLOCK = 8192
FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantised(scale: int):
    """Arrow function (vec_id, vector) -> whole-number vector; rows without a usable vector go."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, np.floor(scale * x).astype(np.int64).tobytes()) for i, x in zip(batch.column(0).to_pylist(), vectors(batch.column(1))) if x is not None]
            if found:
                ids, values = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], ["vec_id", "vec"])

    return quantise


def best(query: np.ndarray, own: int, ids: np.ndarray, values: np.ndarray, lists: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (vec_id, score) of one block by the threshold algorithm.

    ``lists[d]`` orders the rows by dimension ``d``, ascending.  All lists are
    read in step from the end that suits the query's sign; rows met are scored at
    once.  No unread row can score more than the sum of the values just read, so
    reading stops when that bound is below the k-th score.
    """
    rows, used = len(ids), np.flatnonzero(query)
    seen, scores = np.zeros(rows, bool), np.full(rows, -np.inf)
    up, depth, done = query[used] > 0, 0, not len(used)
    step = max(8, rows // 64)
    while not done and depth < rows:
        at = slice(depth, min(depth + step, rows))
        depth, step = at.stop, 2 * step
        fresh = np.zeros(rows, bool)
        fresh[lists[used[~up], at]] = True
        fresh[lists[used[up], rows - at.stop : rows - at.start]] = True
        fresh &= ~seen
        seen |= fresh
        scores[fresh] = values[fresh] @ query
        scores[ids == own] = -np.inf
        edge = np.where(up, lists[used, rows - depth], lists[used, depth - 1])
        bound = values[edge, used] @ query[used]
        done = seen.all() or rows > k and np.partition(scores, rows - k)[rows - k] > bound
    if not len(used):
        scores = np.where(ids == own, -np.inf, 0.0)
    if rows > k:
        near = np.flatnonzero(scores >= np.partition(scores, rows - k)[rows - k])
    else:
        near = np.arange(rows)
    near = near[np.isfinite(scores[near])]
    near = near[np.lexsort((ids[near], -scores[near]))][:k]
    return [(int(ids[i]), int(scores[i])) for i in near]


def search(k: int):
    """Arrow function over one (block, query chunk) group of rows (.., is_query, vec_id, vec)."""

    def run(group: pa.Table) -> pa.Table:
        asks = np.array(group.column("is_query").to_pylist(), bool)
        ids = group.column("vec_id").to_numpy()
        raw, out = group.column("vec").to_pylist(), []
        for width in sorted({len(x) for x in raw}):
            same = np.array([len(x) == width for x in raw])
            part = np.flatnonzero(same & ~asks)
            if not len(part):
                continue
            values = np.stack([np.frombuffer(raw[i], np.int64) for i in part]).astype(np.float64)
            lists = np.argsort(values, axis=0, kind="stable").T.copy()
            for q in np.flatnonzero(same & asks):
                query = np.frombuffer(raw[q], np.int64).astype(np.float64)
                out += [(int(ids[q]), i, s) for i, s in best(query, int(ids[q]), ids[part], values, lists, k)]
        columns = zip(*out) if out else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    return run


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Both tables need columns vec_id and embedding; others are ignored.
    Components x become floor(scale * x), so scores are whole numbers (exact up
    to 2**53).  Returns (query_id, rank from 1, vec_id, score), ties to the
    smaller vec_id; a query gets fewer rows where fewer candidates exist.  Null
    ids and vectors that are null, empty or not finite take no part; vectors meet
    only those of their own length.  Equal rows count once; a row that carries the
    query's id is the query's own.

    Rows are dealt into blocks of about ``block`` vectors, and every chunk of
    queries meets every block in a task of its own.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("bigint"), "embedding").where("vec_id IS NOT NULL")
        return df.mapInArrow(quantised(scale), "vec_id bigint, vec binary").distinct()

    candidates, asked = usable(rows), usable(queries)
    blocks = max(1, -(-rows.count() // block))
    chunks = max(1, -(-queries.count() // block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "vec"), F.lit(n)).cast("int")
    candidates = candidates.select(F.lit(False).alias("is_query"), "vec_id", "vec", dealt(blocks).alias("block"), every(chunks).alias("chunk"))
    asked = asked.select(F.lit(True).alias("is_query"), "vec_id", "vec", every(blocks).alias("block"), dealt(chunks).alias("chunk"))
    found = candidates.unionByName(asked).groupBy("block", "chunk").applyInArrow(search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
