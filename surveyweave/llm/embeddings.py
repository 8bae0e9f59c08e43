"""Near-duplicate vectors by random-hyperplane signs, confirmed by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch
from .text import mix

TABLES, BITS = 32, 16
BLOCK = 1024
SIGNED = "vec_id bigint, label string, vec binary, digest binary, signs binary"


def vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each row's vector as doubles; None where it is null or holds null or non-finite components."""
    found = []
    for x in column:
        x = None if not x.is_valid or x.values.null_count else x.values.to_numpy(zero_copy_only=False).astype(np.float64)
        found.append(x if x is not None and len(x) and np.isfinite(x).all() else None)
    return found


def signer(tables: int, bits: int, seed: int = 11):
    """Arrow function (vec_id, label, vector) -> normalised vector, its digest and its signs packed by table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weight = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            out: list[tuple] = []
            for label, x in zip(batch.column(1), vectors(batch.column(2)), strict=True):
                size = np.abs(x).max() if x is not None and label.is_valid else 0.0
                if not size:
                    out.append((None, None, None))
                    continue
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).standard_normal((tables * bits, len(x)))
                signs = ((planes[len(x)] @ x > 0).reshape(tables, bits) * weight).sum(1).astype(np.uint16)
                x = x / size
                x /= np.sqrt(x @ x)
                digest = blake2b(label.as_py().encode() + b"\0" + x.tobytes(), digest_size=16).digest()
                out.append((x.tobytes(), digest, signs.tobytes()))
            columns = [pa.array(c, pa.binary()) for c in zip(*out)] if out else [pa.array([], pa.binary())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["vec_id", "label", "vec", "digest", "signs"])

    return sign


def hashed(tables: int):
    """Arrow function (node, label, signs, length) -> one bucket key per table."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, tables).astype(np.uint64)
            own = [int.from_bytes(blake2b(f"{n} {x}".encode(), digest_size=8).digest()) for x, n in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())]
            key = mix(mix(np.array(own, np.uint64)[:, None] + np.arange(tables, dtype=np.uint64)) + signs)
            node = np.repeat(batch.column(0).to_numpy(), tables)
            table = np.tile(np.arange(tables, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(table), pa.array(key.ravel().view(np.int64))], ["node", "table", "bucket"])

    return keys


def linked_within(rows: list[tuple], least: float) -> list[tuple[int, int, int]]:
    """(node, vectors linked, smallest linked-up node) for one bucket or one pair of its blocks.

    ``rows`` are (table, left, right, block, node, copies, vec, signs).  A pair is
    counted in the first table where it meets and nowhere else.
    """
    table, left, right = rows[0][:3]
    block, node, copies = (np.array([r[k] for r in rows], np.int64) for k in (3, 4, 5))
    x = np.stack([np.frombuffer(r[6]) for r in rows])
    signs = np.stack([np.frombuffer(r[7], np.uint16) for r in rows])
    a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
    near = x[a] @ x[b].T >= least
    if left == right:
        np.fill_diagonal(near, False)
    if not near.any():
        return []
    for t in range(table):
        near &= signs[a, t][:, None] != signs[b, t][None, :]
    count, root = np.zeros(len(rows), np.int64), node.copy()
    count[a] += near @ copies[b]
    if left != right:
        count[b] += copies[a] @ near
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, low[i])
        if (low == root).all():
            break
        root = low
    return [(int(node[k]), int(count[k]), int(root[k])) for k in np.flatnonzero(count)]


def link_blocks(least: float):
    """Arrow function over rows sorted by bucket and block pair; holds one such group at a time."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "links", "root"])

        group, key, found = [], None, []
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (bucket, *row[:3]) != key:
                    found += linked_within(group, least) if len(group) > 1 else []
                    group, key = [], (bucket, *row[:3])
                group.append(tuple(row))
            if len(found) > 10_000:
                yield pack(found)
                found = []
        found += linked_within(group, least) if len(group) > 1 else []
        if found:
            yield pack(found)

    return link


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``; group them by links.

    Needs columns vec_id, label and embedding (array of numbers); others are
    ignored.  Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable), kept (vec_id =
    component_id).  Rows with a null label or a vector that is null, empty, zero
    or not finite link with nothing; so do vectors of different lengths.  Rows
    that repeat an id count as vectors of their own.

    Equal vectors are one node with a count.  A pair at the bound shares one
    table of 16 signs with probability 0.35, so 32 tables miss one in a million.
    Buckets beyond ``BLOCK`` vectors are compared as pairs of blocks, spread over
    tasks; tasks return counts and stars, never the pairs.
    """
    scratch = Scratch(rows.sparkSession, "near-duplicate-vectors")
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding")
    signed = scratch.keep(rows.repartition("vec_id").mapInArrow(signer(tables, bits), SIGNED), "signed")
    nodes = (
        signed.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.count("digest").alias("copies"), F.first("label").alias("label"), F.first("vec").alias("vec"), F.first("signs").alias("signs"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = scratch.keep(nodes, "nodes")
    keys = nodes.select("node", "label", "signs", F.length("vec").alias("length"))
    keys = scratch.keep(keys.mapInArrow(hashed(tables), "node bigint, table int, bucket bigint"), "keys")
    full = keys.groupBy("bucket").agg(F.count("node").alias("n")).where("n > 1")
    keys = keys.join(full, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    keys = keys.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = keys.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("bucket", "table", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node")
    pairs = pairs.join(nodes.select("node", "copies", "vec", "signs"), "node")
    pairs = pairs.select("bucket", "table", "left", "right", "block", "node", "copies", "vec", "signs")
    pairs = pairs.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "table", "left", "right")
    links = scratch.keep(pairs.mapInArrow(link_blocks(least), "node bigint, links bigint, root bigint"), "links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch, "stars")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("digest", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    nodes = nodes.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    out = scratch.keep(signed.select("vec_id", "digest").join(nodes, "digest", "left"), "rows")
    smallest = out.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    out = out.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.expr("vec_id = component_id"), F.lit(False)).alias("kept"),
    )
