"""Near-duplicate documents by MinHash with banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch
from .text import WordHasher, mix, shingles, tidy

BANDS, ROWS = 32, 4
SIGNATURE_MARGIN = 0.2
CENTRES = 4
SKETCH = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature array<tinyint>"


def minima(sets: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash ``scale * x + shift`` over a set."""
    x, low = (sets >> np.uint64(32)).astype(np.uint32), np.full(len(scale), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 512):
        low = np.minimum(low, (x[None, at : at + 512] * scale[:, None] + shift[:, None]).min(axis=1))
    return low


def sketcher(words: int, bands: int = BANDS, rows: int = ROWS, seed: int = 7):
    """Arrow function (doc_id, text) -> size, digest, band keys and signature of each shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, hasher = np.random.default_rng(seed), WordHasher()
        scale = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        shift = rng.integers(0, 1 << 32, bands * rows, np.uint32)
        salt = np.arange(1, bands + 1, dtype=np.uint64)
        for batch in batches:
            sizes, digests = [], []
            low = np.zeros((batch.num_rows, bands * rows), np.uint32)
            for row, counts, hashes in hasher(batch.column(1)):
                for n, part in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), row):
                    found = shingles(part, words)
                    sizes.append(len(found))
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    if len(found):
                        low[n] = minima(found, scale, shift)
            keys = np.tile(salt, (batch.num_rows, 1))
            for j in range(rows):
                keys = mix(keys * np.uint64(31) + low[:, j::rows])
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
                for x in (keys.view(np.int64), ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).view(np.int8))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists],
                ["doc_id", "n_shingles", "digest", "bands", "signature"],
            )

    return sketch


def shingle_sets(words: int):
    """Arrow function (doc_id, text) -> digest and members of each shingle set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, counts, hashes in hasher(batch.column(1)):
                found = [shingles(part, words) for part in np.split(hashes, np.cumsum(counts)[:-1])]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in found], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64))),
                    ],
                    ["digest", "members"],
                )

    return collect


def whole_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, words: int, scratch: Scratch, name: str) -> DataFrame:
    """Shingle set of each of ``nodes`` (node, members); a node comes again for every row that repeats its id and text."""
    wanted = scratch.keep(nodes.distinct().join(classes, "node").select("node", "digest", "doc_id"), f"{name}-wanted")
    texts = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.mapInArrow(tidy(shingle_sets(words)), "digest binary, members array<bigint>")
    return sets.join(wanted.select("digest", "node"), "digest").select("node", "members")


def differences(rest: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Each node (node, centre) as its difference from the centre: ``size``, ``common`` shingles and those ``outside``.

    ``linked`` says whether the two are near duplicates, ``reach`` is the size of the
    largest set that has enough of the ``common`` shingles to be linked with the node.
    """
    nodes = rest.select("node", "centre").distinct()
    sets = whole_sets(nodes.select(F.explode(F.array("node", "centre")).alias("node")), classes, docs, words, scratch, "open")
    sets = scratch.keep(sets.dropDuplicates(["node"]), "open-sets")
    found = nodes.join(sets, "node").join(sets.toDF("centre", "inner"), "centre")
    found = found.select("node", "centre", F.size("members").alias("size"), F.size("inner").alias("inner"), F.array_except("members", "inner").alias("outside"))
    found = found.withColumn("common", F.col("size") - F.size("outside"))
    linked = F.expr(f"100 * common >= {percent} * (size + inner - common)").alias("linked")
    reach = (F.floor(F.col("common") * (100 + percent) / percent + 1e-6) - F.col("size")).alias("reach")
    found = scratch.keep(found.select("node", "centre", "size", "common", linked, reach, "outside"), "differences")
    scratch.drop("open-sets")
    return found


def across_components(rest: DataFrame, parts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may still be links.

    ``rest`` holds band, node and centre, ``parts`` the ``differences`` and each
    node's component.  Two nodes share at most the smaller ``common`` inside their
    centre.  So a pair is a link only if that is enough for both sizes, or if both
    share a shingle that the centre lacks.  Copies of one text, each with its own
    edits, do neither, so a large group of them makes few pairs.
    """

    def met(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Pairs across components under equal ``keys``; the largest component of a key isn't compared with itself."""
        other = rows.select(*keys, *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "reach")))
        pairs = rows.where("component <> main").join(other, keys).where("component <> other_component AND (other_component = main OR node < other_node)")
        return pairs.where(f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)")

    inside = rest.join(parts.drop("outside"), ["node", "centre"])
    kept = inside.groupBy("band").agg(F.min("size").alias("least"), F.mode("component").alias("main"))
    inside = met(inside.join(kept, "band").where("reach >= least"), ["band"]).where("other_size <= reach AND size <= other_reach")

    shared = parts.withColumn("shingle", F.explode("outside")).drop("outside")
    several = shared.groupBy("centre", "shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"), F.count("node").alias("holders"))
    smallest = parts.groupBy("centre").agg(F.min("size").alias("least"))
    shared = shared.join(several.where("low <> high").drop("low", "high"), ["centre", "shingle"]).join(smallest, "centre")
    # a link shares ``need`` shingles or more outside the centre, so one even without the need - 1 most frequent
    need = F.ceil(percent * (F.col("size") + F.greatest("least", F.col("size") * percent / 100)) / (100 + percent) - 1e-6) - F.col("common")
    frequent = F.row_number().over(Window.partitionBy("centre", "node").orderBy(F.desc("holders"), "shingle"))
    shared = scratch.keep(shared.withColumn("frequent", frequent).where(F.col("frequent") >= need), "outside")
    pairs = inside.select("node", "other_node").union(met(shared, ["centre", "shingle"]).select("node", "other_node"))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are at least ``percent`` % alike.

    Signatures, which estimate the similarity, drop pairs far below the bound
    first; then the sets themselves decide.  The second join streams past the
    more frequent side of a pair, so its set is never copied per partner.
    """
    near = percent / 100 - SIGNATURE_MARGIN
    side = classes.select("node", "signature")
    agree = F.aggregate(F.zip_with("s", "t", lambda s, t: (s == t).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = (
        pairs.join(side.toDF("a", "s"), "a").join(side.toDF("b", "t"), "b")
        .where(agree >= near * BANDS * ROWS).select("a", "b")
    )
    pairs = scratch.keep(pairs, f"{name}-pairs")
    sets = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), classes, docs, words, scratch, name)
    sets = scratch.keep(sets.dropDuplicates(["node"]), f"{name}-sets")
    common = F.size(F.array_intersect("x", "y"))
    linked = (
        pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")
    )
    linked = scratch.keep(linked, f"{name}-linked")
    scratch.drop(f"{name}-sets")
    return linked


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Needs columns ``doc_id`` (bigint) and ``text``; others are ignored.  Returns
    one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links), kept (doc_id = component_id).  Texts shorter than a
    shingle count as one; null and blank texts have no shingles and link with
    nothing.  Rows that repeat an id stay apart unless their texts are alike; a
    null id gives a null or another row's component_id and isn't kept.

    Equal sets are one node, whatever their number.  Nodes that share a band are
    compared with one node of that band, chosen in ``CENTRES`` ways, so that large
    groups hang together by several.  Where a band then still holds several
    components, its nodes are compared with the most typical node of the largest one,
    and then with each other, but for pairs that these differences rule out (see
    ``across_components``).  So no link that could join two groups is skipped.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = scratch.keep(docs.mapInArrow(tidy(sketcher(words)), SKETCH), "sketches")
    classes = (
        sketches.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = scratch.keep(classes, "classes")
    members = classes.select("node", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("node", F.pmod("band", F.lit(CENTRES))), "node")
    bands = members.groupBy("band").agg(F.min(order)["node"].alias("first"), F.count("node").alias("n")).where("n > 1")
    shared = scratch.keep(members.join(bands, "band"), "shared")
    pairs = shared.where("node <> first").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")).distinct()
    links = confirm(pairs, classes, docs, words, percent, scratch, "first")
    groups = connected_components(links, scratch)

    in_component = lambda rows: rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = in_component(shared.where("n > 2 AND node <> first"))
    largest = (
        rest.groupBy("band", "component").agg(F.count("node").alias("held")).groupBy("band")
        .agg(F.max(F.struct("held", "component"))["component"].alias("main"), F.count("held").alias("parts")).where("parts > 1")
    )
    rest = scratch.keep(rest.join(largest, "band").select("band", "n", "node", "component", "main"), "rest")
    if not rest.isEmpty():
        typical = rest.where("component = main").groupBy("main", "node").agg(F.sum("n").alias("n"))
        centres = typical.groupBy("main").agg(F.max(F.struct("n", "node"))["node"].alias("centre"))
        rest = scratch.keep(rest.join(centres, "main").select("band", "node", "centre"), "open")
        parts = differences(rest, classes, docs, words, percent, scratch)
        links = links.unionAll(parts.where("linked").select("node", "centre"))
        groups = connected_components(links, scratch, "centre-links")
        pairs = scratch.keep(across_components(rest, in_component(parts), percent, scratch), "across")
        links = links.unionAll(confirm(pairs, classes, docs, words, percent, scratch, "second"))
        groups = connected_components(links, scratch, "all-links")

    rows = sketches.select("doc_id", "n_shingles", "digest").join(classes.select("digest", "node"), "digest", "left")
    rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = scratch.keep(rows.select("doc_id", "n_shingles", "component"), "rows")
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    rows = rows.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)).alias("kept"))
