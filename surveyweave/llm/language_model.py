"""Text probability by deleted interpolation of word pairs and words."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .text import WordHasher, mix

BUCKETS = 32
SMOOTHING = 0.1
ASIDE = 10
RUN = 8 << 20
SHARE = 16 << 20
PIECE = 1 << 18
END = np.uint64(0)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
FITTED, TUNED, HELD = range(3)


def collect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, side) -> runs of texts of one side, up to about ``RUN`` bytes, each in one compressed row."""
    waiting = {side: ([], 0) for side in (FITTED, TUNED, HELD)}

    def run(side: int) -> pa.RecordBatch:
        (parts, size), waiting[side], sink = waiting[side], ([], 0), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(parts).combine_chunks())
        return pa.RecordBatch.from_pydict({"side": pa.array([side], pa.int32()), "size": [size], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        sides = np.asarray(batch.column(2))
        for side in np.unique(sides).tolist():
            rows = batch.select([0, 1]).take(pa.array(np.flatnonzero(sides == side)))
            step = max(1, len(rows) * RUN // max(rows.nbytes, 1))
            for at in range(0, len(rows), step):
                part = rows.slice(at, step)
                parts, size = waiting[side]
                waiting[side] = [*parts, part], size + part.get_total_buffer_size() * len(part) // len(rows)
                if waiting[side][1] >= RUN:
                    yield run(side)
    for side, (parts, _) in waiting.items():
        if parts:
            yield run(side)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the place of each hash among them, and how often each occurs."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return hashes[first], place, np.diff(np.append(first, len(order)))


class Run:
    """The texts of a run; its distinct words and word pairs as sorted hashes, and where each token has them."""

    def __init__(self, texts: bytes):
        self.rows = pa.ipc.open_stream(texts).read_all().combine_chunks()
        found = [part for chunk in self.rows.column(1).chunks for part in WordHasher()(chunk)]
        self.n_tokens = np.concatenate([counts for _, counts, _ in found]) + 1
        # a text's words, then its end, which also stands before the next text's first word
        now = np.insert(np.concatenate([words for *_, words in found]), np.cumsum(self.n_tokens - 1), END)
        before = np.append(END, now[:-1])
        del found
        before *= FACTOR
        before += now
        self.words, self.word, self.word_counts = distinct(now)
        del now
        self.pairs, self.pair, self.pair_counts = distinct(mix(before))
        self.before = np.append(np.int32(np.searchsorted(self.words, END)), self.word[:-1])

    def pieces(self) -> Iterator[tuple[slice, slice]]:
        """Texts and their tokens in pieces of about ``PIECE`` tokens; a longer text is a piece of its own."""
        ends = np.cumsum(self.n_tokens)
        at, token = 0, 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, token + PIECE, "right")))
            yield slice(at, stop), slice(token, int(ends[stop - 1]))
            at, token = stop, int(ends[stop - 1])


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, so that the leading bytes of sorted or small ones shrink."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def asker(shares: int):
    """Arrow function (run, side, texts) -> the run's distinct words and pairs with their counts, dealt by hash to ``shares``."""
    edges = np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, side, texts in zip(*(column.to_pylist() for column in batch.columns)):
                run = Run(texts)
                for pair, keys, counts in ((False, run.words, run.word_counts), (True, run.pairs, run.pair_counts)):
                    cuts = np.searchsorted(keys, edges)
                    parts = [(i, packed(k), packed(n)) for i, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
                    share, keys, counts = zip(*parts)
                    n = len(parts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * n, pa.int64()), pa.array([side] * n, pa.int32()), pa.array([pair] * n), pa.array(share, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
                        ["run", "side", "pair", "share", "keys", "counts"])

    return ask


def answer(asked: pa.Table) -> pa.Table:
    """Counts in the fitted and in all training texts, for each run in the order of its own keys; totals stand in the first row."""
    sides, keys = np.asarray(asked.column("side")), [unpacked(x) for x in asked.column("keys").to_pylist()]
    cuts, (every, at, _) = np.cumsum([len(k) for k in keys])[:-1], distinct(np.concatenate(keys))
    del keys
    fitted, tuned = np.zeros(len(every), np.int64), np.zeros(len(every), np.int64)
    places = np.split(at, cuts)
    for side, place, counts in zip(sides, places, asked.column("counts").to_pylist()):
        if side != HELD:
            (fitted if side == FITTED else tuned)[place] += unpacked(counts).astype(np.int64)
    trained, rest = fitted + tuned, [0] * (len(sides) - 1)
    totals = {"fit_total": fitted.sum(), "tune_total": tuned.sum(), "kinds": (trained > 0).sum(), "new": tuned[fitted == 0].sum()}
    return pa.table({
        **{name: asked.column(name) for name in ("run", "pair", "share")},
        "fitted": pa.array([packed(fitted[p]) if side == TUNED else None for side, p in zip(sides, places)], pa.binary()),
        "trained": pa.array([packed(trained[p]) for p in places], pa.binary()),
        **{name: pa.array([int(n), *rest], pa.int64()) for name, n in totals.items()}})


def pair_weights(bucket: np.ndarray, ratio: np.ndarray, count: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Share of the pair estimate in the mixture for each bucket of contexts, by expectation maximisation.

    ``ratio`` is the pair estimate divided by the chance of the word alone.
    """
    weight, every = np.full(BUCKETS, 0.5), np.bincount(bucket, count, BUCKETS)
    for _ in range(rounds):
        share = weight[bucket] * ratio
        weight = (np.bincount(bucket, count * share / (share + 1 - weight[bucket]), BUCKETS) + 0.5) / (every + 1)
    return weight


class Chances:
    """What the counts of some training texts say about the tokens of a run, for some of them at a time."""

    def __init__(self, run: Run, answers: pa.Table, counts: str, total: int, unknown: float):
        answers = answers.sort_by([("pair", "ascending"), ("share", "ascending")])
        found = np.concatenate([unpacked(x) for x in answers.column(counts).to_pylist()]).astype(np.int64)
        self.words, self.pairs = np.split(found, [len(run.words)])
        self.run, self.total, self.unknown = run, total, unknown

    def of(self, tokens: slice) -> tuple[np.ndarray, ...]:
        """Counts of the word before and of the word itself, bucket, and the chances by pair and by word."""
        context, own, pair = self.words[self.run.before[tokens]], self.words[self.run.word[tokens]], self.pairs[self.run.pair[tokens]]
        bucket = np.minimum(np.log2(context + 1).astype(int), BUCKETS - 1)
        low = np.where(own > 0, (1 - self.unknown) * own / max(self.total, 1), self.unknown)
        return context, own, bucket, pair / np.maximum(context, 1), low


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text by a model of the rows for which ``held_out`` is false.

    Needs doc_id and text; others are ignored, null texts are empty.  Tokens are
    words (runs of other than space and 0x09-0x0D, A-Z lower-cased) and one end
    per text.  Returns one row per input row: doc_id, held_out, n_tokens, n_known
    (tokens that training has), train_tokens, base_score (add-0.1 word counts) and
    score, both log10 probabilities.

    Every word pair of the training rows has its own estimate, which is mixed with
    the chance of the word alone.  One in ``ASIDE`` training rows is set aside to
    learn the weights of the mixture, by the size of the context's count, and the
    chance of an unknown word; then all training rows are counted.  Held-out rows
    are only scored.

    Texts travel in runs.  A run asks once for each of its distinct words and pairs,
    and the answers come back as plain counts in the order asked.  So no frequent
    word gathers in one place, and what is stored grows with the texts.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    aside = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ASIDE)) == 0
    sided = docs.select("doc_id", "text", F.when(F.col("held_out"), HELD).when(aside, TUNED).otherwise(FITTED).alias("side"))
    runs = sided.mapInArrow(collect_runs, "side int, size bigint, texts binary").withColumn("run", F.monotonically_increasing_id())
    runs = scratch.keep(runs, "runs")
    shares = (runs.agg(F.sum("size")).first()[0] or 0) // SHARE + 1
    asked = runs.select("run", "side", "texts").mapInArrow(asker(shares), "run bigint, side int, pair boolean, share int, keys binary, counts binary")
    answers = scratch.keep(asked.groupBy("pair", "share").applyInArrow(
        answer, "run bigint, pair boolean, share int, fitted binary, trained binary, fit_total bigint, tune_total bigint, kinds bigint, new bigint"), "answers")

    fit_total, tune_total, kinds, new = (x or 0 for x in answers.where("NOT pair").agg(*map(F.sum, ("fit_total", "tune_total", "kinds", "new"))).first())
    total = fit_total + tune_total
    unknown = (new + 0.5) / (tune_total + 1)
    spread = math.log10(total + SMOOTHING * (kinds + 1))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """How often the pair estimate is so many eighths of a doubling above the word's own chance, in texts set aside."""
        run = Run(left.column("texts")[0].as_py())
        chances, found = Chances(run, right, "fitted", fit_total, unknown), []
        for _, tokens in run.pieces():
            context, _, bucket, high, low = chances.of(tokens)
            seen = context > 0
            bucket, high, low = bucket[seen], high[seen], low[seen]
            steps = np.where(high > 0, np.round(8 * np.log2(np.where(high > 0, high, 1) / low)), -10_000).astype(np.int64)
            found.append(np.vstack(np.unique(np.stack([bucket, steps]), axis=1, return_counts=True)))
        bucket, steps, n = np.concatenate(found, axis=1)
        return pa.table({"bucket": bucket, "steps": steps, "n": n})

    together = lambda runs, answers: runs.select("run", "side", "texts").groupBy("run").cogroup(answers.groupBy("run"))
    apart = together(runs.where(F.col("side") == TUNED), answers.where("fitted IS NOT NULL").select("run", "pair", "share", "fitted"))
    apart = apart.applyInArrow(compare, "bucket bigint, steps bigint, n bigint").groupBy("bucket", "steps").agg(F.sum("n").alias("n")).toPandas()
    weights = pair_weights(apart["bucket"].to_numpy(int), np.exp2(apart["steps"].to_numpy(float) / 8), apart["n"].to_numpy(float))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        run = Run(left.column("texts")[0].as_py())
        chances = Chances(run, right, "trained", total, unknown)
        known, base, full = [], [], []
        for texts, tokens in run.pieces():
            context, own, bucket, high, low = chances.of(tokens)
            weight = np.where(context > 0, weights[bucket], 0.0)
            first = np.cumsum(run.n_tokens[texts]) - run.n_tokens[texts]
            known.append(np.add.reduceat((own > 0).astype(np.int64), first))
            base.append(np.add.reduceat(np.log10(own + SMOOTHING) - spread, first))
            full.append(np.add.reduceat(np.log10(weight * high + (1 - weight) * low), first))
        return pa.table({
            "doc_id": run.rows.column(0), "held_out": pa.array([left.column("side")[0].as_py() == HELD] * len(run.rows)), "n_tokens": run.n_tokens.astype(np.int64),
            "n_known": np.concatenate(known), "train_tokens": np.full(len(run.rows), total, np.int64), "base_score": np.concatenate(base), "score": np.concatenate(full)})

    return together(runs, answers.select("run", "pair", "share", "trained")).applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
