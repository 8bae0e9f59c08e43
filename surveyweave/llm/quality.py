"""Text quality by a factorisation machine over hashed words, structure and length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import WordHasher, buffers, tidy

WORDS = 1 << 16
FACTORS = 8
TRAINING_ROWS = 8000
# shares of bytes in a text that tell its structure
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"\n", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~")
STATS = len(KINDS) + 5


def structure(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, distinct: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """One row of numbers about 0 to 1 for each text."""
    size = np.diff(offsets)
    out = [np.ones(len(size)), np.log1p(words) / 10, distinct / np.maximum(words, 1), np.minimum(size / np.maximum(words, 1), 40) / 20, np.log1p(chars) / 12]
    for kind in KINDS:
        among = np.zeros(256, bool)
        among[list(kind)] = True
        upto = np.append(0, np.cumsum(among[data]))
        out.append(np.sqrt((upto[offsets[1:]] - upto[offsets[:-1]]) / np.maximum(size, 1)))
    return np.stack(out, axis=1)


def features(texts: pa.Array, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row sizes, feature numbers, values) for runs of rows: words by damped frequency, unit length, then structure."""
    hasher = WordHasher()
    offsets, data = buffers(texts)
    for row, counts, hashes in hasher(texts):
        n = len(counts)
        owner = np.repeat(np.arange(n, dtype=np.int64), counts)
        keys, times = np.unique(owner * WORDS + (hashes >> np.uint64(48)).astype(np.int64), return_counts=True)
        owner, word, value = keys // WORDS, keys % WORDS, 1 + np.log(times)
        length = np.sqrt(np.bincount(owner, value * value, n))
        distinct = np.bincount(owner, minlength=n)
        at = offsets[row : row + n + 1]
        extra = structure(data[at[0] : at[-1]], at - at[0], counts, distinct, chars[row : row + n])
        owner = np.concatenate((owner, np.repeat(np.arange(n), STATS)))
        order = np.argsort(owner, kind="stable")
        word = np.concatenate((word, np.tile(WORDS + np.arange(STATS), n)))
        value = np.concatenate((value / length[keys // WORDS], extra.ravel()))
        yield distinct + STATS, word[order], value[order]


@dataclass
class FactorisationMachine:
    """Linear weights and one short vector per feature; any two features interact by their vectors' product."""

    weight: np.ndarray
    factor: np.ndarray

    def raw(self, sizes: np.ndarray, number: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds, and the sums of vectors they come from.

        All pairs together are half of (square of the sum less sum of the squares),
        so the cost is linear in the features of a text.
        """
        starts = np.append(0, np.cumsum(sizes)[:-1])
        part = self.factor[number] * value[:, None]
        total = np.add.reduceat(part, starts)
        pairs = (total**2 - np.add.reduceat(part**2, starts)).sum(1) / 2
        return np.add.reduceat(self.weight[number] * value, starts) + pairs, total


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4, rate: float = 0.1, decay: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss in small batches; without both labels the score is their share."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(WORDS + STATS), rng.normal(0, 0.02, (WORDS + STATS, FACTORS)))
    if not len(labels) or labels.min() == labels.max():
        model.factor[:] = 0
        model.weight[WORDS] = 3.0 * (2 * labels[0] - 1) if len(labels) else 0.0
        return model
    seen = np.full((WORDS + STATS, FACTORS + 1), 1e-6)
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = np.array([len(rows[i][0]) for i in batch])
            number, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            odds, total = model.raw(sizes, number, value)
            error = np.repeat(1 / (1 + np.exp(-odds)) - labels[batch], sizes) * value / len(batch)
            step = np.column_stack((error, error[:, None] * (np.repeat(total, sizes, axis=0) - model.factor[number] * value[:, None])))
            used, place = np.unique(number, return_inverse=True)
            step = np.stack([np.bincount(place, step[:, k], len(used)) for k in range(FACTORS + 1)], axis=1)
            step += decay * np.column_stack((model.weight[used], model.factor[used]))
            seen[used] += step**2
            step *= rate / np.sqrt(seen[used])
            model.weight[used] -= step[:, 0]
            model.factor[used] -= step[:, 1:]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn ``quality`` (0 or 1, by doc_id) from at most ``most`` labelled documents, chosen by a hash of the id.

    ``labels`` should hold only rows that may be learned from.  Null labels are
    left out; an id with several labels counts with the lowest, and one with several
    texts with one of these, always the same.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sizes, number, value in features(batch.column(1), batch.column(2).to_numpy()):
                cut = np.cumsum(sizes)[:-1]
                lists = [[x.tobytes() for x in np.split(a, cut)] for a in (number.astype(np.int32), value.astype(np.float32))]
                own = [batch.column(k).slice(done, len(sizes)) for k in (0, 3)]
                done += len(sizes)
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(x, pa.binary()) for x in lists)], ["doc_id", "quality", "number", "value"])

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", "text", F.length("text").cast("double").alias("chars"), "quality")
    rows = rows.mapInArrow(tidy(pack), "doc_id bigint, quality double, number binary, value binary")
    rows = rows.groupBy("doc_id", "quality").agg(F.min(F.struct("number", "value")).alias("found")).select("doc_id", "quality", "found.*")
    rows = sorted(rows.collect(), key=lambda r: r.doc_id)
    found = [(np.frombuffer(r.number, np.int32), np.frombuffer(r.value, np.float32).astype(float)) for r in rows]
    return train(found, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """Add column ``name``, the probability of good quality, from nothing but the whole text and its length.

    Null counts as the empty text, which gets a score too.  All columns stay; one
    called ``name`` is replaced.
    """
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            chars = pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(float)
            odds = [model.raw(*part)[0] for part in features(texts, chars)]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500))) if odds else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
