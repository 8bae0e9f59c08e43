"""Where the tokens of a byte-level and a sentence-piece vocabulary end together, and how often each pair does."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import byte_letters, gathered, slices
from .scratch import Scratch
from .text import BASE, buffers, mix

CACHED_UNITS = 400_000
PIECE = 1 << 16
FAN_IN = 16
# tiktoken and tokenizers agree on letters, numbers and white space below this code point
COMMON = "ɐ"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PairIndex:
    """Minimal perfect hash: gives each of n distinct 64-bit keys its own number below n.

    Keys alone in their slot of a level are numbered there; the others go on to
    the next level.  The stored keys tell strangers from members.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys, rest, used = np.zeros(len(keys), np.int64), keys, 0
        while len(rest):
            at = self.slots(rest, len(self.levels), 2 * len(rest) + 1)
            alone = np.bincount(at, minlength=2 * len(rest) + 1) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + used, -1).astype(np.int32))
            found = alone[at]
            self.keys[self.levels[-1][at[found]]] = rest[found]
            used, rest = used + int(found.sum()), rest[~found]

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ np.uint64((level + 1) * BASE % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 for strangers."""
        number, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            number[left] = numbers[self.slots(keys[left], level, len(numbers))]
            left = left[number[left] < 0]
        return np.where(self.keys[number] == keys, number, -1) if len(self.keys) else number


def byte_tokens(source: str) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer file, by id; special tokens are empty."""
    spec = json.loads(source)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["id"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    tokens = [b""] * (1 + max([*vocab.values(), *special]))
    for token, i in vocab.items():
        tokens[i] = b"" if i in special else bytes(byte[c] for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every piece of a sentence-piece model, by id; control pieces are empty."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    raw = lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return [b"" if pieces.is_control(i) else raw(i) for i in range(pieces.get_piece_size())]


def possible_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys (first id * number of second ids + second id) of all pairs that can end together.

    Then one token's bytes end with the other's, so the vocabularies bound their number.
    """

    def by_end(tokens: list[bytes]) -> dict[bytes, list[int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
        return ids

    ends, wide = (by_end(first), by_end(second)), len(second)
    keys = {a * wide + b for a, token in enumerate(first) for k in range(len(token)) for b in ends[1].get(token[k:], ())}
    keys |= {a * wide + b for b, token in enumerate(second) for k in range(len(token)) for a in ends[0].get(token[k:], ())}
    return np.array(sorted(keys), np.int64)


class Table:
    """Tokens as one run of bytes."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(tokens), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return gathered(self.data, self.start[ids], self.size[ids])


class Aligner:
    """Aligns texts unit by unit and remembers the units.

    A unit is a space and what follows it up to the next space between two other
    characters.  No token of either vocabulary reaches over such a place, so units
    can be encoded on their own.
    """

    def __init__(self, source: str, model: bytes, index: PairIndex):
        import sentencepiece
        import tiktoken
        import tokenizers

        first, second = byte_tokens(source), piece_tokens(model)
        self.tables, self.index = (Table(first), Table(second)), index
        self.quick = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(first) if t}, special_tokens={})
        self.exact = tokenizers.Tokenizer.from_str(source)
        self.exact.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [np.array([str(i).encode() for i in range(len(t.size))], object) for t in self.tables]
        byte = np.arange(256)
        self.joins = (byte <= 0x20) | np.isin(byte, (0x85, 0xC2, 0xE1, 0xE2, 0xE3))
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.right = np.zeros(0, bool)
        self.counts = np.zeros((3, 0), np.int64)
        self.links = np.zeros(0, np.int64)
        self.groups: list[bytes] = []

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Units of all ``texts`` in a row, and how many each has."""
        offsets, data = buffers(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
        base, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & (data[:-2] != 32) & ~self.joins[data[2:]]
        cut[base] = True
        at = np.flatnonzero(cut)
        units = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data))
        return units, np.diff(np.searchsorted(at, base))

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        rare = [k for k, unit in enumerate(units) if not unit.isascii() and max(unit) >= COMMON]
        first = [*map(self.quick.encode_ordinary, units)]
        for k, found in zip(rare, self.exact.encode_batch([units[k] for k in rare], add_special_tokens=False)):
            first[k] = found.ids
        return first, self.pieces.encode([unit[1:] for unit in units], num_threads=1)

    def learn(self, units: pa.Array) -> None:
        """Align new units; one whose tokens don't spell it is wrong and has no links."""
        offsets, data = buffers(units)
        size, n = np.diff(offsets), len(units)
        sides, right = [], np.ones(n, bool)
        for table, ids in zip(self.tables, self.encode(units.to_pylist())):
            count = np.fromiter(map(len, ids), np.int64, n)
            flat = np.fromiter((i for own in ids for i in own), np.int64, count.sum())
            owner = np.repeat(np.arange(n), count)
            right &= np.bincount(owner, table.size[flat], n) == size
            sides.append((flat, owner))
        for table, (flat, owner) in zip(self.tables, sides):
            keep = np.flatnonzero(right)
            place = np.repeat(keep, size[keep])
            differs = table.bytes_of(flat[right[owner]]) != gathered(data, offsets[keep], size[keep])
            right[place[differs]] = False
        sides = [(flat[right[owner]], owner[right[owner]]) for flat, owner in sides]
        ends = [np.cumsum(table.size[flat]) for table, (flat, _) in zip(self.tables, sides)]
        shared, *at = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = self.index(sides[0][0][at[0]] * len(self.tables[1].size) + sides[1][0][at[1]])
        if (links < 0).any():
            raise ValueError("tokens end together that can't by the vocabularies")

        # text of the groups: first ids, a bar, second ids; a semicolon after each group
        words, order = [], []
        for side, ((flat, _), end, own) in enumerate(zip(sides, ends, at)):
            group = np.searchsorted(shared, end)
            last = np.zeros(len(flat), bool)
            last[own] = True
            words.append(self.names[side][flat] + np.where(last, b";" if side else b"|", b",").astype(object))
            order.append(2 * group + side)
        words, order = np.concatenate(words), np.concatenate(order)
        spelled = words[np.argsort(order, kind="stable")].tolist()
        counts = np.stack([np.bincount(owner, minlength=n) for owner in (sides[0][1], sides[1][1], sides[0][1][at[0]])])
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        self.groups += [b"".join(spelled[a:b]) for a, b in zip([0, *stops], stops)]
        self.known, self.right = pa.concat_arrays([self.known, units]), np.append(self.right, right)
        self.counts, self.links = np.concatenate((self.counts, counts), 1), np.append(self.links, links)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Place among the known units of every unit of all ``texts``, and how many each text has.

        Empty texts and those that the tokens don't spell have none.
        """
        units, counts = self.units(texts)
        units = units.dictionary_encode()
        distinct, places = units.dictionary, units.indices.to_numpy()
        if len(self.known) > CACHED_UNITS:
            self.clear()
        new = distinct.filter(pc.invert(pc.is_in(distinct, self.known)))
        if len(new):
            self.learn(new)
        places = pc.index_in(distinct, self.known).to_numpy()[places] if len(distinct) else places
        owner = np.repeat(np.arange(len(texts)), counts)
        good = np.bincount(owner, ~self.right[places], len(texts)) == 0
        good &= pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
        return places[good[owner]], np.where(good, counts, 0)


def pair_counter(source: str, model: bytes, index: PairIndex):
    """Arrow function (text) -> how many links each pair has in the task, in pieces of a dense vector."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, total = Aligner(source, model, index), np.zeros(len(index.keys), np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                places, _ = aligner(batch.column(0).slice(lo, hi - lo))
                times = np.repeat(np.bincount(places, minlength=len(aligner.known)), aligner.counts[2])
                total += np.bincount(aligner.links, times, len(total)).astype(np.int64)
        for k, lo in enumerate(range(0, len(total), PIECE)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([total[lo : lo + PIECE]], pa.list_(pa.int64()))], ["piece", "counts"])

    return count


def summed(key: tuple, rows: pa.Table) -> pa.Table:
    counts = rows.column("counts").combine_chunks()
    total = counts.values.to_numpy().reshape(len(counts), -1).sum(0)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "piece": pa.array([key[1].as_py()], pa.int32()), "counts": pa.array([total], pa.list_(pa.int64()))})


def pair_counts(docs: DataFrame, source: str, model: bytes, index: PairIndex) -> np.ndarray:
    """Links of each pair in all texts: the tasks' vectors are summed in a tree, FAN_IN at a time."""
    scratch = Scratch(docs.sparkSession, "token-alignment")
    parts = docs.select("text").mapInArrow(pair_counter(source, model, index), "piece int, counts array<bigint>")
    parts = scratch.keep(parts.select(F.spark_partition_id().cast("bigint").alias("part"), "piece", "counts"), "counts")
    left = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part", "piece").applyInArrow(summed, "part bigint, piece int, counts array<bigint>")
        left = -(-left // FAN_IN)
    found = sorted(parts.collect(), key=lambda r: r.piece)
    return np.concatenate([np.zeros(0, np.int64), *(np.array(r.counts, np.int64) for r in found)]) if found else np.zeros(len(index.keys), np.int64)


def align_tokens(docs: DataFrame, source: str, model: bytes) -> DataFrame:
    """Align the tokens of two vocabularies in each whole ``text``.

    ``source`` is the content of a byte-level tokenizer file, ``model`` that of a
    sentence-piece model; both encode the text after one space, and strings of
    special tokens are plain text.  A link is a pair of tokens, one of each, that end
    at the same byte; these ends cut the tokens into groups.

    Needs doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most frequent one of its second token in all texts, ties included), count_sum
    (over links, the pair's links in all texts) and groups (ids of both sides, as in
    ``1,2|3;4|5,6``).  Null and empty texts, and those that one of the vocabularies
    can't spell, have no tokens.

    Only pairs of which one token ends with the other can be linked.  The vocabularies
    bound their number, so their counts fit into one dense vector per task.
    """
    first, second = byte_tokens(source), piece_tokens(model)
    index = PairIndex(possible_pairs(first, second))
    counts = pair_counts(docs, source, model, index)
    own, top = index.keys % len(second), np.zeros(len(second), np.int64)
    np.maximum.at(top, own, counts)
    best = counts == top[own]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(source, model, index)
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                places, sizes = aligner(batch.column(1).slice(lo, hi - lo))
                unit, n = np.repeat(np.arange(len(aligner.known)), aligner.counts[2]), len(sizes)
                # sums of counts stay whole numbers: differences of running totals in 64 bits
                total = np.diff(np.append(0, np.cumsum(counts[aligner.links]))[np.append(0, np.cumsum(aligner.counts[2]))])
                each = [*aligner.counts, aligner.counts[2], np.bincount(unit, best[aligner.links], len(aligner.known)).astype(np.int64), total]
                stops = np.append(0, np.cumsum(sizes))
                sums = [np.diff(np.append(0, np.cumsum(values[places]))[stops]) for values in each]
                words = [*map(aligner.groups.__getitem__, places.tolist())]
                groups = [b"".join(words[a:b])[:-1] for a, b in zip(stops.tolist(), stops[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, n), *map(pa.array, sums), pa.array(groups, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    fields = T.StructType.fromDDL("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
    return docs.select("doc_id", "text").mapInArrow(report, T.StructType([docs.schema["doc_id"], *fields]))
