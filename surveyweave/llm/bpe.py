"""Byte-pair encoding of text columns with a word-level BPE vocabulary, and its inverse."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import buffers, tidy

SLICE = 1 << 22
CACHED_WORDS = 200_000
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def letter_kinds() -> np.ndarray:
    """Kind of every code point: 0 white space, 1 letter, 2 number, 3 other."""
    kinds = np.full(0x110000, 3, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((0, r"\s"), (1, r"\p{L}"), (2, r"\p{N}")):
        kinds[np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


class WordBPE:
    """Encoder for a tokenizer file of this kind: NFC and lower case, words by ``WORDS``, bytes, merges by rank.

    Texts are cut into words as arrays of code points; each distinct word is
    merged once.  The symbols of all words to merge lie in one flat array.  A
    round merges each word's pair of lowest rank; pairs are looked up by binary
    search in the sorted pair keys.
    """

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, source: str):
        spec = json.loads(source)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        if not any(p.get("pattern") == {"Regex": self.WORDS} for p in spec["pre_tokenizer"]["pretokenizers"]):
            raise ValueError("the tokenizer splits words by another pattern")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: t for t, i in (vocab | self.special).items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.kinds, letters = letter_kinds(), byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        self.width = max(self.names) + 1
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs]) for k in (0, 1))
        self.made, keys = np.array([vocab[a + b] for a, b in pairs]), left * self.width + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        first_use = np.full(self.width, NEVER)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        # merges whose product may merge again at a lower rank: those go one place at a time
        self.single = first_use[self.made] < np.arange(len(pairs))
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.flat, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each has."""
        offsets, data = buffers(words)
        data, size = data[offsets[0] : offsets[-1]], np.diff(offsets)
        symbol, word = self.inner[data], np.repeat(np.arange(len(words)), size)
        ends = np.cumsum(size) - 1
        symbol[ends] = self.last[data[ends]]
        rank = np.append(self.ranks(symbol[:-1], symbol[1:]), NEVER)
        rank[ends] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            stays = lowest != NEVER
            done.append((word[~stays], symbol[~stays]))
            hits = np.flatnonzero((rank == lowest) & stays)
            if not len(hits):
                break
            # neighbouring hits overlap (a a a): take every other one from the left of such a run
            count = np.arange(len(hits))
            run = np.append(True, np.diff(hits) > 1)
            hits = hits[(count - np.maximum.accumulate(np.where(run, count, 0))) % 2 == 0]
            fresh = np.append(True, word[hits[1:]] != word[hits[:-1]])
            hits = hits[fresh | ~self.single[rank[hits]]]
            symbol[hits] = self.made[rank[hits]]
            stays[hits + 1] = False
            at = np.cumsum(stays)[hits] - 1
            symbol, word, rank = symbol[stays], word[stays], rank[stays]
            changed = np.zeros(len(word), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            at = np.flatnonzero(changed)
            more = at[at < len(word) - 1]
            rank[at] = NEVER
            more = more[word[more] == word[more + 1]]
            rank[more] = self.ranks(symbol[more], symbol[more + 1])
        word, symbol = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        return symbol[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all ``texts`` in a row, and how many each has."""
        text = "\n".join([*texts, ""])
        if not text.isascii():
            # texts end in a line break, which nothing composes with
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        breaks = np.cumsum([0, *(t.count("\n") + 1 for t in texts)])
        text = text.lower()
        point = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kinds[point]
        first = (kind != 0) & ((kind == 2) | np.append(True, kind[1:] != kind[:-1]))
        mark = np.flatnonzero((point == ord("'")) & first)
        one, two = point[mark + 1], point[np.minimum(mark + 2, len(point) - 1)]
        short = np.isin(one, [*map(ord, "stmd")])
        long = np.isin(one, [*map(ord, "rv")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        after = np.concatenate((mark[short] + 2, mark[long] + 3))
        first[mark[short | long] + 1] = False
        first[after[kind[after] == 1]] = True

        width = 1 + (point >= 0x80).astype(np.int8) + (point >= 0x800) + (point >= 0x10000)
        data = np.frombuffer(text.encode(), np.uint8)[np.repeat(kind != 0, width)]
        upto = np.append(0, np.cumsum(np.where(kind != 0, width, 0)))
        begins = np.flatnonzero(first)
        offsets = np.append(upto[begins], upto[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data.tobytes()))
        ends = np.append(-1, np.flatnonzero(point == 10))[breaks]
        return words, np.diff(np.searchsorted(begins, ends))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and how many each has."""
        if any(mark in text for text in texts for mark in self.special):
            return self.encode_marked(texts)
        words, rows = self.split(texts)
        words = words.dictionary_encode()
        distinct, places = words.dictionary, words.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:
            self.clear()
        new = distinct.filter(pc.invert(pc.is_in(distinct, self.known)))
        if len(new):
            flat, size = self.merge(new)
            self.start = np.append(self.start, len(self.flat) + np.cumsum(size) - size)
            self.flat, self.size = np.append(self.flat, flat), np.append(self.size, size)
            self.known = pa.concat_arrays([self.known, new])
        at = pc.index_in(distinct, self.known).to_numpy()[places] if len(distinct) else places
        upto = np.append(0, np.cumsum(self.size[at]))
        return gathered(self.flat, self.start[at], self.size[at]), np.diff(upto[np.append(0, np.cumsum(rows))])

    def encode_marked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts that hold special tokens: these stand between parts encoded on their own."""
        split = [self.marks.split(t) for t in texts]
        ids, sizes = self.encode([part for parts in split for part in parts[::2]])
        pieces = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        out = [[next(pieces) if k % 2 == 0 else [self.special[part]] for k, part in enumerate(parts)] for parts in split]
        joined = [np.concatenate(parts).astype(np.int32) for parts in out]
        return np.concatenate(joined), np.array([len(x) for x in joined])

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


def gathered(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``start`` and have ``size`` items, one after another."""
    upto = np.cumsum(size)
    return flat[np.repeat(start - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)]


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE`` bytes, one row at least."""
    total = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)))
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + SLICE, "right")) - 1)
        yield row, min(stop, len(column))
        row = stop


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` (array of int), the encoding of each whole ``text``; ``tokenizer`` is the file's content.

    Null and empty texts get an empty array.  Other columns stay; an ``ids``
    column is replaced.  Strings of special tokens in a text become those tokens.
    """
    docs = docs.drop("ids")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordBPE(tokenizer)
        for batch in batches:
            for lo, hi in slices(batch.column(at)):
                part = batch.slice(lo, hi - lo)
                ids, sizes = model.encode(pc.fill_null(part.column(at), "").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "ids"])

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by spaces; a null array counts as empty."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordBPE(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [model.decode(x.values.to_pylist()) if x.is_valid else "" for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(tidy(run), T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, by spaces) and of the decoded text."""
    found = decode_ids(encode_texts(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
