"""Removal of passages that repeat across documents, found by runs of words wherever these stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .language_model import distinct, packed, unpacked
from .scratch import Scratch
from .text import BASE, WINDOW, WordHasher, buffers, mix, tidy

LEAST_WORDS = 20
MARK = 10
REACH = LEAST_WORDS - MARK + 1
FACTOR = np.uint64(0xD6E8FEB86659FD93)
RUN = 8 << 20
SHARE = 16 << 20
LEAST = -(1 << 63)
WINDOWS_ASKED = pa.schema({"run": pa.int64(), "share": pa.int32(), "high": pa.binary(), "low": pa.binary(), "ids": pa.binary(), "keys": pa.binary()})
CUTS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def marks(counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, mark, at, n): the ``n`` windows from word ``at`` of a text on have this mark.

    A window is ``LEAST_WORDS`` words in a row; its mark is the smallest hash of
    ``MARK`` words in a row inside it.  So equal windows have equal marks, whatever
    stands around them, and neighbours mostly share one.
    """
    size = len(words) - LEAST_WORDS + 1
    if size <= 0:
        return (np.zeros(0, np.int64),) * 4
    low = np.zeros(len(words) - MARK + 1, np.uint64)
    for j in range(MARK):
        low = low * FACTOR + words[j : j + len(low)]
    low, span = mix(low), 1
    while span < REACH:
        step = min(span, REACH - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(text[:size] == text[LEAST_WORDS - 1 :])
    text, low = text[whole], low[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    # only words that repeat at once keep a mark for longer than REACH windows; they get it several times
    new |= (np.arange(len(whole)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % REACH == 0
    first = np.flatnonzero(new)
    return text[first], low[first].view(np.int64), whole[first] - (np.cumsum(counts) - counts)[text[first]], np.diff(np.append(first, len(whole)))


def collect_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of any columns -> runs of rows, up to about ``RUN`` bytes, each in one compressed row."""
    waiting, size = [], 0

    def run() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(waiting).combine_chunks())
        return pa.RecordBatch.from_pydict({"size": [size], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        step = max(1, len(batch) * RUN // max(batch.nbytes, 1))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            waiting, size = [*waiting, part], size + part.nbytes
            if size >= RUN:
                yield run()
                waiting, size = [], 0
    if waiting:
        yield run()


class Passages(WordHasher):
    """Words, marks and windows of the texts of a run; ``rows`` ends with the columns id and key of each text."""

    def __init__(self, rows: bytes, text_at: int):
        super().__init__()
        byte = np.arange(256, dtype=np.uint64)
        self.exact = [mix((byte + np.uint64(1)) * factor) for factor in (FACTOR, np.uint64(BASE))]
        self.table = pa.ipc.open_stream(rows).read_all().combine_chunks()
        offsets, self.data = buffers(self.table.column(text_at).chunk(0))
        self.offsets, self.pieces, starts, ends, found, row, words = offsets, [], [], [], [], 0, 0
        while row < len(offsets) - 1:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + WINDOW, "right")) - 1)
            lo, hi, cuts = offsets[row], offsets[stop], offsets[row : stop + 1] - offsets[row]
            start, end, hashes = self._window(self.data[lo:hi], cuts)
            counts = np.diff(np.searchsorted(start, cuts))
            text, mark, at, n = marks(counts, hashes)
            found.append((row + text, mark.view(np.uint64), words + (np.cumsum(counts) - counts)[text] + at, n))
            self.pieces.append((lo, hi, words, words + len(start)))
            starts, ends, row, words = [*starts, (lo + start).astype(np.int32)], [*ends, (lo + end).astype(np.int32)], stop, words + len(start)
        self.start, self.end = np.concatenate(starts), np.concatenate(ends)
        self.text, mark, self.at, self.n = map(np.concatenate, zip(*found))
        self.marks, self.mark, self.places = distinct(mark)

    def digests(self, lo: int, hi: int, first: int, last: int) -> Iterator[np.ndarray]:
        """Two hashes of the bytes of each window of a piece, from its first word to the end of its last."""
        data, start, end = self.data[lo:hi], self.start[first:last] - lo, self.end[first:last] - lo
        for value in self.exact:
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(value[data] * self.up[: len(data)], out=total[1:])
            part = lambda begin, stop: mix((total[stop] - total[begin]) * self.down[begin] + (stop - begin).astype(np.uint64))
            spaced, digest = part(start[:-1], start[1:]), np.zeros(len(start) - LEAST_WORDS + 1, np.uint64)
            for j in range(LEAST_WORDS - 1):
                digest = digest * FACTOR + spaced[j : j + len(digest)]
            yield mix(digest * FACTOR + part(start, end)[LEAST_WORDS - 1 :])

    def compare(self, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find equal windows in the run among those whose mark is ``often`` found; return both hashes of each group of equal ones.

        ``window`` and ``owner`` are the first word and the text of each, by id and
        key of the text.  ``new`` tells where a group starts, and ``best`` is the
        earliest window of each.
        """
        chosen = often[self.mark]
        at, n = self.at[chosen], self.n[chosen]
        window, owner = np.repeat((at - np.cumsum(n) + n).astype(np.int32), n), np.repeat(self.text[chosen].astype(np.int32), n)
        window += np.arange(len(window), dtype=np.int32)
        high, low = np.zeros(len(window), np.uint64), np.zeros(len(window), np.uint64)
        for lo, hi, first, last in self.pieces:
            here = slice(*np.searchsorted(window, (first, last)))
            if here.start < here.stop:
                high[here], low[here] = (digest[window[here] - first] for digest in self.digests(lo, hi, first, last))
        # a missing id comes before all others
        ids, keys = (np.asarray(pc.fill_null(self.table.column(i), LEAST)).astype(np.int64) for i in (-2, -1))
        rank = np.empty(len(ids), np.int64)
        rank[np.lexsort((keys, ids))] = np.arange(len(ids))
        order = np.argsort(rank[owner], kind="stable").astype(np.int32)
        order = order[np.argsort(high[order], kind="stable")]
        self.ids, self.keys, self.window, self.owner = ids, keys, window[order], owner[order]
        del window, owner
        high, low = high[order], low[order]
        self.new = np.ones(len(order), bool)
        self.new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        self.best = np.flatnonzero(self.new).astype(np.int32)
        return high[self.best], low[self.best]

    def cuts(self, own: np.ndarray) -> dict[int, list[dict]]:
        """Spans to cut for each text that has some; ``own`` tells for each group if no text outside the run has it earlier."""
        group, new = np.cumsum(self.new, dtype=np.int32) - 1, self.new.copy()
        winner = self.owner[self.best][group]
        mine = own[group] & (self.ids[self.owner] == self.ids[winner]) & (self.keys[self.owner] == self.keys[winner])
        # the first place of each window in its text
        new[1:] |= self.owner[1:] != self.owner[:-1]
        first_place = self.window[np.flatnonzero(new)[np.cumsum(new, dtype=np.int32) - 1]]
        again = np.bincount(self.owner[~mine | (first_place != self.window)], minlength=len(self.ids)) > 0
        rows = np.flatnonzero(again[self.owner])
        rows = rows[np.argsort(self.window[rows])]
        found, edges = {}, np.flatnonzero(np.diff(self.owner[rows])) + 1
        for part in np.split(rows, edges) if len(rows) else []:
            text = int(self.owner[part[0]])
            lo, hi = self.offsets[text], self.offsets[text + 1]
            word, stop = np.searchsorted(self.start, (lo, hi))
            places, first = (self.window[part] - word).tolist(), (first_place[part] - word).tolist()
            windows = Windows(self.data[lo:hi].tobytes(), (self.start[word:stop] - lo).tolist(), (self.end[word:stop] - lo).tolist(), dict(zip(places, first)))
            spans = windows.cuts({i for i, ours in zip(first, mine[part].tolist()) if ours})
            if spans:
                found[text] = spans
        return found


class Windows:
    """Some windows of one text; ``first`` maps each to its first place in the text, ``start`` and ``end`` are those of words."""

    def __init__(self, raw: bytes, start: list[int], end: list[int], first: dict[int, int]):
        self.raw, self.start, self.end, self.first = raw, start, end, first

    def repeated(self, own: set[int]) -> Iterator[int]:
        """Windows that occur before; ``own`` are those of which no other text has an earlier copy.

        Within the text a copy counts if it starts after the end of the first.
        Words said over and over in one line are one place, not copies.
        """
        last: dict[int, tuple[int, int]] = {}
        for i, first in self.first.items():
            if first not in own:
                yield i
                continue
            before, origin = last.get(first, (i, i))
            if i - before >= LEAST_WORDS or self.raw.find(b"\n", self.start[before], self.start[i]) >= 0:
                origin = i
            last[first] = i, origin
            if origin - first >= LEAST_WORDS:
                yield i

    def cuts(self, own: set[int]) -> list[dict]:
        """Spans in bytes that the repeated windows cover, with the white space behind them.

        A passage that starts inside a line leaves the line break behind it.
        """
        spans: list[list[int]] = []
        for i in self.repeated(own):
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + LEAST_WORDS
            else:
                spans.append([i, i + LEAST_WORDS])
        found = []
        for i, stop in spans:
            start, end = self.start[i], self.end[stop - 1]
            behind = self.start[stop] if stop < len(self.start) else len(self.raw)
            inside = self.raw[:start].rpartition(b"\n")[2].strip() if b"\n" in self.raw[end:behind] else b""
            found.append({"start": start, "end": end if inside else behind})
        return found


def shares_of(keys: np.ndarray, shares: int) -> list[slice]:
    """Where each share of the hash range lies in sorted hashes."""
    cuts = np.searchsorted(keys, np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)).tolist()
    return [slice(*edges) for edges in zip([0, *cuts], [*cuts, len(keys)])]


def flags(answers: pa.Table, windows: bool, n: int) -> np.ndarray:
    """The answers to what a run asked about its marks or windows, in the order of their hashes."""
    found = sorted((share, size, bits) for kind, share, size, bits in zip(*(answers.column(c).to_pylist() for c in ("windows", "share", "n", "bits"))) if kind == windows)
    parts = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for _, size, bits in found]
    return np.concatenate(parts) if parts else np.zeros(n, bool)


def answered(asked: pa.Table, windows: bool, sizes: list[int], yes: np.ndarray) -> pa.Table:
    parts = np.split(yes, np.cumsum(sizes)[:-1])
    return pa.table({
        "run": asked.column("run"), "windows": pa.array([windows] * len(sizes)), "share": asked.column("share"),
        "n": pa.array(sizes, pa.int32()), "bits": pa.array([np.packbits(part).tobytes() for part in parts], pa.binary())})


def often_marked(asked: pa.Table) -> pa.Table:
    """Which marks stand in several places."""
    keys = [unpacked(x) for x in asked.column("marks").to_pylist()]
    sizes = [len(k) for k in keys]
    _, place, runs = distinct(np.concatenate(keys))
    often = runs > 1
    several = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(asked.column("several").to_pylist(), sizes)]
    often[place[np.concatenate(several).astype(bool)]] = True
    return answered(asked, False, sizes, often[place])


def earliest(asked: pa.Table) -> pa.Table:
    """Which windows have no equal one in a text with a smaller id, or the same id and a smaller key."""
    ids = [unpacked(x).view(np.int64) for x in asked.column("ids").to_pylist()]
    sizes, ids = [len(x) for x in ids], np.concatenate(ids)
    high, low, keys = (np.frombuffer(b"".join(asked.column(c).to_pylist()), kind) for c, kind in (("high", np.uint64), ("low", np.uint64), ("keys", np.int64)))
    order = np.lexsort((keys, ids, low, high))
    new = np.ones(len(order), bool)
    new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    yes = np.empty(len(order), bool)
    yes[order] = (ids[order] == ids[first]) & (keys[order] == keys[first])
    return answered(asked, True, sizes, yes)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep one copy of every passage that several places share and cut the others.

    Needs doc_id and text; all columns stay, ``text`` loses the repeated passages,
    and ``cut_spans`` lists them as (start, end) in bytes of the original text (null
    where nothing went).  A passage is any ``LEAST_WORDS`` words or more in a row,
    within a line or across lines, whose bytes occur before: with a smaller doc_id,
    or further up in the same text.  Each goes in its full length.  Null texts stay
    null.  Rows with equal id and text count as one and share a fate.

    Texts travel in runs.  A run asks once for each of its distinct marks (see
    ``marks``) whether it stands in several places; only windows with such a mark are
    compared, by 128-bit hashes of their bytes.  It asks once for each of these, too,
    whether an earlier text has it.  Answers are single bits, so neither a frequent
    passage nor a frequent source meets in one task.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    docs = docs.drop("cut_spans")
    text_at, schema = docs.columns.index("text"), T.StructType([*docs.schema.fields, T.StructField("cut_spans", CUTS)])
    named = docs.select("*", F.col("doc_id").cast("bigint").alias("repeated: id"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("repeated: key"))
    runs = scratch.keep(named.mapInArrow(tidy(collect_rows), "size bigint, rows binary").withColumn("run", F.monotonically_increasing_id()), "runs")
    shares = (runs.agg(F.sum("size")).first()[0] or 0) // SHARE + 1

    def ask_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, rows in zip(*(column.to_pylist() for column in batch.columns)):
                found = Passages(rows, text_at)
                parts = [(i, packed(found.marks[s]), np.packbits(found.places[s] > 1).tobytes()) for i, s in enumerate(shares_of(found.marks, shares)) if s.start < s.stop]
                if parts:
                    share, keys, several = zip(*parts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([run] * len(parts), pa.int64()), pa.array(share, pa.int32()), pa.array(keys, pa.binary()), pa.array(several, pa.binary())], ["run", "share", "marks", "several"])

    def ask_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Passages(left.column("rows")[0].as_py(), text_at)
        high, low = found.compare(flags(right, False, len(found.marks)))
        run, ids, keys, owner = left.column("run")[0].as_py(), found.ids, found.keys, found.owner[found.best]
        del found
        # hashes don't shrink, so only ids are packed; a batch for each share keeps what travels at once small
        return pa.Table.from_batches([pa.RecordBatch.from_pylist([{
            "run": run, "share": i, "high": high[s].tobytes(), "low": low[s].tobytes(), "ids": packed(ids[owner[s]]), "keys": keys[owner[s]].tobytes()}], WINDOWS_ASKED)
            for i, s in enumerate(shares_of(high, shares)) if s.start < s.stop], WINDOWS_ASKED)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Passages(left.column("rows")[0].as_py(), text_at)
        found.compare(flags(right, False, len(found.marks)))
        spans = found.cuts(flags(right, True, len(found.best)))
        table = found.table.select(range(len(found.table.columns) - 2))
        texts = table.column(text_at).to_pylist()
        for i, gone in spans.items():
            raw, at, kept = texts[i].encode(), 0, []
            for s in gone:
                kept.append(raw[at : s["start"]])
                at = s["end"]
            texts[i] = b"".join([*kept, raw[at:]]).decode().removesuffix("\n")
        table = table.set_column(text_at, table.schema.field(text_at), pa.array(texts, table.schema.field(text_at).type))
        return table.append_column("cut_spans", pa.array([spans.get(i) for i in range(len(texts))], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))

    bits = "run bigint, windows boolean, share int, n int, bits binary"
    together = lambda answers: runs.select("run", "rows").groupBy("run").cogroup(answers.groupBy("run"))
    asked = runs.select("run", "rows").mapInArrow(tidy(ask_marks), "run bigint, share int, marks binary, several binary")
    often = scratch.keep(asked.groupBy("share").applyInArrow(often_marked, bits), "marks")
    asked = together(often).applyInArrow(ask_windows, "run bigint, share int, high binary, low binary, ids binary, keys binary")
    first = scratch.keep(asked.groupBy("share").applyInArrow(earliest, bits), "windows")
    return together(often.unionByName(first)).applyInArrow(cut, schema)
