"""Credentials in text: known forms by pattern, unknown ones by the entropy of sliding windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, group whose length counts, least length; in the order in which kinds are listed
FORMS = (
    ("assign", r"""(?=[aApPsStT])((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
# alphabet, pattern of strings that use it alone, least entropy of a window in bits a character
CLASSES = (
    ("0123456789abcdef", r"^[0-9a-fA-F]+$", 3.3),
    ("0123456789abcdefghijklmnopqrstuvwxyz", r"^([0-9a-z]+|[0-9A-Z]+)$", 3.7),
    ("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/=_-", r"", 3.9),
)
# harmless strings: no digit, numbers, UUIDs, words and numbers joined, placeholders
ALLOWED = (
    r"^[^0-9]*$",
    r"^[0-9+/=_-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^([A-Za-z]+|[0-9]{1,8})([/=_-]+([A-Za-z]+|[0-9]{1,8}))*$",
    r"(?i)example|placeholder|changeme|xxxx",
)


def located(text: Column, matches: Column, pattern: str) -> Column:
    """(start, end) in code points of each match: the lengths of gaps and matches, summed from the left."""
    gaps = F.when(F.size(matches) > 0, F.split(text, pattern, -1))
    steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")
    walk = F.aggregate(
        F.filter(steps, lambda x: x["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct((done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + x["size"]).alias("end")))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.coalesce(walk, none)


def peak_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    Keeps one count per letter and the sum of c * log2(c); a step changes only
    the letter that enters the window and the one that leaves it.
    """
    part = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))
    codes = F.transform(F.split(value, "(?!$)"), lambda c: F.position(c, F.lit(alphabet)))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), window), codes), F.lit(1), F.size(codes))
    steps = F.zip_with(codes, left, lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def move(done: Column, x: Column) -> Column:
        one = lambda test: F.when(test, 1).otherwise(0)
        count = lambda letter: F.coalesce(F.get(done["counts"], letter - 1), F.lit(0))
        fewer = F.when(x["old"] > 0, F.get(part, count(x["old"]) - 1) - F.get(part, count(x["old"]))).otherwise(0.0)
        more = F.get(part, count(x["new"]) + 1) - F.get(part, count(x["new"]))
        total = done["total"] + F.when(x["new"] == x["old"], 0.0).otherwise(fewer + more)
        return F.struct(
            F.transform(done["counts"], lambda c, k: c + one(k + 1 == x["new"]) - one(k + 1 == x["old"])).alias("counts"),
            total.alias("total"),
            (done["read"] + 1).alias("read"),
            F.when(done["read"] + 1 >= window, F.greatest(done["best"], math.log2(window) - total / window)).otherwise(0.0).alias("best"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(0).alias("read"), F.lit(0.0).alias("best"),
    )
    return F.aggregate(steps, start, move, lambda done: done["best"])


def long_enough(pattern: str, group: int, least: int):
    return lambda match: F.length(F.regexp_extract(match, pattern, group)) >= least


def random_looking(value: Column) -> Column:
    """Whether a string is in its smallest character class too disordered for text and not allowed."""
    test = F.lit(False)
    for alphabet, pattern, least in reversed(CLASSES):
        plain = value if alphabet.lower() != alphabet else F.lower(value)
        test = F.when(value.rlike(pattern), peak_entropy(plain, alphabet) >= least).otherwise(test)
    for pattern in ALLOWED:
        test = ~value.rlike(pattern) & test
    return test


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end), to documents with a ``text`` column.

    Positions count code points, ends are exclusive.  Kinds are assign, access
    and hex (``FORMS``: matches from the left that don't overlap within a kind)
    and entropy: strings of 20 characters or more with a digit, a disordered
    window and no overlap with the other kinds, unless ``ALLOWED`` names them.
    Sorted by start, then by kind in that order.  A null text is empty and has
    none.  All work is done by column expressions, row by row, with no shuffle.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    name = lambda kind: f"secrets: {kind}"
    matches = {name(kind): F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern, _, _ in FORMS}
    found = docs.withColumns(matches | {name("entropy"): F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))})

    def spans(kind: str, order: int, pattern: str, keep: Column) -> Column:
        """Located matches for which ``keep``, an array of booleans beside them, is true."""
        placed = F.zip_with(located(text, F.col(name(kind)), pattern), keep, lambda at, ok: F.struct(
            at["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), at["end"].alias("end"), ok.alias("ok")))
        return F.when(F.exists(keep, lambda ok: ok), F.filter(placed, lambda x: x["ok"])).otherwise(none)

    none = F.expr("CAST(array() AS array<struct<start: int, order: int, kind: string, end: int, ok: boolean>>)")
    base = F.concat(*(
        spans(kind, k, pattern, F.transform(F.col(name(kind)), long_enough(pattern, group, least)))
        for k, (kind, pattern, group, least) in enumerate(FORMS)
    ))
    found = found.withColumns({name("disorder"): F.transform(F.col(name("entropy")), random_looking), name("base"): base})
    found = found.withColumn(name("more"), spans("entropy", len(FORMS), CANDIDATE, F.col(name("disorder"))))
    free = F.filter(F.col(name("more")), lambda x: ~F.exists(F.col(name("base")), lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    every = F.transform(F.array_sort(F.concat(F.col(name("base")), free)), lambda x: F.struct(*(x[part].alias(part) for part in ("start", "kind", "end"))))
    return found.select(*(docs[c] for c in docs.columns), every.alias("secrets"))
