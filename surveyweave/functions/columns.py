"""Reusable Column expressions for decoding survey answers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  NULL is the only missing-value marker throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_null(df_columns: Iterable[str], name: str, dtype: str = "double") -> Column:
    """The column if the table has it, else a typed NULL (schemas differ by wave)."""
    if name in set(df_columns):
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def trimmed(c: str | Column) -> Column:
    """Surrounding white space removed (ids sometimes carry a trailing blank)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def code_flag(c: str | Column, yes: int = 1) -> Column:
    """1.0 when a numeric code equals ``yes``, 0.0 for any other code, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise((c == yes).cast("double"))


def text_flag(c: str | Column, prefix: str = "1") -> Column:
    """1.0 when a coded text answer such as ``"1. YES"`` starts with ``prefix``.

    Leading/trailing blanks are ignored, any other text gives 0.0, NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(t.startswith(prefix).cast("double"))


def by_wave(wave: Column, cases: Mapping[int | tuple, Column], default: Column | None = None) -> Column:
    """Pick an expression per wave: ``{1: a, (2, 3): b}``; unmatched waves give ``default``."""
    expr = None
    for k, v in cases.items():
        cond = wave.isin(*k) if isinstance(k, tuple) else (wave == k)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip into ``[lo, hi]`` keeping NULL (``least``/``greatest`` alone would skip NULLs)."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)


def row_mean(parts: list[Column]) -> Column:
    """Mean of the non-null parts of a row; NULL when every part is NULL."""
    total = sum((F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts), F.lit(0.0))
    present = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
    return F.when(present > 0, total / present)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def indicator(cond: Column) -> Column:
    """1 when the condition holds, 0 when it does not or is NULL."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def literal_map(mapping: Mapping, key: Column) -> Column:
    """Look a key up in a small literal map (unknown key gives NULL)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[key]
