"""DataFrame-level helpers: size-checked broadcast, lineage cuts, long reshapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

# Row bound below which a statistics/lookup side is broadcast.  Sides are
# counted first (cheap: they are aggregates or fixed lookups); beyond the
# bound the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it provably has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used between iterations of loops (imputation rounds, label propagation)
    so that plans stay short and a lost executor does not recompute the
    whole history.  Parquet stores wide household rows in a fraction of their size
    in memory, and later steps read only the columns that they use.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, name))


def write_snapshot(df: DataFrame, job: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a fresh run folder of ``job``; return the path."""
    path = run_dir(df.sparkSession, job)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def null_counts_long(df: DataFrame, columns: list[str], extra_aggs: dict | None = None) -> DataFrame:
    """One pass over ``df`` counting NULLs of every column; long output (column_name, n_missing)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__m_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', __m_{i}" for i, c in enumerate(columns))
    return wide.selectExpr("__n as n_rows", f"stack({len(columns)}, {stack}) as (column_name, n_missing)")
