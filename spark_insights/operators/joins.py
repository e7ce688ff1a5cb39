"""Equi-joins with explicit null semantics, presence flags and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have and still be broadcast by these helpers.
BROADCAST_MAX_ROWS = 2_000_000


# Largest planner size estimate (bytes) accepted without counting rows.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after checking its size.

    The planner's size estimate comes first: for a scan with filters and projections it
    is bounded by the bytes of the files read. When that estimate is too large to decide,
    one count over the side checks it has at most ``max_rows`` rows. Beyond the bound the
    frame is returned unchanged and the planner falls back to a shuffle join, with
    adaptive execution free to switch to a broadcast from runtime sizes.
    """
    try:
        estimate = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        estimate = None
    if estimate is not None and estimate <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], match_nulls: bool = False) -> DataFrame:
    """Left join on shared key names. ``match_nulls`` makes null keys match each other."""
    keys = _keys(on)
    if not match_nulls:
        return left.join(right, keys, "left")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two frames share."""
    common = [c for c in left.columns if c in set(right.columns)]
    if not common:
        raise ValueError("natural_left_join: no shared columns")
    return left.join(right, common, "left")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, _keys(on), "inner")


def full_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, _keys(on), "full")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``."""
    return left.join(right, _keys(on), "left_anti")


def flag_matches(left: DataFrame, left_key: Column, right_keys: DataFrame, name: str) -> DataFrame:
    """Add an int column ``name``: 1 when ``left_key`` occurs in ``right_keys``, else 0.

    ``right_keys`` is a one-column frame; it is deduplicated first so that a key listed
    twice can never double a left row.
    """
    key_col = right_keys.columns[0]
    keys = right_keys.where(F.col(key_col).isNotNull()).distinct().withColumnRenamed(key_col, "__flag_key")
    tagged = left.withColumn("__left_key", left_key)
    joined = tagged.join(keys.withColumn("__hit", F.lit(1)), tagged["__left_key"] == keys["__flag_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("__hit"), F.lit(0)).cast("int")).drop(
        "__left_key", "__flag_key", "__hit")


def match_indicator(left: DataFrame, right: DataFrame, on: str | Sequence[str], name: str = "_merge") -> DataFrame:
    """Left join that marks each row 'both' or 'left_only', like an indicator merge."""
    keys = _keys(on)
    marked = right.withColumn("__matched", F.lit(True))
    out = left.join(marked, keys, "left")
    return out.withColumn(name, F.when(F.col("__matched"), "both").otherwise("left_only")).drop("__matched")
