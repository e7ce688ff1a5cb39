"""Window operators. Every window is partitioned by an entity or group key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_stat(df: DataFrame, by: Sequence[str], **measures: Column) -> DataFrame:
    """Attach a group's aggregate to each of its rows (grouped mutate)."""
    w = Window.partitionBy(*by)
    return df.withColumns({k: m.over(w) for k, m in measures.items()})


def with_group_count(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*by)))


def with_lag(df: DataFrame, col: str, by: Sequence[str], order_by: Sequence[str], n: int = 1,
             name: str | None = None) -> DataFrame:
    """Value of ``col`` from the previous row of the same entity, in ``order_by`` order."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name or f"lag_{col}", F.lag(col, n).over(w))


def with_record_id(df: DataFrame, is_start: Column, by: Sequence[str], order_by: Sequence[str],
                   name: str = "record_id") -> DataFrame:
    """Number records by a running count of start markers within each ``by`` group."""
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.when(is_start, 1).otherwise(0)).over(w))


def share_within(df: DataFrame, by: Sequence[str], category: str, weight: str | None = None,
                 count_name: str = "n", share_name: str = "share") -> DataFrame:
    """Each category's share of its group: aggregate first, then divide by the group total."""
    measure = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    agg = df.groupBy(*by, category).agg(measure.alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*by))
    return agg.withColumn(share_name, F.try_divide(F.col(count_name), total))


def stack_bounds(df: DataFrame, by: Sequence[str], order_by: Sequence[str], value: str,
                 lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Running lower and upper bounds of stacked values within each group."""
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(lower, F.coalesce(F.sum(value).over(w), F.lit(0))).withColumn(
        upper, F.col(lower) + F.col(value))


def top_n_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked at most ``n`` within their group, ties kept (``rank`` semantics).

    Spark plans the filter as a per-partition WindowGroupLimit ahead of the shuffle, so
    each task forwards only its local top rows.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= n)
