"""Sorting, previews and top-k with explicit tie rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs with missing values last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys])


def preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows, in a stated order when one is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Exactly ``k`` rows; ``order_by`` must end with a unique tiebreak. Plans as TakeOrderedAndProject."""
    return df.orderBy(*order_by).limit(k)


def rank_rows(df: DataFrame, order_by: Sequence[Column], name: str = "rank", by: Sequence[str] = (),
              dense: bool = False, consecutive: bool = False) -> DataFrame:
    """Rank rows within ``by`` groups.

    ``consecutive`` numbers 1, 2, 3 with ties broken by ``order_by``; otherwise tied rows
    share ``1 + number of rows ahead`` (or the dense rank with ``dense``).
    A ranking without ``by`` covers the whole input, so callers use it on aggregated rows.
    """
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    fn = F.row_number() if consecutive else (F.dense_rank() if dense else F.rank())
    return df.withColumn(name, fn.over(w).cast("int"))


def top_k_with_ties(df: DataFrame, col: str, k: int, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Rows whose value ranks within the top ``k`` (descending), all ties at the boundary kept."""
    w = Window.partitionBy(*by).orderBy(F.col(col).desc()) if by else Window.orderBy(F.col(col).desc())
    return df.where(F.col(col).isNotNull()).withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= k)


def rank_categories(df: DataFrame, category: str, value: str, within: Sequence[str] = (),
                    name: str = "order") -> DataFrame:
    """Order categories by the mean of ``value`` (ascending, ties by category), per facet."""
    means = df.groupBy(*within, category).agg(F.avg(value).alias("__mean"))
    return rank_rows(means, [F.col("__mean").asc_nulls_last(), F.col(category)], name, by=within,
                     consecutive=True).drop("__mean")


def competition_rank(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank",
                     descending: bool = True) -> DataFrame:
    """``1 + the number of rows of the group with a larger value`` (smaller when ascending).

    Rows are first counted per distinct value, so the only ordered window runs over the
    distinct values of each group, not over the rows; the result joins back on the value.
    This keeps a ranking of millions of terms from landing in one task.
    """
    freq = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__cnt"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = freq.withColumn(name, (F.coalesce(F.sum("__cnt").over(w), F.lit(0)) + 1).cast("int")).drop("__cnt")
    return df.join(ranks, [*by, value], "left")
