"""Grouped aggregates with named outputs, frequency tables and roll-ups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAMED = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": F.avg,
    "median": F.median,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "sd": F.stddev_samp,
    "nunique": F.count_distinct,
}


def _measure(spec: Column | tuple[str, str]) -> Column:
    if isinstance(spec, Column):
        return spec
    fn, col = spec
    return _NAMED[fn](F.col(col))


def aggregate(df: DataFrame, by: Sequence[str], **measures: Column | tuple[str, str]) -> DataFrame:
    """Grouped aggregate: ``aggregate(df, ['k'], total=('sum', 'x'), avg_x=('mean', 'x'))``.

    A named ``sum`` of nothing is 0. Null group keys form their own group.
    """
    return df.groupBy(*by).agg(*[_measure(m).alias(k) for k, m in measures.items()])


def count_by(df: DataFrame, by: Sequence[str], name: str = "n", sort: bool = False) -> DataFrame:
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(F.desc(name), *by) if sort else out


def count_unique(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct counts of non-null values, one output column per input column."""
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(c) for c in cols])


def aggregate_columns(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column], by: Sequence[str] = ()) -> DataFrame:
    """Apply one aggregate to many columns in a single pass."""
    return df.groupBy(*by).agg(*[fn(F.col(c)).alias(c) for c in cols])


def aggregate_where(df: DataFrame, predicate: Column, col: str, fn: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Aggregate only the rows matching ``predicate``."""
    return df.agg(fn(F.when(predicate, F.col(col))).alias(col))


def collapse_to_grain(df: DataFrame, key: Sequence[str], dims: Sequence[str], measures: Mapping[str, Column],
                      order_by: str) -> DataFrame:
    """Roll up to ``key``, carrying each dimension's first non-null value in ``order_by`` order."""
    dim_aggs = [F.min_by(F.col(d), F.when(F.col(d).isNotNull(), F.col(order_by))).alias(d) for d in dims]
    return df.groupBy(*key).agg(*dim_aggs, *[m.alias(n) for n, m in measures.items()])


def facet_domains(df: DataFrame, facets: Sequence[str], ranges: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values of each facet column, plus min/max rows for range columns."""
    parts = []
    for f in facets:
        parts.append(df.where(F.col(f).isNotNull()).select(
            F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")).distinct())
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    for r in ranges:
        bounds = df.agg(F.min(r).alias("min_value"), F.max(r).alias("max_value")).select(
            F.lit(r).alias("facet"), F.lit(None).cast("string").alias("value"), "min_value", "max_value")
        out = bounds if out is None else out.unionByName(bounds, allowMissingColumns=True)
    return out


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, stored type, row and column counts."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema_df = spark.createDataFrame(fields, "position int, column string, type string")
    counts = df.agg(F.count(F.lit(1)).alias("rows"))
    return attach_scalars(schema_df, counts).withColumn("columns", F.lit(len(fields)).cast("int"))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The one-row side is joined on a constant key and broadcast; its size is one row by
    construction, so this is the plan of a scalar subquery.
    """
    left = df.withColumn("__scalar_key", F.lit(1))
    right = F.broadcast(one_row.withColumn("__scalar_key", F.lit(1)))
    return left.join(right, "__scalar_key", "left").drop("__scalar_key")


def summary_table(df: DataFrame, value: str, by: Sequence[str], digits: int = 2) -> DataFrame:
    """Mean, SD and a '[min-max]' label per group; numbers in the label use ``digits`` decimals, half up."""
    fmt = f"%.{digits}f"
    agg = df.groupBy(*by).agg(F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"),
                              F.stddev_samp(value).alias("sd"), F.min(value).alias("min"), F.max(value).alias("max"))
    label = F.concat(F.lit("["), F.format_string(fmt, "min"), F.lit("-"), F.format_string(fmt, "max"), F.lit("]"))
    return agg.withColumn("range", label)


def composition_shares(df: DataFrame, id_col: str, cols: Sequence[str], names_to: str = "category",
                       prefix: str | None = None) -> DataFrame:
    """Per entity: each column's summed value, the entity total and the column's share of it.

    Rows of an entity are summed first (nulls and NaN ignored, 0 when none remain); the
    share is null when the total is 0. Long output: one row per (entity, column).
    """
    def clean(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c[len(prefix):] if prefix and c.startswith(prefix) else c).alias(names_to), clean(c).alias("__v"))
        for c in cols])).alias("__s")).select(id_col, f"__s.{names_to}", "__s.__v")
    spend = long.groupBy(id_col, names_to).agg(F.coalesce(F.sum("__v"), F.lit(0.0)).alias("value"))
    totals = spend.groupBy(id_col).agg(F.sum("value").alias("total"))
    out = spend.join(totals, id_col)
    return out.withColumn("share", F.when(F.col("total") != 0, F.col("value") / F.col("total")))
