"""Wide/long reshaping and splitting of strings into rows or columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], names_to: str = "name",
            values_to: str = "value", strip_prefix: str | None = None) -> DataFrame:
    """Wide to long; missing values stay as rows. ``strip_prefix`` trims the name column."""
    out = df.unpivot(list(ids), list(cols), names_to, values_to)
    if strip_prefix:
        out = out.withColumn(names_to, F.regexp_replace(names_to, "^" + strip_prefix, ""))
    return out


def to_wide(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str,
            values: Sequence[object] | None = None, fill=None, agg=F.sum) -> DataFrame:
    """Long to wide. Pass ``values`` to bound the output width and skip the discovery pass."""
    grouped = df.groupBy(*ids)
    pivoted = (grouped.pivot(names_from, list(values)) if values is not None else grouped.pivot(names_from))
    out = pivoted.agg(agg(values_from))
    if fill is not None:
        out = out.fillna(fill, subset=[c for c in out.columns if c not in ids])
    return out


def split_to_rows(df: DataFrame, col: str, pattern: str | None = None, pos_name: str = "pos",
                  value_name: str | None = None) -> DataFrame:
    """One row per piece of a string split (or of an array column), with its 1-based position."""
    arr = F.split(F.col(col), pattern) if pattern is not None else F.col(col)
    value_name = value_name or col
    return df.select(*[c for c in df.columns if c != col], F.posexplode(arr).alias(pos_name, value_name)).withColumn(
        pos_name, F.col(pos_name) + 1)


def split_to_columns(df: DataFrame, col: str, into: Sequence[str], sep: str) -> DataFrame:
    """Split a string into named columns; missing pieces are null."""
    parts = F.split(F.col(col), sep)
    return df.withColumns({name: F.get(parts, i) for i, name in enumerate(into)})


def unpack_struct(df: DataFrame, col: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Promote fields of a struct column to top-level columns."""
    names = fields or [f.name for f in df.schema[col].dataType.fields]
    return df.select(*[c for c in df.columns if c != col], *[F.col(f"{col}.{f}").alias(f) for f in names])
