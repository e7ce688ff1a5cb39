"""Declared schemas and a validating Parquet reader for the raw tables.

Each raw table is read with its declared schema: the reader checks that every declared
column exists with a compatible type before any job runs, then projects the columns in
declared order. Projection is lazy, so Catalyst still prunes unused columns down to the
Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

#: Stored bytes that a stream reads in one batch; a larger file is a batch of its own.
BATCH_BYTES = 256 * 1024 * 1024

SPEND_CATEGORIES = (
    "beef", "chicken", "seafood", "protein_other", "sugar", "frozen", "carbs_junk",
    "carbs_whole", "cans", "dairy", "prep", "fruit", "veg",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _struct(
        ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
        ("customer_id", S), ("product_id", S), ("category", S), ("sub_category", S),
        ("product_name", S), ("sales", D), ("quantity", L), ("discount", D), ("profit", D),
    ),
    "buyers": _struct(
        ("customer_id", S), ("segment", S), ("country", S), ("city", S), ("state", S),
        ("postal_code", S), ("region", S),
    ),
    "returned_orders": _struct(("returned", S), ("order_id", S)),
    "reviews": _struct(
        ("review_id", L), ("product_id", S), ("user_id", S), ("profile_name", S),
        ("helpfulness", S), ("score", S), ("time", L), ("summary", S), ("text", S),
    ),
    "review_feed": _struct(("feed_file", S), ("line_no", L), ("line", S)),
    "store_visits": _struct(
        ("x", L), ("cust_id", S), ("brand", S), ("gender", S), ("age_bins", S), ("educ", S),
        ("income_level", S), ("density_cat", S), ("week", D), ("store1_dist", D),
        ("store2_dist", D), ("store1_rtg", D), ("store2_rtg", D), ("kids", L), ("visits", L),
        ("store_choice", S),
    ),
    "grocery_spend": _struct(("x", L), ("cust_id", S), *[(f"purch_{c}", D) for c in SPEND_CATEGORIES]),
    "league_matches": _struct(
        ("match_id", L), ("season", S), ("division", S), ("tier", L), ("date", T.DateType()),
        ("home_team_id", L), ("home_team_name", S), ("away_team_id", L), ("away_team_name", S),
        ("home_team_score", L), ("away_team_score", L), ("attendance", L), ("match_name", S),
    ),
    "league_standings": _struct(
        ("season", S), ("division", S), ("tier", L), ("position", L), ("team_id", L),
        ("team_name", S), ("played", L), ("wins", L), ("draws", L), ("losses", L),
        ("goals_for", L), ("goals_against", L), ("goal_difference", L), ("points", L),
        ("point_adjustment", L),
    ),
    "web_pages": _struct(("page_id", L), ("url", S), ("fetched_at", T.TimestampNTZType()), ("html", S)),
    "word_lists": _struct(("word", S), ("list", S), ("score", D), ("base", S)),
}

# Types accepted for a declared type; the reader casts them to the declared one.
_COMPATIBLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType),
    T.StringType: (T.StringType,),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with an incompatible type."""


def validate_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return it projected and cast to the declared types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
            continue
        allowed = _COMPATIBLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(present[field.name], allowed):
            problems.append(f"column {field.name!r} is {present[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for field in schema.fields:
        c = df[f"`{field.name}`"]
        if type(present[field.name]) is not type(field.dataType):
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Where a stream finds a table, stored as one file or as a folder of files.

    The braces make it a pattern that matches just this name; a stream takes a plain path for
    a folder.
    """
    return f"{data_dir}/{{{table}}}.parquet"


def batch_limit(files: int | None = None) -> dict[str, int]:
    """Stream options for how much one batch reads: so many files, or else up to ``BATCH_BYTES``.

    Each batch costs a few jobs whatever its size, and carries the state of those before it. With a
    limit in bytes, many small files make few batches.
    """
    return {"maxBytesPerTrigger": BATCH_BYTES} if files is None else {"maxFilesPerTrigger": files}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` and validate it against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name not in SCHEMAS:
        return df
    return validate_schema(df, SCHEMAS[name], name)
