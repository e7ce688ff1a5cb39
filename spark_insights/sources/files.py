"""CSV and text-line readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   drop_index: bool = False) -> DataFrame:
    """Read a headed CSV (UTF-8, BOM and CRLF tolerated), inferring types unless a schema is given.

    ``drop_index`` removes a leading unnamed index column (``_c0``).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if drop_index and df.columns and df.columns[0] in ("_c0", ""):
        df = df.drop(df.columns[0])
    return df


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header line, no index, doubled inner quotes and dates as YYYY-MM-DD.

    Null fields are written empty. The output folder must not exist yet; Spark's committer
    only publishes complete files, so a failed write leaves no partial table.
    """
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
       .option("encoding", "UTF-8").csv(path))


def read_text_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headerless lines with their file, decoded from ``encoding``, trimmed, blanks dropped."""
    raw = spark.read.text(path)
    line = F.col("value")
    if encoding.upper() not in ("UTF-8", "UTF8"):
        line = F.decode(F.encode(line, "ISO-8859-1"), encoding)
    out = raw.select(F.col("_metadata.file_path").alias("file"), F.regexp_replace(line, r"(?U)^\s+|\s+$", "").alias("line"))
    return out.where(F.col("line") != "")


def load_lexicon(spark: SparkSession, path: str, name: str | None = None, list_col: str = "list") -> DataFrame:
    """A word list from Parquet or headed CSV, optionally only the rows of one named list."""
    df = read_csv_table(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    if name is not None:
        df = df.where(F.col(list_col) == F.lit(name))
    return df
