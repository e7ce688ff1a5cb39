"""Writing documents to shards under a byte limit by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import scratch_path
from .tables import store

#: Bytes of text in a shard, at most.
SHARD_BYTES = 4 << 20

#: Bits of the directory's finest prefixes beyond what shards of equal size would need.
SPARE_BITS = 4

#: Columns that are added to the rows, or used on the way.
_ADDED = {"n_bytes", "shard", "depth", "shard_bytes", "folder", "bits", "leaf", "at", "own"}


def _directory(leaves: DataFrame, limit: int, least: int, most: int) -> DataFrame:
    """The shallowest bucket of ``least`` to ``most`` bits that holds each leaf and fits.

    A bucket fits if its bytes are within the limit or it holds a single document.
    """
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(most))))
    levels = levels.withColumn("shard", F.expr("substring(leaf, 1, depth)"))
    fits = levels.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("docs"))
    fits = fits.where((F.col("shard_bytes") <= limit) | (F.col("docs") <= 1)).drop("docs")
    found = levels.select("leaf", "depth", "shard").join(fits, "shard")
    return found.groupBy("leaf").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("at"))


def write_shards(docs: DataFrame, limit: int = SHARD_BYTES, output_dir: str | None = None) -> DataFrame:
    """Write all rows, with all their columns, to shards whose texts hold at most ``limit`` bytes.

    A shard is a prefix of the bits of a row's hash. All rows start in one bucket, and only a
    bucket over the limit is split on its next bit, so the shards' depths differ. Sizes are added
    up once, by prefixes somewhat finer than equal shards would need. Splits are planned on that
    directory; only where it is too coarse do single hashes take part.

    Rows are numbered and stored first, and hashes are made of the numbers. So copies, rows without
    an id and rows that share one are told apart and spread over shards, and a repeated task
    finds every row where it was planned to be.

    Args:
        docs: ``text`` and any other columns. One named like an added column gets the ending ``_given``.
        limit: bytes of text (UTF-8) in a shard.
        output_dir: a folder that doesn't exist yet; by default a new one in the checkpoint folder.

    Returns:
        The rows as read back from the shards, with ``n_bytes`` (0 for a null text), ``shard`` (its
        bits; empty if one shard holds all), ``depth`` (their number) and ``shard_bytes``. Each
        shard is one folder, ``folder=s<bits>``, below ``output_dir``. Only a text over the limit by
        itself has a larger shard, alone. An empty table has no shards.
    """
    spark, path = docs.sparkSession, output_dir or scratch_path(docs.sparkSession, "shards")
    names = [_free_name(name, docs.columns) for name in docs.columns]
    rows = docs.toDF(*names).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    bits = F.lpad(F.bin(F.xxhash64(F.monotonically_increasing_id())), 64, "0")
    rows = store(rows.withColumn("bits", bits), "numbered-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    finest = min(60, (total // limit).bit_length() + SPARE_BITS)

    rows = rows.withColumn("leaf", F.substring("bits", 1, finest))
    leaves = rows.groupBy("leaf").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    directory = store(leaves.join(_directory(leaves, limit, 0, finest), "leaf", "left").select("leaf", "at"), "directory")
    crowded = rows.join(directory.where("at IS NULL"), "leaf", "left_semi").select("n_bytes", F.lit(1).alias("n"), F.col("bits").alias("leaf"))
    deep = store(_directory(crowded, limit, finest + 1, 64).select(F.col("leaf").alias("bits"), F.col("at").alias("own")), "deep-directory")

    placed = rows.join(bounded_broadcast(directory), "leaf").join(bounded_broadcast(deep), "bits", "left")
    placed = placed.withColumn("at", F.coalesce("at", "own")).select(*names, "n_bytes", "at.shard", "at.depth", "at.shard_bytes")
    placed = placed.withColumn("folder", F.concat(F.lit("s"), "shard"))
    placed.repartition("folder").write.partitionBy("folder").option("compression", "zstd").parquet(path)
    return spark.read.schema(placed.schema).parquet(path).drop("folder")


def _free_name(name: str, others: list[str]) -> str:
    """``name``, or a longer one if an added or working column has it."""
    if name.lower() in _ADDED:
        while name.lower() in _ADDED or name in others:
            name += "_given"
    return name


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` to shards and return where each row was found."""
    rows = write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")
