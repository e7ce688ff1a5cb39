"""Cleaning a corpus for training: from raw documents to packed token sequences.

Each stage gets the rows that the one before it left. All but the last return the columns of
``documents`` and ``row_id``, a unique number that the first stage gives each row, since a
``doc_id`` may be missing or repeated. The last returns where each piece of a document lies in the
packed sequences.

Every verdict belongs to a row, so rows without an id, or with the same one, never share it. Of
equal texts one row stays. Null, empty and very short texts fail the quality rules. An empty table
gives an empty one. Further columns are carried along; one called ``row_id`` becomes ``row_id_given``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.near_duplicates import near_duplicates
from spark_insights.llm.outlier_texts import judge_texts
from spark_insights.llm.packing import pack_documents
from spark_insights.llm.repeated_passages import remove_repeated_passages
from spark_insights.llm.tables import store
from spark_insights.llm.toxicity import TOXIC, toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows and drop documents that a network trained on the labelled ones calls toxic.

    Without labels of both classes no document is toxic, and an empty text never is.
    """
    net = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = docs.withColumnRenamed("row_id", "row_id_given").withColumn("row_id", F.monotonically_increasing_id())
    return docs.withColumn("__score", toxicity(F.col("text"), net)).where(F.col("__score") < TOXIC).drop("__score")


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are unlike their language and source.

    Null and empty texts are too short. A null language or source is one of its own.
    """
    return _kept(docs, judge_texts)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies. A text without words is no copy of another."""
    return _kept(docs, near_duplicates)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier row holds; documents that lose every word go, empty ones stay."""
    left = _by_row(remove_repeated_passages(_by_row(docs))).where("n_removed < n_words OR n_words = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens; an empty text is just its closing token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def _by_row(docs: DataFrame) -> DataFrame:
    """Exchange the names ``doc_id`` and ``row_id``, so that an operator tells rows apart; twice changes nothing."""
    other = {"doc_id": "row_id", "row_id": "doc_id"}
    return docs.toDF(*[other.get(name, name) for name in docs.columns])


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, each by its own verdict."""
    gone = judge(_by_row(docs)).where("NOT kept").select(F.col("doc_id").alias("row_id"))
    return docs.join(gone, "row_id", "left_anti").select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
