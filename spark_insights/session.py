"""Session helpers shared by the jobs.

Library code never depends on session settings for its results; these helpers only pick
scratch locations and build a local session for scripts and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "spark_insights") -> SparkSession:
    """A local session with adaptive execution on, for scripts and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spark-checkpoints-"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables, which the driver and all executors must share.

    It is the session's ``spark.checkpoint.dir``, or else the folder set with
    ``setCheckpointDir``.

    Raises:
        ValueError: if neither is set. A local default would scatter a table's files over the
            machines of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    chosen = spark.sparkContext.getCheckpointDir()
    if not root and not chosen:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not chosen:
        spark.sparkContext.setCheckpointDir(root)
    return (root or chosen).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a frame that reads it back.

    Used where an expensive intermediate (tokenised text, a joined model) feeds several
    passes; the lineage is cut, so a lost executor re-reads stored data instead of
    recomputing the whole chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
