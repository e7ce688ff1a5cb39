"""Incremental parsing of the review dump as its lines arrive.

Each micro-batch is merged with the lines still pending from earlier batches. Per feed
file, a record is complete once the start line of the next record has arrived and every
line number between the last emitted record and that start is present; complete records
are parsed with the batch parser and appended, numbered after the records the file has
already emitted. The pending lines and per-file counters are written as that batch's
state, next to its output, so a replayed batch rewrites exactly its own files and a
restart picks up the state of the last finished batch.

When a run has drained the source, each file's tail (its last record) is parsed from the
pending lines into a separate table; every run rewrites that table from the state, so a
tail that grows in a later run is replaced, never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.strings import strip_space
from spark_insights.plans.reviews import FIELD_LINE, RECORD_START, parse_feed
from spark_insights.session import materialize, scratch_path
from spark_insights.sources.tables import SCHEMAS, batch_limit, read_table, stream_path, validate_schema

OUTPUT_COLUMNS = ("feed_file", "record_no", "product_id", "user_id", "score", "text")
LINE_SCHEMA = "feed_file string, line_no long, line string"
FILE_SCHEMA = "feed_file string, done_records long, done_line long"


def _state_ids(spark: SparkSession, out: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/state")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_DONE")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _load_state(spark: SparkSession, out: str, before: int | None) -> tuple[DataFrame, DataFrame]:
    ids = [i for i in _state_ids(spark, out) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], LINE_SCHEMA), spark.createDataFrame([], FILE_SCHEMA)
    base = f"{out}/state/batch_id={ids[-1]}"
    return spark.read.schema(LINE_SCHEMA).parquet(f"{base}/lines"), spark.read.schema(FILE_SCHEMA).parquet(f"{base}/files")


def _mark_done(spark: SparkSession, base: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{base}/_DONE")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()


def split_complete(lines: DataFrame, files: DataFrame, block_lines: int = 100_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lines to parse now, lines still pending, per-file boundaries) for raw feed lines.

    ``files`` holds, per file, the records already emitted and the last line they used. Lines are
    counted within blocks of ``block_lines`` line numbers, and a small table of block sizes supplies
    the lines before each block, so no task has to order a whole file.
    """
    known = lines.join(files, "feed_file", "left").fillna(0, ["done_records", "done_line"]).withColumn(
        "__block", F.floor(F.col("line_no") / block_lines))
    sizes = known.groupBy("feed_file", "__block").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy("feed_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("feed_file", "__block", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.row_number().over(Window.partitionBy("feed_file", "__block").orderBy("line_no"))
    known = materialize(known.join(before, ["feed_file", "__block"]).withColumn(
        "__contig", F.col("line_no") == F.col("done_line") + place))
    key = F.regexp_extract(strip_space("line"), FIELD_LINE, 1)
    starts = known.where(F.col("__contig") & (key == RECORD_START)).groupBy("feed_file").agg(F.max("line_no").alias("__cut"))
    marked = known.join(starts, "feed_file", "left")
    ready = marked.where(F.col("__cut").isNotNull() & (F.col("line_no") < F.col("__cut")))
    pending = marked.where(F.col("__cut").isNull() | (F.col("line_no") >= F.col("__cut"))).select(
        "feed_file", "line_no", "line")
    bounds = marked.select("feed_file", "done_records", "done_line", "__cut").distinct()
    return ready.select("feed_file", "line_no", "line"), pending, bounds


def _parse_with_offsets(ready: DataFrame, files: DataFrame) -> DataFrame:
    recs = parse_feed(ready)
    offs = files.select("feed_file", "done_records")
    return recs.join(offs, "feed_file", "left").select(
        "feed_file", (F.coalesce(F.col("done_records"), F.lit(0)) + F.col("record_no")).cast("long").alias("record_no"),
        "product_id", "user_id", "score", "text")


def _process(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_schema(batch, SCHEMAS["review_feed"], "review_feed batch").where(
            F.col("feed_file").isNotNull() & F.col("line_no").isNotNull())
        pending_prev, files_prev = _load_state(spark, out, batch_id)
        lines = pending_prev.unionByName(checked.select("feed_file", "line_no", "line")).dropDuplicates(
            ["feed_file", "line_no"])
        ready, pending, bounds = split_complete(lines, files_prev)
        base = f"{out}/state/batch_id={batch_id}"
        _parse_with_offsets(ready, files_prev).write.mode("overwrite").parquet(f"{out}/reviews/batch_id={batch_id}")
        emitted = spark.read.parquet(f"{out}/reviews/batch_id={batch_id}").groupBy("feed_file").agg(
            F.max("record_no").alias("__last"))
        new_files = bounds.join(emitted, "feed_file", "left").select(
            "feed_file", F.coalesce("__last", "done_records").cast("long").alias("done_records"),
            F.when(F.col("__cut").isNotNull(), F.col("__cut") - 1).otherwise(F.col("done_line")).cast("long").alias(
                "done_line"))
        kept_files = files_prev.join(new_files.select("feed_file"), "feed_file", "left_anti")
        pending.write.mode("overwrite").parquet(f"{base}/lines")
        new_files.unionByName(kept_files).write.mode("overwrite").parquet(f"{base}/files")
        _mark_done(spark, base)
    return handle


def parse_feed_stream(spark: SparkSession, source_dir: str, out: str, file_name: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental parser over every file available now; return all records so far."""
    stream = (spark.readStream.schema(SCHEMAS["review_feed"]).option("pathGlobFilter", file_name)
              .options(**batch_limit(max_files_per_trigger)).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(_process(spark, out)).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    pending, files = _load_state(spark, out, None)
    tail = _parse_with_offsets(pending, files)
    tail.write.mode("overwrite").parquet(f"{out}/tail")
    parts = [spark.read.parquet(f"{out}/tail").select(*OUTPUT_COLUMNS)]
    if _state_ids(spark, out):
        parts.append(spark.read.parquet(f"{out}/reviews").select(*OUTPUT_COLUMNS))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def review_feed_incremental_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the review dump in ``data_dir`` as a stream of lines; returns the review table."""
    out = output_dir or scratch_path(spark, "review_feed_incremental_parse")
    read_table(spark, data_dir, "review_feed")
    return parse_feed_stream(spark, stream_path(data_dir, "review_feed"), out)
