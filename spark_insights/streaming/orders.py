"""Incremental order-line ingest and continuously maintained monthly sales.

Both jobs read order-line files as a file stream with the declared schema and keep their
progress in a checkpoint folder, so a stopped job resumes at the first unfinished batch.

* ``ingest_order_lines`` types each micro-batch and writes it to its own batch partition
  of the arrivals table (a replayed batch overwrites its own partition, so it changes
  nothing). The line-model table is the arrivals merged by row id, the latest arrival of a
  row id replacing earlier ones, then joined to the current returns and buyers.
* ``monthly_sales_stream`` deduplicates row ids in state (a repeat in a later batch is
  still recognised) and keeps a running aggregate per month; after every batch the whole
  monthly table is rewritten, so late lines for old months simply update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.dates import month_start, parse_mdy
from spark_insights.functions.numeric import nan_to_null
from spark_insights.plans.retail import LINE_MODEL_COLUMNS, buyer_attributes, returned_order_ids, typed_lines
from spark_insights.operators.joins import flag_matches
from spark_insights.functions.strings import strip_space
from spark_insights.session import scratch_path
from spark_insights.sources.tables import SCHEMAS, batch_limit, read_table, stream_path, validate_schema


def order_line_stream(spark: SparkSession, source: str, file_name: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines of the file ``source``, or of all files in it, as a stream with the declared schema.

    ``file_name`` is a pattern that can leave other files of a shared folder out. A batch takes
    ``max_files_per_trigger`` files, or else as many as ``batch_limit`` allows.
    """
    return (spark.readStream.schema(SCHEMAS["order_lines"]).option("pathGlobFilter", file_name)
            .options(**batch_limit(max_files_per_trigger)).parquet(source))


def _write_arrivals(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_schema(batch, SCHEMAS["order_lines"], "order_lines batch")
        rejected = checked.where(F.col("row_id").isNull())
        typed = typed_lines(checked.where(F.col("row_id").isNotNull())).withColumn("batch_id", F.lit(batch_id).cast("long"))
        typed.write.mode("overwrite").parquet(f"{out}/arrivals/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
    return write


def merged_line_model(spark: SparkSession, out: str, buyers: DataFrame, returns: DataFrame) -> DataFrame:
    """The upserted line model: latest arrival per row id, with returned flag and buyer attributes."""
    arrivals = spark.read.parquet(f"{out}/arrivals")
    latest = Window.partitionBy("row_id").orderBy(F.desc("batch_id"))
    current = arrivals.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).drop("__r", "batch_id")
    flagged = flag_matches(current, strip_space("order_id"), returned_order_ids(returns), "returned")
    return flagged.join(buyer_attributes(buyers), "customer_id", "left").select(*LINE_MODEL_COLUMNS)


def ingest_order_lines(spark: SparkSession, source_dir: str, out: str, buyers: DataFrame, returns: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest over every file available now, then compact and return the line model."""
    query = (order_line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger).writeStream
             .foreachBatch(_write_arrivals(out)).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merged_line_model(spark, out, buyers, returns).write.mode("overwrite").parquet(f"{out}/line_model")
    return spark.read.parquet(f"{out}/line_model")


def incremental_order_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream order lines from ``data_dir`` into the upserted line model and return it."""
    out = output_dir or scratch_path(spark, "incremental_order_ingest")
    read_table(spark, data_dir, "order_lines")  # checks the stored schema, which a stream does not
    return ingest_order_lines(spark, stream_path(data_dir, "order_lines"), out, read_table(spark, data_dir, "buyers"),
                              read_table(spark, data_dir, "returned_orders"))


def monthly_sales_stream(spark: SparkSession, source_dir: str, out: str, max_files_per_trigger: int | None = None,
                         file_name: str = "*") -> DataFrame:
    """Maintain monthly sales over a stream of order lines and return the final table."""
    lines = order_line_stream(spark, source_dir, file_name, max_files_per_trigger)
    unique = lines.dropDuplicates(["row_id"])
    dated = unique.select(month_start(parse_mdy("order_date")).alias("month"), nan_to_null("sales").alias("sales")).where(
        F.col("month").isNotNull())
    monthly = dated.groupBy("month").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
                                         F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/monthly_sales")

    query = (monthly.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/monthly_sales")


def streaming_monthly_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly sales kept current while order lines stream in from ``data_dir``."""
    out = output_dir or scratch_path(spark, "streaming_monthly_sales")
    return monthly_sales_stream(spark, stream_path(data_dir, "order_lines"), out)
