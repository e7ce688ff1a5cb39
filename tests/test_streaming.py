import os

from pyspark.sql import functions as F

from spark_insights.plans.retail import line_model, monthly_sales_frame
from spark_insights.streaming.orders import ingest_order_lines, monthly_sales_stream
from spark_insights.sources.tables import read_table


def _split(spark, sf, folder, parts=3):
    lines = read_table(spark, sf, "order_lines")
    ordered = lines.withColumn("__part", F.pmod(F.col("row_id"), F.lit(parts)))
    for p in range(parts):
        ordered.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p}")
    for p in range(parts):
        src = [f for f in os.listdir(f"{folder}/part{p}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/part{p}/{src}", f"{folder}/order_lines_{p}.parquet")
    return lines


def _row_id(r):
    return r.row_id


def test_ingest_resumes_and_upserts(spark, sf, tmp_path):
    src = str(tmp_path / "src")
    lines = _split(spark, sf, src)
    out = str(tmp_path / "out")
    buyers = read_table(spark, sf, "buyers")
    returns = read_table(spark, sf, "returned_orders")
    from spark_insights.streaming import orders as O
    first = (O.order_line_stream(spark, src, "order_lines_*.parquet", 1).writeStream
             .foreachBatch(O._write_arrivals(out)).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    first.awaitTermination()
    # A second run with the same checkpoint is a restart: nothing is read twice.
    q = (O.order_line_stream(spark, src, "order_lines_*.parquet", 1).writeStream
         .foreachBatch(O._write_arrivals(out)).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    # Replaying batch 0 changes nothing.
    O._write_arrivals(out)(spark.read.parquet(f"{src}/order_lines_0.parquet"), 0)
    got = O.merged_line_model(spark, out, buyers, returns)
    expected = line_model(lines, buyers, returns)
    assert sorted(got.collect(), key=_row_id) == sorted(expected.collect(), key=_row_id)


def test_monthly_stream_equals_batch(spark, sf, tmp_path):
    src = str(tmp_path / "src")
    lines = _split(spark, sf, src)
    got = monthly_sales_stream(spark, src, str(tmp_path / "out"), 1, "order_lines_*.parquet")
    _ = got.count()
    expected = {r.month: (r.sales, r.lines) for r in monthly_sales_frame(lines).collect()}
    actual = {r.month: (r.sales, r.lines) for r in got.collect()}
    assert actual.keys() == expected.keys()
    for m, (s, n) in expected.items():
        assert actual[m][1] == n and abs(actual[m][0] - s) < 1e-6 * max(1, abs(s))


def test_streams_read_a_table_stored_as_one_file_or_as_a_folder(spark, sf, tmp_path):
    from spark_insights.plans.reviews import review_feed_parse
    from spark_insights.streaming.feed import review_feed_incremental_parse
    from spark_insights.streaming.orders import incremental_order_ingest, streaming_monthly_sales
    folder = str(tmp_path / "tables")
    for table in ("order_lines", "buyers", "returned_orders", "review_feed"):
        spark.read.parquet(f"{sf}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    for source in (sf, folder):
        assert streaming_monthly_sales(spark, source).count() == monthly_sales_frame(read_table(spark, sf, "order_lines")).count()
        assert incremental_order_ingest(spark, source).count() == read_table(spark, sf, "order_lines").select("row_id").distinct().count()
        assert review_feed_incremental_parse(spark, source).count() == review_feed_parse(spark, sf).count()


def _batches(out):
    return len([f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()])


def test_small_files_share_a_batch_of_monthly_sales(spark, sf, tmp_path):
    _split(spark, sf, str(tmp_path / "src"))
    monthly_sales_stream(spark, str(tmp_path / "src"), str(tmp_path / "out"), file_name="order_lines_*.parquet")
    assert _batches(tmp_path / "out") <= 2  # one with rows, and perhaps one that only cleans up
