from spark_insights.plans.reviews import number_records, parse_feed, record_problems
from spark_insights.streaming.feed import FILE_SCHEMA, split_complete

# Made-up feed lines for the test: two files, a wrapped text, keys inside text, junk before the first record.
LINES = [
    ("f1", 1, "junk before any record"),
    ("f1", 2, "product/productId: P1\r"),
    ("f1", 3, "review/userId: U1"),
    ("f1", 4, "review/score: 5.0"),
    ("f1", 5, "review/text: great taste product/productId: not a key"),
    ("f1", 6, "  and more text  "),
    ("f1", 7, "   "),
    ("f1", 8, "product/productId: P2"),
    ("f1", 9, "review/userId: NULL"),
    ("f1", 10, "review/score: 9"),
    ("f1", 11, "review/text: second"),
    ("f1", 12, "review/text: ignored repeat key"),
    ("f1", 13, ""),
    ("f1", 14, "product/productId: P2"),
    ("f1", 15, "review/userId: NULL"),
    ("f1", 16, "review/score: 9"),
    ("f1", 17, "review/text: second"),
    ("f0", 1, "product/productId: P0"),
    ("f0", 2, "review/text:"),
]


def test_parse_feed_across_blocks(spark):
    feed = spark.createDataFrame(LINES, "feed_file string, line_no long, line string")
    for block in (3, 100):
        recs = {r.review_id: r for r in number_records(parse_feed(feed, block_lines=block)).collect()}
        assert sorted(recs) == [1, 2, 3, 4]
        assert (recs[1].feed_file, recs[1].product_id, recs[1].text) == ("f0", "P0", "")
        r2 = recs[2]
        assert (r2.product_id, r2.user_id, r2.score) == ("P1", "U1", "5.0")
        assert r2.text == "great taste product/productId: not a key and more text"
        assert (recs[3].user_id, recs[3].text) == (None, "second")
        assert recs[4].record_no == 3


def test_record_problems(spark):
    feed = spark.createDataFrame(LINES, "feed_file string, line_no long, line string")
    recs = number_records(parse_feed(feed))
    probs = sorted((r.review_id, r.problem) for r in record_problems(recs).collect())
    assert probs == [(1, "bad_score"), (1, "missing_text"), (1, "missing_user"), (3, "bad_score"), (3, "missing_user"),
                     (4, "bad_score"), (4, "missing_user"), (4, "repeated")]


def test_complete_records_across_blocks(spark):
    """Made-up lines: line 18 of f1 has not arrived, so what follows it must wait."""
    late = [("f1", 19, "product/productId: P3"), ("f1", 20, "product/productId: P4")]
    lines = spark.createDataFrame(LINES + late, "feed_file string, line_no long, line string")
    files = spark.createDataFrame([], FILE_SCHEMA)
    for block in (3, 100):
        ready, pending, bounds = split_complete(lines, files, block_lines=block)
        assert sorted((r.feed_file, r.line_no) for r in ready.collect()) == [("f1", n) for n in range(1, 14)]
        assert sorted((r.feed_file, r.line_no) for r in pending.collect()) == [
            ("f0", 1), ("f0", 2), *(("f1", n) for n in (14, 15, 16, 17, 19, 20))]
        assert sorted(tuple(r) for r in bounds.collect()) == [("f0", 0, 0, 1), ("f1", 0, 0, 14)]


def test_incremental_parse_matches_batch(spark, sf, tmp_path):
    import os
    from pyspark.sql import functions as F
    from spark_insights.sources.tables import read_table
    from spark_insights.streaming.feed import parse_feed_stream
    feed = read_table(spark, sf, "review_feed")
    src = tmp_path / "src"
    # Three arrival files cut at line numbers that fall inside records.
    cuts = [(0, 700), (700, 1500), (1500, 10**9)]
    for i, (lo, hi) in enumerate(cuts):
        part = feed.where((F.col("line_no") > lo) & (F.col("line_no") <= hi)).coalesce(1)
        part.write.parquet(str(src / f"p{i}"))
        name = [f for f in os.listdir(src / f"p{i}") if f.endswith(".parquet")][0]
        os.rename(src / f"p{i}" / name, src / f"review_feed_{i}.parquet")
    out = str(tmp_path / "out")
    got = parse_feed_stream(spark, str(src), out, "review_feed_*.parquet")
    expected = parse_feed(feed).select("feed_file", "record_no", "product_id", "user_id", "score", "text")
    g = sorted(tuple(r) for r in got.collect())
    e = sorted(tuple(r) for r in expected.collect())
    assert g == e
    again = parse_feed_stream(spark, str(src), out, "review_feed_*.parquet")
    assert sorted(tuple(r) for r in again.collect()) == e


def test_parse_feed_brute_force_on_table(spark, sf):
    import re
    from spark_insights.sources.tables import read_table
    feed = read_table(spark, sf, "review_feed").toPandas().sort_values(["feed_file", "line_no"])
    fields = {"product/productId": "product_id", "review/userId": "user_id", "review/score": "score", "review/text": "text"}
    expected = []
    for name, group in feed.groupby("feed_file", sort=True):
        records, current, last = [], None, None
        for line in group["line"]:
            line = re.sub(r"^\s+|\s+$", "", line)
            if not line:
                continue
            m = re.match(r"^((?:product|review)/\w+):\s*(.*)$", line, re.S)
            if m:
                if m.group(1) == "product/productId":
                    current = []
                    records.append(current)
                if current is not None:
                    current.append([m.group(1), m.group(2)])
                    last = current[-1]
            elif current is not None and last is not None:
                last[1] = last[1] + " " + line
        for no, rec in enumerate(records, start=1):
            row = {"feed_file": name, "record_no": no}
            for key, col in fields.items():
                vals = [v for k, v in rec if k == key]
                row[col] = None if not vals or vals[0] == "NULL" else vals[0]
            expected.append(tuple(row[c] for c in ("feed_file", "record_no", "product_id", "user_id", "score", "text")))
    got = [tuple(r) for r in parse_feed(read_table(spark, sf, "review_feed"), block_lines=50).select(
        "feed_file", "record_no", "product_id", "user_id", "score", "text").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_record_problems_brute_force(spark, sf):
    from spark_insights.sources.tables import read_table
    recs = number_records(parse_feed(read_table(spark, sf, "review_feed"))).select(
        "review_id", "feed_file", "product_id", "user_id", "score", "text").toPandas().sort_values("review_id")
    expected, seen = set(), set()
    for r in recs.itertuples(index=False):
        if r.product_id is None or r.product_id == "":
            expected.add((r.review_id, "missing_product"))
        if r.user_id is None or r.user_id in ("", "unknown"):
            expected.add((r.review_id, "missing_user"))
        if r.score not in ("1.0", "2.0", "3.0", "4.0", "5.0"):
            expected.add((r.review_id, "bad_score"))
        if r.text is None or r.text.strip() == "":
            expected.add((r.review_id, "missing_text"))
        key = (r.feed_file, r.product_id, r.user_id, r.score, r.text)
        if key in seen:
            expected.add((r.review_id, "repeated"))
        seen.add(key)
    got = {(r.review_id, r.problem) for r in record_problems(number_records(parse_feed(
        read_table(spark, sf, "review_feed")))).collect()}
    assert got == expected
