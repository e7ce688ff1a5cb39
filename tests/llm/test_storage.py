"""Shards, web records and nearest neighbours."""

import collections
import time

import numpy as np

from spark_insights.llm.neighbours import nearest_neighbours
from spark_insights.llm.shards import write_shards
from spark_insights.llm.web_records import derive_records, digest, page_text


def test_shards_hold_every_row_once_within_the_limit(spark, tmp_path):
    """Made-up rows: copies, missing and repeated ids, a text over the limit, and columns that clash."""
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(7, "y" * 90)] * 300 + [(1000, "z" * 5000), (None, None), (None, None), (3, None)]
    rows = [(i, t, f"m{n}", n) for n, (i, t) in enumerate(rows)]
    schema = "doc_id long, text string, shard string, Depth int"
    write_shards(spark.createDataFrame(rows, schema), 1000, str(tmp_path / "out"))
    shards = {x.name: spark.read.parquet(str(x)).collect() for x in (tmp_path / "out").glob("folder=*")}
    assert len(shards) > 30
    found = [(r.doc_id, r.text, r.shard_given, r.Depth_given) for own in shards.values() for r in own]
    assert sorted(found, key=lambda r: r[3]) == rows
    for name, own in shards.items():
        total = sum(len(r.text or "") for r in own)
        assert total <= 1000 or len(own) == 1
        assert {(f"folder=s{r.shard}", r.shard_bytes, r.depth) for r in own} == {(name, total, len(name) - 8)}
        assert not any(other != name and other.startswith(name) for other in shards)


def test_shards_of_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.n_bytes, r.shard, r.depth, r.shard_bytes) for r in write_shards(docs).orderBy("n_bytes").collect()] == [
        (None, 0, "", 0, 2), (1, 1, "", 0, 2), (1, 1, "", 0, 2)]
    assert write_shards(docs.limit(0)).collect() == []


def test_text_of_pages():
    """Made-up pages, most of them broken."""
    cases = {
        "<tr><td>1</td><td>2</td></tr><tr><th>3<th>4": "1 2\n3 4",
        'a<a title="x > y" href=\'>\'>b</a>c': "abc",
        "<p don't>seen</p>": "seen",
        "one<SCRIPT>if (a</b>1)</SCRIPT >two<script>never closed": "onetwo",
        "a <!-- b -- > c --> d <!--> e <!-- f": "a d e",
        "1 < 2 &amp;&lt;b&gt; 3 <": "1 < 2 &<b> 3 <",
        "<!doctype html><?x?></>a\nb<pre>c\n d</pre>e\nf": "a b\nc\nd\ne f",
        'x<a href="never closed>y</a>': "x",
        "": "",
    }
    assert {page: page_text(page) for page in cases} == cases


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for unit in ("<script>", "<a ", "<!--", "</", "<td>", '<a b="', "= ", "<", "<p x='>", "<pre><style></style>", "&"):
        page_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 20


def test_records_name_their_source(spark):
    body = b"<html><script>no</script><p>One &amp; <b>two</b><p>three<!-- no --></html>"
    # Made-up responses, two of them malformed.
    rows = [("<urn:1>", "http://a/", "2020-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: b\r\n\r\n" + body, 5),
            ("<urn:2>", "http://b/", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89", 6),
            (None, None, None, None, 7)]
    got = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, page int")).collect()
    assert [(r.page, r.record_type) for r in got] == [(5, "metadata"), (5, "conversion"), (6, "metadata"), (7, "metadata"), (7, "conversion")]
    assert bytes(got[1].block).decode() == "One & two\nthree" == page_text(body.decode())
    assert "http-header-x-a: b\r\n" in bytes(got[0].block).decode() and digest(body) in bytes(got[0].block).decode()
    for r in got:
        assert f"Content-Length: {len(r.block)}\r\n" in r.header and digest(bytes(r.block)) in r.header
        assert r.refers_to is None or f"WARC-Refers-To: {r.refers_to}\r\n" in r.header
    assert len({r.record_id for r in got}) == 5


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 16)) + 3 * rng.normal(size=(30, 16))[rng.integers(0, 30, 6000)]
    x[10:20] = x[9]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id < 100 OR vec_id > 9000"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
    hits = 0
    for i in range(100):
        order = [j for j in np.lexsort((np.arange(6000), -(x * x[i]).sum(axis=1))) if j != i][:10]
        hits += len(set(order) & set(got[i]))
    assert set(got) == set(range(100)) and hits >= 0.9 * 1000
    few = vectors.where("vec_id < 3").union(spark.createDataFrame([(5000, [1.0, 2.0])], vectors.schema))
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(few, few.where("vec_id = 5000")).count() == 0
    assert nearest_neighbours(few.limit(0), few).count() == 0
