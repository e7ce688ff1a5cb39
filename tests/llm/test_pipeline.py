"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import random

import corpus_pipeline
from corpus_pipeline import drop_near_copies, drop_outliers, drop_repeated_passages


def test_each_row_has_its_own_verdict(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(rng.choice(["tree", "river", "of", "stone"]) + str(rng.randrange(99)) for _ in range(60)) for _ in range(3))
    # Made-up rows: copies under one id, copies without an id, and a short text that shares its id with a good one.
    rows = [(7, one), (7, one), (7, one), (None, two), (None, two), (8, three), (8, "too short"), (None, "short too")]
    docs = spark.createDataFrame([(i, t, "en", "s", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, row_id long").coalesce(1)
    good = drop_outliers(spark, docs, "")
    assert sorted(r.row_id for r in good.collect()) == [0, 1, 2, 3, 4, 5]
    left = drop_near_copies(spark, good, "")
    assert left.columns == docs.columns
    assert sorted((r.row_id, r.doc_id or 0, r.text) for r in left.collect()) == [(0, 7, one), (3, 0, two), (5, 8, three)]


def test_passages_are_cut_by_row(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(90)]
    texts = [" ".join(words[:40]), " ".join([*words[40:60], *words[5:35]]), " ".join(words[:20]), ""]
    docs = spark.createDataFrame([(None, t, len(t), n) for n, t in enumerate(texts)], "doc_id long, text string, n_chars long, row_id long")
    got = {r.row_id: r for r in drop_repeated_passages(spark, docs, "").collect()}
    assert {i: r.text for i, r in got.items()} == {0: texts[0], 1: " ".join(words[40:60]), 3: ""}
    assert all(r.n_chars == len(r.text) and r.doc_id is None for r in got.values())


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """Made-up documents with missing and repeated ids, copies, empty texts and a clashing column."""
    rng = random.Random(7)
    names = [f"{a}{b}" for a in ("stone", "river", "tree", "cloud") for b in range(60)]
    texts = [" ".join(rng.choice(names) for _ in range(70)) for _ in range(12)]
    rows = [(None if i % 3 else 5, t) for i, t in enumerate(texts)] + [(5, texts[0]), (None, texts[1]), (9, ""), (9, None), (None, " ")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_id string"
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "given") for i, t in rows], schema)
    labels = spark.createDataFrame([(5, 1, 0), (None, None, 1)], "doc_id long, quality int, toxic int")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert len([r for r in packed if r.start == 0]) == len(texts)
    assert sorted(r.doc_id or 0 for r in packed if r.start == 0) == sorted(0 if i % 3 else 5 for i in range(12))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
