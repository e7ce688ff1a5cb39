"""Vector codes against a search that compares every entry."""

from collections import Counter

import numpy as np
import pytest

from spark_insights.llm.vector_codes import NeighbourLists, encode_vectors, fit_codebooks


def brute(vectors, entries):
    squared = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), squared.min(axis=1)


@pytest.mark.parametrize("spread", [2, 30, 5000])
def test_walk_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, vectors = rng.integers(-spread, spread, (60, 4)), rng.integers(-spread, spread, (5000, 4))
    entries[7] = entries[3]  # ties go to the lower index
    for got, expected in zip(NeighbourLists(entries).nearest(vectors), brute(vectors, entries)):
        assert (got == expected).all()
    assert [len(x) for x in NeighbourLists(entries).nearest(vectors[:0])] == [0, 0]


def test_codes_equal_plain_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)).astype(np.float32)
    vectors[100:200] = vectors[5]
    rows = [(i // 2 if i < 20 else i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1, None, "x"), (2, [1.0, None] * 3, "x"), (3, [float("nan")] * 6, "x"), (4, [float("inf")] * 6, "x"), (5, [], "x"), (6, [1.0] * 4, "x")]
    table = spark.createDataFrame(odd + rows + [(None, [0.5] * 6, "x")], "vec_id long, embedding array<float>, code string").repartition(4)
    whole = np.floor(np.vstack([vectors, np.full((1, 6), 0.5)]).astype(float) * 1024).astype(np.int64).reshape(-1, 3, 2)
    order = sorted(range(300), key=lambda i: (rows[i][0], rows[i][1]))[:16]
    books = [whole[order, part] for part in range(3)]
    for _ in range(3):
        for part, book in enumerate(books):
            code, _ = brute(whole[:, part], book)
            books[part] = np.array([whole[code == i, part].sum(axis=0) // (code == i).sum() if (code == i).any() else old for i, old in enumerate(book)])
    fitted = fit_codebooks(table.where("vec_id IS NULL OR vec_id <> 6 OR size(embedding) = 6"), 3, 16, 3)
    assert (fitted == np.array(books)).all()
    found = [brute(whole[:, part], book) for part, book in enumerate(books)]
    expected = Counter(
        (i, *(int(code[row]) for code, _ in found), int(sum(error[row] for _, error in found)))
        for row, i in enumerate([r[0] for r in rows] + [None])
    )
    assert Counter((r.vec_id, *r.code, r.error) for r in encode_vectors(table, fitted).collect()) == expected


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codebooks = fit_codebooks(table)
    assert codebooks.shape[:2] == (4, 0)
    assert encode_vectors(table, codebooks).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(spark.createDataFrame([(1, [1.0] * 5)], "vec_id long, embedding array<double>"))
