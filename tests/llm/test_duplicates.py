"""Near-duplicate groups and repeated passages against brute force on small made-up corpora."""

import random

from spark_insights.llm.near_duplicates import near_duplicates
from spark_insights.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, component_id string"


def _corpus(seed=1):
    """Made-up texts: chains of edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [[rng.choice(words) for _ in range(rng.randrange(1, 90))] for _ in range(25)]
    for i in range(60):
        copy = list(texts[rng.randrange(len(texts))])
        for _ in range(rng.randrange(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy)
    passage = [rng.choice(words) for _ in range(20)]
    texts += [texts[i][:30] + passage + texts[i + 1][:9] for i in range(8)]
    rows = [(i * 3 + 1, " ".join(x), "x", "y") for i, x in enumerate(texts)]
    return rows + [(0, None, "x", "y"), (2, "", None, None), (5, " \n\t ", "x", None), (None, rows[0][1], "x", "y"), (8, "Aé B", "x", "y"), (9, "aé  b", "x", "y")]


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_brute_force(spark):
    rows = _corpus()
    sets = [(i, _shingles(text)) for i, text, *_ in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = set()
    for n, (i, x) in enumerate(sets):
        least = min((j for m, (j, _) in enumerate(sets) if group[m] == group[n] and j is not None), default=None)
        expected.add((i, len(x), least, i == least))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


def test_pairs_among_texts_of_one_template_are_found(spark):
    """Made-up texts alike to 73 %, in pairs alike to 77 %: only the pairs are groups."""
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in range(200)]
        for k in range(6):
            words[20 + 30 * k] = f"pair{i // 2}" if k == 0 else f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(400)}


def test_few_pairs_among_very_many_texts_of_one_template_are_found(spark):
    """Made-up texts alike to 73 %, of which only every 200th has a partner alike to 77 %."""
    rows = []
    for i in range(2000):
        words = [f"w{k}" for k in range(200)]
        for k in range(6):
            words[20 + 30 * k] = f"pair{i // 2}" if k == 0 and i % 200 < 2 else f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 1 if i % 200 == 1 else i for i in range(2000)}


def test_groups_of_repeated_ids_and_of_nothing(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [1] * 4
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_passages_equal_brute_force(spark):
    rows = _corpus(2)
    first, expected = {}, {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected[i] = ([w for k, w in enumerate(words) if k not in gone], len(words), len(gone))
    expected[None] = (rows[0][1].split(), len(rows[0][1].split()), 0)
    out = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert set(out.columns) == {"doc_id", "text", "component_id", "n_words", "n_removed"}
    got = out.collect()
    assert len(got) == len(rows) and any(r.n_removed for r in got)
    assert {r.doc_id: ((r.text or "").split(), r.n_words, r.n_removed) for r in got} == expected
    assert next(r.text for r in got if r.doc_id == 0) is None
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
