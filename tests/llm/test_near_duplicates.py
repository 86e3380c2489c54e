"""The similarity join against brute force over small made-up texts."""

import random
import re

import pytest

from folhaflow.llm import near_duplicates as nd


def _shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    links = [0] * len(rows)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    classes = {}
    for i, (doc_id, _) in enumerate(rows):
        classes.setdefault(root(i), []).append(doc_id)
    return sorted((rows[i][0], min(classes[root(i)]), links[i]) for i in range(len(rows)))


@pytest.mark.parametrize("slot_docs", [1024, 4])
def test_matches_brute_force(spark, monkeypatch, slot_docs):
    # Small slots force the path that compares large groups in blocks.
    monkeypatch.setattr(nd, "SLOT_DOCS", slot_docs)
    rng = random.Random(slot_docs)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 300))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [rows[0], rows[0].upper() + "!", "two words", "Two, words.", "", None, "...", "É", "é"]
    numbered = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in numbered], "doc_id long, text string, key string, n int")
    found = sorted(tuple(r) for r in nd.near_duplicates(docs).collect())
    assert found == _expected(numbered)


def test_repeated_and_null_ids_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (None, text), (1, "another text of six words here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 1, 2), (1, 1, 2), (None, 1, 2), (1, 1, 0), (None, None, 0)], key=str)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_pruning_rarely_drops_a_similar_pair():
    least = nd.fewest_matches(0.8, 1e-6)
    assert list(least) == sorted(least) and least[-1] < 0.8 * nd.HASHES
    assert all(m > 0.3 * nd.STEP * (i + 1) for i, m in enumerate(least))
