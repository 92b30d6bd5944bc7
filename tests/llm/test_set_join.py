"""Near duplicates by shingle sets against a comparison of all pairs."""

import numpy as np
import pytest

from marketlake.llm import set_join

DOCS = "doc_id long, text string, n_shingles string"


def shingles(text, words=3):
    found = [w for w in (text or "").encode().lower().split()]
    size = min(words, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def plain_components(rows, percent):
    """Smallest id reachable over pairs that share enough, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(i), top(rows[b][0])))
                group[y] = x
    return {i: (len(s), top(i)) for (i, _), s in zip(rows, sets)}


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.integers(len(words))] = f"new{rng.integers(1 << 30)}"
    return words


@pytest.mark.parametrize("limit", [1024, 16])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(set_join, "NODE_DOCUMENTS", limit)
    rng = np.random.default_rng(limit)
    rows = []
    for group, size in enumerate([1] * 30 + [2] * 20 + [4] * 5 + [60]):
        base = [f"w{group}x{rng.integers(50)}" for _ in range(rng.integers(5, 150))]
        rows += [" ".join(edited(rng, base, rng.integers(0, 4) if i else 0)) for i in range(size)]
    rows += [rows[3].upper(), f"  {rows[4]}\n", None, "", " \t\n", "one", "ONE", "one two", "é é é é", "É é é é", "a b c", "a b c"]
    rows += ["long " * 3 + " ".join(f"v{i}" for i in range(30_000))] * 2
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    found = set_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(rows, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_rows_without_ids_repeated_ids_and_no_rows(spark):
    text = "some words that come twice in this table"
    rows = [(None, text, None), (7, text, None), (7, text, None), (None, "another text of its own", None), (None, None, None)]
    found = spark.createDataFrame(rows, DOCS)
    out = sorted(map(tuple, set_join.near_duplicates(found).collect()), key=repr)
    assert out == sorted([(None, 6, 7, False), (7, 6, 7, True), (7, 6, 7, True), (None, 3, None, True), (None, 0, None, True)], key=repr)
    assert set_join.near_duplicates(found.where("false")).collect() == []
