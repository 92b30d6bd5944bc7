"""Operators on documents against plain Python versions, on small invented texts."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import line_dedup, mixing, quality_model, quality_rules, simhash
from marketlake.llm.components import connected_components
from marketlake.llm.words import word_count
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, extra string"


def text_of(*numbers):
    return " ".join(f"word{n}" for n in numbers)


LONG = text_of(*range(4000))
TEXTS = [
    None,
    "",
    " \t\n\r",
    "One",
    "one two",
    "ÉTÉ été Été x",
    text_of(*range(60)),
    text_of(*range(60)).upper(),
    text_of(*range(59), 99),
    text_of(*range(30), *range(30)),
    "a line of words\nanother line\n\na line of words\n  \na line of words ",
    "x " * 40,
    "# $ & | < > ** plain",
    LONG,
    LONG + " end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None, "é"][i % 4], "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def counts_of(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_of_the_fixed_rules(docs):
    for row in docs.select("text", quality_rules.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(row["c"]) == counts_of(row["text"]), (row["text"] or "")[:60]


def test_quality_rules_keep_text_like_the_trusted(spark):
    plain = [(i, " ".join(f"w{(i * 7 + k * k) % 50}" for k in range(45)), "a", "x") for i in range(40)]
    junk = [(100 + i, " ".join(f"Z{(i * 5 + k * k) % 50}!!" for k in range(45)), "a", "x") for i in range(40)]
    docs = spark.createDataFrame([*plain, *junk, (None, None, None, None), plain[0]], DOCS)
    trusted = spark.createDataFrame([(i,) for i in range(30)] + [(None,), (0,)], "doc_id long")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(docs, trusted).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[100 + i] for i in range(40)) and not kept[None]
    judged = quality_rules.judged(docs, trusted.where("false")).collect()
    assert len(judged) == docs.count() and all(r["trust"] == 0 for r in judged)


def test_quality_rules_on_no_documents(none):
    assert quality_rules.judged(none, none.select("doc_id")).collect() == []


def simhash_of(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_components(docs, spark):
    docs = docs.union(spark.createDataFrame([(None, TEXTS[6], None, None), (6, TEXTS[6], "a", "x")], DOCS))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    prints = {i: simhash_of(t) for i, t in enumerate(TEXTS)}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    for row in rows:
        i = 6 if row["doc_id"] is None else row["doc_id"]
        assert row["fingerprint"] & (1 << 64) - 1 == prints[i] and row["component_id"] == component[i]


def test_one_document_of_each_group_stays(docs, none):
    kept = {r["doc_id"] for r in simhash.one_of_each(docs).collect()}
    assert {0, 3, 6, 13} <= kept and not kept & {1, 2, 7, 14}
    assert simhash.one_of_each(none).collect() == []


def test_near_links_find_every_pair_of_close_fingerprints(spark):
    base = 0x0123456789ABCDEF
    prints = {base} | {base ^ (1 << a) ^ (1 << b) for a in range(0, 64, 7) for b in range(3, 64, 9)}
    prints |= {(p * 0x9E3779B97F4A7C15) % (1 << 64) for p in range(300)}
    numbered = {i: p for i, p in enumerate(sorted(prints))}
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in numbered.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), 2)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    top = {i: i for i in numbered}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in combinations(numbered, 2):
        if (numbered[a] ^ numbered[b]).bit_count() <= 2:
            x, y = sorted((root(a), root(b)))
            top[y] = x
    assert {i: found.get(i, i) for i in numbered} == {i: root(i) for i in numbered}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 80}


def targets_of(sizes, weights, share, most):
    """Share out, cap the sources that overflow and share the excess again, until none does."""
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, text_of(*range(i % 50)), ["b", None, "a", "a", "a", "é", "c"][i % 7], "x") for i in range(7000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", word_count(F.col("text")))
    mixed = mixing.mix(docs, F.col("size"), (3, 1, 2), 1.5, 2).collect()
    sizes = Counter()
    for row in mixed:
        sizes[row["source"]] += row["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = targets_of(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    taken = Counter()
    for row in mixed:
        assert row["source_size"] == sizes[row["source"]] and row["copies"] <= 2
        assert math.isclose(row["target"], expected[row["source"]])
        taken[row["source"]] += row["copies"] * row["size"]
    assert all(abs(taken[s] - expected[s]) < 0.1 * expected[s] for s in expected)
    again = mixing.mix(docs.repartition(3), F.col("size"), (3, 1, 2), 1.5, 2)
    assert {(r["doc_id"], r["copies"]) for r in again.collect()} == {(r["doc_id"], r["copies"]) for r in mixed}
    assert mixing.repeat_rows(again).count() == sum(r["copies"] for r in mixed)


def test_mix_of_empty_sources_and_no_documents(docs, none):
    empty = docs.where("text IS NULL OR text = ''").withColumn("size", word_count(F.col("text")))
    assert [r["copies"] for r in mixing.mix(empty, F.col("size"), (3, 1, 2), 1.5, 2).collect()] == [0, 0]
    assert mixing.mix(none, word_count(F.col("text")), (1,), 1.5, 2).collect() == []


def word_distance(a, b):
    """Edit distance over words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_near_an_earlier_line_go(spark):
    base = [f"w{i}" for i in range(12)]
    long = [f"v{i}" for i in range(3000)]
    lines = [base, base[:5] + ["new"] + base[6:], base[1:], base + ["more"], base[:3] + base[4:-1], base[::-1], ["a", "b"]]
    lines += [["a", "c"], ["a", "b"], base[:2] + base[1:], base[:5], base[:4], base[:3], long, long[:1500] + ["z"] + long[1501:]]
    lines += [["page", str(i), "of", "this", "small", "book"] for i in range(30)]
    split = {i: [" ".join(x) for x in lines[i * 5 : i * 5 + 5]] for i in range(len(lines) // 5)}
    rows = [(i, "\n \n".join(part), "s", "x") for i, part in split.items()] + [(50, None, None, None), (51, "", None, None)]
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for i, part in split.items():
        kept = []
        for k, line in enumerate(part):
            mine = line.split()
            near = lambda x: x == mine or min(len(x), len(mine)) >= 5 and word_distance(x, mine) <= 1
            if not any(near(x) for x in lines[: i * 5 + k]):
                kept.append(line)
        assert [line for line in out[i]["text"].split("\n") if line.strip()] == kept
        assert out[i]["n_lines"] == 5 and out[i]["n_dropped"] == 5 - len(kept)
    assert out[50]["text"] is None and out[51]["text"] == ""


def test_repeated_ids_and_no_ids_keep_their_own_lines(spark, none):
    rows = [(1, "a b\nc d", None, None), (1, "a b\ne f", None, None), (None, "g h\na b", None, None), (2, "c d", None, None)]
    out = sorted(r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect())
    assert sorted("\n".join(out).split("\n")) == ["", "a b", "c d", "e f", "g h"]
    assert line_dedup.drop_repeated_lines(none).collect() == []


def test_quality_model_learns_from_votes(spark, none):
    plain = [(i, ". ".join(f"some common words w{i * k % 97} in lines" for k in range(12)) + ".", "a", "x") for i in range(150)]
    junk = [(1000 + i, " ".join(f"BUY{i * k % 97}$$ NOW!! ##" for k in range(40)), "a", "x") for i in range(50)]
    odd = [(5000, None, None, None), (5001, "", None, None), (None, plain[0][1], None, None), plain[0]]
    kept = quality_model.scored(spark.createDataFrame([*plain, *junk, *odd], DOCS)).collect()
    assert len(kept) == 204
    for row in kept:
        good = row["doc_id"] is None or row["doc_id"] < 1000
        assert row["kept"] == good
    assert quality_model.scored(none).collect() == []


def test_accuracies_equal_a_plain_expectation_maximisation():
    rng = np.random.default_rng(4)
    truth = rng.random(3000) < 0.7
    hits = np.array([0.95, 0.8, 0.7, 0.6])
    cast = np.where(rng.random((3000, 4)) < 0.3, 0, np.where((rng.random((3000, 4)) < hits) == truth[:, None], 1, -1))
    counts = Counter(map(tuple, cast.tolist()))
    patterns = sorted(counts)
    found = quality_model.fit_accuracies(np.array(patterns), np.array([counts[p] for p in patterns]), rounds=30)
    sums = {p: p.count(1) - 3 * p.count(-1) for p in patterns}
    usual = min(0, sum(sums[p] * counts[p] for p in patterns) / 3000)
    good = {p: 1 / (1 + math.exp(usual - sums[p])) for p in patterns}
    for _ in range(30):
        chance, share = {}, {}
        for side in (True, False):
            weight = {p: counts[p] * (good[p] if side else 1 - good[p]) for p in patterns}
            share[side] = sum(weight.values()) + 1
            for k in range(4):
                seen = {v: 1 + sum(w for p, w in weight.items() if p[k] == v) for v in (-1, 0, 1)}
                chance[side, k] = {v: n / sum(seen.values()) for v, n in seen.items()}
        for p in patterns:
            yes, no = (share[side] * math.prod(chance[side, k][v] for k, v in enumerate(p)) for side in (True, False))
            good[p] = yes / (yes + no)
    assert np.allclose(found, [good[p] for p in patterns], atol=1e-4)
    right = [(found[patterns.index(tuple(p))] > 0.5) == t for p, t in zip(cast.tolist(), truth)]
    assert np.mean(right) > 0.85


def test_quality_model_agrees_with_labels_it_has_not_seen(spark):
    folder = scale_dir("sf0.01")
    judged = quality_model.scored(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    kept = dict(judged.join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] >= 0.95 and kept[0] <= 0.2


def test_columns_with_names_of_results_give_way(spark):
    names = ["source_size", "target", "rate", "copies", "n_lines", "n_dropped", "gone", "kept", "counts", "trust", "base_failed"]
    docs = spark.createDataFrame([(1, "a b\nc d\na b", "s")], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit("own").alias(n) for n in names])
    mixed = mixing.mix(docs, word_count(F.col("text")), (1,), 1.0, 2).first()
    assert (mixed["source_size"], mixed["copies"], mixed["gone"], mixed["trust"]) == (6, 1, "own", "own")
    lines = line_dedup.drop_repeated_lines(docs).first()
    assert (lines["n_lines"], lines["n_dropped"], lines["gone"], lines["rate"]) == (3, 1, "own", "own")
    rules = quality_rules.judged(docs, docs.select("doc_id")).first()
    assert rules["kept"] is False and rules["counts"]["n_words"] == 6 and rules["copies"] == "own"
