"""All stages of the corpus pipeline on documents with columns named like the stages' own."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = [
    "rate", "target", "source_size", "copies", "size", "n_lines", "n_dropped", "gone", "kept", "counts", "trust",
    "base_failed", "fingerprint", "component_id", "place", "ids", "_text", "_doc_id", "_source",
]


def test_stages_carry_other_columns_unchanged(spark, tmp_path):
    words = lambda i, n: " ".join(f"w{(i * 7919 + k * (i % 13 + 1)) % 4001}" for k in range(n))
    # Invented documents: plain ones, near copies with a word more, short ones, a repeated line.
    texts = [words(i, 60) for i in range(40)] + [words(i, 60) + " more" for i in range(5)] + ["too short", None, ""]
    texts[7] += "\n" + texts[8]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in CLASHING])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "test-stage")
        found = docs.collect()
        assert docs.columns == before and found
        assert all(r[c] == f"{c}-{r['doc_id']}" for r in found for c in CLASHING)
        assert all(r["n_chars"] == len(r["text"]) for r in found)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in found}
