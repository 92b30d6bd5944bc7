"""Fill-in-middle texts against plain string slices, and back again."""

from hashlib import sha256

from pyspark.sql import functions as F

from marketlake.llm import fill_middle

DOCS = "doc_id long, text string, n string, form string, begin string, output string"


def plain(doc_id, text, seed=1):
    """The expected row, cut by Python slices over code points."""
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or chosen % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    parts = f"<P>{text[:a]}", f"<S>{text[b:]}", f"<M>{text[a:b]}"
    form = "spm" if order % 100 < 20 else "psm"
    return doc_id, len(text), form, a, b - a, "".join(parts if form == "psm" else (parts[1], parts[0], parts[2]))


def test_texts_are_cut_and_restored(spark):
    odd = ["", None, "x", "a\nb\r\n c\u0085", "𝒳é́🙂 \t", "$1 \\ $ \\Q", "has <M> in it", "<P", "P><S", "\n", "long " * 60_000, "🙂" * 70_000]
    rows = [(i, odd[i % len(odd)]) for i in range(20 * len(odd))] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS)
    out = fill_middle.rearranged(docs)
    found = out.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted((plain(*r) for r in rows), key=repr)
    texts = {i: t or "" for i, t in rows[: 20 * len(odd)] if i != 3}
    assert all(r["back"] == texts[r["doc_id"]] for r in found if r["doc_id"] in texts)
    assert {r["form"] for r in found} == {"psm", "spm", "plain"}
    assert fill_middle.rearranged(docs.where("false")).collect() == []


def test_whole_words_and_own_markers(spark):
    text = "one two  three\nfour five "
    docs = spark.createDataFrame([(i, text, "x", "x", "x", "x") for i in range(40)], DOCS)
    markers = fill_middle.Markers("[$1]", "\\S", "(mid)")
    out = fill_middle.rearranged(docs, markers, seed=7, percent=100, suffix_first_percent=50, unit=r"\S++\s*+")
    for row in out.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"), markers)).collect():
        assert row["n"] == 5 and row["back"] == text and row["form"] != "plain"
        middle = row["output"].split("(mid)")[1]
        assert len(middle.split()) == row["middle_units"] and (not middle or middle[-1] in " \n")
