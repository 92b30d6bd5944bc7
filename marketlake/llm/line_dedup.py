"""Remove lines that repeat an earlier line of any document, give or take one word.

Two lines are near copies if one word changed, appeared or went, out of at least
``FEWEST_WORDS``.  Such lines are equal once the word at one gap is left out.
So each line emits, for every gap, the hash of itself and of itself without the
word there; lines that meet under a hash are linked to the earliest of them and
compared word by word.

Most lines have no near copy.  One word cannot lie both in the first and the
second half of a line, so only lines that share one of their halves with another
line emit all their variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.words import SPACES, words

FEWEST_WORDS = 5

ROW = ["doc_id", "_text"]
LINE = ["h1", "h2"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows known by their id and a hash of their text, so that ids may repeat."""
    return docs.withColumn("_text", F.xxhash64("text"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["_text"] == b["_text"])


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """Each line with a word: its number from 0, its words and their count and two hashes."""
    return (
        docs.select(*ROW, *columns, F.posexplode(F.split("text", "\n")).alias("no", "line"))
        .where(F.btrim("line", F.lit(SPACES)) != "")
        .select(*ROW, *columns, "no", words(F.col("line")).alias("words"))
        .select("*", F.size("words").alias("n"), F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"))
    )


def _anchors() -> Column:
    """Hashes of a line's halves, so that near copies share at least one.

    Halves are taken of the length without the changed word, which is the line's
    own or one less.
    """
    def pair(length: Column) -> list[Column]:
        take = F.floor(length / 2).cast("int")
        return [
            F.xxhash64(F.lit("first"), length, F.slice("words", F.lit(1), take)),
            F.xxhash64(F.lit("last"), length, F.slice("words", F.col("n") - length + take + 1, length - take)),
        ]

    near = F.array_distinct(F.array(*pair(F.col("n")), *pair(F.col("n") - 1)))
    return F.when(F.col("n") >= FEWEST_WORDS, near)


def _gap_hashes(lines: DataFrame) -> DataFrame:
    """(h1, gap, key) for each line and gap: hashes of the line, and of the line without the word there.

    A sequence of words hashes to the exclusive or of its words' hashes with
    their positions, so one running pass gives every variant.
    """
    line = Window.partitionBy("h1")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    upto = line.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    # Lines are dealt out before they are spread into words, which then stay in place.
    spread = (
        lines.select("h1", "n", "words")
        .repartition("h1")
        .select("h1", "n", F.posexplode("words").alias("at", "word"))
        .select("h1", "n", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    )
    parts = spread.select(
        "h1",
        "n",
        "at",
        F.bit_xor("here").over(line).alias("whole"),
        F.coalesce(F.bit_xor("here").over(before), zero)
        .bitwiseXOR(F.bit_xor("moved").over(line))
        .bitwiseXOR(F.bit_xor("moved").over(upto))
        .alias("without"),
    )
    keys = F.array(
        F.struct(F.col("at").alias("gap"), F.xxhash64("without", "at").alias("key")),
        F.struct(F.col("at").alias("gap"), F.xxhash64("whole", "at").alias("key")),
        F.when(F.col("at") == F.col("n") - 1, F.struct(F.col("n").alias("gap"), F.xxhash64("whole", "n").alias("key"))),
    )
    return parts.select("h1", F.explode(F.array_compact(keys)).alias("v")).select("h1", "v.gap", "v.key")


def _within_one_word(a: Column, b: Column, gap: Column) -> Column:
    """Whether two word lists are equal but for at most the word at ``gap``."""
    def rest(x: Column, other: Column) -> Column:
        without = F.concat(F.slice(x, F.lit(1), gap), F.slice(x, gap + 2, F.size(x)))
        return F.when(F.size(x) >= F.size(other), without).otherwise(x)

    return rest(a, b) == rest(b, a)


def near_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(h1, h2) of the distinct lines that come after a near copy of them."""
    anchors = firsts.select(*LINE, F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("h1").alias("least"), F.max("h1").alias("most")).where("least <> most")
    suspects = anchors.join(shared, "anchor").select(*LINE).distinct()
    places = (
        firsts.join(suspects, LINE)
        .groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first._text").alias("_text"))
        .agg(F.collect_list("first.no").alias("wanted"))
    )
    # Rows that repeat an id and text hold the same lines, hence the last step.
    found = docs.join(places, _same_row(docs, places)).select(docs["doc_id"], docs["_text"], "text", "wanted")
    lines = staged(
        _lines(found, "wanted")
        .where(F.array_contains("wanted", F.col("no")))
        .select(*LINE, F.struct(*ROW, "no").alias("first"), "words", "n")
        .dropDuplicates(LINE),
        "line-suspects",
    )
    keys = _gap_hashes(lines)
    shared = keys.groupBy("key").agg(F.min("h1").alias("least"), F.max("h1").alias("most")).where("least <> most")
    met = staged(keys.join(shared.select("key"), "key"), "line-variants").join(lines, "h1")
    earliest = met.groupBy("key").agg(F.min(F.struct("first", *LINE)).alias("e"))
    pairs = met.join(earliest, "key").where("e.h1 <> h1").select(*LINE, "gap", F.col("words").alias("mine"), F.col("e.h1").alias("_h1"))
    theirs = lines.select(F.col("h1").alias("_h1"), F.col("words").alias("theirs"))
    return (
        pairs.join(theirs, "_h1")
        .where(_within_one_word(F.col("mine"), F.col("theirs"), F.col("gap")))
        .select(*LINE)
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A line goes if an equal line, or one a word apart, comes earlier in the order
    of doc_id and line; white space between words does not count.  Lines
    without words stay and are not counted, null texts stay null, and a document
    whose lines all go keeps an empty text.  Rows that repeat both id and text
    are treated alike.  Columns of ``docs`` with the names of the added ones give way
    to them.
    """
    rows = _keyed(docs)
    slim = rows.select(*ROW, "text")
    seen = staged(_lines(slim).select(*ROW, "no", "n", *LINE, _anchors().alias("anchors")), "lines")
    firsts = staged(
        seen.groupBy(*LINE).agg(F.min(F.struct(*ROW, "no")).alias("first"), F.first("anchors").alias("anchors")), "line-firsts"
    )
    late = near_copies(slim, firsts).withColumn("late", F.lit(True))
    kept = firsts.join(late, LINE, "left").select(*LINE, "first", F.coalesce("late", F.lit(False)).alias("late"))
    marks = (
        seen.join(kept, LINE)
        .select(*ROW, F.when(F.col("late") | ~F.struct(*ROW, "no").eqNullSafe(F.col("first")), F.col("no")).alias("gone"), "no")
        .groupBy(*ROW)
        .agg(F.collect_set("gone").alias("gone"), F.count_distinct("no").alias("n_lines"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("_text").alias("_hash"), F.col("gone").alias("_gone"), F.col("n_lines").alias("_lines"))
    )
    cut = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n"
    )
    return (
        rows.join(marks, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_hash")), "left")
        .withColumn("text", F.when(F.size("_gone") > 0, cut).otherwise(F.col("text")))
        .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn("n_lines", F.coalesce("_lines", F.lit(0)).cast("long"))
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )
