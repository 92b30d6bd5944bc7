"""Quality rules for documents: fixed counts, and a comparison with trusted text.

The comparison takes each document's hashed n-grams and averages the logarithm
of how much likelier each is in trusted documents than in the whole corpus.  A
document passes if the average reaches a fixed threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import SPACES, let, word_count, words

REPEAT_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BUCKETS = 1 << 16
# Counts added to every bucket, so that a small corpus says little.
PRIOR_COUNT = 16
# A document fails if its n-grams are, on (geometric) average, less than about
# 86 % as likely in trusted text as in the corpus.
LEAST_RATIO_LOG = -0.15


def repeated_words(hashes: Column, window: int = REPEAT_WORDS) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text.

    ``hashes`` holds one hash per word.
    """
    size = F.size(hashes)
    runs = F.transform(
        F.sequence(F.lit(0), size - window), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])
    )

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(placed: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                before, after = F.get(placed, i - 1), F.get(placed, i + 1)
                return F.coalesce(before["h"] == x["h"], F.lit(False)) | F.coalesce(after["h"] == x["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(placed, twice), lambda x: x["i"]))

        def total(starts: Column) -> Column:
            step = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
            return F.aggregate(step, F.lit(0), lambda a, x: a + x)

        return let(let(placed, starts), total)

    any_twice = lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)
    return F.when(size >= window, let(runs, any_twice)).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of the counts that the fixed rules use; all 0 for a null text.

    n_words; word_chars, the characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, see :func:`repeated_words`.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(F.transform(w, lambda x: F.xxhash64(x)), repeated_words).cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them repeated."""
    return (counts["n_words"] < FEWEST_WORDS) | (
        100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]
    )


def ngram_buckets(text: Column) -> Column:
    """Hash buckets of the words, then of the word pairs, of a text.

    Words take the buckets from 0 on, pairs those from ``BUCKETS`` on.
    """
    def buckets(hashes: Column) -> Column:
        single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
        pair = F.transform(
            F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, i: (F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(BUCKETS)) + BUCKETS).cast("int"),
        )
        return F.concat(single, pair)

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), buckets)


def trust_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``weights``: the log likelihood ratio of every n-gram bucket.

    ``trusted`` lists the ``doc_id`` of trusted documents.  Their counts are
    scaled to the size of the corpus, and both counts get ``PRIOR_COUNT`` more.
    Without trusted documents all ratios are 0.
    """
    # The list grows with the corpus, so it is joined by a shuffle at any size; the
    # n-grams travel as two-byte numbers, the words before the pairs.
    known = trusted.select(F.col("doc_id").alias("_trusted")).distinct().hint("merge")
    short = F.transform(ngram_buckets(F.col("text")), lambda b: (b % BUCKETS - BUCKETS // 2).cast("short"))
    is_pair = F.col("at") >= (F.col("size") + 1) / 2
    grams = (
        docs.select("doc_id", short.alias("grams"))
        .join(known, F.col("doc_id") == F.col("_trusted"), "left")
        .select("_trusted", F.size("grams").alias("size"), F.posexplode("grams").alias("at", "gram"))
        .select(
            (F.col("gram") + BUCKETS // 2 + F.when(is_pair, BUCKETS).otherwise(0)).cast("int").alias("bucket"),
            F.col("_trusted").isNotNull().cast("long").alias("good"),
        )
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    every = docs.sparkSession.range(2 * BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("n"), F.lit(0).alias("good"))
    # The number of buckets is fixed, so the table below fits one row at any scale.
    row = (
        counts.union(every)
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "good"))).alias("all"))
    )

    def ratios(start: int) -> Column:
        own = F.slice("all", start + 1, BUCKETS)
        total = lambda name: F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x[name])
        return let(
            F.struct(own.alias("own"), (total("n") / F.nullif(total("good"), F.lit(0))).alias("scale")),
            lambda t: F.transform(
                t["own"],
                lambda x: F.coalesce(F.log((x["good"] * t["scale"] + PRIOR_COUNT) / (x["n"] + PRIOR_COUNT)), F.lit(0.0)),
            ),
        )

    return row.select(F.concat(ratios(0), ratios(BUCKETS)).alias("weights"))


def trust_score(text: Column, table: Column) -> Column:
    """Average of the table's log likelihood ratios over a text's n-grams; 0 for a text without words."""
    return let(
        ngram_buckets(text),
        lambda grams: F.when(
            F.size(grams) > 0,
            F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(table, g)) / F.size(grams),
        ).otherwise(0.0),
    )


def judged(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO_LOG) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed``, ``trust`` and ``kept``.

    Every row is judged by its own text, so ids may be null or repeat.  Columns of
    ``docs`` with the names of the added ones give way to them.
    """
    return (
        docs.withColumn("_weights", trust_weights(docs, trusted).scalar())
        .withColumn("trust", trust_score(F.col("text"), F.col("_weights")))
        .drop("_weights")
        .withColumn("counts", text_counts(F.col("text")))
        .withColumn("base_failed", base_failed(F.col("counts")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("trust") >= float(least)))
    )
