"""A quality classifier trained without hand labels.

Overlapping heuristics vote good, bad or not at all on each document.
Expectation-maximisation finds how reliable each heuristic is from how their
votes agree, and gives every document a probability of being good.  A linear
model of hashed words learns these probabilities, and scores all documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.words import SPACES, let, words

GOOD, NONE, BAD = 1, 0, -1

# Places where a word begins and ends.
BEGINS, ENDS = r"(?<![^\x20\x09-\x0D])", r"(?![^\x20\x09-\x0D])"

FEATURES = 1 << 15
# A vote counts as much as one word in so many of its text.
WORDS_PER_VOTE = 16
# Documents that the linear model is fitted to, about.
TRAINING_DOCUMENTS = 20_000


def votes(text: Column) -> Column:
    """One vote per heuristic: 1 good, -1 bad, 0 none.

    Each defect is seen by more than one heuristic, as they learn how reliable they are
    from one another: symbols in words, repetition, and capital letters.
    """

    def vote(good: Column | None, bad: Column) -> Column:
        return F.when(bad, BAD).when(F.lit(False) if good is None else good, GOOD).otherwise(NONE)

    def cast(x: Column) -> Column:
        count = F.greatest(x["n"], F.lit(1))
        plain, begun, varied = x["plain"] / count, x["begun"] / count, x["distinct"] / count
        pairs = x["pairs"] / F.greatest(x["n"] - 1, F.lit(1))
        return F.array(
            vote(plain > 0.95, plain < 0.8),
            vote(None, x["symbols"] / count > 0.1),
            vote(pairs > 0.95, pairs < 0.8),
            vote(varied > 0.65, varied < 0.5),
            vote(None, x["capitals"] / F.greatest(x["length"], F.lit(1)) > 0.25),
            vote((begun > 0.02) & (begun < 0.25), begun > 0.5),
        )

    text = F.coalesce(text, F.lit(""))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.size(F.array_distinct(w)).alias("distinct"),
            F.size(F.array_distinct(F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.xxhash64(x, F.get(w, i))))).alias("pairs"),
            F.regexp_count(text, F.lit(BEGINS + r"\p{L}++[.,;:?!]?" + ENDS)).alias("plain"),
            F.regexp_count(text, F.lit(BEGINS + r"\p{Lu}")).alias("begun"),
            F.length(text).alias("length"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>{}\\^~=_]")).alias("symbols"),
        ),
    )
    return let(counts, cast)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes, by expectation-maximisation.

    ``patterns`` is patterns x heuristics.  Each heuristic has a probability of
    each vote given good, and given bad; votes are taken as independent given the
    truth.  It starts from the majority of votes, which also fixes which class is
    which.  A bad vote counts three times there, as most defects are seen by two or three
    heuristics only.  Where most votes are bad, a document is compared with the average.
    """
    cast = np.stack([patterns == v for v in (BAD, NONE, GOOD)], axis=-1)
    sums = np.where(patterns == BAD, 3.0 * BAD, patterns).sum(axis=1)
    good = 1 / (1 + np.exp(min(np.average(sums, weights=counts), 0) - sums))
    for _ in range(rounds):
        chances, shares = [], []
        for share in (good, 1 - good):
            weight = share * counts
            seen = np.einsum("p,plv->lv", weight, cast) + 1
            chances.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
            shares.append(np.log(weight.sum() + 1))
        yes, no = (np.einsum("plv,lv->p", cast, c) + s for c, s in zip(chances, shares))
        good, before = 1 / (1 + np.exp(np.clip(no - yes, -50, 50))), good
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def weak_labels(docs: DataFrame) -> DataFrame:
    """(doc_id, weak_quality) of every row: the probability of being good given its votes."""
    voted = staged(docs.select("doc_id", votes(F.col("text")).alias("votes")), "quality-votes")
    # There are at most three votes to the power of the heuristics.
    found = voted.groupBy("votes").count().orderBy("votes").collect()
    if not found:
        return voted.select("doc_id", F.lit(None).cast("double").alias("weak_quality"))
    good = fit_accuracies(np.array([r["votes"] for r in found]), np.array([r["count"] for r in found]))
    table = docs.sparkSession.createDataFrame(
        [(r["votes"], float(g)) for r, g in zip(found, good)], "_votes array<int>, weak_quality double"
    )
    return voted.join(F.broadcast(table), F.col("votes") == F.col("_votes")).select("doc_id", "weak_quality")


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``features``: hashed counts of words and of the heuristics' votes, scaled to length 1.

    Words alone do not show how they are arranged.
    """

    def with_votes(found: Column) -> Column:
        times = F.ceil(F.size(found) / WORDS_PER_VOTE).cast("int")
        # With a space, so that it is no word.
        cast = F.transform(votes(F.col("text")), lambda v, i: F.array_repeat(F.concat_ws(" ", i, v), times))
        return F.concat(found, F.flatten(cast))

    counted = HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_counts").transform(
        docs.withColumn("_words", let(words(F.col("text")), with_votes))
    )
    return Normalizer(inputCol="_counts", outputCol="features").transform(counted).drop("_words", "_counts")


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LogisticRegressionModel | None:
    """A linear model of the weak labels, fitted to about ``most`` documents chosen by a hash of their id.

    Each document counts as good and as bad with the weight of either
    probability.  Null without two classes to tell apart.
    """
    count = labels.count()
    share = min(1.0, most / max(count, 1))
    chosen = labels.dropna().where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = features(docs.join(chosen, "doc_id").select("text", "weak_quality")).select(
        "features",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("weak_quality").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_quality")).alias("weight")),
            )
        ).alias("l"),
    )
    rows = staged(rows.select("features", "l.label", "l.weight").where("weight > 0.001"), "quality-training")
    if rows.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(weightCol="weight", regParam=1e-2, maxIter=50)
    return model.fit(rows)


def scored(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, weak_quality, quality, kept) of every row of ``docs``.

    ``quality`` is the linear model's probability of being good; ``kept`` says
    whether it reaches ``least``.  A text without words is never kept.  If the
    weak labels show one class only, they are the quality.
    """
    labels = staged(weak_labels(docs), "quality-labels")
    model = train(docs, labels)
    if model is None:
        return labels.select("doc_id", "weak_quality", F.col("weak_quality").alias("quality"), (F.col("weak_quality") >= least).alias("kept"))
    judged = model.transform(features(docs.select("doc_id", "text"))).select(
        "doc_id",
        vector_to_array("probability")[1].alias("quality"),
        (F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES)) != "").alias("_words"),
    )
    known = labels.groupBy("doc_id").agg(F.max("weak_quality").alias("weak_quality")).withColumnRenamed("doc_id", "_doc_id")
    return judged.join(known, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").select(
        "doc_id", "weak_quality", "quality", (F.col("_words") & (F.col("quality") >= least)).alias("kept")
    )
