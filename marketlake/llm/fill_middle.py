"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and written
with markers as prefix, suffix, middle or as suffix, prefix, middle.  Counting the
text's units first gives a pattern of its own for each row, with counted,
possessive groups, so that one match captures all three parts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One code point, line ends included.
CODE_POINT = "(?s:.)"


class Markers(NamedTuple):
    """Strings that stand before each part; a text that holds one of them stays as it is."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def _quoted(marker: str) -> str:
    return rf"\Q{marker}\E"


def rearranged(
    docs: DataFrame,
    markers: Markers = Markers(),
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = CODE_POINT,
) -> DataFrame:
    """(doc_id, n, form, prefix_units, middle_units, output) for every row of ``docs``.

    ``n`` is the number of units of the text, matched from left to right; ``unit`` is
    a regular expression without groups of its own and each place in a text must be
    in a unit.  ``percent`` % of the documents are rearranged, and of these
    ``suffix_first_percent`` % begin with the suffix: ``form`` is ``psm``, ``spm`` or
    ``plain``.  Null and empty texts, and those that hold a marker, are plain; the
    output of a null text is empty.  Cuts depend on the seed and the id only, so rows
    that repeat an id and text give the same output; rows without an id share one
    set of draws.  Other columns are left out.
    """
    first, second, chosen, order = _draws(seed, F.col("doc_id"))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", text.alias("text")).withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("text", F.lit(marker))
    form = (
        F.when((F.col("n") == 0) | marked | (chosen % 100 >= percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts = [cut % (F.col("n") + 1) for cut in (first, second)]
    cut = counted.select(
        "*", form.alias("form"), F.least(*cuts).alias("begin"), (F.greatest(*cuts) - F.least(*cuts)).alias("middle")
    )
    group = "((?:" + unit.replace("%", "%%") + "){%d}+)"
    pattern = F.format_string(rf"\A{group}{group}((?s:.*+))\z", "begin", "middle")
    prefix, suffix, middle = (m.replace("\\", r"\\").replace("$", r"\$") for m in markers)
    layout = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    rearranged_text = F.regexp_replace("text", pattern, layout)
    plain = F.col("form") == "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(~plain, F.col("begin")).alias("prefix_units"),
        F.when(~plain, F.col("middle")).alias("middle_units"),
        F.when(plain, F.col("text")).otherwise(rearranged_text).alias("output"),
    )


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`rearranged` made ``output`` from."""
    prefix, suffix, middle = map(_quoted, markers)
    part = "((?s:.*?))"
    from_prefix = F.regexp_replace(output, F.lit(rf"\A{prefix}{part}{suffix}{part}{middle}((?s:.*+))\z"), F.lit("$1$3$2"))
    from_suffix = F.regexp_replace(output, F.lit(rf"\A{suffix}{part}{prefix}{part}{middle}((?s:.*+))\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", from_prefix).when(form == "spm", from_suffix).otherwise(output)
