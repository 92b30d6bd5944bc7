"""Text forms of numbers.

Attribute maps hold numbers as text, and an upsert compares maps as text, so
every writer must render a double the same way.  The stored convention is the
shortest round-trip digits, written plainly for 1e-4 <= |x| < 1e16 (always with
a fractional part, as in ``1234.0``) and in scientific form outside it (as in
``1e+16`` or ``2.5e-05``).  Spark's own cast uses the same shortest digits but
switches to scientific form at 1e7 and 1e-3, so this rewrites its output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(col: Column) -> Column:
    """Render a double in the stored attribute convention; null stays null."""
    s = col.cast("double").cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    nfrac = F.length(frac)
    frac_digits = F.when(frac == "0", F.lit("")).otherwise(frac)
    # 1e7 <= |x| < 1e16: move the point right by exp places.
    plain_big = F.when(
        nfrac <= exp,
        F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - nfrac), F.lit(".0")),
    ).otherwise(
        F.concat(sign, lead, F.substr(frac, F.lit(1), exp), F.lit("."), F.substr(frac, exp + 1))
    )
    # 1e-4 <= |x| < 1e-3: plain with leading zeros.
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac_digits)
    # Scientific: mantissa, then e, sign and at least two exponent digits.
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0")
    )
    mantissa = F.when(frac_digits == "", lead).otherwise(F.concat(lead, F.lit("."), frac_digits))
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)
    rewritten = (
        F.when((exp >= 7) & (exp < 16), plain_big)
        .when((exp >= -4) & (exp < -3), plain_small)
        .otherwise(scientific)
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.rlike(pattern), rewritten)
        .when(s == "NaN", F.lit("nan"))
        .when(s == "Infinity", F.lit("inf"))
        .when(s == "-Infinity", F.lit("-inf"))
        .otherwise(s)
    )
