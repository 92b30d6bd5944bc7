"""Landed provider payloads: JSON bodies parsed on the executors.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``,
which yields null for text that is not JSON, so a bad body never fails a job.
Shapes and field types are then read with ``schema_of_variant`` and
``variant_get``; everything stays JVM-side and splits with the payload rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import dedupe_by_seq

SNAPSHOT = "snapshot_payloads"
CHART = "chart_payloads"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_type(v: Column) -> Column:
    """Type name of a variant value: OBJECT<…>, ARRAY<…>, STRING, VOID, …; null if absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` of an object; null when missing or not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def element(v: Column, index: int) -> Column:
    """The variant at ``index`` of an array; null when missing or not an array."""
    return F.try_variant_get(v, f"$[{index}]", "variant")


def number(v: Column) -> Column:
    """A JSON number as a double; null for null, text, or any other type."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def number_pairs(v: Column, name: str) -> Column:
    """The list at key ``name`` of an object as (time, value) pairs of doubles.

    A list that holds nothing but numbers and nulls, as most do, is taken as it is.  In
    others each value is looked at, and what is no number becomes null.
    """
    path = f"$.{name}"
    plain = json_type(F.try_variant_get(v, path, "variant")).rlike(r"^ARRAY<ARRAY<(BIGINT|DOUBLE|DECIMAL\([0-9, ]+\))>>$")
    each = F.transform(
        F.try_variant_get(v, path, "array<variant>"),
        lambda entry: F.array(number(element(entry, 0)), number(element(entry, 1))),
    )
    return F.when(plain, F.try_variant_get(v, path, "array<array<double>>")).otherwise(each)


def text(v: Column) -> Column:
    """A JSON string as text; null for anything else."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def parsed_body(payloads: DataFrame) -> DataFrame:
    """``payloads`` with the body parsed into ``_v``; null unless the whole body is one JSON value.

    The parser ignores text after a complete value.  So the body is parsed as the first
    of two list elements, the second being the body's hash, which it cannot hold itself,
    and both must come out.  A repeated key is valid JSON, and its last value counts.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair, mark = F.col("_pair"), F.xxhash64("body")
    whole = (F.try_variant_get(pair, "$[1]", "long") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return (
        payloads.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]"))))
        .withColumn("_v", F.when(whole, F.try_variant_get(pair, "$[0]", "variant")))
        .drop("_pair")
    )


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows counted once per ``seq``, with the body parsed into ``_v``."""
    return parsed_body(dedupe_by_seq(payloads))


def body_problem(kind: str) -> Column:
    """Why a parsed body cannot be loaded, or null if it can.

    A snapshot body must be a JSON array, a chart body a JSON object.  White
    space around the JSON is allowed.  An empty array, ``{}`` and a chart
    without prices are valid and simply load nothing.
    """
    # For valid JSON the first character after white space decides the shape.
    opening = r"^[ \t\r\n]*\[" if kind == SNAPSHOT else r"^[ \t\r\n]*\{"
    shape_ok = F.col("body").rlike(opening)
    return (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_v").isNull(), F.lit("bad_json"))
        .when(~shape_ok, F.lit("wrong_shape"))
    )
