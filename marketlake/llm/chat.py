"""Turn chat records of different layouts into one training format.

A record is JSON.  A hash of its nested field paths selects a declared layout,
which says where the turns are and what the roles are called.  Turns are then
written between control strings, and character spans mark the assistant's texts
for the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Records of this shape, parsed by ``schema`` as ``r``, hold the turns ``turns``."""

    name: str
    shape: str
    schema: str
    turns: str


LAYOUTS = (
    Layout(
        "messages",
        "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
        "messages array<struct<role:string,content:string>>",
        "transform(r.messages, t -> named_struct('role', t.role, 'text', t.content))",
    ),
    Layout(
        "conversations",
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        "conversations array<struct<from:string,value:string>>",
        "transform(r.conversations, t -> named_struct('role',"
        " CASE t.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.from END, 'text', t.value))",
    ),
    Layout(
        "prompt",
        "OBJECT<completion, prompt>",
        "prompt string, completion string",
        "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.completion))",
    ),
    Layout(
        "instruction",
        "OBJECT<instruction, output, system>",
        "system string, instruction string, output string",
        "array(named_struct('role', 'system', 'text', r.system), named_struct('role', 'user', 'text', r.instruction),"
        " named_struct('role', 'assistant', 'text', r.output))",
    ),
)


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths, whatever the types of its values; null if it is no JSON."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.regexp_replace(schema, r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", ""))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns``, an array of (role, text), in place of ``record``.

    Both are null for a record that is null, is no JSON or has no declared
    layout.  Null roles and texts become empty.
    """
    marked = records.withColumn("_shape", F.when(F.col("record").isNotNull(), fingerprint(F.col("record"))))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for i, layout in enumerate(layouts):
        same = F.col("_shape") == F.xxhash64(F.lit(layout.shape))
        marked = marked.withColumn(f"_r{i}", F.when(same, F.from_json("record", layout.schema)))
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, F.expr(layout.turns.replace("r.", f"_r{i}."))).otherwise(turns)
    whole = lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
    )
    return marked.select(
        *[c for c in records.columns if c != "record"], name.alias("layout"), F.transform(turns, whole).alias("turns")
    )


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` gets a backslash, as does what looks escaped."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans`` in place of ``turns``.

    A turn is the start string, its role, a line feed, its text, the end string
    and a line feed.  Roles and texts are escaped; a line feed in a role becomes a
    space.  ``loss_spans`` holds (start, length) in characters, from 0, of each
    assistant text.  A record without turns has an empty format.
    """
    pieces = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(
            F.concat(F.lit(START), escape(F.translate(t["role"], "\n", " ")), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("loss"),
        ),
    )
    tail = F.lit(f"{END}\n")
    spans = F.aggregate(
        "_pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + F.length(tail)).alias("at"),
            F.when(
                p["loss"],
                F.array_append(
                    a["spans"], F.struct((a["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))
                ),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], tail)), "")
    return records.withColumn("_pieces", pieces).select(
        *[c for c in records.columns if c != "turns"], text.alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def loss_text(text: Column, spans: Column) -> Column:
    """All text under the loss spans of a formatted chat, unescaped, nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), ""
    )
