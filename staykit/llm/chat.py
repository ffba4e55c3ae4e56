"""Chat transcripts: typed content parts, turn markup and loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Content of a turn: text, or an attachment named by its reference and sized by ``units``
# (image tiles, seconds of audio, document pages).
PART = "struct<kind:string,text:string,reference:string,units:int>"

# Tokens that one unit of an attachment takes in the model's input.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

# Characters with a meaning in the markup and what stands for them inside texts; & comes first.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))


def escape(text: Column) -> Column:
    """``text`` without any character that the markup uses; ``unescape`` restores it."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as the content of a turn; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(0).alias("units"))).cast(f"array<{PART}>")


def render_part(part: Column) -> Column:
    """The markup of one part: escaped text, or a placeholder such as ``<image/>``.

    A part of an unknown kind becomes ``<other/>``; null parts are left out by the caller.
    """
    rendered = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind in TOKENS_PER_UNIT:
        rendered = rendered.when(part["kind"] == kind, F.lit(f"<{kind}/>"))
    return rendered.otherwise(F.lit("<other/>"))


def part_tokens(part: Column) -> Column:
    """Tokens that the placeholder of an attachment expands to; 0 for text and unknown kinds."""
    tokens = F.lit(0)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(0)) * per_unit).otherwise(tokens)
    return tokens.cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One transcript per conversation from rows ``(conv_id, turn, role, content)``.

    ``content`` is an array of parts.  Turns are ordered by ``turn``, then role
    and text; repeated rows are repeated turns.  A null role or content counts as
    empty, a null ``conv_id`` is a conversation of its own, other columns are
    ignored.  Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length
    in code points of what the assistant says), ``attachments`` (kind, reference
    and tokens, in order of their placeholders) and ``attachment_tokens``.
    """
    content = F.filter(F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    media = F.filter(content, lambda p: F.coalesce(p["kind"], F.lit("")) != "text")
    parts = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.concat_ws("", F.transform(content, render_part)).alias("body"),
        F.transform(media, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"),
                                              part_tokens(p).alias("tokens"))).alias("attachments"))
    head = F.concat(F.lit('<turn role="'), escape(F.col("role")), F.lit('">'))
    marked = parts.select("*", F.length(head).alias("head"), F.concat(head, "body", F.lit("</turn>\n")).alias("marked"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = marked.select(
        "conv_id", F.row_number().over(order).alias("nth"), "marked", "attachments",
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum(F.length("marked").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
             - F.length("marked") + F.col("head")).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("loss"))
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("nth", "marked", "loss", "attachments"))).alias("turns"))
    attachments = F.flatten(F.col("turns.attachments"))
    return grouped.select(
        "conv_id", F.concat_ws("", "turns.marked").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.reduce(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the trained-on text of transcripts, read back from their markup.

    Returns ``conv_id``, ``formatted``, ``turns`` (role and text, placeholders left as
    they are) and ``loss_text``: everything under the loss mask, unescaped.
    """
    segments = F.split("formatted", "</turn>\n", -1)
    turns = F.transform(F.slice(segments, F.lit(1), F.size(segments) - 1), lambda s: F.struct(
        unescape(F.substring_index(F.substring_index(s, '">', 1), '"', -1)).alias("role"),
        unescape(F.substr(s, F.instr(s, '">') + 2)).alias("text")))
    spans = F.transform("loss_spans", lambda s: F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), unescape(F.concat_ws("", spans)).alias("loss_text"))
