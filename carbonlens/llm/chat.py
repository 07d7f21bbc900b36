"""Chat formatting: conversations with typed content parts become training strings.

Each turn holds an array of parts.  Visiting the parts in order turns text
into escaped text and every image, audio clip or document into one
placeholder; the attachment's reference and the number of tokens that the
placeholder expands to are recorded beside the string.  Control strings that
occur inside texts or role names are escaped with a backslash, which reading
undoes, so `read_chat` returns every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

PART_TYPE = "struct<type:string,text:string,ref:string,units:bigint>"

# Tokens that one unit of an attachment expands to: an image tile, a second
# of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

# The template: <s>assistant text</s>, and [INST]role[BODY]text[/INST] for
# every other role.  [PART] separates two neighbouring text parts.
_CONTROL = r"(/?(?:INST|BODY|PART|IMAGE|AUDIO|DOCUMENT)\]|/?s>)"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL
_UNESCAPE = r"([<\[])\\(\\*)" + _CONTROL
_TURNS = r"(?s)\[INST\](.*?)\[BODY\](.*?)\[/INST\]|<s>(.*?)</s>"


def escape(text: Column) -> Column:
    """Text in which no control string is left (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, _UNESCAPE, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as the one-part content of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(0).cast("bigint").alias("units")))


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["type"], F.lit("text")).isin(*TOKENS_PER_UNIT)


def _flatten(parts: Column) -> Column:
    """One string for the parts of a turn: escaped texts and placeholders, in order."""
    def visit(part: Column, i: Column) -> Column:
        follows_text = (i > 0) & _is_text(F.get(parts, i - 1))
        text = F.concat(F.when(follows_text, F.lit("[PART]")).otherwise(F.lit("")), escape(part["text"]))
        return F.when(_is_text(part), text).otherwise(F.concat(F.lit("["), F.upper(part["type"]), F.lit("]")))
    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column, turn_index: Column) -> Column:
    tokens = lambda p: sum((F.when(p["type"] == k, F.coalesce(p["units"], F.lit(1)) * n).otherwise(0)
                            for k, n in TOKENS_PER_UNIT.items()), F.lit(0).cast("bigint"))
    return F.transform(F.filter(parts, lambda p: ~_is_text(p)),
                       lambda p: F.struct(turn_index.alias("turn_index"), p["type"].alias("type"),
                                          p["ref"].alias("ref"), tokens(p).alias("tokens")))


def format_chat(turns: DataFrame) -> DataFrame:
    """One training string per conversation.

    Takes conv_id, turn, role and parts (an array of ``PART_TYPE``); other
    columns are ignored.  Turns are ordered by turn, then role and text;
    repeated rows are kept as repeated turns.  A null role, text or parts
    array counts as empty; an unknown part type is read as text.  The
    assistant's turns are the ones to learn from.

    Returns conv_id, n_turns, formatted, loss_spans (array of start and
    length in code points, covering the content of each assistant turn),
    attachments (turn_index, type, ref, tokens) and attachment_tokens.  An
    empty table gives an empty result.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "content", "parts")
    assistant = F.col("role") == "assistant"
    body = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")).alias("parts"))
            .withColumn("content", _flatten(F.col("parts")))
            .withColumn("opening", F.when(assistant, F.lit("<s>"))
                        .otherwise(F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[BODY]"))))
            .withColumn("piece", F.concat("opening", "content",
                                          F.when(assistant, F.lit("</s>")).otherwise(F.lit("[/INST]"))))
            .withColumn("turn_index", F.row_number().over(order) - 1)
            .withColumn("ends", F.sum(F.length("piece").cast("bigint")).over(
                order.rowsBetween(W.unboundedPreceding, W.currentRow))))
    span = F.struct((F.col("ends") - F.length("piece") + F.length("opening")).alias("start"),
                    F.length("content").cast("bigint").alias("length"))
    turn = F.struct("turn_index", "piece", F.when(assistant, span).alias("loss"),
                    _attachments(F.col("parts"), F.col("turn_index")).alias("attachments"))
    return (body.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
            .select("conv_id", F.size("t").cast("bigint").alias("n_turns"),
                    F.array_join(F.col("t.piece"), "").alias("formatted"),
                    F.filter("t.loss", lambda s: s.isNotNull()).alias("loss_spans"),
                    F.flatten("t.attachments").alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"),
                                                         lambda n, a: n + a["tokens"])))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted string, in order, as an array of role and text.

    Placeholders and [PART] marks stay in the text where they stood.
    """
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(0)).alias("turn"),
                         F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(2)).alias("other"),
                         F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(3)).alias("assistant"))
    return F.transform(found, lambda t: F.when(
        t["turn"].startswith("<s>"),
        F.struct(F.lit("assistant").alias("role"), unescape(t["assistant"]).alias("text"))).otherwise(
        F.struct(unescape(t["role"]).alias("role"), unescape(t["other"]).alias("text"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns and describe what reading the strings back gives.

    Takes conv_id, turn, role and text.  Returns conv_id, n_turns,
    turns_sha256 (role and text, each with a line feed, over all turns),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped) and
    formatted_chars.
    """
    chats = format_chat(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    masked = F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (chats.withColumn("turns", read_chat(F.col("formatted")))
            .withColumn("learned", F.array_join(masked, ""))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"),
                    "attachment_tokens"))
