"""Chat transcripts as one training string per conversation, with a loss mask.

A message holds typed parts. Text is escaped, so that nothing in it can pass for
a control string; image, audio and document parts become placeholders in order,
and their references and token counts are listed beside the string. The format is

    <|turn|>role<|text|>content<|end|>

for every message. Inside roles and texts a backslash is doubled and ``<|`` is
written ``<\\|``, which can be undone exactly. Spans are UTF-8 byte offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "array<struct<kind:string,text:string,uri:string,n_tokens:bigint>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("n_tokens")
        )
    ).cast(PART_TYPE)


def _flatten(part: Column) -> Column:
    """A text part as escaped text, any other part as the placeholder of its kind."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    placeholder = F.concat(F.lit("<|part:"), escape(kind), F.lit("|>"))
    return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def format_chat(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """``messages(conv_id, turn, role, parts)`` to one row per conversation.

    Returns ``conv_id, formatted, loss_spans, attachments, n_attachment_tokens``.
    ``loss_spans`` covers the content of the messages by ``learn_role``;
    ``attachments`` has (kind, uri, n_tokens) in the order of the placeholders.
    Messages stand by turn, equal turns by role and content, repeated rows stay,
    a NULL turn comes first and a NULL role or text is empty. Rows with a NULL
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    flat = messages.select(
        "conv_id",
        "turn",
        (role == learn_role).alias("learn"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
        F.array_join(F.transform("parts", _flatten), "").alias("content"),
        F.transform(
            F.filter("parts", lambda p: p["kind"] != "text"),
            lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), p["n_tokens"].alias("n_tokens")),
        ).alias("attachments"),
    )
    flat = flat.withColumn("content", F.coalesce("content", F.lit("")))
    size = F.octet_length("head") + F.octet_length("content") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = flat.withColumn("start", F.coalesce(F.sum(size.cast("bigint")).over(before), F.lit(0)))
    rows = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "head", "content", "learn", "attachments"))).alias("m")
    )
    return rows.select(
        "conv_id",
        F.array_join(F.transform("m", lambda x: F.concat(x["head"], x["content"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter("m", lambda x: x["learn"]),
            lambda x: F.struct(
                (x["start"] + F.octet_length(x["head"])).alias("start"), F.octet_length(x["content"]).alias("length")
            ),
        ).alias("loss_spans"),
        F.flatten(F.transform("m", lambda x: F.coalesce(x["attachments"], F.array()))).alias("attachments"),
    ).withColumn(
        "n_attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + F.coalesce(a["n_tokens"], F.lit(0))),
    )


def read_chat(formatted: DataFrame) -> DataFrame:
    """Read formatted rows back: adds ``turns`` (role, text) and ``loss_texts``.

    Texts are unescaped; other parts stay as their placeholders.
    """
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    turns = F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )
    read = formatted.withColumn("turns", turns).withColumn("_raw", F.col("formatted").cast("binary"))
    loss = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring("_raw", (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")),
    )
    return read.withColumn("loss_texts", loss).drop("_raw")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and describe what the formatted strings hold, read back from them."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_chat(format_chat(messages))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("_loss", F.array_join("loss_texts", "")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
