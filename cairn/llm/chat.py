"""Chat formatting from an event log.

A conversation's log holds events in sequence: ``message`` opens a turn's
message, ``delta`` appends streamed text to it, ``edit`` replaces its text and
``regenerate`` starts its text again.  ``fold_events`` turns the log into final
messages and ``render`` writes them as one string with the spans to train on.
Everything is DataFrame operations.

The format of a turn is ``<turn ROLE>``, a line break, the text, a line break,
``</turn>`` and a line break.  A marker inside a text gets one more backslash
before it than it has, which ``read_back`` takes away again; in a role, ``%``
and line breaks are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "\n</turn>\n"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, messages): the final messages of each conversation, an array of (role, text) by turn.

    ``events`` has conv_id, seq, turn, event, role and text; other columns are
    ignored.  Events are taken by seq, equal ones by role and text.  A second
    ``message`` for a turn is a second message.  Events that precede a turn's
    first message are part of it, and their role counts if the message has none.
    Null roles and texts are empty, a null turn comes first, a null event is a
    message.  A null conv_id is a conversation of its own.
    """
    events = events.select(
        "conv_id", "seq", "turn", F.coalesce("event", F.lit("message")).alias("event"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")  # one shuffle serves all steps below
    by_seq = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")
    opened = F.greatest(F.lit(1), F.sum((F.col("event") == "message").cast("int")).over(
        by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    events = events.withColumn("message", opened).withColumn("at", F.row_number().over(by_seq))
    restart = F.max(F.when(F.col("event") != "delta", F.col("at")))
    messages = events.groupBy("conv_id", "turn", "message").agg(
        F.coalesce(restart, F.lit(0)).alias("from"),
        F.sort_array(F.collect_list(F.struct("at", "text", "role"))).alias("parts"),
    )
    live = F.filter("parts", lambda p: p["at"] >= F.col("from"))
    named = F.filter("parts", lambda p: p["role"] != "")
    messages = messages.select(
        "conv_id", "turn", "message",
        F.coalesce(F.try_element_at(named, F.lit(1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"),
    )
    return messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "message", "role", "text"))).alias("found")
    ).select("conv_id", F.transform("found", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))


def render(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): the formatted text, and where the trained role's texts stand in it.

    ``loss_spans`` is an array of (start, length) in characters (code points);
    all other characters carry no loss.
    """
    pieces = F.transform("messages", lambda m: F.struct(
        m["role"].alias("role"),
        F.concat(F.lit("<turn "), escape_role(m["role"]), F.lit(">\n")).alias("head"),
        escape_text(m["text"]).alias("body"),
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        body = acc["at"] + F.length(p["head"])
        span = F.struct(body.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct(
            (body + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["role"] == trained_role, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    return conversations.withColumn("pieces", pieces).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("pieces", start, step, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """(conv_id, messages, loss_text) recovered from ``render``'s output alone."""
    turns = F.expr("slice(parts, 1, size(parts) - 1)")
    return rendered.withColumn("parts", F.split("formatted", END)).select(
        "conv_id", "formatted",
        F.transform(turns, lambda t: F.struct(
            unescape_role(F.regexp_extract(t, r"^<turn ([^\n]*)>\n", 1)).alias("role"),
            unescape_text(F.regexp_replace(t, r"^<turn [^\n]*>\n", "")).alias("text"),
        )).alias("messages"),
        F.array_join(F.transform("loss_spans", lambda s: unescape_text(
            F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "").alias("loss_text"),
    )


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format logged messages (conv_id, turn, role, text) and describe what the output says.

    The digests come from reading the formatted text back: of all roles and texts
    in order, and of the text that carries loss.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("event"), "role", "text")
    back = read_back(render(fold_events(events)))
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("messages").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
