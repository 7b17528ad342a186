"""Format chats for training: one example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as <turn role>text</turn>.
OPEN, OPEN_END, CLOSE = "<turn ", ">", "</turn>"
#: In roles and texts these characters are written as a backslash and a letter, so a text never holds a marker.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """``text`` without ``<`` and ``>``; NULL becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for plain, written in ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(written))
    return out


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, with all turns before it as context.

    Returns ``conv_id, example, formatted, loss_start, loss_length``: only the
    reply, ``loss_length`` characters from ``loss_start`` (from 0), is trained
    on. Turns after the last reply end in one more example with nothing to
    train on, so that the examples hold the whole conversation.

    Rows are ordered by ``turn`` (NULL last), then role and text; repeated rows
    are repeated turns. A NULL text or role is empty; rows with a NULL
    ``conv_id`` form one conversation; an empty table has no examples. Other
    columns are ignored.
    """
    turn = F.struct(F.isnull("turn").alias("late"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opened = lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(OPEN_END))
    written = F.transform("turns", lambda t: F.concat(opened(t), escape(t["text"]), F.lit(CLOSE)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    examples = (chats.withColumn("_written", written)
                .select("conv_id", "turns", "_written", F.posexplode(ends).alias("example", "_end")))
    last = F.element_at("turns", F.col("_end"))
    reply = F.when(last["role"] == "assistant", F.length(escape(last["text"]))).otherwise(0)
    formatted = F.array_join(F.slice("_written", F.lit(1), F.col("_end")), "")
    return (examples.withColumn("loss_length", reply).withColumn("formatted", formatted)
            .select("conv_id", "example", "formatted",
                    (F.length("formatted") - len(CLOSE) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    written = F.slice(F.split(formatted, CLOSE), F.lit(1), F.size(F.split(formatted, CLOSE)) - 1)

    def parse(t: Column) -> Column:
        head = F.instr(t, OPEN_END)
        return F.struct(unescape(F.substring(t, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(t, head + 1, F.length(t))).alias("text"))

    return F.transform(written, parse)


def chat_digest(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline of
    every turn), ``loss_chars, loss_sha256`` (all text that is trained on, in
    order) and ``formatted_chars`` (length of all examples).
    """
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("_last"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("_trained"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
    turns = F.col("_turns")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (whole.withColumn("_turns", read_turns(F.col("_last")))
            .withColumn("_loss", F.array_join(F.col("_trained.text"), ""))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
