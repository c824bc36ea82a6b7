"""Chat formatting: every assistant turn becomes a training example of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` ..., so no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the first line break, so its own line breaks are written as %0A.
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn: all earlier turns as context, only that reply trainable.

    Input: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  Turns are
    ordered by ``turn`` (null first), then role and text; repeated rows stay repeated turns.
    A null role or text is empty.  Output: ``conv_id``, ``example`` (0, 1, ... within the
    conversation), ``text``, and the trainable span ``loss_start`` and ``loss_length`` in
    characters of ``text``.  Turns after the last reply, or a conversation without one,
    give a last example with an empty span, so no turn is lost.  An empty table gives none.

    One conversation is one record here: its turns are gathered, never those of several.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t.role == "assistant").alias("reply"),
        F.concat(F.lit(START), _escape_role(t.role), F.lit("\n")).alias("head"),
        escape(t.text).alias("body"))).alias("parts"))
    last = F.size("parts") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("parts", i).reply | (i == last))
    examples = parts.select("conv_id", "parts", F.posexplode(ends).alias("example", "at"))
    whole = F.transform(F.slice("parts", F.lit(1), F.col("at")),
                        lambda p: F.concat(p.head, p.body, F.lit(END + "\n")))
    own = F.get("parts", F.col("at"))
    context = F.concat(F.array_join(whole, ""), own.head)
    return examples.select(
        "conv_id", F.col("example").cast("long").alias("example"),
        F.concat(context, own.body, F.lit(END + "\n")).alias("text"),
        F.length(context).cast("long").alias("loss_start"),
        F.when(own.reply, F.length(own.body)).otherwise(0).cast("long").alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(_unescape_role(F.substr(head, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(head) + 2)).alias("text"))

    return F.transform(pieces, turn)


def conversation_digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    ``n_turns`` and ``turns_sha256`` cover every turn of the longest example (role, line break,
    text, line break), ``loss_chars`` and ``loss_sha256`` the trainable texts of all examples in
    order, and ``formatted_chars`` the characters of all examples.
    """
    reply = unescape(F.substr(F.col("text"), F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    read = found.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"),
                        F.array_join(F.col("replies.reply"), "").alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
