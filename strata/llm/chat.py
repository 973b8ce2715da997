"""Training examples from conversations: one for each reply, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Control strings inside a text get a backslash after their ``<``,
and one more if they have some already, so a text can't end its turn and is
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: A turn in formatted text; no text holds "<|" once it is escaped.
TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """The text with control strings made harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(
    conversations: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One example for every assistant turn, trained on that reply alone.

    Returns ``conv_id``, ``position`` (turns in the example), ``text``, and
    ``loss_start`` and ``loss_end``, which bound the reply's text in code points.
    Turns after the last reply, or a conversation without any, give one more
    example with nothing to train on (both bounds null), so that no turn is lost.

    Turns are put in order by turn, then role and text where turns repeat; all
    repeated rows are kept. A null role or text is empty, line breaks in a role
    become spaces. Examples of a conversation repeat their context, so their
    total length grows with the square of its turns. Other columns are ignored.
    """
    turns = conversations.select(
        conversations[id_col].alias("conv_id"),
        F.struct(
            conversations[turn_col].alias("turn"),
            F.regexp_replace(F.coalesce(conversations[role_col], F.lit("")), "\n", " ").alias("role"),
            F.coalesce(conversations[text_col], F.lit("")).alias("text"),
        ).alias("turn"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit("\n"), escape(t.text), F.lit(CLOSE)))
    ends = F.transform("turns", lambda t, i: F.when((t.role == "assistant") | (i == F.size("turns") - 1), i + 1))
    examples = grouped.select("conv_id", "turns", written.alias("written")).select(
        "conv_id", "turns", "written", F.explode(F.filter(ends, lambda e: e.isNotNull())).alias("position")
    )
    last = F.element_at("turns", F.col("position"))
    text = F.array_join(F.slice("written", 1, F.col("position")), "")
    loss_end = F.when(last.role == "assistant", F.length(text) - len(CLOSE))
    return examples.select(
        "conv_id", "position", text.alias("text"), (loss_end - F.length(escape(last.text))).alias("loss_start"), loss_end.alias("loss_end")
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read from their formatted text.

    Returns ``conv_id``, ``turns`` (role and text of each, from the longest
    example), ``replies`` (texts under the loss, in order) and ``formatted_chars``.
    """
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    roles = F.transform(F.regexp_extract_all("text", F.lit(TURN), F.lit(1)), unescape)
    texts = F.transform(F.regexp_extract_all("text", F.lit(TURN), F.lit(2)), unescape)
    held = examples.groupBy("conv_id").agg(
        F.max_by("text", "position").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss_end").isNotNull(), F.struct("position", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    return held.select(
        "conv_id",
        F.arrays_zip(roles.alias("role"), texts.alias("text")).alias("turns"),
        F.transform("replies", lambda r: r.reply).alias("replies"),
        "formatted_chars",
    )
