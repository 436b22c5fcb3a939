"""Training examples from conversations, one for every assistant reply.

Each reply becomes an example whose context is all that was said before it,
and only the reply's own text is trainable.  Turns that no reply follows are
kept in a last example without a trainable part, so that the output holds the
whole conversation and can be read back.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.  A text can hold the
template's own markers: every ``<|`` in it gets a backslash, and one more
where backslashes already stand between the two characters, which makes the
change reversible.

Defined cases: NULL text and NULL role are empty; turns are ordered by turn,
NULL turns last, ties by role and text; repeated rows are turns of their own;
rows with a NULL conversation id form one conversation.  An example is one
string, so a single conversation has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.support import let

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    # URL encoding keeps markers and line breaks out of a role.
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Columns conv_id, turns (how many it holds), formatted, and the
    trainable part as loss_start and loss_length in code points."""
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), _header(t["role"]).alias("header"), escape(t["text"]).alias("body"))).alias("parts"))
    ends = F.filter(F.transform("parts", lambda p, i: F.when(
        (p["role"] == "assistant") | (i == F.size("parts") - 1), i + 1)), lambda i: i.isNotNull())
    each = parts.select("conv_id", "parts", F.explode(ends).alias("turns"))
    said = F.transform(F.slice("parts", F.lit(1), F.col("turns")),
                       lambda p: F.concat(p["header"], p["body"], F.lit(END)))
    last = F.get("parts", F.col("turns") - 1)
    formatted = each.select("conv_id", "turns", F.array_join(said, "").alias("formatted"),
                            (last["role"] == "assistant").alias("reply"), F.char_length(last["body"]).alias("size"))
    loss_end = F.char_length("formatted") - len(END)
    return formatted.select(
        "conv_id", "turns", "formatted",
        F.when(F.col("reply"), loss_end - F.col("size")).otherwise(loss_end).alias("loss_start"),
        F.when(F.col("reply"), F.col("size")).otherwise(0).alias("loss_length"))


def read_back(examples: DataFrame) -> DataFrame:
    """Rebuild each conversation from its examples: columns conv_id, turns
    (role and text in order), loss_text and formatted_chars."""
    trained = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "turns").alias("formatted"),
        F.sort_array(F.collect_list(F.struct("turns", trained.alias("text")))).alias("trained"),
        F.sum(F.char_length("formatted").cast("long")).alias("formatted_chars"))
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda _, i: i > 0)
    turn = lambda block: let(F.locate("\n", block), lambda at: F.struct(
        F.url_decode(F.substring(block, F.lit(1), at - 1)).alias("role"),
        unescape(F.substring(block, at + 1, F.char_length(block) - at - len(END))).alias("text")))
    return whole.select(
        "conv_id", F.transform(blocks, turn).alias("turns"),
        F.array_join(F.transform("trained", lambda t: unescape(t["text"])), "").alias("loss_text"),
        "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and fingerprint the result."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(reply_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
