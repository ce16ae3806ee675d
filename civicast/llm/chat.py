"""Chat examples for supervised fine-tuning, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context and only the reply is trained on. Built-in column functions do all of
the work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads `<s>[INST] role [/INST]text</s>`.
HEAD, MIDDLE, END = "<s>[INST] ", " [/INST]", "</s>"

# The control strings of the template without their first character. Inside a
# text, a control string gets one more backslash after that character than it
# had, so it is no control string any more and the text can be restored.
_TAILS = r"\\*(?:/?s>|<SYS>>|</SYS>>|/?INST\])"
_TO_ESCAPE = rf"([<\[])(?={_TAILS})"
_ESCAPED = rf"([<\[])\\(?={_TAILS})"


def escape(text: Column) -> Column:
    """Disarm the control strings inside a text; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _TO_ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def prefix_target_examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                           role: str = "role", text: str = "text") -> DataFrame:
    """One example per assistant reply: (conv_id, example, text, target_start, target_end).

    `text` holds the formatted turns up to and including the reply; the code
    points from `target_start` up to `target_end` are the reply, the only part
    to train on. If turns follow the last reply, or there is none, a last
    example without a target (start and end are equal) holds the whole
    conversation, so that no turn is lost. Turns are ordered by number, nulls
    first, then by role and text; repeated rows stay. Null roles and texts are
    empty. Other columns are left out."""
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("said"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    formatted = whole.select(
        "conv_id", F.transform("said", lambda t: t.role == "assistant").alias("trained"),
        F.transform("said", lambda t: F.concat(F.lit(HEAD), escape(t.role), F.lit(MIDDLE), escape(t.text),
                                               F.lit(END))).alias("turns"))
    last = F.size("turns")
    stops = F.filter(F.sequence(F.lit(1), last),
                     lambda k: F.element_at("trained", k) | (k == last))
    cut = formatted.select("conv_id", "turns", "trained", F.posexplode(stops).alias("example", "stop"))
    text_of = F.array_join(F.slice("turns", 1, F.col("stop")), "")
    reply = F.length(F.element_at("turns", F.col("stop"))) - len(HEAD + "assistant" + MIDDLE + END)
    end = F.length("text") - F.when(F.col("trains"), len(END)).otherwise(0)
    return (cut.select("conv_id", "example", text_of.alias("text"), reply.alias("reply"),
                       F.element_at("trained", F.col("stop")).alias("trains"))
            .select("conv_id", "example", "text",
                    (end - F.when(F.col("trains"), F.col("reply")).otherwise(0)).alias("target_start"),
                    end.alias("target_end")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    def parse(part: Column) -> Column:
        middle = F.instr(part, MIDDLE)
        return F.struct(unescape(F.substring(part, F.lit(len(HEAD) + 1), middle - len(HEAD) - 1)).alias("role"),
                        unescape(F.substring(part, middle + len(MIDDLE), F.length(part))).alias("text"))

    return F.transform(F.filter(F.split(text, END), lambda part: part != ""), parse)


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: (conv_id, turns, replies, formatted_chars).

    `turns` come from the last example, which holds the whole conversation, and
    `replies` joins the unescaped targets of all examples in order."""
    target = unescape(F.substring("text", F.col("target_start") + 1, F.col("target_end") - F.col("target_start")))
    return (examples.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("whole"),
                 F.array_sort(F.collect_list(F.struct("example", target.alias("reply")))).alias("targets"),
                 F.sum(F.length("text").cast("long")).alias("formatted_chars"))
            .select("conv_id", read_turns(F.col("whole")).alias("turns"),
                    F.array_join(F.transform("targets", lambda t: t.reply), "").alias("replies"), "formatted_chars"))
