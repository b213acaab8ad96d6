"""Chat formatting that provably reads back as it was written.

A conversation becomes one text. Each turn is

    <|im_start|>ROLE
    TEXT<|im_end|>

and a line feed. A turn whose role or text would not read back unchanged is
escaped: every run of bars after ``<`` grows by one, so no control string is
left in it, and line feeds in a role become ``<|n|>``. The formatted text is
then parsed with the same reader that users of the output call, and compared
turn by turn with the source; a difference stops the job.

Defined results: a NULL role or text counts as empty; turns are ordered by
turn number, then role, then text, with NULL first; repeated rows are turns
of their own; rows with a NULL conversation id form one conversation; an empty
table gives an empty result. Only the named columns are read, so other columns
may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import let

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    return _replace(text, "<|", "<||")


def unescape(text: Column) -> Column:
    return _replace(text, "<||", "<|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    def turn(part: Column) -> Column:
        # A part is "ROLE\nTEXT<|im_end|>\n"; the role has no line feed.
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape(_replace(role, "<|n|>", "\n")).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return let(parts, lambda p: F.transform(F.slice(p, 2, F.size(p)), turn))


def _written(turn: Column) -> Column:
    """One turn as it stands in the output: what precedes its text, and the text."""
    def as_is(role: Column, text: Column) -> Column:
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("body"))

    def whole(written: Column) -> Column:
        return F.concat(written["head"], written["body"], F.lit(END + "\n"))

    def choose(plain: Column) -> Column:
        same = read_turns(whole(plain)) == F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
        # The end mark inside a text would read back here, but not to a reader that stops at it.
        same = same & ~F.contains(turn["text"], F.lit(END)) & ~F.contains(turn["role"], F.lit(END))
        escaped = as_is(_replace(escape(turn["role"]), "\n", "<|n|>"), escape(turn["text"]))
        return F.when(same, plain).otherwise(escaped)

    return let(as_is(turn["role"], turn["text"]), choose)


def format_chats(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: id, formatted, n_turns, and loss_spans.

    ``loss_spans`` lists the (start, length) of each assistant text in
    ``formatted``, in code points from 0; a model learns from these alone.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    chats = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.withColumn("written", F.transform("turns", _written))
    formatted = F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["body"], F.lit(END + "\n"))), "")

    def add_span(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["written"]["head"])
        length = F.length(pair["written"]["body"])
        learned = pair["turns"]["role"] == LEARNED_ROLE
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END) + 1).alias("at"),
            F.when(learned, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(F.arrays_zip("turns", "written"), nothing, add_span)["spans"]
    chats = chats.select("id", "turns", formatted.alias("formatted"), spans.alias("loss_spans"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(read_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source")).cast("string")
    )
    return chats.select(F.col("id").alias(id_col), checked.alias("formatted"), F.size("turns").cast("long").alias("n_turns"), "loss_spans")


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, from what a reader of the output gets."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select(
        id_col, "formatted", turns.alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
