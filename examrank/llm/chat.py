"""Chat formatting: conversations as single training strings with a loss mask.

A conversation's turns are sorted, adjacent turns of one role are merged into
one block, and the blocks are concatenated:

    <|im_start|>user\\nfirst text<|im_sep|>second text<|im_end|>\\n

``<|im_sep|>`` stands between the texts of a merged block, so the original
turns can be read back.  A control string inside a text gets a ``~`` after its
``<|`` (and one more if it has some already), which `unescape` takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_NAMES = r"(?:im_start|im_sep|im_end)\|>"


def escape(text: Column) -> Column:
    """Text without control strings of the template; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"<\|(~*{_NAMES})", r"<|~$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\|~(~*{_NAMES})", r"<|$1")


def format_conversations(turns: DataFrame, keys: tuple[str, ...] = ("conv_id",), order: str = "turn",
                         role: str = "role", text: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its keys, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds (start, length) pairs in code points, from 1, of the
    texts to learn (those of ``learn_role``), without marks around them.
    NULL roles and texts count as empty.  Rows with the same turn number are
    ordered by role, then text; repeated rows are kept.  A NULL key is a
    conversation of its own.  Other columns are ignored; an empty table gives
    no rows."""
    t = turns.select(*keys, F.struct(F.col(order).alias("n"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                     escape(F.col(text)).alias("text")).alias("_turn"))
    t = t.groupBy(*keys).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    t = t.select(*keys, _merged(F.col("_turns")).alias("_blocks"))
    t = t.select(*keys, F.flatten(F.transform("_blocks", lambda b: _segments(b, learn_role))).alias("_segments"))
    return t.select(
        *keys,
        F.array_join(F.transform("_segments", lambda s: s["text"]), "").alias("formatted"),
        _spans(F.col("_segments")).alias("loss_spans"))


def _merged(turns: Column) -> Column:
    """array<struct<role, texts>>: neighbours of the same role in one entry."""
    def add(blocks, turn):
        last = F.element_at(blocks, -1)
        joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(joined))) \
                .otherwise(F.concat(blocks, F.array(fresh)))
    return F.aggregate(turns, F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), add)


def _segments(block: Column, learn_role: str) -> Column:
    """The strings that make up a block, each with a flag: is it learned?"""
    def seg(text, learn):
        return F.struct(text.alias("text"), learn.alias("learn"))
    no = F.lit(False)
    texts = F.flatten(F.transform(block["texts"], lambda x: F.array(
        seg(F.lit(SEP), no), seg(x, block["role"] == learn_role))))
    return F.concat(F.array(seg(F.concat(F.lit(START), escape(block["role"]), F.lit("\n")), no)),
                    F.slice(texts, 2, F.size(texts)), F.array(seg(F.lit(END + "\n"), no)))


def _spans(segments: Column) -> Column:
    start = F.expr("struct(1 as at, cast(array() as array<struct<start:int,length:int>>) as spans)")

    def step(acc, s):
        n = F.length(s["text"])
        span = F.array(F.struct(acc["at"].alias("start"), n.alias("length")))
        return F.struct((acc["at"] + n).alias("at"),
                        F.when(s["learn"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
    return F.aggregate(segments, start, step, lambda acc: acc["spans"])


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns as they were before formatting."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    blocks = F.slice(blocks, 2, F.size(blocks))

    def turns(block):
        role = unescape(F.regexp_extract(block, r"^((?s).*?)\n", 1))
        body = F.regexp_extract(block, r"^(?s).*?\n(.*)<\|im_end\|>\n$", 1)
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
