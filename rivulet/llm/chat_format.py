"""Conversations as one training text each, with a loss mask aligned to the tokens.

A turn is written ``<s>role[INST]text</s>``. Texts and roles may hold these control strings
themselves; there they get one more backslash behind the first character than they had, which
reading back removes. The whole conversation is encoded once. Since control strings are tokens of
their own, no token crosses the border of a text, and the tokens that carry loss are found by
binary search of the text's span in the sorted token offsets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.pretokens import as_uri, once_per_worker

TURN, TEXT, END = "<s>", "[INST]", "</s>"
# Control strings of common chat templates, the three above among them.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|im_start|>", "<|im_end|>")

_AHEAD = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROLS)
_PLAIN = re.compile(_AHEAD)
_ESCAPED = re.compile(_AHEAD.replace(r"(\\*)", r"\\(\\*)"))
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = "conv_id long, text string, ids array<int>, loss_tokens array<struct<first:int,past:int>>, loss_spans array<struct<start:int,end:int>>"


class Formatted(NamedTuple):
    """``loss_tokens``: ranges of token positions; ``loss_spans``: the characters these tokens cover."""

    text: str
    ids: list[int]
    loss_tokens: list[tuple[int, int]]
    loss_spans: list[tuple[int, int]]


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def chat_tokenizer(tokenizer_json: str):
    """The tokenizer with the template's control strings as tokens of their own."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([AddedToken(c, normalized=False) for c in (TURN, TEXT, END)])
    # Offsets must include the space that belongs to a token.
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_turns(turns: list[tuple[str, str]], tokenizer, learn_role: str = "assistant") -> Formatted:
    """Render, encode and mask one conversation of ``(role, text)`` turns."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    rendered = "".join(parts)
    encoded = tokenizer.encode(rendered, add_special_tokens=False)
    offsets = encoded.offsets  # a new list each time it is read
    starts = [start for start, _ in offsets]
    loss = [(bisect_left(starts, start), bisect_left(starts, end)) for start, end in spans]
    covered = [(offsets[first][0], offsets[past - 1][1]) for first, past in loss]
    return Formatted(rendered, encoded.ids, loss, covered)


def format_conversations(turns: DataFrame, tokenizer_file: str, learn_role: str = "assistant") -> DataFrame:
    """A row per conversation: ``conv_id, text, ids, loss_tokens, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, those without a
    number first, equal ones by role and text; repeated rows are kept. A null role or text
    counts as empty; a null ``conv_id`` is one conversation of its own; other columns are
    ignored. An empty learned text has no tokens and no span. A conversation is rendered whole,
    so its turns must fit in a task.
    """
    spark = turns.sparkSession
    model = spark.read.text(as_uri(tokenizer_file), wholetext=True).first().value
    shared = spark.sparkContext.broadcast(model)
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = once_per_worker(chat_tokenizer, shared)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [format_turns([(t["role"], t["text"]) for t in turns], tokenizer, learn_role)
                        for turns in part[1].to_pylist()]
                pairs = [[[dict(zip(names, p, strict=True)) for p in getattr(r, field)] for r in rows]
                         for field, names in (("loss_tokens", ("first", "past")), ("loss_spans", ("start", "end")))]
                yield pa.record_batch(
                    [part[0], pa.array([r.text for r in rows], pa.string()),
                     pa.array([r.ids for r in rows], pa.list_(pa.int32())),
                     pa.array(pairs[0], pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))),
                     pa.array(pairs[1], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "text", "ids", "loss_tokens", "loss_spans"])

    return whole.mapInArrow(render, FORMATTED)
