"""Conversations as training text, with the span of every turn.

A template is any function from a list of turns to text.  It is not looked into:
each turn's span is what a rendering gains over the rendering without that turn,
and where in the span the turn's own text lies is found by rendering a marker in
its place.  A template that changes earlier output when a turn is added is
reported as rewriting history.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTEXT_TURNS = 16
MARKER = "\x00\x01\x00"
LEARNED_ROLE = "assistant"
COLUMNS = (
    "role string, text string, formatted string, start bigint, text_start bigint, "
    "text_end bigint, learned boolean, rewritten boolean"
)

OPENED, CLOSED = "<|im_start|>", "<|im_end|>"
READ_TURN = re.compile(re.escape(OPENED) + r"(.*?)\n(.*?)" + re.escape(CLOSED) + r"\n", re.DOTALL)


def escaped(text: str) -> str:
    r"""Put a backslash into every `<|`, and one more into every `<\|`, `<\\|` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """Each turn between control strings; texts cannot forge those, as theirs are escaped."""
    return "".join(
        f"{OPENED}{escaped(role).replace('&', '&amp;').replace(chr(10), '&lf;')}\n{escaped(text)}{CLOSED}\n"
        for role, text in turns
    )


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` was given."""
    return [
        (unescaped(role.replace("&lf;", "\n").replace("&amp;", "&")), unescaped(text))
        for role, text in READ_TURN.findall(formatted)
    ]


def turn_spans(template: Template, turns: Iterator[Turn], independent: bool = False) -> Iterator[dict]:
    """One entry per turn: its piece of the output and where its text lies in it.

    Every rendering sees the whole conversation up to its turn, so time grows with
    the square of the number of turns.  `independent` says that the template writes
    each turn without regard to earlier ones; renderings then see the first turn and
    the latest CONTEXT_TURNS others, and time grows with the number of turns only.
    """
    seen: list[Turn] = []
    before, start = template([]), 0
    for role, text in turns:
        after = template([*seen, (role, text)])
        rewritten = not after.startswith(before)
        piece = after[len(before) :]
        marked = template([*seen, (role, MARKER)])
        head = marked.find(MARKER, min(len(before), len(marked))) - len(before)
        tail = len(marked) - len(before) - head - len(MARKER)
        found = head >= 0 and not rewritten
        yield {
            "role": role,
            "text": text,
            "formatted": piece,
            "start": start,
            "text_start": head if found else 0,
            "text_end": len(piece) - tail if found else 0,
            "learned": role == LEARNED_ROLE and found,
            "rewritten": rewritten,
        }
        start += len(piece)
        seen.append((role, text))
        before = after
        if independent and len(seen) > CONTEXT_TURNS:
            del seen[1]
            before = template(seen)


def formatted_turns(
    conversations: DataFrame, template: Template = marked_turns, independent: bool | None = None
) -> DataFrame:
    """One row per turn, in order within its conversation, which stays in one partition.

    NULL roles and texts are empty; rows with equal turn numbers follow each
    other by role and text.  Templates that write each turn without regard to
    earlier ones, as `marked_turns` does, can be declared `independent`: rows are
    then streamed in order.  For any other template a task holds one conversation.
    """
    if independent is None:
        independent = template is marked_turns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: Iterator[tuple] = (
            row
            for batch in batches
            for row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text")), strict=True)
        )
        row = next(rows, None)
        ready: list[dict] = []
        while row is not None:
            conversation, places = row[0], []

            def own_turns() -> Iterator[Turn]:
                nonlocal row
                while row is not None and row[0] == conversation:
                    places.append(row[1])
                    yield row[2], row[3]
                    row = next(rows, None)

            for entry in turn_spans(template, own_turns(), independent):
                ready.append({"conv_id": conversation, "turn": places[-1]} | entry)
                if len(ready) >= 1000:
                    yield pa.RecordBatch.from_pylist(ready, schema=fields)
                    ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema=fields)

    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    fields = pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64())]
        + [(n, pa.string()) for n in ("role", "text", "formatted")]
        + [(n, pa.int64()) for n in ("start", "text_start", "text_end")]
        + [(n, pa.bool_()) for n in ("learned", "rewritten")]
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return mapped(ordered, write, f"conv_id bigint, turn bigint, {COLUMNS}")


def digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of `formatted_turns`, computed from the formatted text.

    Columns: conv_id, n_turns, turns_sha256 (role and text, a line feed after
    each), loss_chars and loss_sha256 (the texts to learn, without gaps),
    formatted_chars.
    """
    fields = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "formatted", "text_start", "text_end", "learned")
        rows = (
            row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names), strict=True)
        )
        done: list[tuple] = []
        for conversation, own in groupby(rows, key=itemgetter(0)):
            every, loss, count, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, piece, start, end, learned in own:
                for role, text in read_turns(piece):
                    every.update(f"{role}\n{text}\n".encode())
                    count += 1
                if learned:
                    text = unescaped(piece[start:end])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars += len(piece)
            done.append((conversation, count, every.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) >= 1000:
                yield pa.record_batch(list(map(pa.array, zip(*done, strict=True), fields.types)), schema=fields)
                done = []
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done, strict=True), fields.types)), schema=fields)

    return mapped(
        turns.select("conv_id", "formatted", "text_start", "text_end", "learned"),
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
