"""Chat formatting with one training example for each assistant turn.

The example of an assistant turn is the whole conversation up to and including that
turn; the turns before are context, and the loss covers the reply alone. Turns after
the last reply are no example and get a row of their own, so no turn is lost. Every
example repeats its context: the table grows with the square of a conversation's turns.

A turn is written as ``### role: text</turn>`` and a line break. In roles and texts a
backslash stands after each backslash, ``#``, ``<`` and ``:``, so no text can hold a mark
of the template, and ``unescaped`` gives the text back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.sources.store import materialize

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"
ESCAPES = str.maketrans({mark: mark + "\\" for mark in "\\#<:"})
ESCAPED = re.compile(r"([\\#<:])\\")
BATCH_CHARS = 1 << 22


def escaped(text: str) -> str:
    return text.translate(ESCAPES)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def chat_examples(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per assistant turn: conversation, ``example``, ``text``, ``loss_start``, ``loss_end``, ``closing``.

    ``example`` numbers the assistant turns of a conversation from 1, by turn; turns of the
    same number are put in the order of role and text. The loss covers the characters of
    ``text`` from ``loss_start`` up to ``loss_end``. Turns after the last reply form a row
    without example and loss. The ``closing`` rows, which are the last example and that row,
    hold each turn once. Null roles and texts count as empty; turns without a conversation
    id form one conversation. Other columns are left out.

    A conversation runs through one task, turn by turn from a sorted partition, and the
    task holds its text so far.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    rows = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), role, text)
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    names = ["conversation", "example", "text", "loss_start", "loss_end", "closing"]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, started = None, False
        for batch in batches:
            for conversation, role, text in zip(*[batch.column(c).to_pylist() for c in ("conversation", "role", "text")]):
                if not started or conversation != now:
                    if started:
                        yield from ending(now, last, after)
                    now, started = conversation, True
                    number, context, after, last = 0, "", [], None
                begin, body = f"{OPEN}{escaped(role)}{COLON}", escaped(text)
                after.append(f"{begin}{body}{CLOSE}")
                if role == trained_role:
                    if last:
                        yield now, *last, False
                    context += "".join(after)
                    end = len(context) - len(CLOSE)
                    number, after = number + 1, []
                    last = number, context, end - len(body), end
        if started:
            yield from ending(now, last, after)

    def ending(conversation: object, last: tuple | None, after: list[str]) -> Iterator[tuple]:
        if last:
            yield conversation, *last, True
        if after:
            yield conversation, None, "".join(after), None, None, True

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in examples(batches):
            out.append(row)
            size += len(row[2])
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema)

    key = rows.schema["conversation"].dataType
    schema = pa.schema(list(zip(names, [to_arrow_type(key), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()])))
    return rows.mapInArrow(written, f"conversation {key.simpleString()}, example long, text string, loss_start long, loss_end long, closing boolean")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in an example's text."""
    for turn in text.split(CLOSE)[:-1]:
        role, _, body = turn[len(OPEN) :].partition(COLON)
        yield unescaped(role), unescaped(body)


def conversation_summaries(turns: DataFrame, **columns: str) -> DataFrame:
    """Write the examples of ``turns``, and sum up each conversation as read back from them."""
    return conversation_digests(materialize(chat_examples(turns, **columns), "chat_examples"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation of ``chat_examples``: counts, and SHA-256 digests of its turns and of its trained text.

    ``formatted_chars`` counts all rows with their contexts. A digest needs all turns in
    order, so each conversation runs through one task; of an example that isn't the last,
    only the reply goes there.
    """
    reply = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    rows = examples.select(
        "conversation", "example", reply.alias("trained"), F.when(F.col("closing"), F.col("text")).alias("turns"),
        F.char_length("text").alias("n_chars"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", F.col("example").asc_nulls_last())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, started, out = None, False, []

        def close() -> None:
            out.append((now, count, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for conversation, trained, turns, size in zip(*[
                batch.column(c).to_pylist() for c in ("conversation", "trained", "turns", "n_chars")
            ]):
                if not started or conversation != now:
                    if started:
                        close()
                    now, started = conversation, True
                    count, loss_chars, chars, whole, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, text in read_turns(turns or ""):
                    whole.update(f"{role}\n{text}\n".encode())
                    count += 1
                reply = unescaped(trained or "")
                loss.update(reply.encode())
                chars, loss_chars = chars + size, loss_chars + len(reply)
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema)
                out.clear()
        if started:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema)

    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))
    return rows.mapInArrow(
        digests, "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
