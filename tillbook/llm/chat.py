"""Chat formatting from event logs.

A chat service logs what happened, not what was said in the end: a message is
started, streamed in pieces, edited, generated again.  The log is folded into
final messages, each message is written in the chat template with its loss
span, and the formatted text can be read back.

Events have the columns ``conv_id``, ``turn``, ``message`` (an id within the
conversation), ``seq`` (order of events), ``kind``, ``role`` and ``text``.
Kinds: ``start`` and ``delta`` append their text; ``edit`` and ``regenerate``
discard what the message held and begin again with theirs.

Rules for odd input: a null text adds nothing; a null role is empty; messages
that share a turn are ordered by role, then text; an event of unknown kind
appends.  A conversation of any length is folded and formatted message by
message; only the final digest walks through it in order, holding one batch
of messages at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
RESETS = ("edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``turn``, ``message``, ``role``, ``text``."""
    event = F.struct("seq", F.col("kind").isin(*RESETS).alias("reset"), F.coalesce("text", F.lit("")).alias("text"))
    log = F.array_sort(F.collect_list(event))
    # Everything before the last reset is gone.
    last_reset = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["reset"], i))), F.lit(0))
    return (
        events.groupBy("conv_id", "turn", "message")
        .agg(log.alias("log"), F.max("role").alias("role"))
        .withColumn("live", F.slice("log", last_reset + 1, F.size("log")))
        .select(
            "conv_id", "turn", "message", F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform("live", lambda e: e["text"]), "").alias("text"),
        )
    )


def escape(text: Column) -> Column:
    """Keep control strings of a text from acting as such: one more backslash
    goes between every ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def format_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``, their part of the conversation's text,
    and ``loss_start`` and ``loss_end``, the characters of it to train on:
    the whole text of assistant messages, nothing of others.  A conversation
    is the concatenation of its parts by turn, role and text."""
    head = F.concat(F.lit(START), escape(F.regexp_replace("role", r"\s+", " ")), F.lit("\n"))
    body = escape(F.col("text"))
    start = F.length(head)
    return messages.select(
        "*",
        F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("role") == "assistant", start + F.length(body)).otherwise(start).alias("loss_end"),
    )


_MESSAGE = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_ESCAPED = re.compile(r"<(\\*)\\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each message in a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, key: str | None):
        self.key, self.turns, self.loss = key, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_back(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        trained = unescape(formatted[start:end])
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (
            self.key, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted parts: number
    of turns, digest of all turns, size and digest of the text under the loss
    mask, and size of the formatted text."""
    fields = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for key, text, start, end in zip(*(batch[c] for c in ("key", "formatted", "loss_start", "loss_end"))):
                if current is None or current.key != key:
                    if current:
                        done.append(current.row())
                    current = _Digest(key)
                current.add(text, start, end)
            yield pd.DataFrame(done, columns=fields)
        if current:
            yield pd.DataFrame([current.row()], columns=fields)

    kind = formatted.schema["conv_id"].dataType
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "formatted", "loss_start", "loss_end")
        .mapInPandas(
            digests,
            "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
        .select(F.nullif("key", F.lit("")).cast(kind).alias("conv_id"), *fields[1:])
    )
