"""Chat transcripts as training text with a loss flag for every segment.

A declarative template says how turns are marked, which role may follow which, and
whose words the model learns.  A finite-state machine over the roles walks each
conversation in turn order.  Marks that occur inside a text are escaped with a
backslash after their first character, so a formatted turn reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``before``, the role, ``between``, the text and ``after`` make a turn."""

    before: str = "### "
    between: str = ": "
    after: str = " </turn>\n"
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant", "tool"),
    })
    learned: tuple[str, ...] = ("assistant",)

    @property
    def marks(self) -> tuple[str, ...]:
        return self.before.strip(), self.after.strip()

    def escape(self, text: str, *more: str) -> str:
        text = text.replace("\\", "\\\\")
        for mark in (*self.marks, *more):
            text = re.sub(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})", lambda m: m[0] + "\\", text)
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.?)", lambda m: "\\" if m[1] == "\\" else m[1], text, flags=re.S)

    def segments(self, role: str, text: str) -> list[dict]:
        """The turn's text in parts, each with its loss flag."""
        name = self.names.get(role) or "\\" + self.escape(role, self.between)
        return [
            {"text": f"{self.before}{name}{self.between}", "loss": False},
            {"text": self.escape(text), "loss": role in self.learned},
            {"text": self.after, "loss": False},
        ]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        name, text = formatted[len(self.before) : len(formatted) - len(self.after)].split(self.between, 1)
        roles = {n: r for r, n in self.names.items()}
        return self.unescape(name[1:]) if name[:1] == "\\" else roles[name], self.unescape(text)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id, turn, valid, segments``, conversations whole and in order within partitions.

    ``segments`` are (text, loss); their texts joined are the formatted turn.
    ``valid`` is false where the role is unknown or may not follow the one before.
    A null role or text counts as empty.  Turns with equal numbers go by role, then
    text, and repeated rows stay.  Conversations are streamed, so the length of one
    is not bounded by memory.
    """
    columns = ["conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    rows = conversations.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    part = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, ""
        for batch in batches:
            valid, segments = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, state = conv_id, ""
                valid.append(role in template.follows.get(state, ()))
                state = role
                segments.append(template.segments(role, text))
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "valid": pa.array(valid, pa.bool_()), "segments": pa.array(segments, part)})

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return rows.mapInArrow(walk, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, valid boolean, segments array<struct<text: string, loss: boolean>>")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: per conversation its turns, their digest, and what lies under the loss.

    ``turns_sha256`` covers role, newline, text, newline of each turn.  ``formatted``
    must come straight from :func:`format_conversations`, whose order it relies on.
    """
    names = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "valid": pa.bool_()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def out() -> pa.RecordBatch:
            rows = [(c, n, t.hexdigest(), k, x.hexdigest(), f, ok) for c, n, t, k, x, f, ok in done]
            done.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), names.values())], names=list(names))

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now[0]:
                    if now:
                        done.append(now)
                    now = [row["conv_id"], 0, sha256(), 0, sha256(), 0, True]
                whole = "".join(s["text"] for s in row["segments"])
                role, text = template.read(whole)
                learned = "".join(template.unescape(s["text"]) for s in row["segments"] if s["loss"])
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                now[4].update(learned.encode("utf-8", "replace"))
                now[1], now[3], now[5], now[6] = now[1] + 1, now[3] + len(learned), now[5] + len(whole), now[6] and row["valid"]
            if done:
                yield out()
        if now:
            done.append(now)
            yield out()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    return formatted.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(digest, schema)
