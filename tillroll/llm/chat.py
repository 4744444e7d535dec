"""Format conversations of typed content parts as training text with a loss mask.

A visitor turns every part of a message into text: text parts are escaped, and images, audio and documents
become numbered placeholders. It records what each placeholder refers to and how many tokens it stands for.

    <|turn|>user<|text|>What is this? <|image:0|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Control strings start with "<|". In texts a backslash parts the two characters, and one more joins those that
are there already, so every text can be read back exactly. The loss mask covers the assistant's texts.

Null roles and texts count as empty. Rows of equal turn are ordered by role and content; repeated rows are
repeated turns. A conversation is one training example and is put together in one task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, reference: string, size: double>>"
ATTACHMENTS = "array<struct<place: int, type: string, reference: string, tokens: long>>"
FORMATTED = f"conv_id long, formatted string, loss array<struct<start: long, end: long>>, attachments {ATTACHMENTS}, attached_tokens long"
#: Tokens for each unit of size: an image's tiles, seconds of audio, pages of a document.
TOKENS = {"image": 256.0, "audio": 25.0, "document": 600.0}
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str | None) -> str:
    return CONTROL.sub(r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens parts in order; attachments are numbered through the whole conversation."""

    attachments: list[dict[str, Any]] = field(default_factory=list)

    def visit(self, part: dict[str, Any]) -> str:
        """The part as text. Parts of an unknown type raise an error, as dropping them would change the example."""
        kind = part["type"] or "text"
        return self.text(part) if kind == "text" else self.attachment(kind, part)

    def text(self, part: dict[str, Any]) -> str:
        return escape(part["text"])

    def attachment(self, kind: str, part: dict[str, Any]) -> str:
        if kind not in TOKENS:
            raise ValueError(f"unknown type of content part: {kind}")
        size = part["size"]
        units = 1.0 if size is None or math.isnan(size) else size
        place = len(self.attachments)
        self.attachments.append({"place": place, "type": kind, "reference": part["reference"], "tokens": math.ceil(units * TOKENS[kind])})
        return f"<|{kind}:{place}|>"


def joined_texts(parts: list[dict[str, Any] | None]) -> Iterator[dict[str, Any]]:
    """The parts in order, neighbouring texts as one: a control string that is spread over several is then escaped too."""
    present = [part for part in parts if part is not None]
    for is_text, run in groupby(present, key=lambda part: (part["type"] or "text") == "text"):
        if is_text:
            yield {"type": "text", "text": "".join([part["text"] or "" for part in run])}
        else:
            yield from run


def _format(turns: list[dict[str, Any]]) -> tuple[str, list[dict[str, int]], list[dict[str, Any]], int]:
    visitor, out, loss, length = PartVisitor(), [], [], 0
    for turn in turns:
        head = f"<|turn|>{escape(turn['role'])}<|text|>"
        body = "".join([visitor.visit(part) for part in joined_texts(turn["parts"])])
        if turn["role"] == "assistant":
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        out += [head, body, "<|end|>"]
        length += len(head) + len(body) + len("<|end|>")
    return "".join(out), loss, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conv_id of messages (conv_id, turn, role, and parts or else text).

    loss lists the masked ranges of formatted in code points, ends exclusive. tokens of an attachment is its
    size (1 if null) times the tokens of its type.
    """
    own = F.array(F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).alias("reference"), F.lit(None).alias("size"))) if "parts" not in messages.columns else F.coalesce("parts", F.array())
    turns = (
        messages.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), own.cast(PARTS).alias("parts")).alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    )

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_format(turns) for turns in frame["turns"]]
            out = pd.DataFrame(rows, columns=["formatted", "loss", "attachments", "attached_tokens"])
            out.insert(0, "conv_id", frame["conv_id"].astype("Int64").array)
            yield out

    # As text, since pandas would round whole numbers that stand beside a null.
    return turns.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(build, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation; placeholders stay in the texts."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
