r"""Chat transcripts as training text, with attachments and a loss mask.

A turn is written as ``<|turn|>role`` and a line break, its content, and
``<|end|>``. Whatever a text or role holds itself can't be taken for such a
mark: backslashes are doubled and ``<|`` becomes ``<\|``, which reading undoes.

Content may consist of typed parts. A visitor flattens them in order: text
stays text, and an image, audio clip or document becomes a placeholder
``<|image 1|>`` that refers to the list of attachments, with the number of
tokens that a model will put in its place. The loss mask covers the content of
assistant turns.

Null texts and roles are empty. A conversation is a sequence of rows, one for
each turn, so its length is not limited. Turns of equal number are ordered by
role and text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)
PARTS = "array<struct<type:string,text:string,ref:string,width:bigint,height:bigint,seconds:double,pages:bigint>>"
FORMATTED = ("conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint, "
             "attachments array<struct<kind:string,ref:string,tokens:bigint>>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


class PartVisitor:
    """Flattens the parts of one turn; ``attachments`` lists what the placeholders stand for."""

    def __init__(self, patch: int = 28, tokens_a_second: float = 25, tokens_a_page: int = 1500) -> None:
        self.patch, self.tokens_a_second, self.tokens_a_page = patch, tokens_a_second, tokens_a_page
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        return self.placeholder(part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self.placeholder(part, math.ceil((part["seconds"] or 0) * self.tokens_a_second))

    def visit_document(self, part: dict) -> str:
        return self.placeholder(part, (part["pages"] or 0) * self.tokens_a_page)

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"unknown content part: {part['type']}")

    def placeholder(self, part: dict, tokens: int) -> str:
        self.attachments.append({"kind": part["type"], "ref": part["ref"], "tokens": tokens})
        return f"<|{part['type']} {len(self.attachments)}|>"


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, and parts or text), a row each.

    The loss mask reaches from ``loss_start`` to ``loss_end`` in the formatted
    turn, in characters, and is null for other roles than the assistant's.
    """
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("type"), F.col("text"), *[F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")])
        turns = turns.withColumn("parts", F.array(part).cast(PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends, attachments = [], [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                visitor = PartVisitor()
                content = "".join(visitor.visit(p) for p in parts or [])
                head = f"{START}{escape(role or '').replace(chr(10), chr(92) + 'n')}\n"
                formatted.append(head + content + END)
                masked = role == "assistant"
                starts.append(len(head) if masked else None)
                ends.append(len(head) + len(content) if masked else None)
                attachments.append(visitor.attachments)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(formatted, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(attachments, kind)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "parts").mapInArrow(run, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn; placeholders stay as they are."""
    role, content = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(content)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted turns: counts and checksums of all turns and of what the loss mask covers.

    Turns stream through in order, so a conversation's length doesn't matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started = None, False
        turns = chars = loss_chars = 0
        everything, loss = hashlib.sha256(), hashlib.sha256()

        def result() -> pa.RecordBatch:
            values = [current, turns, everything.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_pydict({n: pa.array([v], t) for n, v, t in zip(names, values, types, strict=True)})

        for batch in batches:
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if started and conv != current:
                    yield result()
                if not started or conv != current:
                    current, started, turns, chars, loss_chars = conv, True, 0, 0, 0
                    everything, loss = hashlib.sha256(), hashlib.sha256()
                role, content = read_turn(text)
                everything.update(f"{role}\n{content}\n".encode())
                turns, chars = turns + 1, chars + len(text)
                if start is not None:
                    masked = unescape(text[start:end])
                    loss.update(masked.encode())
                    loss_chars += len(masked)
        if started:
            yield result()

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in schema.split(", ")]
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, schema)
