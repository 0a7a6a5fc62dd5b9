"""Format conversations for training from a declarative template.

A finite-state machine over the roles follows each conversation turn by turn
and says whether the order is legal. Each turn becomes segments of text with a
flag that says whether the model is trained on them. Control strings that
occur inside a text or a role are escaped so that reading back gives exactly
what went in.

Turns are streamed in order through each task, so a conversation of any length
needs no more memory than one batch of rows.

Defined results: a null text or role is read as empty; repeated rows are
turns of their own; turns with equal numbers follow role and text; a
conversation with an illegal order is formatted all the same and marked; a
null conversation id is one conversation; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """`open`, `close` and `line` are control strings of the form <|name|>;
    `line` stands for a line break inside a role. `turn` lists a turn's
    segments; `trained` names the roles whose text carries loss; `next_roles`
    is the machine: the roles that may follow each role."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    line: str = "<|line|>"
    turn: tuple[str, ...] = ("{open}{role}\n", "{text}", "{close}\n")
    trained: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    })


def escape(text: str) -> str:
    r"""Break up every `<|` by a backslash; `<\|` gets a second one, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_turn(role: str, text: str, t: Template) -> list[dict]:
    """The segments of one turn with their loss flags."""
    values = {"open": t.open, "close": t.close, "role": escape(role).replace("\n", t.line), "text": escape(text)}
    return [{"text": part.format(**values), "loss": part == "{text}" and role in t.trained} for part in t.turn]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in batches:
        for start in range(0, b.num_rows, 256):
            yield from b.slice(start, 256).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each turn: conv_id, `position` from 0, `legal` (the order
    up to here is legal) and `segments` (text, loss)."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def run(batches):
        def formatted():
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                state, legal = "", True
                for position, r in enumerate(own):
                    legal = legal and r["role"] in template.next_roles.get(state, ())
                    state = r["role"]
                    yield {"conv_id": conv_id, "position": position, "legal": legal,
                           "segments": render_turn(r["role"], r["text"], template)}

        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            kind = first.schema.field("conv_id").type
            batches = _chain(first, batches)
            yield from _batches(formatted(), pa.schema([
                ("conv_id", kind), ("position", pa.int64()), ("legal", pa.bool_()), ("segments", _SEGMENTS)]))

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, position long, legal boolean, "
                                "segments array<struct<text: string, loss: boolean>>")


def _chain(first, rest):
    yield first
    yield from rest


def read_turn(formatted: str, t: Template) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    m = re.fullmatch(f"{re.escape(t.open)}([^\n]*)\n(.*){re.escape(t.close)}\n", formatted, re.S)
    if not m:
        raise ValueError("not a turn of this template")
    return unescape(m[1].replace(t.line, "\n")), unescape(m[2])


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted turns again and digest each conversation: number of
    turns, SHA-256 of role and text lines, length and SHA-256 of what carries
    loss, length of the whole, and whether its order is legal."""
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def run(batches):
        def digests():
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                n, length, loss_length, legal, turns, loss = 0, 0, 0, True, sha256(), sha256()
                for r in own:
                    whole = "".join(s["text"] for s in r["segments"])
                    role, text = read_turn(whole, template)
                    turns.update(f"{role}\n{text}\n".encode())
                    trained = "".join(unescape(s["text"]) for s in r["segments"] if s["loss"])
                    loss.update(trained.encode())
                    n, length, loss_length = n + 1, length + len(whole), loss_length + len(trained)
                    legal = r["legal"]
                yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(),
                       "loss_chars": loss_length, "loss_sha256": loss.hexdigest(),
                       "formatted_chars": length, "legal_order": legal}

        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            kind = first.schema.field("conv_id").type
            batches = _chain(first, batches)
            yield from _batches(digests(), pa.schema([
                ("conv_id", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                ("formatted_chars", pa.int64()), ("legal_order", pa.bool_())]))

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long, legal_order boolean")
