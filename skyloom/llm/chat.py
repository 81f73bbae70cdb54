"""Conversations formatted as training text, with a loss flag for every segment.

A template declares the marks around a turn, the roles whose text is learned and
the order of roles that a conversation may have. A small state machine walks the
turns, tells where the order breaks, and emits segments: marks and texts one
after another. Control strings inside a text are escaped by a backslash after
their first character, so the output can be read back exactly. Texts are escaped and
read back where they are stored, a turn by itself. Only then do the turns of a
conversation meet, to stream past the state machine one at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``open`` role ``header_end`` text ``close``; ``order`` maps each state to the roles that may follow."""

    open: str = "<|im_start|>"
    header_end: str = "\n"
    close: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    order: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    #: Marks of this and of other common templates, which no text may contain as they are.
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self):
        parts = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in self.controls)
        object.__setattr__(self, "_bare", re.compile(parts))
        object.__setattr__(self, "_escaped", re.compile(parts.replace("(?=", r"\\(?=")))

    def escape(self, text: str) -> str:
        return self._bare.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with whether it is learned."""
        name = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(f"{self.open}{name}{self.header_end}", False), (self.escape(text), role in self.learned), (self.close, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        name, _, text = turn.removeprefix(self.open).removesuffix(self.close).partition(self.header_end)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(name))
        return role, self.unescape(text)


class _Order:
    """The state machine over the roles of one conversation."""

    def __init__(self, template: Template):
        self.template, self.state, self.valid, self.turns = template, "", True, 0

    def add(self, role: str) -> None:
        self.valid = self.valid and role in self.template.order.get(self.state, ())
        self.state, self.turns = role, self.turns + 1


def _columns(rows: list[tuple], like: pa.DataType, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(names), [like, *types])], names)


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _formatted(turns: DataFrame, template: Template) -> DataFrame:
    """Each turn by itself: ``conv_id``, ``turn``, ``role``, and ``head``, ``body`` and ``learned`` of its segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = [template.segments(role, text) for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array([s[0][0] for s in segments], pa.string()), pa.array([s[1][0] for s in segments], pa.string()), pa.array([s[1][1] for s in segments], pa.bool_())],
                ["conv_id", "turn", "role", "head", "body", "learned"])

    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return clean.mapInArrow(run, f"conv_id {_id_type(turns)}, turn {turns.schema['turn'].dataType.simpleString()}, role string, head string, body string, learned boolean")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The segments of all conversations: ``conv_id``, ``turn`` (from 0), ``part`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns of equal
    number follow by role and escaped text; a null role or text is empty. ``learned``
    marks text under the loss; ``in_order`` is false from the first turn that
    breaks the template's order. The result is sorted within its partitions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order = None, None
        for batch in batches:
            rows = []
            for conv, role, head, body, learned in zip(*(batch.column(c).to_pylist() for c in range(5))):
                if order is None or conv != current:
                    current, order = conv, _Order(template)
                order.add(role)
                rows += [(conv, order.turns - 1, k, text, flag, order.valid) for k, (text, flag) in enumerate([(head, False), (body, learned), (template.close, False)])]
            yield _columns(rows, batch.column(0).type, ["conv_id", "turn", "part", "text", "learned", "in_order"], [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()])

    return (_formatted(turns, template).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "body").select("conv_id", "role", "head", "body", "learned")
            .mapInArrow(run, f"conv_id {_id_type(turns)}, turn long, part int, text string, learned boolean, in_order boolean"))


class _Digest:
    """The running digests of one conversation."""

    def __init__(self, template: Template):
        self.all, self.learned, self.order = hashlib.sha256(), hashlib.sha256(), _Order(template)
        self.loss_chars = self.formatted_chars = 0

    def add(self, role: str, text: str, learned: bool, chars: int) -> None:
        self.order.add(role)
        self.all.update(f"{role}\n{text}\n".encode())
        self.formatted_chars += chars
        if learned:
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def row(self, conv) -> tuple:
        return conv, self.order.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars, self.order.valid


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """A row per conversation, read back from its formatted turns.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` all learned text; ``valid`` tells whether the turns keep
    the template's order. Turns of equal number follow by role and text. A digest needs
    its text in order, so all turns of a conversation stream through one task, which does no more than hash them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = [f"{head}{body}{template.close}" for head, body in zip(batch["head"].to_pylist(), batch["body"].to_pylist())]
            found = [template.read(t) for t in formatted]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([r for r, _ in found], pa.string()), pa.array([t for _, t in found], pa.string()), batch["learned"], pa.array(map(len, formatted), pa.int64())],
                ["conv_id", "turn", "role", "text", "learned", "chars"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, like = None, None, None
        for batch in batches:
            rows, like = [], batch.column(0).type
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in range(5))):
                if running is None or conv != current:
                    rows += [running.row(current)] if running else []
                    current, running = conv, _Digest(template)
                running.add(*turn)
            yield _columns(rows, like, names, types)
        if running:
            yield _columns([running.row(current)], like, names, types)

    formatted = _formatted(turns, template)
    back = formatted.mapInArrow(read, f"conv_id {_id_type(turns)}, turn {formatted.schema['turn'].dataType.simpleString()}, role string, text string, learned boolean, chars long")
    return (back.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text", "learned", "chars")
            .mapInArrow(digest, f"conv_id {_id_type(turns)}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"))
