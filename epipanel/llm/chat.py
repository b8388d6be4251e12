"""Chat formatting for records of any known layout.

Each record's nested field paths are hashed to a fingerprint, and the
fingerprint selects a declarative layout that says where roles and texts lie.
All layouts end as canonical turns, which one template turns into text with a
loss mask over what the assistant says. Control strings inside texts are
escaped, so the text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.DOTALL)
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, text paths). With ``each`` they are read from every
    element of that array, else from the record. A role that starts with '@'
    is the path of a field holding the role. Texts of several paths are joined
    by a blank line; a turn none of whose fields has text is left out unless
    the layout has a single turn.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""

    def paths(self) -> frozenset[str]:
        """The field paths a record needs for this layout."""
        prefix = f"{self.each}[]." if self.each else ""
        fields = [f for role, texts in self.turns for f in (*([role[1:]] if role[0] == "@" else []), *texts)]
        return frozenset(prefix + f for f in fields)


# Tried in this order for records with more fields than a layout names.
LAYOUTS = (
    Layout("messages", (("@role", ("content",)),), each="messages"),
    Layout("from_value", (("@from", ("value",)),), each="conversations"),
    Layout("instruction_input", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt_completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt_response", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question_answer", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("turn", (("@role", ("text",)),)),
)


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The paths of all leaf fields; array elements count as one field."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{at}.{key}" if at else key)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    else:
        yield at


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


class LayoutIndex:
    """Layouts by fingerprint; a fingerprint seen for the first time is matched once."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts = layouts
        self.known: dict[str, Layout | None] = {fingerprint(x.paths()): x for x in reversed(layouts)}

    def select(self, record: object) -> Layout | None:
        paths = set(field_paths(record))
        key = fingerprint(paths)
        if key not in self.known:
            self.known[key] = next((x for x in self.layouts if x.paths() <= paths), None)
        return self.known[key]


def read_turns(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    """The canonical (role, text) turns of a record; null roles and texts are empty."""
    for item in record[layout.each] if layout.each else [record]:
        for role, fields in layout.turns:
            texts = [str(item[f]) for f in fields if item.get(f) not in (None, "")]
            if texts or len(layout.turns) == 1:
                said = str(item.get(role[1:]) or "") if role[0] == "@" else role
                yield ROLES.get(said, said), "\n\n".join(texts)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and the start and length of its text under the loss mask (0 unless the assistant speaks)."""
    head = f"{START}{CONTROL.sub(lambda m: m[0] + chr(92), role).replace(':', chr(92) + ':')}: "
    body = CONTROL.sub(lambda m: m[0] + chr(92), text)
    return head + body + END, len(head), len(body) if role == "assistant" else 0


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, body = TURN.fullmatch(formatted).groups()
    return ESCAPED.sub(r"\1", role), ESCAPED.sub(r"\1", body)


def format_chats(records: DataFrame, id_column: str, order_column: str, record_column: str) -> DataFrame:
    """One row per turn: ``id_column``, ``order_column``, ``part``, ``layout``, ``formatted``, ``loss_start``, ``loss_length``.

    ``record_column`` holds JSON. A chat is the formatted turns of its id in
    the order of ``order_column`` and ``part``, joined without anything
    between. Keeping turns as rows lets a chat be longer than a task's memory.
    Loss positions count characters of ``formatted``. A record that is no JSON
    object or has no known layout gives one row with null ``layout`` and
    ``formatted``, so it can be found.
    """
    ids = [records.schema[c].dataType.simpleString() for c in (id_column, order_column)]
    added = "part int, layout string, formatted string, loss_start int, loss_length int"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LayoutIndex()
        names = [id_column, order_column, *[c.split()[0] for c in added.split(", ")]]
        for batch in batches:
            rows = []
            for name, order, text in zip(*[c.to_pylist() for c in batch.columns]):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                layout = index.select(record) if isinstance(record, dict) else None
                if layout is None:
                    rows.append((name, order, 0, None, None, 0, 0))
                    continue
                for part, turn in enumerate(read_turns(record, layout)):
                    rows.append((name, order, part, layout.name, *format_turn(*turn)))
            types = [batch.schema.field(0).type, batch.schema.field(1).type, pa.int32(), pa.string(), pa.string(),
                     pa.int32(), pa.int32()]
            columns = list(zip(*rows)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    picked = records.select(id_column, order_column, record_column)
    return picked.mapInArrow(convert, f"`{id_column}` {ids[0]}, `{order_column}` {ids[1]}, {added}")


def digest_chats(formatted: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Read formatted chats back and return one row of digests per chat.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    Turns with the same position follow in the order of their formatted text.
    A task streams its chats turn by turn and holds a single one at a time.
    """
    kind = formatted.schema[id_column].dataType.simpleString()
    added = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_column, *[c.split()[0] for c in added.split(", ")]]
        types = None
        chat, rows, begun = None, [], False
        turns = loss = None
        counts = [0, 0, 0]

        def close() -> None:
            rows.append((chat, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for name, text, start, length in zip(*[c.to_pylist() for c in batch.columns]):
                if not begun or name != chat:
                    if begun:
                        close()
                    chat, begun, turns, loss, counts = name, True, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, said = parse_turn(text)
                masked = ESCAPED.sub(r"\1", text[start:start + length])
                turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                loss.update(masked.encode("utf-8", "replace"))
                counts[0] += 1
                counts[1] += len(masked)
                counts[2] += len(text)
            if rows:
                yield batch_of(rows)
                rows = []
        if begun:
            close()
            yield batch_of(rows)

    ordered = (formatted.where("formatted is not null").repartition(F.col(id_column))
               .sortWithinPartitions(id_column, order_column, "part", "formatted"))
    return ordered.select(id_column, "formatted", "loss_start", "loss_length").mapInArrow(
        digest, f"`{id_column}` {kind}, {added}")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns (``conv_id``, ``turn``, ``role``, ``text``) and describe each chat read back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    formatted = format_chats(turns.select("conv_id", "turn", record.alias("record")), "conv_id", "turn", "record")
    return digest_chats(formatted, "conv_id", "turn")
