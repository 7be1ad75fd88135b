"""Chat formatting: records of many layouts become canonical turns, then one marked-up training text.

Every JSON record is recognised by its schema fingerprint, a hash of the nested field paths it has.
The fingerprint selects a declarative mapping that says where roles and texts stand, so adding a
layout means adding a line to ``LAYOUTS``, not code.

The template writes a turn as ``<turn ROLE>text</turn>`` and a line feed. Control strings inside
texts and roles are escaped with a backslash, and ``read_chat`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.frames import extended


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, field) pairs for records with one field per turn; ``each`` names a list of
    messages with a ``role`` and a ``text`` field. Fields in ``optional`` may be missing; beside a list of
    messages, they come first and their name is their role.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))

LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content", optional=("system",)),
    Layout("message texts", each="messages", role="role", text="text", optional=("system",)),
    Layout("conversations", each="conversations", role="from", text="value", roles=SPEAKERS, optional=("system",)),
    Layout("dialogue", each="dialogue", role="speaker", text="text", roles=SPEAKERS, optional=("system",)),
    Layout("prompt", turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("prompt response", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("instruction", turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout("question", turns=(("user", "question"), ("assistant", "answer"))),
)

OPEN, CLOSE = "<turn", "</turn>"
# Escape code of each control string; the backslash comes first when escaping and last when reading.
CODES = (("\\", "\\b"), (CLOSE, "\\e"), (OPEN, "\\s"))

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:bigint,end:bigint>>"
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def field_paths(record: object, prefix: str = "") -> set[str]:
    """Paths of all fields below a parsed JSON value; list elements share their list's path."""
    if isinstance(record, dict):
        return {p for k, v in record.items() for p in (f"{prefix}{k}", *field_paths(v, f"{prefix}{k}."))}
    if isinstance(record, list):
        return {p for v in record for p in field_paths(v, prefix)}
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _variants(layout: Layout) -> Iterator[set[str]]:
    """The path sets a layout may show: with or without its optional fields, and with no messages."""
    if layout.each:
        needed = [{layout.each}, {layout.each, f"{layout.each}.{layout.role}", f"{layout.each}.{layout.text}"}]
    else:
        needed = [{field for _, field in layout.turns} - set(layout.optional)]
    for fields in needed:
        for n in range(len(layout.optional) + 1):
            for extra in combinations(layout.optional, n):
                yield fields | set(extra)


def layout_index(layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[dict[str, Layout], set[str]]:
    """Layouts by fingerprint (the first listed wins), and all paths that layouts speak of."""
    index: dict[str, Layout] = {}
    known: set[str] = set()
    for layout in layouts:
        for paths in _variants(layout):
            index.setdefault(fingerprint(paths), layout)
            known |= paths
    return index, known


def _text(value: object) -> str:
    """A field as text: the texts of a list of parts stand on lines of their own, and other values are JSON."""
    if isinstance(value, list) and value:
        parts = [part.get("text") if isinstance(part, dict) else part for part in value]
        if all(isinstance(part, str) for part in parts):
            value = "\n".join(parts)
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return LONE_SURROGATE.sub("\ufffd", text)


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    if layout.each:
        names = dict(layout.roles)
        first = [(field, text) for field in layout.optional if (text := _text(record.get(field)))]
        return first + [(names.get(role := _text(m.get(layout.role)), role), _text(m.get(layout.text)))
                for m in record.get(layout.each) or () if isinstance(m, dict)]
    turns: list[tuple[str, str]] = []
    for role, field in layout.turns:
        text = _text(record.get(field))
        if field in layout.optional and not text:
            continue
        if turns and turns[-1][0] == role:  # an instruction and its input are one message
            turns[-1] = (role, f"{turns[-1][1]}\n\n{text}")
        else:
            turns.append((role, text))
    return turns


def read_record(value: str | None, index: dict[str, Layout], known: set[str]) -> tuple[Layout, list[tuple[str, str]]] | None:
    """Layout and turns of a JSON record; None if it is unreadable, nested too deeply to be read, or of an unknown layout."""
    try:
        parsed = json.loads(value or "null")
        layout = index.get(fingerprint(field_paths(parsed) & known)) if isinstance(parsed, dict) else None
        return layout and (layout, canonical_turns(parsed, layout))
    except (ValueError, RecursionError):
        return None


def escape(text: str) -> str:
    for plain, code in CODES:
        text = text.replace(plain, code)
    return text


def unescape(text: str) -> str:
    for plain, code in reversed(CODES):
        text = text.replace(code, plain)
    return text


def write_chat(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the [start, end) character spans of it that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN} {escape(role).replace('>', chr(92) + 'g')}>", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{CLOSE}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``write_chat`` was given."""
    turns = []
    for part in formatted.split(f"{CLOSE}\n")[:-1]:
        role, _, text = part[len(OPEN) + 1:].partition(">")
        turns.append((unescape(role.replace("\\g", ">")), unescape(text)))
    return turns


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format one JSON record per row: adds ``layout turns formatted loss_spans`` to the other columns.

    ``loss_spans`` are the character spans of assistant texts in ``formatted``. Null texts and roles
    are empty, and lone surrogates become U+FFFD. A record that is null, no JSON object, nested thousands
    of levels deep or of an unknown layout keeps its row with nulls in all four columns; one without messages gets an empty text. Input columns named like an output
    column are replaced. Rows are formatted where they stand, so memory follows the longest record.
    """
    out = {"layout": "string", "turns": TURNS, "formatted": "string", "loss_spans": SPANS}
    kept = records.select(record, *[f"`{c}`" for c in records.columns if c.lower() not in out and c != record])
    index, known = layout_index(layouts)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                found = read_record(value, index, known)
                if found is None:
                    rows.append((None,) * 4)
                    continue
                layout, turns = found
                formatted, spans = write_chat(turns)
                rows.append((layout.name, [dict(role=r, text=t) for r, t in turns], formatted,
                             [dict(start=s, end=e) for s, e in spans]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            arrays = [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *out])

    return kept.mapInArrow(convert, extended(kept, out))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per message (conv_id, turn, role, text).

    Messages stand by turn, those without a turn last, equal turns by role and text; repeated rows
    are repeated messages. Rows without a conv_id form one conversation. A conversation is one
    training text, so it is gathered whole.
    """
    message = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m.role.alias("role"), m.text.alias("text")))
    return (rows.groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.to_json(F.struct("messages"), {"ignoreNullFields": "false"}).alias("record")))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Digests of formatted chats as a reader of the training text sees them, one row per conversation.

    Everything is read back from ``formatted`` and ``loss_spans``: the turns and the texts under the
    loss mask. Equal digests before and after a change of template prove that no text was altered.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text = r["formatted"] or ""
                turns = read_chat(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in r["loss_spans"] or ())
                all_turns = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append({"conv_id": r["conv_id"], "n_turns": len(turns),
                             "turns_sha256": hashlib.sha256(all_turns.encode()).hexdigest(),
                             "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                             "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(digest, schema)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of messages and return the digests of every conversation."""
    return digest_chats(format_chats(conversation_records(conversations)))
