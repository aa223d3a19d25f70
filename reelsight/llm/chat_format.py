"""Turn chat records of any known layout into marked-up training text.

A record's layout is recognised by its fingerprint: a hash of the paths of its
nested fields, whatever their values. Each fingerprint selects a declarative
mapping that reads the record's turns. Known layouts are single turns of a
conversation, message lists, prompt and response, and instruction with input
and output. Records with another fingerprint have no turns and a null layout.

A conversation becomes one text: every turn is ``<turn ROLE>TEXT</turn>`` and a
line break. ``<`` and ``\\`` inside texts are written ``\\l`` and ``\\\\``, so
no text can imitate a mark, and reading the marks back gives the exact turns.
The loss mask lists where the assistant's texts lie.

Null texts and roles count as empty. Turns come in order of position, then
role and text; repeated turns all stay. A long conversation is written in
stretches of whole turns, so that no row or task holds all its text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record shape and SQL that reads it from the variant column ``record``."""

    name: str
    fields: dict
    turns: str
    conversation: str = "cast(null as string)"
    position: str = "0L"


def _value(path: str, kind: str = "string") -> str:
    return f"try_variant_get(record, '$.{path}', '{kind}')"


def _messages(path: str, role: str, text: str) -> str:
    items = _value(path, f"array<struct<{role}:string,{text}:string>>")
    return (f"transform({items}, m -> named_struct('role', case m.{role} when 'human' then 'user' "
            f"when 'gpt' then 'assistant' else m.{role} end, 'text', m.{text}))")


def _exchange(prompt: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {prompt}), named_struct('role', 'assistant', 'text', {answer}))"


_INPUT = f"concat_ws('\\n\\n', {_value('instruction')}, nullif({_value('input')}, ''))"
LAYOUTS = (
    Layout("turn", {"conv_id": 0, "turn": 0, "role": "", "text": ""},
           f"array(named_struct('role', {_value('role')}, 'text', {_value('text')}))", _value("conv_id"),
           _value("turn", "bigint")),
    Layout("messages", {"messages": [{"role": "", "content": ""}]}, _messages("messages", "role", "content")),
    Layout("conversations", {"conversations": [{"from": "", "value": ""}]}, _messages("conversations", "from", "value")),
    Layout("prompt_response", {"prompt": "", "response": ""}, _exchange(_value("prompt"), _value("response"))),
    Layout("prompt_completion", {"prompt": "", "completion": ""}, _exchange(_value("prompt"), _value("completion"))),
    Layout("instruction", {"instruction": "", "output": ""}, _exchange(_value("instruction"), _value("output"))),
    Layout("instruction_input", {"instruction": "", "input": "", "output": ""}, _exchange(_INPUT, _value("output"))),
)


def field_paths(fields) -> str:
    """Nested field names of an example record, written like ``record_paths`` does."""
    if isinstance(fields, dict):
        return "OBJECT<" + ", ".join(f"{name}: {field_paths(fields[name])}" for name in sorted(fields)) + ">"
    return f"ARRAY<{field_paths(fields[0])}>" if isinstance(fields, list) else "_"


def record_paths(record: Column) -> Column:
    """Nested field names of a variant, each plain value written as ``_``."""
    return F.regexp_replace(F.schema_of_variant(record), r"(?<=: |<|^)(?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?(?=[,>]|$)", "_")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: ``conversation, position, item, role, text, layout``.

    ``records`` holds a variant column ``record`` and ``record_id``, which
    names the conversation where the layout has no name for it.
    """
    found = F.xxhash64(record_paths(F.col("record")))

    def choose(part: str) -> Column:
        chosen = F.lit(None)
        for layout in layouts:
            value = F.lit(layout.name) if part == "name" else F.expr(getattr(layout, part))
            chosen = F.when(F.col("_found") == F.xxhash64(F.lit(field_paths(layout.fields))), value).otherwise(chosen)
        return chosen

    read = records.select("record_id", "record", found.alias("_found")).select(
        F.coalesce(choose("conversation"), F.col("record_id").cast("string")).alias("conversation"),
        choose("position").alias("position"), choose("name").alias("layout"), choose("turns").cast(TURNS).alias("turns"))
    return (read.select("conversation", "position", "layout", F.posexplode_outer("turns").alias("item", "_"))
            .select("conversation", "position", "item", "_.role", "_.text", "layout"))


_MARKED = re.compile(r"<turn ([^<>]*)>([^<]*)</turn>\n")
_WRITTEN = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_READ = {written: char for char, written in _WRITTEN.items()}


def escape(text: str | None, chars: str = "\\<") -> str:
    for char in chars:
        text = (text or "").replace(char, _WRITTEN[char])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lg]", lambda found: _READ[found[0]], text)


def write_chat(turns) -> tuple[str, list[tuple[int, int]]]:
    """Marked-up text of (role, text) pairs, and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        start, body = f"<turn {escape(role, chr(92) + '<>')}>", escape(text)
        if role == "assistant":
            spans.append((at + len(start), at + len(start) + len(body)))
        parts += (start, body, "</turn>\n")
        at += len(start) + len(body) + len("</turn>\n")
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a marked-up text."""
    return [(unescape(role), unescape(text)) for role, text in _MARKED.findall(formatted)]


_STRETCH = pa.schema([("conversation", pa.string()), ("start", pa.int64()), ("formatted", pa.string()),
                      ("loss_mask", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
_DIGEST = pa.schema([("conversation", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[column.to_pylist() for column in batch.columns])


def format_conversations(turns: DataFrame, stretch_chars: int = 1 << 20) -> DataFrame:
    """Marked-up text of every conversation (``formatted``) and its ``loss_mask``, in stretches of whole turns.

    A stretch ends with the turn that brings its texts to ``stretch_chars``. ``start`` is its place in the conversation's
    text; the mask counts from there. Stretches of a conversation follow each other in one partition.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, start, held, chars = None, 0, [], 0

        def stretch() -> dict:
            text, spans = write_chat(held)
            return {"conversation": conversation, "start": start, "formatted": text,
                    "loss_mask": [{"start": a, "end": b} for a, b in spans]}

        for batch in batches:
            done = []
            for name, role, text in _rows(batch):
                if held and (name != conversation or chars >= stretch_chars):
                    done.append(stretch())
                    start = start + len(done[-1]["formatted"]) if name == conversation else 0
                    held, chars = [], 0
                conversation = name
                held.append((role or "", text))
                chars += len(text or "")
            yield pa.RecordBatch.from_pylist(done, schema=_STRETCH)
        if held:
            yield pa.RecordBatch.from_pylist([stretch()], schema=_STRETCH)

    in_order = turns.where("layout is not null and item is not null").repartition("conversation").sortWithinPartitions(
        "conversation", "position", "item", "role", "text")
    return in_order.select("conversation", "role", "text").mapInArrow(
        write, "conversation string, start long, formatted string, loss_mask array<struct<start:int,end:int>>")


class _Digest:
    """Counts and digests of one conversation, fed stretch by stretch."""

    def __init__(self, conversation: str | None):
        self.conversation, self.n_turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, text: str, mask: list[dict]) -> None:
        for role, turn in read_chat(text):
            self.turns.update(f"{role}\n{turn}\n".encode())
            self.n_turns += 1
        for span in mask:
            learned = unescape(text[span["start"]:span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(text)

    def row(self) -> dict:
        return dict(zip(_DIGEST.names, (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                                        self.loss.hexdigest(), self.chars)))


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Read marked-up conversations back: number and digest of turns, and of the text under the loss mask.

    Takes the stretches as ``format_conversations`` gives them, and fails if one is missing or out of order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, start, text, mask in _rows(batch):
                if start == 0:
                    done += [current.row()] if current else []
                    current = _Digest(conversation)
                if current is None or (current.conversation, current.chars) != (conversation, start):
                    raise ValueError(f"conversation {conversation}: the stretch at {start} does not follow the one before")
                current.add(text, mask)
            yield pa.RecordBatch.from_pylist(done, schema=_DIGEST)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=_DIGEST)

    return formatted.select("conversation", "start", "formatted", "loss_mask").mapInArrow(
        digest, "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def turn_table_digest(conversations: DataFrame) -> DataFrame:
    """Format a table of turns (``conv_id, turn, role, text``) and read it back, one row per conversation."""
    records = conversations.select(F.col("conv_id").alias("record_id"), F.to_variant_object(
        F.struct("conv_id", "turn", "role", "text")).alias("record"))
    digest = chat_digest(format_conversations(canonical_turns(records)))
    return digest.select(F.col("conversation").cast("long").alias("conv_id"), *digest.columns[1:])
