"""Chat formatting: records of different layouts to one template, with a loss mask.

A frame's layout is told by the fingerprint of its nested field paths, a hash
of the sorted paths that any layout knows; other columns don't matter.  The
fingerprint selects a declarative mapping to canonical turns (role, text).

The template writes a turn as ``<|start|>role<|sep|>text<|end|>``.  A backslash
breaks up control strings inside roles and texts, and is doubled itself, so
that a formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEP, END = "<|start|>", "<|sep|>", "<|end|>"
#: The first character of a control string of this or another common template, and what must follow it.
CONTROL = re.compile(r"([<\[])(?=\||/?s>|</?SYS>>|/?INST\])")


@dataclass(frozen=True)
class Layout:
    """Either one message list with its role and text fields, or a field for each turn.

    ``turns`` holds (role, field) in order; an optional turn is left out where its field is null.
    """

    paths: tuple[str, ...]
    messages: tuple[str, str, str] | None = None
    turns: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(("messages.role", "messages.content"), messages=("messages", "role", "content")),
    Layout(("conversations.from", "conversations.value"), messages=("conversations", "from", "value")),
    Layout(("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), turns=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; arrays add no step."""
    while isinstance(schema, T.ArrayType):
        schema = schema.elementType
    if not isinstance(schema, T.StructType):
        return [prefix]
    return [path for f in schema for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]


def layout_fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """A hash of the paths that some layout knows, whatever their order."""
    known = {path for layout in LAYOUTS for path in layout.paths}
    return hashlib.sha256("\n".join(sorted(known.intersection(paths))).encode()).hexdigest()


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """(key, turns: array<struct<role, text>>) of records in any known layout; a null text is empty.

    Raises ``ValueError`` for an unknown layout.
    """
    paths = field_paths(records.schema)
    layout = {layout_fingerprint(x.paths): x for x in LAYOUTS}.get(layout_fingerprint(paths))
    if layout is None:
        raise ValueError(f"no layout has the fields {sorted(paths)}")
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    if layout.messages:
        name, role, text = layout.messages
        turns = F.transform(F.coalesce(F.col(name), F.array()), lambda m: turn(F.coalesce(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[m[role]], m[role]), m[text]))
    else:
        every = F.array(*[F.when(F.lit(field not in layout.optional) | F.col(field).isNotNull(), turn(F.lit(role), F.col(field))) for role, field in layout.turns])
        turns = F.filter(every, lambda t: t.isNotNull())
    return records.select(F.col(key), turns.alias("turns"))


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the (start, end) of every assistant text in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEP}", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(SEP)) for turn in formatted.split(START)[1:]]


def format_chats(records: DataFrame, key: str) -> DataFrame:
    """(key, formatted, loss: array<struct<start, end>>) of records in any known layout.

    Positions count characters.  Repeated keys are formatted as often as they come.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [render([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            loss = [[{"start": a, "end": b} for a, b in x] for _, x in made]
            yield pd.DataFrame({key: batch[key], "formatted": [x for x, _ in made], "loss": loss})

    kind = records.schema[key].dataType.simpleString()
    return canonical_turns(records, key).mapInPandas(run, f"`{key}` {kind}, formatted string, loss array<struct<start:int,end:int>>")


def read_back(chats: DataFrame, key: str) -> DataFrame:
    """Digests of what formatted conversations say, from their text and loss mask alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text under the loss mask.
    """
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, text, loss in zip(batch[key], batch["formatted"], batch["loss"], strict=True):
                turns, learned = parse(text), "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                out.append((name, len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), sha(learned), len(text)))
            yield pd.DataFrame(out, columns=[key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({key: batch[key].dtype})

    kind = chats.schema[key].dataType.simpleString()
    return chats.mapInPandas(run, f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def gather_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, messages) of conversations stored one turn to a row, in order of ``turn``; ties by role, then text."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(said)).alias("messages"))
