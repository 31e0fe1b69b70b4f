"""Chat transcripts from records of different layouts.

Data sets keep conversations as prompt and completion, as instruction with an
input, or as lists of messages, under many field names. Each JSON record is
recognised by the fingerprint of its schema, a hash of its nested field paths,
which selects a declarative mapping to canonical turns (role and text).

Turns are written with a template that marks where each begins and ends.
Control strings inside a text or role are escaped reversibly, so no text can
open or close a turn, and `read_turn` gets back exactly what was written. Each
turn is formatted by itself: a transcript is its turns one after the other, and
a conversation of any length is never held whole.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Other names for the three roles, in layouts that have their own.
SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either `messages` names a list of messages with the fields `role` and
    `text`, or `fields` lists (role, paths): the texts found at these paths,
    empty ones left out, make one turn of that role. With `messages` empty and
    no `fields`, the record is itself one message. `rename` maps role names.
    """

    messages: str = ""
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    rename: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.fields:
            return [path for _, paths in self.fields for path in paths]
        return [f"{self.messages}[].{f}" if self.messages else f for f in (self.role, self.text)]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        if self.fields:
            return [(role, "\n".join(t for t in (_string(record.get(p)) for p in paths) if t)) for role, paths in self.fields]
        found = (record[self.messages] or []) if self.messages else [record]
        names = dict(self.rename)
        return [(names.get(role, role), _string(m[self.text])) for m in found for role in [_string(m[self.role])]]


LAYOUTS = (
    Layout(text="text"),
    Layout(),
    Layout("messages"),
    Layout("messages", text="text"),
    Layout("conversations", "from", "value", rename=SPEAKERS),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fields=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def _string(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all values in a record; the elements of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths) -> int:
    """A schema's fingerprint; the order of the fields does not matter."""
    return xxhash.xxh64_intdigest("\0".join(sorted(paths)))


def known_layouts(layouts=LAYOUTS) -> dict[int, Layout]:
    known = {fingerprint(layout.paths()): layout for layout in layouts}
    # A record with an empty list has no paths below it.
    return known | {fingerprint([layout.messages]): layout for layout in layouts if layout.messages}


def canonical_turns(record: Column, layouts: Mapping[int, Layout] | None = None) -> Column:
    """The turns of a JSON record as array<struct<role, text>>.

    Null for records that are null, no JSON object, or of a layout that is not
    known: these stay visible for the caller. Missing roles and texts are
    empty; records of any length are read whole.
    """
    known = known_layouts() if layouts is None else dict(layouts)

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def mapped(records: pd.Series) -> pd.Series:
        out = []
        for line in records:
            try:
                value = json.loads(line) if line else None
            except ValueError:
                value = None
            layout = known.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
            out.append(layout and [{"role": r, "text": t} for r, t in layout.turns(value)])
        return pd.Series(out, dtype=object)

    return mapped(record)


# --- template ---------------------------------------------------------------

# One more backslash in every "<|", "<\|", "<\\|" ...: none is left that is plain.
_ESCAPED = re.compile(r"<\\(\\*)\|")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def formatted_turn(role: Column, text: Column) -> Column:
    """A turn in the template; null counts as empty."""
    name = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(OPEN), _escape(name), F.lit("\n"), _escape(F.coalesce(text, F.lit(""))), F.lit(CLOSE + "\n"))


def loss_span(turn: str) -> tuple[int, int]:
    """The part of a formatted turn that counts for the training loss: an assistant's text."""
    start, end = turn.index("\n") + 1, len(turn) - len(CLOSE) - 1
    return (start, end) if turn[len(OPEN):start - 1] == "assistant" else (start, start)


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before formatting."""
    if not (turn.startswith(OPEN) and turn.endswith(CLOSE + "\n")):
        raise ValueError("not a formatted turn")
    name, text = turn[len(OPEN):-len(CLOSE) - 1].split("\n", 1)
    role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", _unescape(name))
    return role, _unescape(text)


def formatted(records: DataFrame, id: str, order: str, record: str = "record", layouts=None) -> DataFrame:
    """(conversation, place, at, formatted): one row per turn of each record.

    A conversation, named by the column `id`, may be one record or many;
    `order` is a record's place in it, and `at` the turn's place in the record. A record of unknown layout or
    without turns gives one row with a null `formatted`. Other columns are ignored.
    """
    bound_batches(records.sparkSession)
    turns = records.select(F.col(id).alias("conversation"), F.col(order).alias("place"), canonical_turns(F.col(record), layouts).alias("turns"))
    each = turns.select("conversation", "place", F.posexplode_outer("turns").alias("at", "turn"))
    text = F.when(F.col("turn").isNotNull(), formatted_turn(F.col("turn.role"), F.col("turn.text")))
    return each.select("conversation", "place", "at", text.alias("formatted"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up formatted turns that are sorted by conversation; one conversation may span batches."""
    done, now = [], None

    def closed():
        id, turns, whole, loss_chars, loss, chars = now
        return id, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        for id, turn in zip(batch["id"], batch["formatted"]):
            if now is None or now[0] != id:
                if now:
                    done.append(closed())
                now = [id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(turn)
            start, end = loss_span(turn)
            learned = _unescape(turn[start:end])
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(learned)
            now[4].update(learned.encode())
            now[5] += len(turn)
        if done:
            yield pd.DataFrame(done, columns=_DIGEST_COLUMNS)
            done = []
    if now:
        yield pd.DataFrame([closed()], columns=_DIGEST_COLUMNS)


_DIGEST_COLUMNS = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def transcript_digests(turns: DataFrame, id: str = "conversation") -> DataFrame:
    """Read transcripts from `formatted` back and sum them up: one row per conversation, named in `id`.

    `turns_sha256` covers role, newline, text, newline of every turn, and
    `loss_sha256` the text under the loss mask. A digest needs its turns in
    order, so a conversation stays in one task, but only one turn at a time.
    Turns with equal places are ordered by their formatted text. Rows without
    a formatted turn or a conversation are left out.
    """
    rows = turns.withColumn("conversation", F.col("conversation").cast("long")).dropna(subset=["conversation", "formatted"])
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "place", "at", "formatted")
    found = ordered.select(F.col("conversation").alias("id"), "formatted").mapInPandas(
        _digests, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumnRenamed("id", id)
