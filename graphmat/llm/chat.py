"""Chat records of any known layout, as canonical turns and as training text.

Records name their parts differently: a prompt with its completion, an
instruction with its output, a list of messages, or one row per turn.  The paths
of the fields that a record fills are hashed to a fingerprint, and the
fingerprint selects a declared mapping to turns of (role, text).

The training text wraps each turn in control strings.  Where a text holds such a
string itself, a backslash goes behind the string's first character, and every
backslash is doubled, so the turns can be read back exactly.  Built-in column
functions do all the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Control strings around a turn: ROLE role TEXT text END.
ROLE, TEXT, END = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"<(?=/?s>)|\[(?=/?INST\])"
_TURNS = "array<struct<role:string,text:string>>"


def _turn(role: str, text: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).cast("string").alias("text"))


def _messages(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths that it fills, and its turns.

    A layout with one row per turn names the column with the turn's number.  Any of
    its fields may be null, so a table with these fields has that layout throughout."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[], Column]
    number: str | None = None

    @property
    def columns(self) -> set[str]:
        return {path.split(".")[0] for path in self.paths}


LAYOUTS = (
    Layout("completion", ("prompt", "completion"), lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion"))),
    Layout("instruction", ("instruction", "output"), lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output"))),
    Layout(
        "instruction with input",
        ("instruction", "input", "output"),
        lambda: F.array(
            F.struct(F.lit("user").alias("role"), F.concat_ws("\n", "instruction", "input").alias("text")),
            _turn("assistant", "output"),
        ),
    ),
    Layout("messages", ("messages.role", "messages.content"), lambda: _messages("messages", "role", "content")),
    Layout("exchanges", ("conversations.from", "conversations.value"), lambda: _messages("conversations", "from", "value")),
    Layout("turn rows", ("turn", "role", "text"), lambda: F.array(F.struct("role", "text")), number="turn"),
)


def fingerprint(paths) -> str:
    """Hash of a set of field paths; their order does not matter."""
    return hashlib.sha256("|".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; arrays add nothing to a path."""
    while isinstance(schema, T.ArrayType):
        schema = schema.elementType
    if not isinstance(schema, T.StructType):
        return [prefix]
    return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """(key, turn, role, text, layout): one row per turn of every record.

    Fields that no layout names are ignored.  Records of different layouts may
    share one table in which each fills its own columns.  A record that matches
    no layout keeps one row with null turn, role, text and layout, so it can be
    counted and looked at."""
    present = set(field_paths(records.schema))
    usable = [layout for layout in LAYOUTS if set(layout.paths) <= present]
    by_turn = {column for layout in usable if layout.number for column in layout.columns}
    by_column: dict[str, list[str]] = {}
    for path in sorted({p for layout in usable for p in layout.paths}):
        by_column.setdefault(path.split(".")[0], []).append(path)
    filled = [F.when(F.lit(c in by_turn) | F.col(c).isNotNull(), F.lit("|".join(paths))) for c, paths in sorted(by_column.items())]
    own = F.sha2(F.concat_ws("|", *filled), 256) if filled else F.lit(None).cast("string")
    name, turns, number = F.lit(None).cast("string"), F.lit(None).cast(_TURNS), F.col("_place").cast("long")
    for layout in usable:
        matches = F.col("_fingerprint") == fingerprint(layout.paths)
        name = F.when(matches, F.lit(layout.name)).otherwise(name)
        turns = F.when(matches, layout.turns().cast(_TURNS)).otherwise(turns)
        if layout.number:
            number = F.when(F.col("layout") == layout.name, F.col("_number")).otherwise(number)
    numbers = [F.col(layout.number).cast("long") for layout in usable if layout.number] or [F.lit(None).cast("long")]
    return (
        records.withColumn("_fingerprint", own)
        .select(key, name.alias("layout"), numbers[0].alias("_number"), F.posexplode_outer(turns).alias("_place", "_turn"))
        .select(key, number.alias("turn"), "_turn.role", "_turn.text", "layout")
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, key: str, learned: str = "assistant") -> DataFrame:
    """(key, formatted, loss_mask): one training text per conversation.

    Turns follow each other by turn number, a null number first; equal numbers by
    role and text.  Null roles and texts are empty.  ``loss_mask`` has one entry
    per turn: the characters of that turn to skip, and those after them to learn,
    which are the texts of the ``learned`` role.  Turns are wrapped before the
    shuffle; a conversation's text is one value, so one row must hold it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))
    wrapped = turns.select(
        key,
        F.struct(
            F.col("turn"),
            F.concat(head, escape(text), F.lit(END)).alias("wrapped"),
            F.length(head).alias("skip"),
            F.when(role == learned, F.length(escape(text))).otherwise(0).alias("learn"),
        ).alias("t"),
    )
    return (
        wrapped.groupBy(key)
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(
            key,
            F.array_join(F.col("t.wrapped"), "").alias("formatted"),
            F.transform("t", lambda t: F.struct(t["skip"].alias("skip"), t["learn"].alias("learn"))).alias("loss_mask"),
        )
    )


def _wrapped_turns(formatted: Column) -> Column:
    """The turns of a formatted text without their first control string."""
    parts = F.split(formatted, r"<s>\[INST\]")
    return F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns of a formatted text, as they were."""
    return F.transform(
        _wrapped_turns(formatted),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(
        F.zip_with(
            _wrapped_turns(formatted),
            loss_mask,
            lambda t, m: unescape(F.substring(t, m["skip"] - len(ROLE) + 1, m["learn"])),
        ),
        "",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what reads back from the result.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, n_turns,
    turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the text under the loss mask), and formatted_chars."""
    chats = format_chats(canonical_turns(turns, "conv_id"), "conv_id").select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
