"""Chat training texts from records of any known layout.

The field names of a record, with their nesting, identify its layout; a mapping
per layout gives the turns. Turns are then written in one template, split into
the stretches that a model is trained on and those that it only reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck.llm.text import free_name

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: Reads a field of a record as a type: of a struct by its name, of a JSON value by its path.
Read = Callable[[str, str], Column]


def turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    whole = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    return F.struct(whole(role).alias("role"), whole(text).alias("text"))


def message_list(field: str, role: str, text: str, names: dict[str, str] | None = None) -> Callable[[Read], Column]:
    """Turns from a list of messages; ``names`` translates roles."""

    def turns(read: Read) -> Column:
        messages = read(field, f"array<struct<{role}:string,{text}:string>>")
        own = lambda m: F.coalesce(F.create_map(*map(F.lit, sum((names or {"": ""}).items(), ())))[m[role]], m[role])
        return F.transform(messages, lambda m: turn(own(m), m[text]))

    return turns


def exchange(question: str, answer: str, extra: str | None = None) -> Callable[[Read], Column]:
    """One user turn, with ``extra`` input below it where there is any, and one assistant turn."""

    def turns(read: Read) -> Column:
        asked = read(question, "string")
        if extra:
            more = read(extra, "string")
            asked = F.when(F.length(more) > 0, F.concat_ws("\n\n", asked, more)).otherwise(asked)
        return F.array(turn("user", asked), turn(TRAINED_ROLE, read(answer, "string")))

    return turns


@dataclass(frozen=True)
class Layout:
    """``shape`` is the nesting of a record's fields, in order of their names, without types."""

    shape: str
    turns: Callable[[Read], Column]

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(self.shape.encode()).hexdigest()


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", message_list("messages", "role", "content")),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        message_list("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    ),
    Layout("OBJECT<completion, prompt>", exchange("prompt", "completion")),
    Layout("OBJECT<prompt, response>", exchange("prompt", "response")),
    Layout("OBJECT<instruction, output>", exchange("instruction", "output")),
    Layout("OBJECT<input, instruction, output>", exchange("instruction", "output", "input")),
)


def shape_of(kind: T.DataType) -> str:
    """The shape of a column's type, written as that of a JSON value."""
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        return f"OBJECT<{', '.join(f.name + _nested(shape_of(f.dataType)) for f in fields)}>"
    return f"ARRAY<{shape_of(kind.elementType)}>" if isinstance(kind, T.ArrayType) else ""


def _nested(shape: str) -> str:
    return f": {shape}" if shape else ""


def canonical_turns(records: DataFrame, record_col: str, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The turns of each record, an array of structs ``role`` and ``text``; null if its layout is unknown.

    ``record_col`` holds structs, which share one layout, or JSON text, in which
    each row may have its own. Missing roles and texts are empty. Text that is
    missing or no JSON has no known layout.
    """
    kind, record = records.schema[record_col].dataType, F.col(record_col)
    if isinstance(kind, T.StructType):
        own = hashlib.sha256(shape_of(kind).encode()).hexdigest()
        known = [layout for layout in layouts if layout.fingerprint == own]
        return known[0].turns(lambda field, _: record[field]) if known else F.lit(None)
    value = F.try_parse_json(record)
    scalar_types = r"(: )?\b(?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?(?=[,>])"
    own = F.sha2(F.regexp_replace(F.schema_of_variant(value), scalar_types, ""), 256)
    turns = F.lit(None)
    read = lambda field, as_type: F.variant_get(value, f"$.{field}", as_type)
    for layout in reversed(layouts):
        turns = F.when(own == layout.fingerprint, layout.turns(read)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """``text`` without control strings: any ``<`` and ``|`` with only backslashes between get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: line feeds and percent signs are written as in a URL."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def template(turns: Column, trained_role: str = TRAINED_ROLE) -> Column:
    """The formatted conversation as consecutive ``text`` stretches, of which those with ``trained`` bear the loss."""

    def stretches(t: Column) -> Column:
        opening = F.concat(F.lit(START), _role_line(t.role), F.lit("\n"))
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(t.text), t.role == trained_role),
            piece(F.lit(f"{END}\n"), F.lit(False)),
        )

    return F.flatten(F.transform(turns, stretches))


def formatted(stretches: Column) -> Column:
    return F.array_join(F.transform(stretches, lambda s: s.text), "")


def trained_text(stretches: Column) -> Column:
    """All text that bears the loss, unescaped."""
    return F.array_join(F.transform(F.filter(stretches, lambda s: s.trained), lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    parts = F.split(text, r"<\|im_end\|>\n")
    whole = F.slice(parts, 1, F.size(parts) - 1)

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            _role_of(F.replace(role, F.lit(START), F.lit(""))).alias("role"),
            unescape(F.substr(part, F.length(role) + 2)).alias("text"),
        )

    return F.transform(whole, parse)


def gather_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per conversation from one row per turn (``role``, ``text``), as a struct ``record`` of messages.

    Turns without a number come first; equal numbers are ordered by role and
    text, so reruns agree, and repeated rows stay repeated turns.
    """
    one = F.struct(F.col(turn_col).alias("turn"), F.col("role").alias("role"), F.col("text").alias("content"))
    message = lambda m: F.struct(m.content.alias("content"), m.role.alias("role"))
    messages = F.transform(F.sort_array(F.collect_list(one)), message)
    return rows.groupBy(F.col(id_col)).agg(F.struct(messages.alias("messages")).alias("record"))


def format_conversations(records: DataFrame, record_col: str = "record") -> tuple[DataFrame, str]:
    """``records`` with one more column, and its name: the stretches of each conversation in the template.

    Records of an unknown layout have null there; none is dropped.
    """
    name = free_name(records, "stretches")
    return records.withColumn(name, template(canonical_turns(records, record_col))), name


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and sum up what is read back, to verify a chat corpus before training on it."""
    written, name = format_conversations(gather_conversations(rows))
    written = written.select("conv_id", formatted(F.col(name)).alias("text"), trained_text(F.col(name)).alias("trained"))
    turns = F.col("turns")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return written.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
