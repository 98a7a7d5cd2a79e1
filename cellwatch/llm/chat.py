"""Chat formatting: conversations of any known layout become one marked text with a loss mask.

The nested field paths of a record are hashed to a fingerprint, which selects a
declarative mapping to canonical turns. The template marks where turns begin and
end; marks inside the texts are escaped so that the turns can be read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
NEW_LINE = "<|newline|>"


@dataclass(frozen=True)
class Layout:
    """``turns`` is an SQL expression over the fields named by ``paths``; ``grouped`` if a turn has a row of its own."""

    paths: tuple[str, ...]
    turns: str
    grouped: bool = False


LAYOUTS = (
    Layout(("role", "text", "turn"), "array(named_struct('role', role, 'text', text))", grouped=True),
    Layout(("prompt", "completion"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
    Layout(("instruction", "output"), "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))"),
    Layout(("instruction", "input", "output"),
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))"),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> named_struct('role', replace(replace(m.`from`, 'human', 'user'), 'gpt', 'assistant'), 'text', m.value))"),
)
KNOWN_PATHS = frozenset(path for layout in LAYOUTS for path in layout.paths)


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, at + "[]")
    if isinstance(kind, StructType):
        return [path for field in kind for path in field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)]
    return [at]


def fingerprint(paths) -> str:
    """Hash of the paths that any layout knows, whatever their order; other fields do not change it."""
    return hashlib.sha256("\n".join(sorted(KNOWN_PATHS & set(paths))).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def escaped(text: Column) -> Column:
    """No ``<|`` is left: each such place, with any backslashes in it, gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """``key`` and ``turns``, an array of role and text, of every record or conversation.

    Rows that hold one turn each are grouped by ``key`` and ordered by turn
    (null first), then role and text; repeated rows stay repeated. Null roles and
    texts are empty, and a null list has no turns. Fields that no layout knows
    are ignored; a schema that fits no layout raises ``ValueError``.
    """
    paths = field_paths(records.schema)
    layout = BY_FINGERPRINT.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no layout for the fields {sorted(paths)}")
    turns = F.expr(layout.turns)
    if layout.grouped:
        ordered = F.sort_array(F.collect_list(F.struct("turn", turns[0]["role"].alias("role"), turns[0]["text"].alias("text"))))
        found = records.groupBy(key).agg(ordered.alias("turns"))
    else:
        found = records.select(key, turns.alias("turns"))

    def filled(turn):
        return F.struct(*[F.coalesce(turn[name], F.lit("")).alias(name) for name in ("role", "text")])

    return found.select(key, F.coalesce(F.transform("turns", filled), F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))


def formatted(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, the marked text, and ``mask``, its runs of characters that are learned or not.

    Each turn has three runs: its opening with the role, its text, and its end.
    Only texts of ``LEARNED_ROLE`` are learned. The text of one conversation
    must fit in a row.
    """
    def opening(turn):
        return F.concat(F.lit(OPEN), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))

    def run(chars, learned):
        return F.struct(chars.cast("int").alias("chars"), learned.alias("learned"))

    parts = F.transform("turns", lambda t: F.struct(opening(t).alias("opening"), escaped(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")))
    closing = F.lit(CLOSE + "\n")
    marked = turns.withColumn("parts", parts)
    return marked.select(
        *turns.columns,
        F.array_join(F.transform("parts", lambda p: F.concat(p["opening"], p["text"], closing)), "").alias("formatted"),
        F.flatten(F.transform("parts", lambda p: F.array(
            run(F.length(p["opening"]), F.lit(False)), run(F.length(p["text"]), p["learned"]), run(F.length(closing), F.lit(False))))).alias("mask"))


def parsed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``turns`` and ``learned``, the text under the mask, read back from ``formatted`` and ``mask``."""
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda piece: piece != "")

    def turn(piece):
        line_end = F.position(F.lit("\n"), piece)
        role = F.substring(piece, F.lit(len(OPEN) + 1), line_end - len(OPEN) - 1)
        return F.struct(unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(piece, line_end + 1, F.length(piece))).alias("text"))

    def under_mask(piece, at):
        before, run = F.get("mask", 3 * at)["chars"], F.get("mask", 3 * at + 1)
        return F.when(run["learned"], unescaped(F.substring(piece, before + 1, run["chars"]))).otherwise("")

    split = texts.drop("turns").withColumn("pieces", pieces)
    return split.withColumn("turns", F.transform("pieces", turn)).withColumn(
        "learned", F.array_join(F.transform("pieces", under_mask), "")).drop("pieces")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and returns digests of what can be read back from the result."""
    back = parsed(formatted(canonical_turns(conversations, "conv_id")).drop("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
