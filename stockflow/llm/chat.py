"""Chat formatting: records of different layouts become one training text each.

Datasets store conversations in many layouts. The nested field names of a
record, hashed, are its fingerprint, and the fingerprint selects a declarative
mapping to canonical turns (role and text). The turns are then written in one
template, with the places of the assistant's texts as a loss mask.

``<|`` starts a control string. Inside texts a backslash goes between the two
characters (one more if some are there already), so no text can end its turn,
and reading back gives the text unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
TURNS = "array<struct<role: string, text: string>>"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Messages:
    """A list of messages in ``field``, with the fields of their role and text.

    ``renamed`` layouts use other names for the usual roles.
    """

    field: str
    role: str
    text: str
    more: tuple[str, ...] = ()
    renamed: bool = False

    def fields(self) -> str:
        return f"OBJECT<{self.field}: ARRAY<OBJECT<{', '.join(sorted([self.role, self.text, *self.more]))}>>>"

    def turns(self, record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{self.field}", f"array<struct<{self.role}: string, {self.text}: string>>")
        return F.transform(messages, lambda m: F.struct((known_role(m[self.role]) if self.renamed else m[self.role]).alias("role"), m[self.text].alias("text")))


@dataclass(frozen=True)
class Fields:
    """One turn per role, from fields joined by a line break where they have text."""

    of: tuple[tuple[str, tuple[str, ...]], ...]

    def fields(self) -> str:
        return f"OBJECT<{', '.join(sorted(f for _, names in self.of for f in names))}>"

    def turns(self, record: Column) -> Column:
        def turn(role: str, names: tuple[str, ...]) -> Column:
            texts = [F.nullif(F.try_variant_get(record, f"$.{n}", "string"), F.lit("")) for n in names]
            return F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *texts).alias("text"))

        return F.array(*[turn(*x) for x in self.of])


LAYOUTS: tuple[Messages | Fields, ...] = (
    Messages("turns", "role", "text", ("turn",)),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", renamed=True),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def known_role(role: Column) -> Column:
    return F.coalesce(*[F.when(role == name, canonical) for name, canonical in ROLE_NAMES.items()], role)


def fingerprint(fields: Column) -> Column:
    """Hash of nested field names, given a record's schema as text; the types of values don't count."""
    return F.xxhash64(F.regexp_replace(fields, r": (?!OBJECT<|ARRAY<OBJECT<)(ARRAY<[A-Z]+>|[A-Z]+(\([0-9, ]+\))?)(?=[,>])", ""))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``turns`` (role and text), read from variant column ``record``.

    A record of an unknown layout gets null turns. Null roles and texts become
    empty ones.
    """
    seen = fingerprint(F.schema_of_variant(record))
    found = [F.when(seen == F.xxhash64(F.lit(layout.fields())), layout.turns(F.col(record)).cast(TURNS)) for layout in LAYOUTS]
    filled = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return records.withColumn("turns", F.transform(F.coalesce(*found), filled))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, the turns in the template, and ``loss_spans``.

    A span is the start (in characters, from 0) and length of one assistant
    text. A conversation without turns is an empty text.
    """
    head = lambda t: F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("loss")))
    tail = f"{END}\n"
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        start, length = state["end"] + F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length + len(tail)).alias("end"), spans.alias("spans"))

    return (
        records.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), ""))
        .withColumn("loss_spans", F.aggregate("_parts", empty, place, lambda s: s["spans"])).drop("_parts")
    )


def read_back(text: Column) -> Column:
    """The turns of a formatted text, unescaped."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescaped(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.filter(F.split(text, START.replace("|", r"\|")), lambda p: p != ""), turn)


def loss_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from rows of ``turn``, ``role`` and ``text``, in the order of turns.

    Repeated rows stay; rows of one turn are ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))


def formatted_digest(rows: DataFrame) -> DataFrame:
    """Format conversations given by rows and sum up what is read back from the result."""
    texts = formatted(canonical_turns(conversation_records(rows)))
    back = texts.withColumn("_back", read_back(F.col("formatted"))).withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("_back").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
