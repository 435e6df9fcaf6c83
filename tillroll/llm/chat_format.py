"""One training layout for conversations that arrive in many.

A record is a VARIANT (from ``parse_json`` or ``to_variant_object``). The nested field names of
its objects and lists, hashed, are its fingerprint, and the fingerprint selects the declared layout
that turns the record into turns of role and text. Turns are then written between control strings;
whatever looks like a control string inside a text is escaped and can be read back.

Everything here is a column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


def _shape(fields: dict[str, str]) -> str:
    return "OBJECT<" + ", ".join(k + (f": {v}" if v else "") for k, v in sorted(fields.items())) + ">"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``turns`` lists (role, field) pairs of a flat record, in order; absent and empty fields give no
    turn, and neighbours with the same role are one turn. A record that holds a list of messages
    names it in ``messages``, with the fields ``role`` and ``text`` of its objects. ``optional``
    fields, of the record, may be missing.
    """
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        """The nested field names of every record that this layout takes."""
        if self.messages:
            lists = [f"ARRAY<{_shape({self.role: '', self.text: ''})}>", "ARRAY<>", ""]
            needed = [{self.messages: v} for v in lists]
        else:
            needed = [{f: "" for _, f in self.turns if f not in self.optional}]
        some = chain.from_iterable(combinations(self.optional, n)
                                   for n in range(len(self.optional) + 1))
        return [_shape(n | dict.fromkeys(s, "")) for s in some for n in needed]

    def read(self, record: Column) -> Column:
        if self.messages:
            kind = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
            found = F.try_variant_get(record, f"$.{self.messages}", kind)
            return F.transform(F.coalesce(found, F.array().cast(kind)), lambda m: _turn(
                m[self.role], m[self.text]))
        parts: list[tuple[str, list[Column]]] = []
        for role, field in self.turns:
            text = F.nullif(F.try_variant_get(record, f"$.{field}", "string"), F.lit(""))
            if parts and parts[-1][0] == role:
                parts[-1][1].append(text)
            else:
                parts.append((role, [text]))
        turns = F.array(*(_turn(F.lit(role), F.concat_ws("\n\n", *texts)) for role, texts in parts))
        return F.filter(turns, lambda t: t["text"] != "")


LAYOUTS = (
    Layout(messages="messages", role="role", text="content", optional=("id",)),
    Layout(messages="conversations", role="from", text="value", optional=("id",)),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
           optional=("id", "system")),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")),
           optional=("id", "system")),
    Layout(turns=(("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("id", "input")),
    Layout(turns=(("user", "question"), ("assistant", "answer")), optional=("id",)),
)

# Other layouts' names of roles, and the canonical ones.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column, text: Column) -> Column:
    for name, canonical in ROLE_NAMES.items():
        role = F.when(role == name, canonical).otherwise(role)
    return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """Hash of a record's nested field names; the types of its values play no part."""
    names = F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]+\))?(?=[,>])", "")
    return F.xxhash64(F.regexp_replace(names, r"ARRAY<[A-Z_]+(\([0-9, ]+\))?>", "ARRAY<>"))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a record, or NULL if it is NULL or no layout has its fingerprint.

    Missing roles and texts are empty strings.
    """
    mark, out = fingerprint(record), None
    for layout in layouts:
        known = mark.isin(*(F.xxhash64(F.lit(s)) for s in layout.shapes()))
        out = F.when(known, layout.read(record)) if out is None else out.when(known, layout.read(record))
    return out


# A turn is START role MIDDLE text END. The other strings mark turns in other common templates.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escaped(text: Column) -> Column:
    """``text`` with one backslash more after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def formatted(turns: Column) -> Column:
    """All turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), escaped(t["role"]), F.lit(MIDDLE), escaped(t["text"]), F.lit(END))), "")


def loss_runs(turns: Column, learned: str = "assistant") -> Column:
    """The loss mask as run lengths over the formatted text, three per turn: characters ``before``
    the trained ones, ``trained`` characters, and characters ``after`` them. Only texts of the
    role ``learned`` are trained."""
    def runs(t: Column) -> Column:
        head = F.length(escaped(t["role"])) + len(START) + len(MIDDLE)
        text = F.length(escaped(t["text"]))
        trains = t["role"] == learned
        return F.struct(F.when(trains, head).otherwise(head + text + len(END)).alias("before"),
                        F.when(trains, text).otherwise(0).alias("trained"),
                        F.when(trains, len(END)).otherwise(0).alias("after"))
    return F.transform(turns, runs)


def read_turns(text: Column) -> Column:
    """The turns that a formatted text holds; the inverse of ``formatted``."""
    def turn(piece: Column) -> Column:
        role, said = (F.substring_index(piece, MIDDLE, n) for n in (1, -1))
        return F.struct(unescaped(F.substring(role, len(START) + 1, 2**31 - 1)).alias("role"),
                        unescaped(said).alias("text"))
    return F.transform(_pieces(text), turn)


def read_trained(text: Column, runs: Column) -> Column:
    """What the loss mask leaves to learn from a formatted text, without escapes."""
    kept = F.zip_with(_pieces(text), runs, lambda piece, run: unescaped(
        F.substring(piece, run["before"] + 1, run["trained"])))
    return F.array_join(kept, "")


def _pieces(text: Column) -> Column:
    return F.filter(F.split(text, re.escape(END)), lambda piece: piece != "")


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One record (``conv_id``, ``record``) per conversation from one row per turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, NULL
    last, then by role and text; every row is a turn, repeated ones too.
    """
    entry = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(
        F.coalesce(e["role"], F.lit("")).alias("role"),
        F.coalesce(e["text"], F.lit("")).alias("content")))
    return rows.groupBy("conv_id").agg(listed.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` without ``record_col`` but with ``formatted`` (the training text) and ``loss``
    (its mask, see ``loss_runs``). Both are NULL for records of an unknown layout; a record without
    turns gives an empty text. Columns of those names are replaced."""
    rest = [c for c in records.columns if c.lower() not in {record_col.lower(), "formatted", "loss"}]
    turns = records.select(*(F.col(f"`{c}`") for c in rest),
                           canonical_turns(F.col(record_col)).alias("\0turns"))
    return turns.select(*(F.col(f"`{c}`") for c in rest), formatted(F.col("\0turns")).alias("formatted"),
                        loss_runs(F.col("\0turns")).alias("loss"))


def format_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations given as one row per turn and describes what can be read back.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of every
    turn), ``loss_chars`` and ``loss_sha256`` (all trained text) and ``formatted_chars``.
    """
    done = format_records(records_from_rows(rows))
    back = done.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                       read_trained(F.col("formatted"), F.col("loss")).alias("trained"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"), "formatted_chars")
