"""Training text from conversations that come in different layouts.

A record's layout is known by a hash of the nested field paths that it fills, so one table can hold several
layouts. The hash selects a declarative mapping to turns of a role and a text; turns are then written in one
template, with a mask of the text to learn from.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
#: The template: a turn's opening with its role, the end of the opening, and the end of the turn.
OPEN, OPENED, CLOSE = "<turn ", ">\n", "</turn>\n"
#: Starts of control strings, and how texts write them.
ESCAPES = [("\\", "\\\\"), ("<turn", "<\\turn"), ("</turn", "<\\/turn")]


@dataclass(frozen=True)
class Layout:
    """How a record holds its turns: either a list of messages with fields for role and text, or one
    field for each turn, where several fields make one text, joined by blank lines."""

    messages: tuple[str, str, str] | None = None
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            name, role, text = self.messages
            return [f"{name}[].{role}", f"{name}[].{text}"]
        return [path for _, fields in self.turns for path in fields]


LAYOUTS = [
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value")),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
]
#: Names that layouts use for the template's roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all plain fields of a type; [] stands for a list's elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def _choices(layouts: list[Layout]) -> dict[str, int]:
    """Hash of the paths that a record may fill: number of the layout with the fewest fields that has them all."""
    found: dict[str, int] = {}
    for k in sorted(range(len(layouts)), key=lambda k: len(set(layouts[k].paths()))):
        paths, always = sorted(set(layouts[k].paths())), [f"{m[0]}[]"] if (m := layouts[k].messages) else []
        for n in range(len(paths), -1 if always else 0, -1):
            for some in combinations(paths, n):
                found.setdefault(fingerprint([*always, *some]), k)
    return found


def _filled(records: Column, path: str) -> Column:
    """Whether a record fills a path: a field that isn't null, a list with elements, or a field of any of these."""
    name, listed, field = path.partition("[]")
    if field:
        return F.exists(records[name], lambda m: m[field[1:]].isNotNull())
    return F.size(records[name]) > 0 if listed else records[name].isNotNull()


def _turns(records: Column, layout: Layout) -> Column:
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    if layout.messages:
        name, role, content = layout.messages
        named = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        return F.transform(records[name], lambda m: F.struct(F.coalesce(F.get(F.array(named[text(m[role])]), F.lit(0)), text(m[role])).alias("role"), text(m[content]).alias("text")))
    joined = lambda fields: text(records[fields[0]]) if len(fields) == 1 else F.array_join(F.filter(F.array(*(text(records[f]) for f in fields)), lambda t: t != ""), "\n\n")
    return F.array(*(F.struct(F.lit(role).alias("role"), joined(fields).alias("text")) for role, fields in layout.turns)).cast(TURNS)


def canonical_turns(records: Column, kind: T.StructType, layouts: list[Layout] = LAYOUTS) -> Column:
    """Turns of a struct column whose records each fill the fields of one of the layouts.

    Null texts and roles are empty. Fields that no layout has are passed over, but a record that fills only
    these, or fields that no layout has together, is an error that names them; so is a column without the
    fields of any layout, as a ValueError. A record that fills nothing has no turns."""
    there = set(field_paths(kind))
    usable = [layout for layout in layouts if there.issuperset(layout.paths())]
    if not usable:
        raise ValueError(f"no layout has the fields {sorted(there)}")
    used = {path for layout in layouts for path in layout.paths()} & there
    paths = sorted(used | {path.partition("[]")[0] + "[]" for path in used if "[]" in path})
    names = F.array_join(F.array(*(F.when(_filled(records, path), F.lit(path)) for path in paths)), "\n")
    chosen = F.create_map(*(F.lit(x) for pair in _choices(usable).items() for x in pair))[F.sha2(names, 256)]
    turns = reduce(lambda done, k: done.when(chosen == k, _turns(records, usable[k])), range(1, len(usable)), F.when(chosen == 0, _turns(records, usable[0])))
    others = [f.name for f in kind if f.name not in {path.partition("[]")[0] for path in paths}]
    strange = F.array_join(F.array(F.when(names != "", names), *(F.when(records[name].isNotNull(), F.lit(name)) for name in others)), "\n")
    return turns.when(strange == "", F.array().cast(TURNS)).otherwise(F.raise_error(F.concat(F.lit("no layout has the fields "), strange)).cast(TURNS))


def turns_by_row(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, record) from a table with a row per turn; record has the layout of messages.

    Turns are ordered by number, then role, then text, nulls first; equal rows stay separate turns. Rows of
    a null id are one conversation."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    grouped = rows.groupBy(F.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.select(id_col, F.struct(messages.alias("messages")).alias("record"))


def escape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def segments(turns: Column, learn: str = "assistant") -> Column:
    """The formatted conversation as an array of (text, loss): joined, the texts are the whole; loss is true
    for the texts of the role to learn, and for nothing around them."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(OPENED)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == learn), piece(F.lit(CLOSE), F.lit(False)))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation; the inverse of joining its segments."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    head = lambda part: F.substring_index(part, OPENED, 1)
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring(head(part), F.lit(len(OPEN) + 1), F.length(head(part)))).alias("role"),
        unescape(F.substring(part, F.length(head(part)) + len(OPENED) + 1, F.length(part))).alias("text")))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def format_records(records: DataFrame, record_col: str = "record", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Replace a struct column, whose records each have one of the layouts, by ``segments`` and ``formatted``.

    A record without turns gives an empty text. Other columns stay, but for any of these two names."""
    kind = records.schema[record_col].dataType
    turned = records.withColumn("segments", segments(canonical_turns(F.col(record_col), kind, layouts))).drop(record_col)
    return turned.withColumn("formatted", F.array_join(F.transform("segments", lambda p: p["text"]), ""))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table with a row per turn and check it by reading it back: per conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline of each turn), loss_chars and loss_sha256 (length and hash
    of the text to learn from) and formatted_chars."""
    done = format_records(turns_by_row(rows)).withColumns({"read": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
