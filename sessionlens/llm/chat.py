"""Formatting of conversations for fine-tuning, from a declarative template.

A template names, per role, the strings that open and close a turn, whether the
loss covers its text, and which roles may speak next. A conversation becomes
text segments with a loss flag each; joined, they are the formatted text.

Control strings inside texts are escaped with a backslash after their first
character (one more if backslashes already stand there), which ``read_turns``
takes back, so no text can end its own turn. Null texts and roles count as
empty. A role that the template does not know gets the generic turn, without
loss. Rows of equal turn number are ordered by role, then text, and repeated
rows stay repeated turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How turns of one role are marked, and which roles may follow it."""

    opens: str
    closes: str
    loss: bool
    then: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Roles by name, the roles that may begin and end, and the marks of other roles' turns."""

    roles: dict[str, Role]
    begin: tuple[str, ...]
    end: tuple[str, ...]
    other: tuple[str, str, str] = field(default=("<<ROLE>>", "<<SAYS>>", "<</ROLE>>"))

    def control_strings(self) -> list[str]:
        return [*self.other, *(mark for r in self.roles.values() for mark in (r.opens, r.closes))]


INSTRUCTION = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", False, ("user",)),
        "user": Role("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": Role("<s>", "</s>", True, ("user",)),
    },
    begin=("system", "user"),
    end=("assistant",),
)


def _marks(template: Template) -> tuple[str, str]:
    """Patterns of a control string's first character and of its rest."""
    strings = template.control_strings()
    rests = sorted({m[1:] for m in strings}, key=len, reverse=True)
    return "[" + "".join(sorted({re.escape(m[0]) for m in strings})) + "]", "|".join(map(re.escape, rests))


def escape(text: Column, template: Template) -> Column:
    """Add a backslash behind the first character of every control string in a text."""
    first, rest = _marks(template)
    return F.regexp_replace(text, rf"({first})(\\*)({rest})", r"$1$2\\$3")


def unescape(text: Column, template: Template) -> Column:
    """Undo ``escape``."""
    first, rest = _marks(template)
    return F.regexp_replace(text, rf"({first})(\\*)\\({rest})", "$1$2$3")


def _by_role(role: Column, template: Template, value, otherwise: Column) -> Column:
    out = otherwise
    for name, marks in template.roles.items():
        out = F.when(role == name, value(marks)).otherwise(out)
    return out


def _valid(roles: Column, template: Template) -> Column:
    """Run the turns through the state machine; null is the state that nothing leaves."""

    def step(state: Column, role: Column) -> Column:
        allowed = F.when(state == "", role.isin(*template.begin))
        for name, marks in template.roles.items():
            allowed = allowed.when(state == name, role.isin(*marks.then))
        return F.when(allowed, role)

    return F.coalesce(F.aggregate(roles, F.lit(""), step).isin(*template.end), F.lit(False))


def format_conversations(rows: DataFrame, template: Template = INSTRUCTION, key: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: key, ``valid``, ``segments`` (text and loss flag) and ``formatted``.

    ``valid`` tells whether the roles take turns as the template allows. Rows
    with a null key form one conversation; other columns are left out.
    """
    said = F.coalesce(F.col("_t.text"), F.lit(""))
    turns = (rows.select(F.col(key).alias("_key"),
                         F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                  F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_t"))
             .withColumn("_t", F.struct("_t.turn", "_t.role", escape(said, template).alias("text")))
             .groupBy("_key").agg(F.array_sort(F.collect_list("_t")).alias("_turns")))

    def segments(t: Column) -> Column:
        generic = F.concat(F.lit(template.other[0]), escape(t["role"], template), F.lit(template.other[1]))
        opens = _by_role(t["role"], template, lambda r: F.lit(r.opens), generic)
        closes = _by_role(t["role"], template, lambda r: F.lit(r.closes), F.lit(template.other[2]))
        loss = _by_role(t["role"], template, lambda r: F.lit(r.loss), F.lit(False))
        return F.array(*(F.struct(part.alias("text"), flag.alias("loss"))
                         for part, flag in ((opens, F.lit(False)), (t["text"], loss), (closes, F.lit(False)))))

    return (turns.select(F.col("_key").alias(key),
                         _valid(F.transform("_turns", lambda t: t["role"]), template).alias("valid"),
                         F.flatten(F.transform("_turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = INSTRUCTION) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    closing = [template.other[2], *(r.closes for r in template.roles.values())]
    pieces = F.split(formatted, "|".join(map(re.escape, closing)), -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    opens, says, _ = template.other

    def read(piece: Column) -> Column:
        cut = F.instr(piece, says)
        role = unescape(F.substring(piece, F.lit(len(opens) + 1), cut - len(opens) - 1), template)
        text = F.substring(piece, cut + len(says), F.length(piece))
        for name, marks in template.roles.items():
            here = piece.startswith(marks.opens)
            role = F.when(here, F.lit(name)).otherwise(role)
            text = F.when(here, F.substring(piece, F.lit(len(marks.opens) + 1), F.length(piece))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.transform(turns, read)


def loss_text(segments: Column, template: Template = INSTRUCTION) -> Column:
    """All text that the loss covers, as it was before escaping."""
    covered = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(covered, lambda s: unescape(s["text"], template)), "")
