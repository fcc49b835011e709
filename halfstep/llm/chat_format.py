"""Conversations as training text, with the parts to learn from marked.

A template states declaratively how a turn of each role is written, which roles
the model learns from and which role may follow which. The order of roles is
checked by a finite-state machine over the turns. The text comes out as segments,
each with a flag that says whether its loss counts.

Texts can't forge a turn: a control string inside one gets a backslash behind
its first character, and one that already has backslashes there gets one more, so
``plain`` undoes it exactly.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    """What stands before and after a turn's text, and whether to learn the text."""

    before: str
    after: str
    learn: bool = False


class Template(NamedTuple):
    """How conversations are written.

    ``turns``: by role. ``other``: any other role, its name between ``before``
    and ``named``. Every ``after`` is different and tells the role when text is
    read back. ``controls``: the strings that mark turns; each begins with a
    character that occurs nowhere else in it. ``order``: the states of the
    machine, each with the next state by role; ``ends``: where it may stop.
    """

    turns: dict[str, Turn]
    other: Turn
    named: str
    controls: tuple[str, ...]
    order: dict[str, dict[str, str]]
    ends: tuple[str, ...]


INSTRUCTIONS = Template(
    turns={"system": Turn("[SYS] ", " [/SYS]"), "user": Turn("[INST] ", " [/INST]"), "assistant": Turn(" ", "</s>", learn=True)},
    other=Turn("[ROLE] ", " [/ROLE]"), named=" [SAYS] ",
    controls=("[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE]", "[SAYS]", "[/ROLE]", "<s>", "</s>"),
    order={"start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"}, "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    ends=("answered",))


def _controls(template: Template) -> tuple[str, str]:
    """Patterns for the first character of a control string and for the rest."""
    first, rest = {re.escape(c[0]) for c in template.controls}, {re.escape(c[1:]) for c in template.controls}
    return f"[{''.join(sorted(first))}]", "|".join(sorted(rest))


def escaped(text: Column, template: Template) -> Column:
    """``text`` without control strings."""
    first, rest = _controls(template)
    return F.regexp_replace(text, rf"({first}\\*)({rest})", r"$1\\$2")


def plain(text: Column, template: Template) -> Column:
    """The text that ``escaped`` was given."""
    first, rest = _controls(template)
    return F.regexp_replace(text, rf"({first}\\*)\\({rest})", "$1$2")


def _machine(roles: Column, template: Template) -> Column:
    """The last state after ``roles``, and the number of turns before the first that is out of order."""
    moves = F.create_map(*[F.lit(x) for state, nexts in template.order.items() for role, to in nexts.items() for x in (f"{state} {role}", to)])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).cast("long").alias("turns"))

    def step(at: Column, role: Column) -> Column:
        to = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit(" "), role)), F.lit("lost"))
        return F.struct(to.alias("state"), (at["turns"] + F.when(to == "lost", 0).otherwise(1)).alias("turns"))

    return F.aggregate(roles, start, step)


def formatted(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text), other columns unread.

    ``segments`` holds (text, loss): what stands before a turn's text, the text
    and what stands after it; together they are the formatted conversation.
    ``in_order`` counts the turns up to the first that may not follow the one
    before; ``valid`` is true if that is all of them and the conversation may
    end there. Conversations out of order are formatted all the same.

    Turns go by number, nulls first; equal numbers by role, then text, and
    repeated rows count each. A null text or role is an empty one; roles that
    the template doesn't know keep their name. Turns without a conv_id form one
    conversation. An empty table gives no rows.

    A conversation is one example to learn from, so it is put together in one
    row and must fit there.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    pieces = lambda turn, before: F.array(*[F.struct(x.alias("text"), F.lit(y).alias("loss")) for x, y in (
        (before, False), (escaped(F.col("text"), template), turn.learn), (F.lit(turn.after), False))])
    named = F.concat(F.lit(template.other.before), escaped(F.col("role"), template), F.lit(template.named))
    written = pieces(template.other, named)
    for role, turn in template.turns.items():
        written = F.when(F.col("role") == role, pieces(turn, F.lit(turn.before))).otherwise(written)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role").alias("role"), text("text").alias("text"))
    together = rows.select("conv_id", F.struct("turn", "role", written.alias("segments")).alias("said")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("said")).alias("said"))
    return together.select("conv_id", F.flatten("said.segments").alias("segments"), _machine(F.col("said.role"), template).alias("at")).select(
        "conv_id", "segments", F.col("at.turns").alias("in_order"), F.col("at.state").isin(*template.ends).alias("valid"))


def read_back(conversation: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    other = template.other
    patterns = [re.escape(turn.before) + "(?:.*?)" + re.escape(turn.after) for turn in (*template.turns.values(), other)]

    def inside(said: Column, turn: Turn) -> Column:
        return F.substr(said, F.lit(len(turn.before) + 1), F.length(said) - len(turn.before) - len(turn.after))

    def turn_of(said: Column) -> Column:
        name, text = (F.substring_index(inside(said, other), template.named, k) for k in (1, -1))
        found = F.struct(plain(name, template).alias("role"), plain(text, template).alias("text"))
        return reduce(lambda rest, known: F.when(F.endswith(said, F.lit(known[1].after)), F.struct(
            F.lit(known[0]).alias("role"), plain(inside(said, known[1]), template).alias("text"))).otherwise(rest), template.turns.items(), found)

    return F.transform(F.regexp_extract_all(conversation, F.lit(f"(?s){'|'.join(patterns)}"), F.lit(0)), turn_of)


def conversation_report(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Formats conversations and tells, from the result alone, what can be read back from it.

    Per conversation: number and digest of its turns, length and digest of the
    text whose loss counts, length of the whole, and whether its turns were in
    order.
    """
    join = lambda texts: F.array_join(texts, "")
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: plain(s.text, template))
    out = formatted(turns, template).select("conv_id", join(F.col("segments.text")).alias("whole"), join(learned).alias("learned"), "valid", "in_order")
    return out.withColumn("turns", read_back(F.col("whole"), template)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "valid", "in_order")
