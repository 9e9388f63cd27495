"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty, or one or more pairs of a user's and an
assistant's turn after at most one system turn. Each turn may be kept, given
another role or deleted, and empty turns may be inserted.

The cheapest repair comes from a weighted CYK parse over spans of turns. The
grammar is in Chomsky normal form. Its symbols are pairs of positions in a
well-formed conversation (``BEGIN``, after the system turn, after a user's,
after an assistant's): symbol ``(p, r)`` derives ``(p, q) (q, r)``, or the edit
of one turn. A cell holds for each symbol the cheapest edits of its span, and
the first of them in ASCII order among equally cheap ones. Each single turn's
cell is closed under insertions before and after it. As every place within a
span can serve as ``q``, one split of a span already finds its best parse; so
neighbouring cells are combined in pairs, and spans double in length each time.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
#: Position after a turn of the given role, by the position before it.
STEPS = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free

Cell = dict[tuple[int, int], tuple[int, str]]

_ROLES = {"s": "system", "u": "user", "a": "assistant"}
_BLANKS = " \t\n\v\f\r"


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans: (p, r) derives (p, q) (q, r)."""
    out: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for (start, r), (more, rest) in right.items():
            if start == q:
                found = (cost + more, edits + rest)
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def _insertions() -> Cell:
    """Cheapest insertions between any two positions, none included."""
    once: Cell = {(p, p): (0, "") for p in range(4)}
    once |= {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return combine(combine(once, once), once)


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(kind: str) -> Cell:
    """Cell of one turn. ``kind`` is its role's initial and a mark: ``-`` if it must go, ``+`` if truncated, else ``=``."""
    role, mark = kind
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if mark != "-":
        extra = TRUNCATED * (mark == "+")
        for (p, to), q in STEPS.items():
            if to == role:
                edits[p, q] = (extra, "K")
            elif to != "s":
                edits[p, q] = (REROLE + extra, "R")
    return combine(combine(INSERTIONS, edits), INSERTIONS)


@lru_cache(maxsize=100_000)
def cheapest_repair(kinds: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) for the turns whose two-letter kinds are joined in ``kinds``."""
    cells = [turn_cell(kinds[k : k + 2]) for k in range(0, len(kinds), 2)]
    while len(cells) > 1:
        cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    whole = cells[0] if cells else INSERTIONS
    return min(whole[BEGIN, BEGIN], whole[BEGIN, ASSISTANT])


def outcome(kinds: str, edits: str) -> tuple[list[str | None], list[int]]:
    """For each turn after the edits, its role and the place of its source; a kept turn's role and an insert's place are NULL and 0."""
    roles, places, turn, initials = [], [], 0, ""
    for edit in edits:
        turn += edit != "I"
        if edit != "D":
            role = kinds[2 * turn - 2] if edit == "K" else "a" if initials == "u" else "u"
            initials = role
            roles.append(None if edit == "K" else _ROLES[role])
            places.append(0 if edit == "I" else turn)
    return roles, places


_FIX = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("roles", T.ArrayType(T.StringType())), T.StructField("places", T.ArrayType(T.IntegerType())),
])


@pandas_udf(_FIX)
def _repairs(kinds: pd.Series) -> pd.DataFrame:
    found = [cheapest_repair(k) for k in kinds]
    after = [outcome(k, edits) for k, (_, edits) in zip(kinds, found)]
    return pd.DataFrame({
        "cost": [cost for cost, _ in found], "audit": [edits for _, edits in found],
        "roles": [roles for roles, _ in after], "places": [places for _, places in after],
    })


def repair(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Turns are taken in order of ``turn`` (NULL first), then role and text. A
    turn counts under its first fault: ``blank`` without a visible character,
    ``duplicate`` if role and text came before, ``truncated`` if its last
    visible character is none of ``.!?``. ``illegal`` counts neighbours that
    can't follow each other, and ``gaps`` the missing numbers between the least
    and the greatest turn. Blank and duplicate turns are deleted; a truncated
    one that stays adds to the cost. ``repaired`` holds the turns after the
    edits in ``audit``.

    A NULL role or text counts as one space. A role that starts with none of
    s, u and a can't be kept. Rows without conv_id form one conversation, and
    other columns are ignored. A conversation ends up in one row, as its
    result does; its turns are ordered and compared by a sort that spills.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    last = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    marked = (
        rows.withColumns({
            "place": F.row_number().over(ordered), "pair": F.concat(F.lag(initial).over(ordered), initial),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)),
        })
        .withColumn("fault", fault)
        .withColumn("kind", F.concat(
            F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
            F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", "+").otherwise("=")))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "kind", "role", "text")))
    whole = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        in_order.alias("turns"),
    )
    source = lambda place, field: F.get("turns", place - 1)[field]
    repaired = F.transform(F.arrays_zip("fix.roles", "fix.places"), lambda t: F.struct(
        F.coalesce(t["roles"], source(t["places"], "role")).alias("role"),
        F.when(t["places"] == 0, "").otherwise(source(t["places"], "text")).alias("text")))
    return whole.withColumn("fix", _repairs(F.array_join("turns.kind", ""))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "fix.cost", "fix.audit", repaired.alias("repaired"))
