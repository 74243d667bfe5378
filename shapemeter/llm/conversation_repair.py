"""Find the cheapest edits that turn a conversation into alternating user and assistant turns.

A conversation may open with a system turn and then alternates, starting with
the user and ending with the assistant, or it has no turn at all. Turns are kept
for nothing, given another role (2), deleted (3) or inserted (2). Blank and
repeated turns have to go, and a kept turn that breaks off costs 1 more.

What the rest of a conversation costs depends only on which turn is due. Taken
relative to each other those costs are few, so what a whole block of turns does
to them is worked out once for every possible block. A conversation is read
block by block from its end; then its edits are traced from the start, with
each block opened up again.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapemeter.llm.columns import BLANKS, text_of

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
BLOCK = 3  # turns

# What has been written so far: nothing, or last a system, user or assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)
# A turn is written as the initial of its role, o for others; in capitals if it breaks
# off, - if it has to go, and a blank fills the last block.
_SYMBOLS = "suaoSUAO- "


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) of the ways past a turn, by the edits' initials."""
    if symbol == " ":
        return [("", 0, state)]
    ways = [("D", DELETE, state)]
    if symbol == "-":
        return ways
    broken = TRUNCATED if symbol.isupper() else 0
    role = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(symbol.lower())
    if role == _DUE[state] or (role == _SYSTEM and state == _NOTHING):
        ways.append(("K", KEEP + broken, role))
    return [*ways, ("R", REROLE + broken, _DUE[state])]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs when turns may also be inserted first."""
    costs = list(costs)
    costs[_USER] = min(costs[_USER], INSERT + costs[_ASSISTANT])
    return tuple(min(c, INSERT + costs[_USER]) if s != _USER else c for s, c in enumerate(costs))


class BlockTables:
    """For every block of turns and every set of relative costs after it, those before it."""

    def __init__(self, size: int = BLOCK):
        self.size = size
        # Nothing is left to do at the end of nothing, and after an assistant turn.
        end = _with_inserts([0, 99, 99, 0])
        self.costs, number, single = [end], {end: 0}, []
        for costs in self.costs:  # grows until no turn leads to new relative costs
            moves = []
            for symbol in _SYMBOLS:
                before = _with_inserts([min(cost + costs[then] for _, cost, then in _options(symbol, state))
                                        for state in range(4)])
                relative = tuple(c - min(before) for c in before)
                if relative not in number:
                    number[relative] = len(number)
                    self.costs.append(relative)
                moves.append((number[relative], min(before)))
            single.append(moves)
        self.single = np.array(single).transpose(1, 0, 2)  # symbol, costs after it -> costs before it, added
        self.blocks = {}
        for block in itertools.product(range(len(_SYMBOLS)), repeat=size):
            at, added = np.arange(len(self.costs)), 0
            for symbol in reversed(block):
                step = self.single[symbol][at]
                at, added = step[:, 0], added + step[:, 1]
            self.blocks["".join(_SYMBOLS[s] for s in block)] = at.tolist(), added.tolist()

    def repair(self, turns: str) -> tuple[int, str]:
        """(cost, edits) of the cheapest repair; of several, the first by the edits' initials."""
        blocks = [turns[i:i + self.size].ljust(self.size) for i in range(0, len(turns), self.size)]
        after, total = [0], 0
        for block in reversed(blocks):
            at, added = self.blocks[block]
            total += added[after[-1]]
            after.append(at[after[-1]])
        total += self.costs[after[-1]][_NOTHING]
        state, edits = _NOTHING, []
        for block, end in zip(blocks, reversed(after[:-1])):
            inside = [(end, 0)]  # the costs before each of the block's turns, from its last
            for symbol in reversed(block):
                inside.append(tuple(self.single[_SYMBOLS.index(symbol), inside[-1][0]]))
            for symbol, (here, added), (there, _) in zip(block, reversed(inside), reversed(inside[:-1])):
                state = self._pass(symbol, state, self.costs[here], self.costs[there], added, edits)
        while self.costs[0][state]:
            state = _DUE[state]
            edits.append("I")
        return int(total), "".join(edits)

    @staticmethod
    def _pass(symbol, state, here, there, added, edits) -> int:
        """Append the first of the cheapest edits up to and at one turn; returns the state after it."""
        while True:
            ways = [(edit, then) for edit, cost, then in _options(symbol, state)
                    if cost + there[then] == here[state] + added]
            if here[_DUE[state]] + INSERT == here[state]:
                ways.append(("I", None))
            edit, then = min(ways)
            edits.append(edit)
            if edit != "I":
                return then
            state = _DUE[state]


@functools.cache
def block_tables() -> BlockTables:
    return BlockTables()


def repaired_roles(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """(place of the original turn or None, new role or None to keep it) of every turn after ``edits``."""
    result, place, state = [], 0, _NOTHING
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        kept_system = edit == "K" and turns[place - 1] in "sS"
        state = _SYSTEM if kept_system else _DUE[state]
        role = None if edit == "K" else "user" if state == _USER else "assistant"
        result.append((None if edit == "I" else place, role))
    return result


_REPAIR = "cost long, audit string, repaired array<struct<place: int, role: string>>"


def _repair(turns: pd.Series) -> pd.DataFrame:
    found = [(t, *block_tables().repair(t)) for t in turns]
    return pd.DataFrame({"cost": [c for _, c, _ in found], "audit": [e for _, _, e in found],
                         "repaired": [[{"place": p, "role": r} for p, r in repaired_roles(t, e)]
                                      for t, _, e in found]})


def _identity(turns: DataFrame):
    """The digest of a turn's role and text."""
    role = text_of(turns, "role")
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text_of(turns, "text")))


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    Turns are ordered by ``turn``, null first. The columns: gaps, numbers missing
    between the first and last turn; blank, duplicate (role and text as in an
    earlier turn) and truncated (the last visible character isn't one of .!?),
    each turn under its first fault only; illegal, neighbours whose roles don't
    follow each other; cost; audit, the edits' initials (Keep, Rerole, Delete,
    Insert) in order; repaired, for every turn after the edits the place of the
    original one (null if inserted) and its new role (null if kept); digests of
    the turns by place.

    A null role or text counts as empty. Rows without a conv_id are left out.
    ``conversations`` (conv_id) adds those without a turn, which have no fault.
    Only digests and initials are gathered per conversation, never texts.
    """
    visible = F.rtrim(text_of(turns, "text"), F.lit(BLANKS))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _identity(turns).alias("digest"),
        F.left(text_of(turns, "role"), F.lit(1)).alias("initial"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("broken"))
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    same = Window.partitionBy("conv_id", "digest").orderBy("turn")
    rows = (rows.withColumn("seen", F.row_number().over(same) > 1)
            .withColumns({"place": F.row_number().over(order), "before": F.lag("initial").over(order),
                          "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(order))}))
    blank = F.col("blank")
    duplicate = ~blank & F.col("seen")
    truncated = ~blank & ~F.col("seen") & F.col("broken")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(blank | duplicate, "-").when(truncated, F.upper(role)).otherwise(role)
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & F.col("new_turn")),
                   F.lit(0)).alias("gaps"),
        F.count_if(blank).alias("blank"), F.count_if(duplicate).alias("duplicate"),
        F.count_if(truncated).alias("truncated"),
        F.count_if((F.col("place") > 1) & ~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"), "digest"))).alias("turns"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        found = every.join(found, "conv_id", "left")
    turns_of = F.coalesce(F.array_join("turns.symbol", ""), F.lit(""))
    return found.withColumn("repair", F.pandas_udf(_repair, _REPAIR)(turns_of)).select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c)
                     for c in ("gaps", "blank", "duplicate", "truncated", "illegal")],
        "repair.*", F.col("turns.digest").alias("digests"))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of the repaired conversations, numbered from 1.

    ``audits`` comes from ``audit_conversations`` over the same turns. Inserted turns have an empty text.
    """
    edits = audits.select("conv_id", "digests", F.posexplode("repaired").alias("at", "turn")).select(
        "conv_id", (F.col("at") + 1).alias("place"), F.col("turn.role").alias("new_role"),
        F.get("digests", F.col("turn.place") - 1).alias("digest"))
    # Repeated turns are deleted but for the first, so one text for each digest is enough.
    texts = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), _identity(turns).alias("digest"),
                     text_of(turns, "role").alias("role"), text_of(turns, "text").alias("text"))
             .dropDuplicates(["conv_id", "digest"]))
    return edits.join(texts, ["conv_id", "digest"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
