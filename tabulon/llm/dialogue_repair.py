"""Repair of dialogues whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound dialogue is an optional system turn and then pairs of a user's and an
assistant's turn: its role initials read `(s?(ua)+)?`. Each damaged dialogue is
aligned with that pattern at every length (Wagner-Fischer), at the least cost of
keeping, deleting, inserting turns and changing their role. All lengths end in the
same letters, so one table of costs, filled from the end, holds the alignments
with all of them. It is only filled in a band around the diagonal that a repair no
dearer than an easily found one can reach (Ukkonen). Of the cheapest repairs, the
one whose list of edits comes first in ASCII order is taken.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEVER = 1 << 40
SPACES = r"\x20\x09-\x0D"
REPAIR_TYPE = "cost long, audit string, source array<int>, role array<string>"


class Alignment:
    """Costs of turning the last turns of a dialogue into the last letters of the pattern.

    A turn is its role's initial, in upper case if its text is cut off, or `x` if it
    has to go. The letter that `r` others and itself remain from is `u` if r is even.
    Only every so many rows of the table are kept; the others are worked out again
    when they are read.
    """

    def __init__(self, turns: str):
        self.turns = turns
        left = np.cumsum([0] + [t != "x" for t in reversed(turns)])[::-1]
        spare = easy_cost(turns) - DELETE * (len(turns) - int(left[0]))
        self.low = np.maximum(left - spare // DELETE, 0)
        self.high = left + spare // INSERT
        self.every = math.isqrt(len(turns)) + 1
        self.kept = {len(turns): np.arange(self.high[-1] + 1, dtype=np.int64) * INSERT}
        self.block: dict[int, np.ndarray] = {}
        self.opening = [NEVER] * (len(turns) + 1)  # least cost with a system turn still to come
        row = self.kept[len(turns)]
        for i in reversed(range(len(turns))):
            if turns[i] in "sS":
                pairs = self.costs(row, i + 1, np.arange(2, self.high[i + 1] + 1, 2))
                self.opening[i] = int(pairs.min(initial=NEVER)) + self.cut(i)
            self.opening[i] = min(self.opening[i], self.opening[i + 1] + DELETE)
            row = self.row_before(row, i)
            if i % self.every == 0:
                self.kept[i] = row

    def cut(self, i: int) -> int:
        return CUT_OFF if self.turns[i].isupper() else 0

    def costs(self, row: np.ndarray, i: int, r: np.ndarray) -> np.ndarray:
        """Costs for r letters in the row of turn i; those outside the band can't be in a cheapest repair."""
        at = r - self.low[i]
        inside = (at >= 0) & (at < len(row))
        return np.where(inside, row[np.where(inside, at, 0)], NEVER)

    def matched(self, after: np.ndarray, i: int, r: np.ndarray) -> np.ndarray:
        """Costs for r letters if turn i becomes the first of them."""
        if self.turns[i] == "x":
            return np.full(len(r), NEVER)
        same = self.turns[i].lower() == np.where(r % 2, "a", "u")
        return self.costs(after, i + 1, r - 1) + np.where(same, 0, RETYPE) + self.cut(i)

    def row_before(self, after: np.ndarray, i: int) -> np.ndarray:
        r = np.arange(self.low[i], self.high[i] + 1)
        row = np.minimum(self.costs(after, i + 1, r) + DELETE, self.matched(after, i, r))
        return np.minimum.accumulate(row - INSERT * r) + INSERT * r

    def row(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        if i not in self.block:
            start = i // self.every * self.every
            end = min(start + self.every, len(self.turns))
            self.block, row = {}, self.kept[end]
            for j in reversed(range(start + 1, end)):
                row = self.block[j] = self.row_before(row, j)
        return self.block[i]

    def cheapest(self) -> tuple[int, str]:
        """Least cost over all lengths, and the first list of edits in ASCII order that has it."""
        evens = np.arange(0, self.high[0] + 1, 2)
        totals = self.costs(self.row(0), 0, evens)
        best = min(int(totals.min()), self.opening[0])
        ends, opening, edits, i = evens[totals == best], self.opening[0] == best, [], 0
        left = best  # all repairs still followed have made the same edits and have as much to pay
        while i < len(self.turns) or not (ends == 0).any():
            here, after = self.row(i), self.row(i + 1) if i < len(self.turns) else None
            if after is not None:
                gone = ends[self.costs(after, i + 1, ends) + DELETE == left]
                still = opening and self.opening[i + 1] + DELETE == left
                if len(gone) or still:
                    ends, opening, left, i = gone, still, left - DELETE, i + 1
                    edits.append("D")
                    continue
            more = ends[(ends > 0) & (self.costs(here, i, ends - 1) + INSERT == left)]
            if len(more):
                ends, opening, left = more - 1, False, left - INSERT
                edits.append("I")
                continue
            fits = ends[(ends > 0) & (self.matched(after, i, ends) == left)]
            same = fits[self.turns[i].lower() == np.where(fits % 2, "a", "u")] - 1
            if opening and self.turns[i] in "sS":
                pairs = np.arange(2, self.high[i + 1] + 1, 2)
                same = np.union1d(same, pairs[self.costs(after, i + 1, pairs) + self.cut(i) == left])
            left -= self.cut(i)
            if len(same):
                ends = same
                edits.append("K")
            else:
                ends, left = fits - 1, left - RETYPE
                edits.append("R")
            opening, i = False, i + 1
        return best, "".join(edits)


def easy_cost(turns: str) -> int:
    """Cost of a simple repair: whole turns stay and alternate, all others go."""
    whole = [t for t in turns if t in "suao"]
    start = 1 if whole[:1] == ["s"] and len(whole) > 2 else 0
    pairs = whole[start : start + (len(whole) - start) // 2 * 2]
    return DELETE * (len(turns) - start - len(pairs)) + RETYPE * sum(t != "ua"[i % 2] for i, t in enumerate(pairs))


def repair(turns: str) -> tuple[int, str, list[int | None], list[str | None]]:
    """Cost, edits, and for each turn of the repaired dialogue its source and its role if that is new."""
    cost, audit = Alignment(turns).cheapest()
    length, source, roles, i = len(audit) - audit.count("D"), [], [], 0
    for edit in audit:
        if edit != "D":
            source.append(None if edit == "I" else i)
            roles.append(None if edit == "K" else "user" if (length - len(roles)) % 2 == 0 else "assistant")
        i += edit != "I"
    return cost, audit, source, roles


#: Short dialogues are mostly alike; long ones would only fill the memory.
remembered = functools.lru_cache(maxsize=20_000)(repair)
SHORT = 64


def repair_all(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([remembered(t) if len(t) <= SHORT else repair(t) for t in turns], columns=["cost", "audit", "source", "role"])


def repair_dialogues(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation.

    Columns: conv_id; gaps, the turn numbers missing between the least and the
    greatest; the turns that are blank, duplicate (role and text occurred before) or
    truncated (no closing `.`, `!` or `?`), each counted by the first of these; illegal,
    the neighbours whose roles can't follow each other; cost; audit, the initials of
    the edits Keep, Rerole, Delete and Insert; and repaired, the sound dialogue as
    role and text.

    Turns are ordered by number, without one first, then by role and text. A missing
    text is blank, a missing role fits nowhere, and turns without a conversation form
    one of their own. A dialogue is held as one row, however long. Other columns are
    left out.
    """
    own = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    fault = (
        F.when(~F.coalesce(F.col("text"), F.lit("")).rlike(f"[^{SPACES}]"), "blank")
        .when(F.row_number().over(before) > 1, "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{SPACES}]*\\z"), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    judged = own.repartition("conv_id").withColumn("fault", fault).withColumn("code", code).withColumn("initial", known)
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "code", "initial")))
    dialogues = judged.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], said.alias("said")
    )
    numbers = F.array_distinct(F.filter("said.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    initials = F.col("said.initial")
    follow = F.zip_with(initials, F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(follow, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    repaired = F.zip_with("repair.source", "repair.role", lambda i, new: F.struct(
        F.coalesce(new, F.get("said", i)["role"]).alias("role"), F.coalesce(F.get("said", i)["text"], F.lit("")).alias("text")
    ))
    return dialogues.withColumn("repair", F.pandas_udf(repair_all, REPAIR_TYPE)(F.array_join("said.code", ""))).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", illegal.alias("illegal"), "repair.cost", "repair.audit", repaired.alias("repaired")
    )
