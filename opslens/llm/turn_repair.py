"""Repairs the turn structure of conversations by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in alternation, the assistant last; an
empty one is sound too.  Blank turns and turns that repeat an earlier one have to go.  The others are kept, given
another role or deleted, and empty turns may be inserted.

The cheapest way from each row to the end of its conversation is worked out backwards, as a cost for each of four states.
These costs are stored only at every so many rows, about the square root of the conversation's length.  Walking forward,
the costs of one stretch after the other are worked out again, and of all cheapest edits the first in ASCII order is taken.
Only one character per row is held for this; texts pass by one batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import by_bytes, stored

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs. A turn that ends in mid-sentence adds 1 unless it is deleted.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Rows whose signs are put together in one group before those of the whole conversation are.
SIGNS_AT_ONCE = 1 << 16

# States: nothing yet, after the system turn, after a user's, after an assistant's.
_WANTED = ("user", "user", "assistant", "user")
_AFTER_WANTED = (2, 2, 3, 2)
_AFTER_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
#: From each state to a sound end without further rows.
_END = (0, 4, 2, 0)


def _options(sign: str, state: int, after: tuple) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row, in ASCII order: edit, cost to the end, next state.

    ``sign`` is the row's role (s, u, a or o for others), in upper case if it ends in mid-sentence, or x if it has to go.
    """
    yield DELETE, COSTS[DELETE] + after[state], state
    if sign != "x":
        cut_off, kept = int(sign.isupper()), _AFTER_KEPT[sign.lower()][state]
        if kept is not None:
            yield KEEP, COSTS[KEEP] + cut_off + after[kept], kept
        yield REROLE, COSTS[REROLE] + cut_off + after[_AFTER_WANTED[state]], _AFTER_WANTED[state]


@lru_cache(maxsize=4096)
def _before(sign: str, after: tuple) -> tuple:
    """The costs from before a row, given those from after it."""
    costs = [min(cost for _, cost, _ in _options(sign, state, after)) for state in range(4)]
    for _ in range(3):  # turns inserted before the row; more than three in a row never pay
        costs = [min(cost, COSTS[INSERT] + costs[then]) for cost, then in zip(costs, _AFTER_WANTED)]
    return tuple(costs)


def _level(costs: tuple) -> tuple:
    """Only differences between states decide, so the least cost is taken off each time."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(signs: str) -> Iterator[tuple[str, str | None]]:
    """The edits of a conversation in order, each with the role it writes; see :func:`_options` for the signs."""
    stretch = max(1, isqrt(len(signs)))
    starts = range(0, len(signs), stretch)
    checkpoints, costs = [], _END
    for start in reversed(starts):
        checkpoints.append(costs)
        for sign in reversed(signs[start:start + stretch]):
            costs = _level(_before(sign, costs))
    state = 0
    for start in starts:
        part = signs[start:start + stretch]
        afters = [checkpoints.pop()]
        for sign in reversed(part[1:]):
            afters.append(_level(_before(sign, afters[-1])))
        for sign in part:
            after = afters.pop()
            here = _before(sign, after)
            while True:
                edits = {edit: then for edit, cost, then in _options(sign, state, after) if cost == here[state]}
                inserted = COSTS[INSERT] + here[_AFTER_WANTED[state]] == here[state]
                edit = min([*edits, INSERT] if inserted else edits)
                role = _WANTED[state] if edit in (REROLE, INSERT) else None
                state = _AFTER_WANTED[state] if edit == INSERT else edits[edit]
                yield edit, role
                if edit != INSERT:
                    break
    while _END[state]:
        yield INSERT, _WANTED[state]
        state = _AFTER_WANTED[state]


def _sign(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    return F.when(fault.isin("blank", "duplicate"), F.lit("x")).when(fault == "truncated", F.upper(initial)).otherwise(initial)


def find_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Numbers the rows of each conversation (``place`` from 1) and names each row's first ``fault``.

    ``blank``: no text but white space; ``duplicate``: an earlier row has the same role and text; ``truncated``: the text
    does not end in a full stop, an exclamation or a question mark.  Others have null.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv").orderBy("turn", "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place")) > 1
    solid = F.rtrim("text", F.lit(BLANKS))
    return placed.withColumn("again", again).select(
        "conv", "place", "turn", "role", "text",
        F.when(solid == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))


def _apply_edits(batches):
    """Rows come conversation by conversation; place 0 has the signs of all its rows."""
    edits, conv, names = iter(()), None, ["conv", "edit", "turn", "old_role", "role", "text", "fault"]

    def inserted(role):
        return conv, INSERT, None, None, role, "", None

    for batch in by_bytes(batches):
        types = dict(zip(batch.schema.names, batch.schema.types))
        types = [types["conv"], pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
        out = []
        for next_conv, place, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                out += [inserted(new) for _, new in edits]
                edits, conv = cheapest_edits(text), next_conv
                continue
            for edit, new in edits:
                if edit != INSERT:
                    break
                out.append(inserted(new))
            out.append((conv, edit, turn, role, None if edit == DELETE else new or role, text, fault))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    out = [inserted(new) for _, new in edits]
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation sound, and the turns that they leave.

    Returns a row per edit: the conversation, ``edit`` (K keep, R change the role, D delete, I insert), ``turn``,
    ``old_role`` and ``role`` before and after it, ``text`` and ``fault`` (see :func:`find_faults`).  Inserted rows have
    no turn and no old role, deleted ones no role.  Rows of a conversation follow each other in order within a partition.

    Rows are ordered by turn number, null first, and those with the same number by role and text.  A null role or text
    counts as empty.  Rows with a null conversation id form one conversation.  An empty table gives none.
    """
    rows = stored(find_faults(turns, conv_col, turn_col, role_col, text_col), "turn_faults")

    def joined(group, order, text):
        in_order = F.sort_array(F.collect_list(F.struct(order, text)))
        return group.agg(F.array_join(F.transform(in_order, lambda s: s[text]), "").alias("text"))

    signs = rows.select("conv", "place", F.floor(F.col("place") / SIGNS_AT_ONCE).alias("part"), _sign(F.col("role"), F.col("fault")).alias("sign"))
    signs = joined(joined(signs.groupBy("conv", "part"), "place", "sign").groupBy("conv"), "part", "text")
    heads = signs.select("conv", F.lit(0).alias("place"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), "text",
                         F.lit(None).cast("string").alias("fault"))
    in_order = heads.unionByName(rows).select("conv", "place", "turn", "role", "text", "fault").repartition("conv").sortWithinPartitions("conv", "place")
    schema = T.StructType([T.StructField("conv", rows.schema["conv"].dataType), T.StructField("edit", T.StringType()), T.StructField("turn", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("old_role", "role", "text", "fault"))])
    return in_order.mapInArrow(_apply_edits, schema).withColumnRenamed("conv", conv_col)


class _Summary:
    """What one conversation's edits come to, taken up row by row."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first_turn = self.last_turn = self.last_role = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.repaired = [], None

    def add(self, edit, turn, old_role, role, text, fault):
        self.audit.append(edit)
        self.cost += COSTS[edit] + (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.last_role is not None:
                self.illegal += self.last_role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.last_role = old_role
            if turn is not None and turn != self.last_turn:
                self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
                self.turns += 1
        if edit != DELETE:
            if self.repaired:
                self.repaired.update(b"\n")
            self.repaired = self.repaired or hashlib.sha256()
            self.repaired.update(f"{role}:{text}".encode())

    def row(self):
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        digest = (self.repaired or hashlib.sha256()).hexdigest()
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair_turns` returns; call it on that result itself, which is in order.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the
    faults, ``illegal`` neighbouring rows whose roles may not follow each other.  ``cost`` is that of all edits, ``audit``
    their letters, and ``repaired_sha256`` a digest of the repaired turns as ``role:text`` lines.
    """
    conv_field = repaired.schema.fields[0]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([conv_field, *(T.StructField(c, T.LongType()) for c in numbers),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarise(batches):
        conv, summary, kind = None, None, None

        def batch_of(rows):
            types = [kind, *[pa.int64()] * len(numbers), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        for batch in by_bytes(batches):
            kind, done = batch.schema.types[0], []
            for next_conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or next_conv != conv:
                    if summary:
                        done.append((conv, *summary.row()))
                    conv, summary = next_conv, _Summary()
                summary.add(*row)
            if done:
                yield batch_of(done)
        if summary:
            yield batch_of([(conv, *summary.row())])

    return repaired.mapInArrow(summarise, schema)
