"""Finding faults in conversations and repairing them with the cheapest edits.

A repaired conversation is an optional system turn and then one or more pairs of a user and an assistant
turn, or it is empty.  Turns may be kept, deleted or given another role, and empty turns may
be inserted.  A Viterbi search reads the turns in order and keeps the best edits for each
way to go on (a survivor).  As soon as all survivors began with the same edits, those are final
and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import saved

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

EDITS = "conv_id long, step long, edit string, place long, new_role string"

# What a repaired conversation may say next, by what it said last: nothing, or a role's initial.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}


def _inserted(state: str) -> list[tuple[str, int, str]]:
    """States that up to two inserted turns lead to, with cost and edits; more are never of use."""
    ways = [(state, 0, "")]
    for n in (1, 2):
        state = next(role for role in _NEXT[state] if role in _ROLES)
        ways.append((state, n * INSERT_COST, n * INSERT))
    return ways


@cache
def _ways(state: str, initial: str, fault: str | None) -> list[tuple[str, int, str]]:
    """The best way from a state over one turn to each state: state, cost and edits."""
    best: dict[str, tuple[int, str]] = {}
    for before, cost, edits in _inserted(state):
        found = [(before, cost + DELETE_COST, edits + DELETE)]
        if fault not in (BLANK, DUPLICATE):
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            for role in _NEXT[before]:
                if role == initial:
                    found.append((role, cost, edits + KEEP))
                elif role in _ROLES:
                    found.append((role, cost + REROLE_COST, edits + REROLE))
        for after, total, letters in found:
            best[after] = min(best.get(after, (total, letters)), (total, letters))
    return [(after, *way) for after, way in best.items()]


class _Node:
    """The edits up to and with one turn, linked to those before it and after it."""

    __slots__ = ("before", "after", "place", "edits", "state")

    def __init__(self, before: _Node | None, place: int, edits: str, state: str):
        self.before, self.place, self.edits, self.state = before, place, edits, state
        self.after: list[_Node] = []


class Repairer:
    """The survivors of one conversation, fed turn by turn; `final` edits come out in order."""

    def __init__(self):
        self.root = _Node(None, 0, "", "")
        # a survivor by its state: cost, rank of its edits in ASCII order, last node
        self.survivors = {"": (0, 0, self.root)}

    def add(self, place: int, initial: str, fault: str | None) -> list[_Node]:
        """Read one turn; returns the nodes that became final.

        Ties go to the edits that are least in ASCII order.  Survivors differ in their edits,
        so their ranks settle a tie just as comparing all their unresolved edits would.
        """
        best: dict[str, tuple[int, int, str, _Node]] = {}
        for state, (cost, rank, node) in self.survivors.items():
            for after, more, edits in _ways(state, initial, fault):
                way = (cost + more, rank, edits)
                if after not in best or way < best[after][:3]:
                    best[after] = (*way, node)
        # After a user or assistant turn, deleting one or two turns or inserting one does for whatever
        # follows another survivor, so one that costs more than that can no longer win.
        most = min((best[state][0] for state in _ROLES if state in best), default=float("inf")) + INSERT_COST
        order = sorted((state for state in best if best[state][0] <= most), key=lambda state: best[state][1:3])
        old = [node for _, _, node in self.survivors.values()]
        self.survivors = {}
        for rank, state in enumerate(order):
            cost, _, edits, node = best[state]
            node.after.append(_Node(node, place, edits, state))
            self.survivors[state] = cost, rank, node.after[-1]
        for node in old:
            self._release(node)
        return self._settled()

    def _release(self, node: _Node) -> None:
        """Forget edits that no survivor goes back to."""
        while not node.after and node is not self.root:
            node.before.after.remove(node)
            node = node.before

    def _settled(self) -> list[_Node]:
        """Take the edits that all survivors share off the tree."""
        final = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            final.append(self.root)
        return final

    def finish(self) -> list[_Node]:
        """The remaining edits of the cheapest repair, with turns inserted at the end."""
        ends = [(cost + more, rank, edits, node, after) for state, (cost, rank, node) in self.survivors.items()
                for after, more, edits in _inserted(state) if after in ("", "a")]
        _, _, edits, node, state = min(ends, key=lambda end: end[:3])
        final = [_Node(None, 0, edits, state)] if edits else []
        while node is not self.root:
            final.append(node)
            node = node.before
        return final[::-1]


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come in order."""
    rows: list[tuple] = []
    current, conv_id, state, step = None, None, "", 0

    def put(nodes: list[_Node]) -> None:
        nonlocal state, step
        for node in nodes:
            for edit in node.edits:
                step += 1
                role = None
                if edit in (INSERT, REROLE):
                    state = next(r for r in _NEXT[state] if r in _ROLES)
                    role = _ROLES[state]
                rows.append((conv_id, step, edit, None if edit == INSERT else node.place, role))
            state = node.state

    def out() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        rows.clear()
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=[f.split()[0] for f in EDITS.split(", ")])

    for batch in batches:
        for conv, place, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "initial", "fault"))):
            if current is None or conv != conv_id:
                if current:
                    put(current.finish())
                current, conv_id, state, step = Repairer(), conv, "", 0
            put(current.add(place, initial, fault))
        yield out()
    if current:
        put(current.finish())
        yield out()


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each, if any.

    Returns `conv_id`, `place` (from 1), `turn`, `role`, `text`, `fault` and `previous`, the role
    before.  Turns are ordered by `turn`, null first, then by role and text.  A null role or text
    is empty.  A fault is `blank` (nothing but white space), `duplicate` (role and text said
    earlier) or `truncated` (no `.`, `!` or `?` at the end).
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.select("*", F.row_number().over(ordered).cast("long").alias("place"), F.lag("role").over(ordered).alias("previous"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = F.when(end == "", BLANK).when(F.col("copy"), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    return placed.withColumn("copy", copy).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), "previous")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: `conv_id`, `step`, `edit`, `place` and `new_role`.

    `edit` is K (keep), R (give `new_role`), D (delete) or I (insert an empty turn of `new_role`).
    Blank and duplicate turns are always deleted.  Only places, initials and faults travel, not texts.
    """
    turns = faults.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_edit_batches, EDITS)


def apply_repairs(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit with the turn that it leaves: `role` and `text` as repaired, null if deleted."""
    turns = faults.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), F.col("role").alias("_role"),
                          F.col("text").alias("_text"), "fault")
    joined = edits.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    stays = F.col("edit") != DELETE
    return joined.select("conv_id", "step", "edit", "place", "fault", F.when(stays, F.coalesce("new_role", "_role")).alias("role"),
                         F.when(stays, F.coalesce("_text", F.lit(""))).alias("text"))


def _cost() -> Column:
    base = F.when(F.col("edit") == REROLE, REROLE_COST).when(F.col("edit") == DELETE, DELETE_COST).when(
        F.col("edit") == INSERT, INSERT_COST).otherwise(0)
    cut = F.coalesce((F.col("fault") == TRUNCATED) & (F.col("edit") != DELETE), F.lit(False))
    return base + F.when(cut, TRUNCATED_COST).otherwise(0)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits and the digest of each conversation, whose rows come in order."""
    conv_id, letters, digest, lines, begun = None, [], None, 0, False

    def out(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                          names=["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        done = []
        for conv, edit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text"))):
            if not begun or conv != conv_id:
                if begun:
                    done.append((conv_id, "".join(letters), digest.hexdigest()))
                conv_id, letters, digest, lines, begun = conv, [], hashlib.sha256(), 0, True
            letters.append(edit)
            if edit != DELETE:
                digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
                lines += 1
        yield out(done)
    if begun:
        yield out([(conv_id, "".join(letters), digest.hexdigest())])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair cost, edits and digest of the repaired text, one row per `conv_id` of `conversations`.

    `gaps` counts missing turn numbers, `illegal` the neighbours whose roles may not follow each
    other.  Conversations without turns have no faults, no edits and the digest of nothing.
    Repeated turns are faults; extra columns are not read; empty tables give an empty result.
    """
    faults = saved(find_faults(turns), "turn-faults")
    edits = saved(apply_repairs(faults, plan_repairs(faults)), "repairs")
    pair = F.concat(F.substring("previous", 1, 1), F.substring("role", 1, 1))
    counted = faults.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if(F.col("previous").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"))
    costs = edits.groupBy(F.col("conv_id").alias("_cost_conv")).agg(F.sum(_cost()).alias("cost"))
    digests = (edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "step").mapInArrow(_digest_batches, "_digest_conv long, audit string, repaired_sha256 string"))
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    joined = (ids.join(counted, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
              .join(costs, F.col("conv_id").eqNullSafe(F.col("_cost_conv")), "left")
              .join(digests, F.col("conv_id").eqNullSafe(F.col("_digest_conv")), "left"))
    numbers = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    return joined.select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
