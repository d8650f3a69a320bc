"""Repairs the structure of chat conversations with the fewest and smallest edits.

A conversation should be an optional system turn, then user and assistant turns in alternation,
ending with the assistant.  Each turn is kept, given another role or deleted, and empty turns are
inserted where one is missing.  Of all cheapest repairs the one whose edits come first in the
alphabet is taken.

The search goes through the turns once and keeps the best edits for each role that may come next.
Edits are nodes linked to their predecessors, so the alternatives share their past.  Two
alternatives of equal cost are compared by searching the end of their common prefix: every node
knows one far ancestor, spaced so that the search halves the distance each time, and a rolling
hash of its edits.

A conversation may hold a large part of all turns.  Its turns are therefore sorted by Spark and
read in order, first without their texts to find the edits, then again to apply them: memory
holds a few numbers per turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What a repaired conversation ends with so far: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# No continuation is cheaper by more than this from one of them than from another.
SWITCH_COST = 7

WHITESPACE = " \t\n\x0b\x0c\r"
BATCH_BYTES = 1 << 22


def following(last: int) -> int:
    """The role that must come next, unless a system turn opens the conversation."""
    return ASSISTANT if last == USER else USER


def may_follow(role: int | None, last: int) -> bool:
    return role == following(last) or (role == SYSTEM and last == NOTHING)


class EditTrail:
    """Edit sequences that share their prefixes; node 0 is the empty one."""

    def __init__(self, base: int = 1_000_003, modulus: int = (1 << 61) - 1):
        self.base, self.modulus = base, modulus
        self.edit, self.parent, self.far, self.depth, self.hash = [""], [0], [0], [0], [0]

    def add(self, node: int, edit: str) -> int:
        far = self.far[node]
        # Far ancestors are spaced as the digits of a skew-binary number: two equal jumps make a longer one.
        joined = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
        self.far.append(self.far[far] if joined and node else node)
        self.edit.append(edit)
        self.parent.append(node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.base + ord(edit)) % self.modulus)
        return len(self.edit) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of equal depth stand for equal edits; equal hashes are verified."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in the alphabet."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        while not self.same(self.parent[x], self.parent[y]):
            step = self.parent if self.same(self.far[x], self.far[y]) else self.far
            x, y = step[x], step[y]
        return self.edit[x] < self.edit[y]

    def edits(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.edit[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Repair:
    """The cheapest edits of one conversation, found turn by turn."""

    def __init__(self, trail: EditTrail | None = None):
        self.trail = trail or EditTrail()
        self.best = self.with_inserts({NOTHING: (0, 0)})

    def offer(self, best: dict, last: int, cost: int, node: int, edit: str) -> None:
        """Take the edits of ``node`` and ``edit`` for ``last`` if they are better than what is known."""
        known = best.get(last)
        if known and known[0] < cost:
            return
        added = self.trail.add(node, edit)
        if not known or cost < known[0] or self.trail.before(added, known[1]):
            best[last] = cost, added

    def with_inserts(self, best: dict) -> dict:
        for role in (USER, ASSISTANT):
            for last, (cost, node) in list(best.items()):
                if following(last) == role:
                    self.offer(best, role, cost + COSTS[INSERT], node, INSERT)
        least = min(cost for cost, _ in best.values())
        return {last: found for last, found in best.items() if found[0] <= least + SWITCH_COST}

    def turn(self, role: int | None, fault: str | None) -> None:
        best: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for last, (cost, node) in self.best.items():
            self.offer(best, last, cost + COSTS[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            if may_follow(role, last):
                self.offer(best, role, cost + COSTS[KEEP] + extra, node, KEEP)
            self.offer(best, following(last), cost + COSTS[REROLE] + extra, node, REROLE)
        self.best = self.with_inserts(best)

    def edits(self) -> str:
        """The edits' initials; the repaired conversation is empty or ends with the assistant."""
        ends = [self.best[last] for last in (NOTHING, ASSISTANT) if last in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and self.trail.before(other, node)):
                cost, node = other_cost, other
        return self.trail.edits(node)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, each conversation in one partition: first all without text, then all with it.

    ``fault`` is the first that holds of blank (no character but white space), duplicate (role and
    text occur earlier) and truncated (not ending in ``.``, ``!`` or ``?``).  The windows and the
    last sort use the partitions of the one shuffle and spill to disk.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    end = F.rtrim("text", F.lit(WHITESPACE))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (
        F.when(F.coalesce(end, F.lit("")) == "", "blank")
        .when(repeat, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    placed = rows.withColumn("fault", fault).withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    twice = placed.withColumn("apply", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.withColumn("text", F.when(F.col("apply"), F.col("text"))).sortWithinPartitions("conv_id", "apply", "place")


class AppliedEdits:
    """Walks through the turns of a conversation again and applies the edits found."""

    def __init__(self, edits: str):
        self.edits, self.step, self.last = edits, 0, NOTHING

    def inserted(self) -> Iterator[dict]:
        while self.edits[self.step : self.step + 1] == INSERT:
            self.last = following(self.last)
            self.step += 1
            yield {"step": self.step, "edit": INSERT, "role": ROLES[self.last], "text": ""}

    def apply(self, turn: dict) -> dict:
        edit = self.edits[self.step]
        self.step += 1
        role = turn["role"]
        if edit == REROLE:
            self.last = following(self.last)
            role = ROLES[self.last]
        elif edit == KEEP:
            self.last = INITIALS[role[0]]
        return {"step": self.step, "edit": edit, "fault": turn["fault"], "turn": turn["turn"], "old_role": turn["role"], "role": role, "text": turn["text"]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id``, ``step``, ``edit`` (K, R, D or I), ``fault``,
    ``turn``, ``old_role``, ``role`` and ``text``.

    Rows with an ``edit`` other than D are the repaired conversation, in order of ``step``.  Turns
    are taken by ``turn``, nulls first, ties by role and text.  Blank turns and repeated ones are
    always deleted; a null text is blank, and a turn whose role starts with none of the initials
    s, u and a cannot be kept as it is.  A null ``conv_id`` is a conversation like any other.
    Other columns are not read.  The rows of a conversation leave in order, in one partition.
    """
    rows = ordered_turns(turns)
    id_field = rows.schema["conv_id"]
    out = pa.schema(
        [("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64())]
        + [("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())]
    )

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, search, applied = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if search is None or row["conv_id"] != conversation or (applied and not row["apply"]):
                    if applied:
                        yield from ((conversation, edit) for edit in applied.inserted())
                    conversation, search, applied = row["conv_id"], Repair(), None
                if not row["apply"]:
                    search.turn(INITIALS.get((row["role"] or "")[:1]), row["fault"])
                    continue
                applied = applied or AppliedEdits(search.edits())
                yield from ((conversation, edit) for edit in applied.inserted())
                yield conversation, applied.apply(row)
        if applied:
            yield from ((conversation, edit) for edit in applied.inserted())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, ids, edits, size = None, [], [], 0

        def batch_of():
            columns = pa.Table.from_pylist(edits, schema=out).combine_chunks().to_batches()[0].columns
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], ["conv_id", *out.names])

        def typed():
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("conv_id").type
                yield batch

        for conversation, edit in repaired(typed()):
            ids.append(conversation)
            edits.append(edit)
            size += 100 + len(edit["text"] or "")
            if size > BATCH_BYTES:
                yield batch_of()
                ids, edits, size = [], [], 0
        if ids:
            yield batch_of()

    schema = "step long, edit string, fault string, turn long, old_role string, role string, text string"
    return rows.mapInArrow(run, f"conv_id {id_field.dataType.simpleString()}, {schema}")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow
    each other, ``repaired_sha256`` is over the repaired ``role:text`` lines.
    """
    edits = repair_conversations(turns)
    id_type = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if summary is None or row["step"] == 1:  # conversations follow each other
                    done += [summary] if summary else []
                    summary = Summary(row["conv_id"])
                summary.add(row)
            if done:
                yield report_batch(done, batch.schema.field("conv_id").type, counts)
        if summary:
            yield report_batch([summary], batch.schema.field("conv_id").type, counts)

    return edits.mapInArrow(run, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


class Summary:
    """Running counts over the edits of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.edits: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0

    def add(self, row: dict) -> None:
        edit, fault, turn = row["edit"], row["fault"], row["turn"]
        self.edits.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            if fault:
                setattr(self, fault, getattr(self, fault) + 1)
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            role = (row["old_role"] or " ")[:1]
            self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
            self.role = role
        if edit != DELETE:
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.digest.update(f"{'' if self.empty else chr(10)}{row['role']}:{row['text']}".encode("utf-8", "replace"))
            self.empty = False


def report_batch(done: list[Summary], id_type: pa.DataType, counts: list[str]) -> pa.RecordBatch:
    columns = [pa.array([s.conv_id for s in done], id_type)]
    columns += [pa.array([getattr(s, name) for s in done], pa.int64()) for name in counts]
    columns += [pa.array(["".join(s.edits) for s in done]), pa.array([s.digest.hexdigest() for s in done])]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *counts, "audit", "repaired_sha256"])
