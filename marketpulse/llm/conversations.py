"""Repair of conversations whose turns are blank, repeated, cut short or by the wrong speaker.

A repaired conversation may open with a system turn and goes on in pairs of a user and
an assistant turn. Turns are kept, given to the other speaker, deleted or inserted, as
cheaply as possible.

What an edit costs depends only on each turn's sign, its speaker and fault. Conversations
therefore share the plan of their last turns: read from the end, their signs form an
automaton (DAWG) in which equal endings are one node. For each node and state of the
grammar, the cheapest way to the end is worked out once, for all conversations with that ending.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpulse.llm.tables import checkpointed, values

VISIBLE = r"[^\x20\x09-\x0D]"
TURNS_A_PART = 65_536  # signs gathered at once

# Costs of the edits: keep, give to the other speaker, delete, insert.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3  # for each one that isn't deleted
# States of the grammar, by the turn before, and the speaker that must follow. At START a system turn may follow too.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
# A turn's sign: the initial of its role, upper case if the text is cut short; D if it has to be deleted.
MUST_DELETE = "D"
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def cheapest(options: list[dict[str, tuple[int, int]]]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Each state's cost and first edit, from its ``options``: edit to cost and the state after. An insertion leads to another state here.

    Of equally cheap ways the one whose edits come first in the alphabet counts, which the
    first edit decides: an edit leads to one state only.
    """
    best = [min((cost, edit, after) for edit, (cost, after) in state.items()) if state else (10 ** 9, "", 0) for state in options]
    for _ in best:  # insertions follow each other at most that often
        best = [min(way, (COSTS["I"] + best[NEXT[state]][0], "I", NEXT[state])) for state, way in enumerate(best)]
    return tuple(way[0] for way in best), tuple(way[1:] for way in best)


@cache
def end() -> tuple:
    """The node behind the last turn: a conversation ends before its first turn or after an assistant turn."""
    return cheapest([{"": (0, START)}, {}, {}, {"": (0, ASSISTANT)}])


@cache
def node(sign: str, costs: tuple[int, ...]) -> tuple:
    """The node of a turn before one with the given costs. Costs are kept relative to the least, so equal nodes are stored once."""
    least = min(costs)
    options = []
    for state in range(4):
        ways = {"D": (COSTS["D"] + costs[state] - least, state)}
        if sign != MUST_DELETE:
            extra = TRUNCATED if sign.isupper() else 0
            role, wanted = ROLES.get(sign.lower()), NEXT[state]
            if role == wanted or (role == SYSTEM and state == START):
                ways["K"] = (extra + costs[role] - least, role)
            ways["R"] = (COSTS["R"] + extra + costs[wanted] - least, wanted)
        options.append(ways)
    return cheapest(options)


def audits(endings: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and cheapest edits of each conversation, given as its signs from the last to the first.

    Sorted input shares the most: the nodes of the ending that a conversation has in
    common with the one before are still there.
    """
    before, nodes = "", [end()]
    for signs in endings:
        del nodes[len(os.path.commonprefix([before, signs])) + 1:]
        for sign in signs[len(nodes) - 1:]:
            nodes.append(node(sign, nodes[-1][0]))
        before, state, cost, edits, at = signs, START, 0, [], len(signs)
        while at or state not in (START, ASSISTANT):
            edit, state = nodes[at][1][state]
            edits.append(edit)
            cost += COSTS[edit]
            if edit != "I":
                at -= 1
                cost += TRUNCATED if edit != "D" and signs[at].isupper() else 0
        yield cost, "".join(edits)


def find_faults(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row ``conversation, place, turn, role, text, fault, sign, jump, illegal`` for each turn.

    ``place`` counts from 1 by turn number, nulls first, and among equal numbers by role and
    text; a null role or text counts as empty. ``fault`` is ``blank``, ``duplicate`` (role
    and text came before), ``truncated`` (no full stop, exclamation or question mark at the
    end) or null. ``jump`` counts the numbers missing before the turn; ``illegal`` marks one that may not
    follow the one before. Rows with a null key are a conversation of their own.
    """
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((role, "role"), (text, "text"))])
    ordered = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said_before = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    initial, previous = F.substring("role", 1, 1), F.lag("turn").over(ordered)
    placed = rows.select("*", F.row_number().over(ordered).alias("place"), F.greatest(F.col("turn") - previous - 1, F.lit(0)).alias("jump"),
                         F.concat(F.lag(initial).over(ordered), initial).alias("pair"))
    fault = (F.when(~F.rlike("text", F.lit(VISIBLE)), "blank").when(said_before, "duplicate")
             .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated"))
    known = F.when(initial.isin(*ROLES), initial).otherwise("x")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_DELETE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return checkpointed(placed.withColumn("fault", fault).select(
        "conversation", "place", "turn", "role", "text", "fault", sign.alias("sign"), F.coalesce("jump", F.lit(0)).alias("jump"),
        F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal")))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row ``conversation, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation.

    ``audit`` has the initials of the cheapest edits in order: keep, rerole, delete, insert.
    """
    def joined(parts: str) -> F.Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct(parts, "sign"))).sign, "")

    counts = {"gaps": F.sum("jump"), "illegal": F.count_if("illegal")} | {
        name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    # In two steps, so that no task gathers a very long conversation turn by turn.
    parts = faults.groupBy("conversation", F.floor(F.col("place") / TURNS_A_PART).alias("part")).agg(
        joined("place").alias("sign"), *[count.alias(name) for name, count in counts.items()])
    whole = parts.groupBy("conversation").agg(F.reverse(joined("part")).alias("ending"), *[F.sum(name).alias(name) for name in counts])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(audits(batch.column("ending").to_pylist()))
            columns = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([edits for _, edits in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cost", "audit"])

    # Equal endings lie together; the conversation's hash splits those that very many share.
    endings = whole.repartitionByRange("ending", F.xxhash64("conversation")).sortWithinPartitions("ending")
    planned = endings.mapInArrow(plan, endings.select("*", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema)
    return planned.select("conversation", *counts, "cost", "audit")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation, place, role, text, edit, digest``, from ``find_faults`` and ``plan_repairs``.

    ``digest`` is the SHA-256 of the conversation up to the turn: its turns as ``role:text``,
    a line each. Conversations without turns left have no rows.
    """
    rows = faults.select("conversation", "place", "role", "text").unionByName(
        plans.select("conversation", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, state, place, sha = None, "", 0, START, 0, hashlib.sha256()
        out: list[tuple] = []

        def write(role: str, text: str, edit: str) -> None:
            nonlocal place, state
            place, state = place + 1, ROLES[role[0]]
            sha.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode("utf-8", "replace"))
            out.append((current, place, role, text, edit, sha.hexdigest()))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                write(SPEAKERS[NEXT[state]], "", "I")
                at += 1

        def written() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*out) if out else [[]] * 6, shape)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, shape.names)

        for batch in batches:
            shape = pa.schema([batch.schema.field(0), ("place", pa.int32()), *[(name, pa.string()) for name in ("role", "text", "edit", "digest")]])
            for conversation, number, role, text in zip(*(values(column) for column in batch.columns)):
                insert()
                if number == 0:  # the plan stands before the turns
                    current, audit, at, state, place, sha = conversation, text, 0, START, 0, hashlib.sha256()
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    write(role if edit == "K" else SPEAKERS[NEXT[state]], text, edit)
            yield written()
        insert()
        if out:
            yield written()

    kind = faults.schema["conversation"].dataType.simpleString()
    return rows.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(
        apply, f"conversation {kind}, place int, role string, text string, edit string, digest string")
