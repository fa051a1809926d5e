"""Repairs of conversations against trying every edit. All turns are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from marketpulse.llm.conversations import find_faults, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, `a.b` string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow each other


def faults_of(rows):
    """Turns in order as ``role, text, fault``."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or "")):
        role, text = role or "", text or ""
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns):
    """Cost, edits and repaired lines, by the whole texts of all ways."""
    after = {state: (0, "", ()) if state in ("", "a") else (10 ** 9, "", ()) for state in FOLLOWS}

    def then(cost, edit, line, way):
        return way[0] + cost, edit + way[1], line + way[2]

    def insert(ways):
        for _ in range(4):
            for state, allowed in FOLLOWS.items():
                for role in ("user", "assistant"):
                    if role[0] in allowed:
                        ways[state] = min(ways[state], then(3, "I", (role + ":",), ways[role[0]]))
        return ways

    after = insert(after)
    for role, text, fault in reversed(turns):
        ways = {}
        for state, allowed in FOLLOWS.items():
            options = [then(4, "D", (), after[state])]
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                options += [then(extra, "K", (f"{role}:{text}",), after[role[0]])] if role and role[0] in allowed else []
                options += [then(extra + 3, "R", (f"{new}:{text}",), after[new[0]]) for new in ("user", "assistant") if new[0] in allowed]
            ways[state] = min(options)
        after = insert(ways)
    return after[""]


def test_repairs_equal_trying_everything(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None, "User"], ["Yes.", "No!", "Why?  ", "because", "", " \n", None, "Ünd…", "ok."]
    conversations = {key: [(rng.choice([None, *range(12)]), rng.choice(roles[:3] if key % 2 else roles), rng.choice(texts) if rng.random() < 0.4
                            else f"line {i}{rng.choice(['.', '?', ''])}") for i in range(rng.randrange(1, 12))] for key in range(300)}
    conversations[1_000] = [(i, "user" if i % 3 else "assistant", f"turn {i}.") for i in range(2_500)]
    conversations[1_001] = [(0, "user", "long " * 400_000)]
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    table = spark.createDataFrame([(key, *turn, 3, "x") for key, turns in conversations.items() for turn in turns], SCHEMA)
    faults = find_faults(table)
    plans = {row.conversation: row for row in plan_repairs(faults).collect()}
    repaired = {}
    for row in sorted(repaired_turns(faults, plan_repairs(faults)).collect(), key=lambda row: row.place):
        repaired.setdefault(row.conversation, []).append(row)
    assert plans.keys() == conversations.keys()
    for key, rows in conversations.items():
        turns, plan = faults_of(rows), plans[key]
        cost, edits, lines = cheapest(turns)
        assert (plan.cost, plan.audit) == (cost, edits)
        assert tuple(f"{row.role}:{row.text}" for row in repaired.get(key, [])) == lines
        assert "".join(row.edit for row in repaired.get(key, [])) == edits.replace("D", "")
        if lines:
            assert repaired[key][-1].digest == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert plan[fault] == sum(turn[2] == fault for turn in turns)
        numbers = {row[0] for row in rows} - {None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plan.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_table_without_turns(spark):
    faults = find_faults(spark.createDataFrame([], SCHEMA))
    assert plan_repairs(faults).count() == repaired_turns(faults, plan_repairs(faults)).where(F.lit(True)).count() == 0
