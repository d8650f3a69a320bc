"""Conversation repair; all chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from kubecast.llm.conversation_repair import EditTrail, Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, step string, fault string, place string, apply string"
LEGAL = re.compile("(s?(ua)+)?")


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


def faults(rows):
    """Sorted rows of one conversation with their first fault."""
    seen, found = set(), []
    for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or "")):
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def every_repair(rows, room=2):
    """(cost, edits, repaired turns) of all legal repairs with up to ``room`` inserts in a place."""
    inserts = [list(p) for n in range(room + 1) for p in itertools.product([("I", 3, ("user", "")), ("I", 3, ("assistant", ""))], repeat=n)]
    choices = [inserts]
    for _, role, text, fault in rows:
        extra = 3 if fault == "truncated" else 0
        options = [[("D", 4, None)]]
        if fault not in ("blank", "duplicate"):
            options += [[("K", extra, (role or " ", text))], [("R", 3 + extra, ("user", text))], [("R", 3 + extra, ("assistant", text))]]
        choices += [options, inserts]
    for pick in itertools.product(*choices):
        edits = [edit for part in pick for edit in part]
        if LEGAL.fullmatch("".join(turn[0][:1] for _, _, turn in edits if turn)):
            yield sum(e[1] for e in edits), "".join(e[0] for e in edits), [e[2] for e in edits if e[2]]


def shortest(rows):
    """The cheapest repair by dynamic programming over whole edit strings."""
    states = {"": (0, "", [])}

    def better(best, key, value):
        if key not in best or value[:2] < best[key][:2]:
            best[key] = value

    def grow(states):
        for _ in range(3):
            for last, (cost, edits, turns) in list(states.items()):
                role = "assistant" if last == "u" else "user"
                better(states, role[0], (cost + 3, edits + "I", [*turns, (role, "")]))
        return states

    states = grow(states)
    for _, role, text, fault in rows:
        extra, best = 3 if fault == "truncated" else 0, {}
        for last, (cost, edits, turns) in states.items():
            better(best, last, (cost + 4, edits + "D", turns))
            if fault in ("blank", "duplicate"):
                continue
            initial, role_next = (role or " ")[:1], "assistant" if last == "u" else "user"
            if initial == role_next[0] or (initial == "s" and last == ""):
                better(best, initial, (cost + extra, edits + "K", [*turns, (role, text)]))
            better(best, role_next[0], (cost + 3 + extra, edits + "R", [*turns, (role_next, text)]))
        states = grow(best)
    return min((states[last] for last in ("", "a") if last in states), key=lambda s: s[:2])


def random_rows(rng, most):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. ", "Well.", "Good."]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, most))]


def searched(rows, trail=None):
    repair = Repair(trail)
    for _, role, _, fault in rows:
        repair.turn({"s": 1, "u": 2, "a": 3}.get((role or "")[:1]), fault)
    return repair.edits()


def test_plain_search_equals_all_repairs():
    rng = random.Random(1)
    for _ in range(25):
        rows = faults(random_rows(rng, 3))
        assert shortest(rows)[:2] == min(r[:2] for r in every_repair(rows))


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7, 1])
def test_edits_are_the_first_of_the_cheapest_even_if_hashes_collide(modulus):
    rng = random.Random(2)
    for _ in range(400):
        rows = faults(random_rows(rng, 40))
        assert searched(rows, EditTrail(modulus=modulus)) == shortest(rows)[1]


def test_trail_compares_like_strings():
    rng, trail = random.Random(3), EditTrail()
    nodes = [0]
    for _ in range(600):
        nodes.append(trail.add(rng.choice(nodes[-12:]), rng.choice("DIKR")))
    for a, b in zip(rng.choices(nodes, k=4000), rng.choices(nodes, k=4000)):
        assert trail.before(a, b) == (trail.edits(a) < trail.edits(b))


def test_report_and_repaired_turns(spark):
    rng = random.Random(4)
    conversations = {i: random_rows(rng, 12) for i in range(150)}
    conversations[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    conversations[777] = [(i, "user", f"Turn {i}.") for i in range(3000)]  # one long conversation without an answer
    rows = [(conv, *row) for conv, turns in conversations.items() for row in turns]
    report = {r.conv_id: r for r in repair_report(table(spark, rows)).collect()}
    repaired = {}
    for r in repair_conversations(table(spark, rows)).where("edit <> 'D'").orderBy("step").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == conversations.keys()
    for conv, turns in conversations.items():
        found, row = faults(turns), report[conv]
        cost, edits, kept = shortest(found)
        assert (row.cost, row.audit, repaired.get(conv, [])) == (cost, edits, kept)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f[3] == k for f in found) for k in ("blank", "duplicate", "truncated")]
        numbers = {f[0] for f in found} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(f[1] or " ")[0] for f in found]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_empty_table(spark):
    assert repair_report(table(spark, [])).count() == 0
