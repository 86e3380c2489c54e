"""Conversation repair against an exhaustive search, on turns made up for the test."""

import hashlib
import random
import re

import pytest

from folhaflow.llm import turn_repair
from folhaflow.llm.turn_edits import cheapest_edits
from folhaflow.llm.turn_repair import conversation_audits

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def brute_force(symbols):
    """Least (cost, initials) with the roles they give, over all ways with at most two insertions in a row."""

    def better(into, roles, cost, edits):
        # All that matters of the roles written is whether there are any, and the last one.
        key = roles[-1:]
        if re.fullmatch("(s?(ua)*u?)?", roles) and (key not in into or (cost, edits) < into[key][:2]):
            into[key] = (cost, edits, roles)

    ways = {"": (0, "", "")}
    for symbol in [*symbols, None]:
        for _ in range(3):
            for cost, edits, roles in list(ways.values()):
                for role in "ua":
                    better(ways, roles + role, cost + 3, edits + "I")
        if symbol is None:
            return min(way for way in ways.values() if re.fullmatch("(s?(ua)+)?", way[2]))
        behind = {}
        for cost, edits, roles in ways.values():
            better(behind, roles, cost + 4, edits + "D")
            if symbol != "d":
                extra = 3 * symbol.isupper()
                better(behind, roles + symbol.lower(), cost + extra, edits + "K")
                for role in "ua":
                    better(behind, roles + role, cost + 3 + extra, edits + "R")
        ways = behind


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(8)
    for _ in range(3000):
        symbols = "".join(rng.choices("suaxdSUAX", k=rng.randint(0, 12)))
        way = cheapest_edits(symbols)
        cost, edits, roles = brute_force(symbols)
        assert (sum(s.cost for s in way), "".join(s.edits for s in way)) == (cost, edits), symbols
        assert "".join(s.inserted + s.role for s in way) == roles


def expected_audit(rows):
    rows = sorted(rows, key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])
    seen, faults, symbols = set(), [], ""
    for _, role, text in rows:
        stripped = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial = role[0] if role and role[0] in "sua" else "x"
        symbols += "d" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, edits, roles = brute_force(symbols)
    lines, left, written = [], iter(rows), iter(roles)
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            new = next(written)
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[new]}:{text}")
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(role or " ")[0] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_audits_equal_a_plain_version(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "_CHUNK_BITS", chunk_bits)
    rng = random.Random(2)
    texts = ["Good.", "Why?\n", "cut off", "", " \t", None, "No!", "Well. then", "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    made = {
        conv_id: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 14))]
        for conv_id in [*range(40), None]
    }
    rows = [(conv_id, *row, "x") for conv_id, turns in made.items() for row in turns]
    asked = spark.createDataFrame([(i,) for i in [*range(41), None, None]], "conv_id long")
    found = conversation_audits(spark.createDataFrame(rows, SCHEMA).repartition(3), asked).collect()
    assert len(found) == 42
    for row in found:
        assert tuple(row)[1:] == expected_audit(made.get(row["conv_id"], [])), made.get(row["conv_id"])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_audits(empty, empty).count() == 0
