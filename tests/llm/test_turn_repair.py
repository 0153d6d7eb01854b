import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from opslens.llm import turn_repair
from opslens.llm.turn_repair import cheapest_edits, repair_turns, summarise_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def tried_out(signs):
    """The cheapest audit of all there are: every choice for each row, with up to three turns inserted anywhere."""
    found = []

    def go(i, roles, audit, cost):
        if cost > limit:
            return
        if i == len(signs) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        if not audit.endswith("III"):
            for role in "ua":
                go(i, roles + role, audit + "I", cost + 2)
        if i == len(signs):
            return
        go(i + 1, roles, audit + "D", cost + 3)
        if signs[i] != "x":
            cut_off = signs[i].isupper()
            go(i + 1, roles + signs[i].lower(), audit + "K", cost + cut_off)
            for role in "ua":
                go(i + 1, roles + role, audit + "R", cost + 2 + cut_off)

    limit = 3 * len(signs)
    go(0, "", "", 0)
    return min(found)[1]


def test_edits_are_the_cheapest_and_first():
    for n in range(4):
        for signs in itertools.product("suaoUAx", repeat=n):
            assert "".join(e for e, _ in cheapest_edits("".join(signs))) == tried_out("".join(signs)), signs


def test_longer_conversations_pass_several_checkpoints():
    rng = random.Random(1)
    for _ in range(25):
        signs = "".join(rng.choices("suaoSUAx", k=5))
        assert "".join(e for e, _ in cheapest_edits(signs)) == tried_out(signs), signs
    long = "ua" * 50_000
    assert sum(e != "K" for e, _ in cheapest_edits("u" + long)) == 1


# Chat turns made up for the test: blanks, repeats, cut-off texts, nulls, ties, repeated rows and other roles.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Why"), (1, 5, "assistant", " \n"),
    (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 3, "assistant", "Yes?"), (3, None, "assistant", "No number. "), (3, 2, "tool", "x."),
    (4, 1, None, None), (5, 0, "assistant", "a" * 300_000), (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    (6, 1, "user", "b."), (6, 1, "user", "a."), (7, None, "user", "x"), (7, None, "", "y!"),
]


def expected():
    convs = defaultdict(list)
    for conv, turn, role, text in TURNS:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for conv, rows in convs.items():
        rows, seen, faults, signs = sorted(rows), set(), defaultdict(int), ""
        for _, _, role, text in rows:
            solid = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
            signs += "x" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        turns = [n for known, n, _, _ in rows if known]
        pairs = zip(rows, rows[1:])
        audit, kept, left, cost, roles = tried_out(signs), [], list(zip(signs, rows)), 0, ""
        for edit in audit:
            wanted = "assistant" if roles.endswith("u") else "user"
            sign, (_, _, role, text) = ("", (0, 0, "", "")) if edit == "I" else left.pop(0)
            cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (edit != "D" and sign.isupper())
            if edit != "D":
                role = role if edit == "K" else wanted
                roles += role[:1]
                kept.append(f"{role}:{text}")
        out.append((conv, max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
                    sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit,
                    hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("signs_at_once", [1 << 16, 2])
def test_summaries(spark, monkeypatch, signs_at_once):
    monkeypatch.setattr(turn_repair, "SIGNS_AT_ONCE", signs_at_once)
    df = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn int, role string, text string, conv string").repartition(3)
    assert sorted([tuple(r) for r in summarise_repairs(repair_turns(df)).collect()], key=str) == expected()


def test_repaired_turns_are_sound(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    roles = defaultdict(str)
    for r in repair_turns(df).collect():
        roles[r.conv_id] += (r.role or "")[:1]
    assert all(SOUND.fullmatch(r) for r in roles.values())


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert summarise_repairs(repair_turns(df)).collect() == []
