"""Repairs against a search through all strings of edits. All chat turns are made up for the test."""

import itertools
import random
import re

from tessera.llm import conversations


def every_repair(turns, faults, limit):
    """The cheapest edits found by trying all strings with up to ``limit`` inserted messages."""
    best = None
    for inserts in range(limit + 1):
        for places in itertools.combinations(range(len(turns) + inserts), inserts):
            for choice in itertools.product("DKR", repeat=len(turns)):
                rest, edits, cost, roles = iter(range(len(turns))), "", 0, [""]
                chosen = iter(choice)
                for at in range(len(turns) + inserts):
                    if at in places:
                        edits, cost, options = edits + "I", cost + 5, "ua"
                    else:
                        i, edit = next(rest), next(chosen)
                        edits += edit
                        if edit == "D":
                            cost += 2
                            continue
                        if faults[i] in ("blank", "duplicate"):
                            cost = 10**6
                        cost += (edit == "R") + 5 * (faults[i] == "truncated")
                        options = "ua" if edit == "R" else (turns[i][0][:1] or "?")
                    roles = [r + o for r in roles for o in options]
                if cost < 10**6 and any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                    best = min(best or (cost, edits), (cost, edits))
    return best


def test_edits_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(250):
        turns = [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool", " ", ""]), draw.choice(["Yes.", "No!", "Well", "So", " ", f"{draw.random()}."])) for _ in range(draw.randrange(6))]
        faults = conversations.find_faults(turns)
        cost, edits = conversations.cheapest_edits(turns, faults)
        assert (cost, edits) == every_repair(turns, faults, 2), turns
        roles = "".join(m["role"][0] for m in conversations.apply_edits(turns, edits))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_strings_compare_like_text():
    draw, audits = random.Random(6), conversations.Audits()
    nodes = [0]
    for _ in range(400):
        nodes.append(audits.add(draw.choice(nodes[-30:]), draw.choice("DK")))
    for _ in range(3000):
        a, b = draw.choice(nodes), draw.choice(nodes)
        assert audits.less(a, b) == (audits.text(a) < audits.text(b))


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 5, "user", "And"),
        (2, None, None, None), (2, None, "user", "A?"), (2, 3, "assistant", "B."), (2, 3, "assistant", "B."), (None, 1, "user", "A?"),
    ]
    rows += [(3, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5001)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(4)
    got = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    assert len(got) == 4
    assert tuple(got[1])[1:8] == (2, 0, 0, 1, 0, 2, "KKKD")
    assert [m.role for m in got[1].messages] == ["system", "user", "assistant"]
    assert tuple(got[2])[1:8] == (0, 1, 1, 0, 2, 4, "DKKD")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "D") and got[None].messages == []
    assert got[3].audit == "K" * 5000 + "D" and got[3].cost == 2 and len(got[3].messages) == 5000
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
