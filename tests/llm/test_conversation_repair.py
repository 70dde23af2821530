import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from saleslens.llm.conversation_repair import Repair, audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        stripped = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_force(rows):
    """Cheapest repair by taking whole edit scripts from a queue, cheapest and then first by letters."""
    found = faults(rows)
    queue, done = [(0, "", 0, (), "")], set()
    while queue:
        cost, audit, i, turns, initials = heappop(queue)
        last = initials[-1:]
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if (i, last) in done:
            continue
        done.add((i, last))
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[follows]
        heappush(queue, (cost + 2, audit + "I", i, (*turns, f"{name}:"), initials + follows))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heappush(queue, (cost + 3, audit + "D", i + 1, turns, initials))
        if found[i] in ("blank", "duplicate"):
            continue
        stay = int(found[i] == "truncated")
        heappush(queue, (cost + 2 + stay, audit + "R", i + 1, (*turns, f"{name}:{text}"), initials + follows))
        if role[:1] == follows or (role[:1] == "s" and not initials):
            heappush(queue, (cost + stay, audit + "K", i + 1, (*turns, f"{role}:{text}"), initials + role[:1]))
    return None


def made_up(rng, size, roles=("user", "assistant", "user", "assistant", "system", " ")):
    """Made-up turns, many of them out of order, broken off, blank or repeated."""
    texts = ["One.", "Two!", "Three", "", " \t", *(f"Text {i}." for i in range(200))]
    return [(i, rng.choice(roles), rng.choice(texts)) for i in range(size)]


def repaired(rows, at_once):
    letters, turns = [], []

    def write(letter, role, text):
        letters.append(letter)
        turns.extend([] if role is None else [f"{role}:{text}"])

    repair, seen = Repair(write, at_once), set()
    for turn, role, text in rows:
        repair.add(turn, role, text, (role, text) in seen)
        seen.add((role, text))
    return repair.finish()["cost"], "".join(letters), tuple(turns)


@pytest.mark.parametrize("at_once", [6, 1000])
def test_repairs_equal_brute_force(at_once):
    rng = random.Random(at_once)
    for _ in range(1500):
        rows = made_up(rng, rng.randrange(9))
        assert repaired(rows, at_once) == brute_force(rows)
    for _ in range(1500):
        # Mostly sound conversations, so that the search stops often on its way.
        rows = [(i, ("user", "assistant")[i % 2], f"Text {i}" + rng.choice("..?,")) for i in range(rng.randrange(60))]
        for i in range(len(rows)):
            if rng.random() < 0.12:
                rows[i] = (i, *rng.choice(made_up(rng, 5))[1:])
        assert repaired(rows, at_once) == brute_force(rows)


def test_long_unsound_conversations_take_linear_time():
    for roles in (("user",), ("user", "system", "assistant"), ("system",)):
        rows = [(i, roles[i % len(roles)], f"Text {i}.") for i in range(30_000)]
        cost, audit, _ = repaired(rows, 50)
        assert cost >= 20_000 and len(audit) >= len(rows)


def test_audit_counts(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"), (1, 4, "assistant", "Because"),
        (1, 6, "user", "So."), (1, None, "user", None), (2, None, None, "x."), (None, 5, "user", "Hello."),
    ]
    made = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in audit_conversations(made.selectExpr("*", "1 as seen", "2 as key1")).collect()}
    assert tuple(got[1])[1:8] == (3, 1, 1, 1, 2, 9, "DKKKDKI")
    text = "system:Be brief.\nuser:Why?\nassistant:Because\nuser:So.\nassistant:"
    assert got[1]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[2])[1:8] == (0, 0, 0, 0, 0, 3, "D")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "KI")
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    turns = repair_conversations(made).where("conv_id = 1").orderBy("position").collect()
    assert "\n".join(f"{r['role']}:{r['text']}" for r in turns) == text
    assert "".join(r["edit"] for r in turns) == "KKKKI"


def test_audits_of_many_conversations(spark):
    rng = random.Random(9)
    rows = [(c, *turn) for c in range(200) for turn in made_up(rng, rng.randrange(1, 12))]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for c in range(200):
        mine = sorted(r[1:] for r in rows if r[0] == c)
        cost, audit, turns = brute_force(mine)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit)
        assert got[c]["repaired_sha256"] == hashlib.sha256("\n".join(turns).encode()).hexdigest()
        assert [got[c][k] for k in ("blank", "duplicate", "truncated")] == [faults(mine).count(k) for k in ("blank", "duplicate", "truncated")]
