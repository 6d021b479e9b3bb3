"""Repaired conversations against every possible sequence of edits."""

import hashlib
import heapq
import random
import re

import pytest

from rillflow.llm.turn_repair import audit_turns, ordered_turns, repair_conversations, repaired_turns

# Made-up conversations: deliberately broken, with nulls, copies and odd roles.
RANDOM = random.Random(3)
SAYINGS = ["Yes.", "yes", "No!", "", None, " \t\n", "Why?  ", "and then", "Fine.\x0b", "é"]
ROLES = ["user", "assistant", "system", "tool", None, "under", ""]


def _conversation(turns):
    return [(RANDOM.choice([None, *range(8)]), RANDOM.choices(ROLES, [6, 6, 2, 1, 1, 1, 1])[0],
             f"{RANDOM.choice(SAYINGS) or ''}{RANDOM.choice(['', RANDOM.randint(0, 9)])}" or None) for _ in range(turns)]


TALKS = {i: _conversation(i % 7 + 1) for i in range(60)}
TALKS[100] = [(t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(400)]
SPACE = "\t\n\x0b\f\r "


def _faults(turns):
    seen = set()
    for _, role, text in turns:
        if not text.strip(SPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.strip(SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _cheapest(turns, faults):
    """The cheapest and then first edits whose result is sound, by trying them in that order."""
    heap, done = [(0, "", 0, "", "")], set()
    while heap:
        cost, audit, at, initials, text = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, text
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))

        def step(price, letter, role, said, after):
            new = initials + role[:1]
            if letter == "D":
                new, line = initials, ""
            elif not role or not re.fullmatch("s?(ua)*u?", new):
                return
            else:
                line = ("\n" if initials else "") + f"{role}:{said}"
            heapq.heappush(heap, (cost + price, audit + letter, after, new, text + line))

        for role in ("user", "assistant"):
            step(2, "I", role, "", at)
        if at < len(turns):
            _, role, said = turns[at]
            cut = faults[at] == "truncated"
            step(3, "D", role, said, at + 1)
            if faults[at] not in ("blank", "duplicate"):
                step(cut, "K", role, said, at + 1)
                for other in ("user", "assistant"):
                    step(2 + cut, "R", other, said, at + 1)


def _expected(turns):
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = list(_faults(turns))
    cost, audit, text = _cheapest(turns, faults)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


@pytest.fixture(scope="module")
def talks(spark):
    rows = [(i, *t, "x", 1) for i, turns in TALKS.items() for t in turns]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, place int").repartition(5)


def test_matches_a_search_over_all_edits(spark, talks):
    known = spark.createDataFrame([(0,), (777,), (777,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(talks, known).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: _expected(turns) for i, turns in TALKS.items()} | {777: nothing}


def test_repaired_turns_are_sound(talks):
    turns = ordered_turns(talks)
    rows = repaired_turns(turns, audit_turns(turns)).orderBy("conv_id", "position").collect()
    for conv_id in TALKS:
        own = [r for r in rows if r.conv_id == conv_id]
        assert [r.position for r in own] == list(range(len(own)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own))


def test_repeated_runs_of_an_unnumbered_dialogue(spark):
    """Made-up rows without conversation or number, the same one many times."""
    rows = spark.createDataFrame([(None, None, "user", "Hi.")] * 5000, "conv_id long, turn int, role string, text string")
    row = repair_conversations(rows).first()
    assert (row.duplicate, row.cost, row.audit) == (4999, 4999 * 3 + 2, "K" + "D" * 4999 + "I")


def test_empty_table(talks):
    assert repair_conversations(talks.limit(0)).count() == 0
