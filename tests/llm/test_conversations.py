"""Conversation repair against an exhaustive search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from fareplane.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns: str) -> tuple[int, str]:
    """Try whole edit sequences by cost, then text order, and judge the roles they give by the pattern."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        # What follows depends only on the place, the last role and whether anything was kept.
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        if i < len(turns):
            t, more = turns[i], 5 if turns[i].isupper() else 0
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles))
        new = [("I", 5, i, r) for r in "ua"]
        if i < len(turns) and t != "-":
            new += [("K", more, i + 1, t.lower())] + [("R", 1 + more, i + 1, r) for r in "ua"]
        for letter, price, j, role in new:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, j, roles + role))


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(1)
    cases = ["", "-", "s", "S", "ua", "sua", "au", "uu", "aa", "x", "-----"]
    cases += ["".join(rng.choices("uasxUASX-", k=rng.randint(1, 9))) for _ in range(1500)]
    cases += ["".join(rng.choices("uauauasxUA-", k=rng.randint(15, 70))) for _ in range(150)]
    for turns in cases:
        assert conversations.cheapest_edits(turns) == cheapest_by_search(turns), turns


def test_work_grows_with_the_length():
    cost, audit = conversations.cheapest_edits("ua-uU" * 4000)
    assert len(audit) >= 20000 and cost > 0


def made_up_turns() -> list[tuple]:
    """Invented turns: every fault, nulls, equal turn numbers, gaps, and one long conversation."""
    rng = random.Random(2)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 5, "assistant", "Hello."), (2, 0, "assistant", "Hello."), (3, 0, "user", " \n"), (3, None, None, None)]
    rows += [(4, 0, "user", "Same."), (4, 0, "user", "Same."), (4, 1, "assistant", "cut off"), (4, 2, "", "No role?"), (5, None, "user", "One."), (5, None, "assistant", "Two. ")]
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    texts = ["Yes.", "No!", "", "well", "Why?", "é so. \t"]
    rows += [(conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(texts) + f" {turn // 2}.") for conv in (6, 7) for turn in range(0, 300, conv - 5)]
    rows += [(8, turn, rng.choice(["user", "assistant"]), rng.choice(texts)) for turn in range(12)]
    return [(*r, "clash", None) for r in rows]


def plain_report(turns: list[tuple]) -> tuple:
    turns = sorted(((n, r or " " if r is None else r, " " if x is None else x) for _, n, r, x, *_ in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        tidy = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not tidy else "duplicate" if (role, text) in seen else "truncated" if tidy[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(x[1][:1] + y[1][:1] not in ("su", "ua", "au") for x, y in zip(turns, turns[1:]))
    cost, audit = cheapest_by_search(letters)
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = next(rest)[1:] if edit != "I" else ("", "")
        if edit != "D":
            out.append((role if edit == "K" else "assistant" if out and out[-1][0][0] == "u" else "user", text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, audit, digest), out


def test_reports_and_turns_equal_a_plain_version(spark):
    groups = defaultdict(list)
    for row in made_up_turns():
        groups[row[0]].append(row)
    want = {conv: plain_report(rows) for conv, rows in groups.items()}
    turns = spark.createDataFrame(made_up_turns(), SCHEMA).repartition(3)
    assert {r[0]: tuple(r[1:]) for r in conversations.repair_report(turns).collect()} == {conv: x for conv, (x, _) in want.items()}
    repaired = defaultdict(dict)
    for r in conversations.repaired_turns(turns).collect():
        repaired[r.conv_id][r.place] = (r.role, r.text)
    assert {conv: [x[i] for i in range(len(x))] for conv, x in repaired.items()} == {conv: x for conv, (_, x) in want.items() if x}


def test_no_turns_give_no_reports(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
