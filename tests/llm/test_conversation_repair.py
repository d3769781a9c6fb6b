from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from riskline.llm import conversation_repair as CR
from riskline.llm import edit_lattice as EL

FORM = re.compile(r"(s?(ua)+)?")
SENTENCE_END = re.compile(r"[.!?][\x20\x09-\x0D]*$")


def best_edits(turns: str) -> tuple[int, str]:
    """The least cheapest edits, by trying every mix of edits with at most two inserted turns at a place."""
    options = [(0, "", "")]
    for turn in turns + "$":
        grown = []
        for cost, edits, roles in options:
            for inserted in ("", "u", "a", "ua", "au"):
                head = (cost + 2 * len(inserted), edits + "I" * len(inserted), roles + inserted)
                if turn == "$":
                    grown.append(head)
                    continue
                grown.append((head[0] + 3, head[1] + "D", head[2]))
                if turn != "x":
                    extra = turn.isupper()
                    grown.append((head[0] + extra, head[1] + "K", head[2] + turn.lower()))
                    grown += [(head[0] + 2 + extra, head[1] + "R", head[2] + role) for role in "ua"]
        # Only role sequences that can still become well formed, and the best way to each end of one.
        kept = {}
        for cost, edits, roles in grown:
            if re.fullmatch(r"s?(ua)*u?", roles):
                state = roles[-1:]
                kept[state] = min(kept.get(state, (cost, edits, roles)), (cost, edits, roles))
        options = list(kept.values())
    return min((cost, edits) for cost, edits, roles in options if FORM.fullmatch(roles))


def test_search_finds_the_least_cheapest_edits():
    for n in range(6):
        for turns in itertools.product("suaxUo", repeat=n):
            assert EL.cheapest("".join(turns)) == best_edits("".join(turns))
    rng = random.Random(4)
    for _ in range(100):
        turns = "".join(rng.choices("suaxSUAO", k=rng.randint(6, 60)))
        assert EL.cheapest(turns) == best_edits(turns)


def expected(rows: list[tuple]) -> tuple:
    """One conversation's report and digest; rows are (turn, role, text), with no two different rows of one turn."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0))
    seen, symbols, counts = set(), "", [0, 0, 0]
    for _, role, text in rows:
        fault = 0 if not text.strip(" \t\n\v\f\r") else 1 if (role, text) in seen else None if SENTENCE_END.search(text) else 2
        seen.add((role, text))
        symbol = role[0] if role[0] in "sua" else "o"
        symbols += "x" if fault in (0, 1) else symbol.upper() if fault == 2 else symbol
        if fault is not None:
            counts[fault] += 1
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[0] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = best_edits(symbols)
    lines, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role}:{text}")
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    # Invented chat turns.
    rng = random.Random(7)
    texts = ["Hello there.", "What now?", "It stops", "", " ", None, "Yes!", "More text.", "Then this.  ", "\n"]
    talks = {}
    for conversation in [None, *range(60)]:
        turns = rng.sample(range(40), rng.randint(1, 12))
        talks[conversation] = [(t, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for t in turns]
    talks[1].append((None, "user", "No number."))
    talks[2] = [(None, None, None)]
    talks[3] += talks[3]
    # One conversation of many turns, so that it spans tasks and parts.
    talks[99] = [(t, rng.choice(["user", "assistant", "assistant"]), f"Turn {t}" + "." * (t % 7 > 0)) for t in range(5_000) if t % 50]
    rows = [(c, *row) for c, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"digest": F.lit(1), "kind": F.lit("x")})
    reports, turns = CR.repair_conversations(table.repartition(5))
    digests = {r.conv_id: r.sha256 for r in CR.conversation_digests(turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, nothing)) for r in reports.collect()}
    assert got == {c: expected(talk) for c, talk in talks.items()}
    assert {r.conv_id for r in turns.filter("edit = 'I' and text <> ''").collect()} == set()


def test_empty_table(spark):
    reports, turns = CR.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == turns.count() == 0
