"""Repaired conversations against a search over all edits.  All turns are made up for the tests."""

import random
import re
from hashlib import sha256

from pricemill.llm.conversation_repair import apply_repairs, conversation_digests, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def by_hand(rows):
    """Counts, and the cheapest edits by a plain search that keeps whole edit texts."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    def grown(found):
        """Add up to three empty turns to every way found so far."""
        for _ in range(3):
            for roles, (cost, edits, out) in list(found.items()):
                for role in ("user", "assistant"):
                    keep(found, roles, role, cost + 5, edits + "I", [*out, (role, "")])
        return found

    def keep(found, before, role, cost, edits, out):
        # Of the roles so far only the last counts, and whether there are any.
        if (before + role[:1])[-2:] in ("s", "u", "su", "ua", "au"):
            old = found.get(role[:1])
            if old is None or (cost, edits) < old[:2]:
                found[role[:1]] = (cost, edits, out)

    ways = grown({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        new = {k: (c + 2, e + "D", out) for k, (c, e, out) in ways.items()}
        if fault not in ("b", "d"):
            extra = 5 * (fault == "t")
            for before, (cost, edits, out) in ways.items():
                keep(new, before, role, cost + extra, edits + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    keep(new, before, other, cost + extra + 1, edits + "R", [*out, (other, text)])
        ways = grown(new)
    cost, edits, out = min((ways[end] for end in ("", "a") if end in ways), key=lambda way: way[:2])
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, edits), out


def test_repairs_equal_a_plain_search(spark):
    pick, conversations = random.Random(3), {}
    for conv_id in range(300):
        rows = []
        for turn in range(pick.choice((1, 2, 4, 6, 9))):
            role = pick.choice(("system", "user", "assistant", "user", "assistant", "tool", None, ""))
            if pick.random() < 0.6:
                role = ("user", "assistant")[turn % 2]
            text = pick.choice(("Fine.", "So it is!\n", "cut off", " \t", None, "", f"Turn {turn}.", f"Own {turn}", f"Well {turn}?"))
            rows.append((None if pick.random() < 0.05 and not turn else turn + (turn > 3), role, text))
        conversations[conv_id] = rows
    # Long enough to be written by several tasks.
    conversations[300] = [(t, ("user", "assistant", "user")[t % 3], f"Turn {t}" + "." * (t % 7 > 0)) for t in range(3000)]
    table = [(c, *row, "x") for c, rows in conversations.items() for row in rows]
    pick.shuffle(table)
    df = spark.createDataFrame(table, SCHEMA)
    plan = plan_repairs(df)
    repaired = apply_repairs(df, plan)
    got = {r.conv_id: tuple(r)[1:] for r in plan.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    turns, digests = repaired.collect(), {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    said = {}
    for r in turns:
        said.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.position == len(said[r.conv_id])
    for conv_id, rows in conversations.items():
        want, out = by_hand(rows)
        assert got[conv_id] == want, rows
        assert said.get(conv_id, []) == out
        if out:
            assert digests[conv_id] == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_rows_without_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, "assistant", "Ho."), (1, None, None, None)], SCHEMA[:-13])
    plan = plan_repairs(df)
    assert {(r.conv_id, r.audit) for r in plan.collect()} == {(None, "KK"), (1, "D")}
    assert apply_repairs(df, plan).count() == 2
    empty = df.limit(0)
    plan = plan_repairs(empty)
    assert plan.count() == 0 and apply_repairs(empty, plan).count() == 0
