"""The conversations here are made up for the tests."""

import hashlib
import random
import re

from mailsieve.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id string, turn long, role string, text string, step int"
SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """Try all edits: the cheapest that give a sound conversation, of equally cheap ones the first."""
    best = (4 * len(turns) + 1, "", [])

    def extend(place, cost, audit, out):
        nonlocal best
        roles = "".join(role[:1] or "?" for role, _ in out)
        if cost > best[0] or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit, out))
        for role in ("user", "assistant"):
            extend(place, cost + 3, audit + "I", [*out, (role, "")])
        if place < len(turns):
            role, text, fault = turns[place]
            extend(place + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                extend(place + 1, cost + extra, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    extend(place + 1, cost + 3 + extra, audit + "R", [*out, (new, text)])

    extend(0, 0, "", [])
    return best


def plain_report(rows):
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        turns.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None))
        seen.add((role, text))
    cost, audit, out = cheapest(turns)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, _, fault in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_match_all_edits(spark):
    rng, conversations = random.Random(3), {}
    for k in range(150):
        role = lambda: rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None])
        text = lambda: rng.choice(["Yes.", "Is it?", "It is", "No", "Fine!\t", " ", None])
        conversations[f"c{k}"] = [(rng.choice([None, 0, 1, 2, 3, 7]), role(), text()) for _ in range(rng.randrange(1, 6))]
    docs = spark.createDataFrame([(c, *row, 1) for c, rows in conversations.items() for row in rows], SCHEMA)
    found = {row[0]: tuple(row[1:]) for row in repair_report(docs).collect()}
    assert found == {c: plain_report(rows) for c, rows in conversations.items()}


def test_long_conversations_and_odd_rows(spark):
    rows = [("long", k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 2001)] + [("long", 900, "user", "Twice.")]
    rows += [(None, 0, "user", "Who? " * 20_000), (None, 1, "assistant", "Me.")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    report = {r.conv_id: r for r in repair_report(docs).collect()}
    assert report[None].audit == "KK" and report["long"].cost == 3 and report["long"].audit.count("I") == 1
    repaired = repair_conversations(docs).filter("edit != 'D' and conv_id = 'long'").orderBy("step").collect()
    assert len(repaired) == 2002 and all(r.role == ("assistant" if k % 2 else "user") for k, r in enumerate(repaired))
    assert repair_conversations(docs.limit(0)).count() == repair_report(docs.limit(0)).count() == 0
