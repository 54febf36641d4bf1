"""Conversation repair against a search over all edits. All turns are made up, many of them damaged on purpose."""

import hashlib
import heapq
import random

from quarry.llm import repair

RNG = random.Random(8)
SCHEMA = "conv_id long, turn long, role string, text string, cost int, n string"


def plain_edits(turns):
    """The cheapest edits by Dijkstra's search over (turns read, last role written), ties to the first letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        follows = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, letters + "I", i, follows))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, last))
            kept = 5 * turns[i].isupper()
            if turns[i] != "-":
                heapq.heappush(queue, (cost + kept + 1, letters + "R", i + 1, follows))
                if turns[i].lower() == follows or (last == "" and turns[i].lower() == "s"):
                    heapq.heappush(queue, (cost + kept, letters + "K", i + 1, turns[i].lower()))


def plain_report(rows):
    """All columns of the report for the rows of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " ", x or "") for _, t, r, x, *_ in rows), key=lambda r: r[:3])
    seen, turns, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in tuple("sua") else "x"
        turns += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = plain_edits(turns)
    at, lines = 0, []
    for letter in audit:
        role, text = (None, "") if letter == "I" else rows[at][2:]
        at += letter != "I"
        if letter != "D":
            last = lines[-1][0] if lines else ""
            lines.append(f"{role if letter == 'K' else 'assistant' if last == 'u' else 'user'}:{text}")
    numbers = [t for known, t, _, _ in rows if known]
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_the_cheapest():
    for n in [*range(8)] * 30 + [17, 33, 40, 70]:
        turns = "".join(RNG.choice("suauauaUAx-S") for _ in range(n))
        assert repair.cheapest_edits([turns]) == plain_edits(turns)
        cut = RNG.randrange(n + 1)
        assert repair.cheapest_edits([turns[:cut], repair.stretch_table(turns[cut:])]) == plain_edits(turns)


def made_up_turns(conv_id, n):
    texts = ["Yes.", "No!", "Why?\n", "cut of", "", " \t", None, "Ça va."]
    rows = []
    for turn in range(n):
        role = RNG.choice(["user", "assistant", "assistant", "user", "system", "tool", None]) if turn % 5 == 0 else ("user", "assistant")[turn % 2]
        text = RNG.choice(texts) if RNG.random() < 0.3 else f"Turn {turn} says something."
        rows.append((conv_id, turn * 2 if RNG.random() < 0.1 else turn * 2 + 1, role, text, 1, "x"))
        if RNG.random() < 0.1:
            rows.append(rows[-1])
    return rows


def test_report_matches_plain_model(spark):
    talks = {i: made_up_turns(i, i % 9 + 1) for i in range(60)}
    talks[77] = made_up_turns(77, 900)
    talks[78] = [(78, None, "user", "Hello.", 1, "x"), (78, None, "assistant", "Hi.", 1, "x")]
    talks[79] = [(79, 4, "user", "x. " * 100_000, 1, "x")]
    talks[None] = made_up_turns(None, 6)
    rows = [row for talk in talks.values() for row in talk]
    RNG.shuffle(rows)
    found = repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {conv_id: plain_report(talk) for conv_id, talk in talks.items()}


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
