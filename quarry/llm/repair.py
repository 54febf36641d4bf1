"""Repairing the turns of conversations by aligning them with the form they should have.

A conversation should hold an optional system turn and then pairs of a user and an
assistant turn. Its turns are aligned with the target of every length that can still
win, by the edit distance of Wagner and Fischer: a turn is kept, given the other role or
deleted, or an empty turn is inserted. Cells that cannot lead to a cheaper result than
the best one so far are left out (Ukkonen's bands). Of the cheapest edits, the one whose
letters come first in the alphabet wins.

A long conversation is aligned in blocks of some turns, once for each role that may come
before a block and each that may end it. Two neighbouring blocks then combine into one,
so parts of one conversation can be aligned on different machines.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.lineage import saved

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLOCK_TURNS = 16
BLANK = r"^[ \t-\r]*$"
ENDED = r"[.!?][ \t-\r]*$"
#: The last role written so far: none, system, user or assistant. A conversation may end with none or assistant.
STATES = ("", "s", "u", "a")
FINAL = ("", "a")
LEGAL = ("su", "ua", "au")
#: The role that a turn gets after each state if it is inserted or given another role.
NAMES = {"": "user", "s": "user", "a": "user", "u": "assistant"}
#: The cheapest edits from one state to another as (cost, letters).
Table = dict[tuple[str, str], tuple[int, str]]


def target(begin: str, length: int, system: bool = False) -> str:
    """The ``length`` roles that follow ``begin``; at the start, ``system`` tells whether one leads."""
    if not length:
        return ""
    if begin == "" and system:
        return "s" + target("s", length - 1)
    pair = "au" if begin == "u" else "ua"
    return (pair * (length // 2 + 1))[:length]


def align(turns: str, wanted: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` the roles ``wanted``, or None if all cost more than ``most``.

    ``turns`` has one character per turn: its role's initial, in capitals if the text is
    truncated, or ``-`` for a turn that has to go.
    """
    n, m = len(turns), len(wanted)
    far = most + 1
    # costs[i][j]: the edits from turn i and role j to the end.
    costs = [[far] * (m + 2) for _ in range(n + 2)]
    costs[n][m] = 0

    def steps(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """Every edit at turn i and role j: the cost from there on, its letter, and where it leads."""
        yield costs[i + 1][j] + DELETE_COST, DELETE, i + 1, j
        role = wanted[j : j + 1]
        if role in ("u", "a"):
            yield costs[i][j + 1] + INSERT_COST, INSERT, i, j + 1
        if i < n and role and turns[i] != "-":
            cost = costs[i + 1][j + 1] + TRUNCATED_COST * turns[i].isupper()
            if turns[i].lower() == role:
                yield cost, KEEP, i + 1, j + 1
            elif role != "s":
                yield cost + REROLE_COST, REROLE, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            # Getting to this cell and from it to the end takes at least these insertions and deletions.
            before, after = j - i, m - j - n + i
            least = max(before * INSERT_COST, -before * DELETE_COST) + max(after * INSERT_COST, -after * DELETE_COST)
            if least <= most and (i, j) != (n, m):
                costs[i][j] = min(steps(i, j))[0]
    if costs[0][0] > most:
        return None
    letters, i, j = "", 0, 0
    while (i, j) != (n, m):
        _, letter, i, j = min(steps(i, j))
        letters += letter
    return costs[0][0], letters


@lru_cache(maxsize=1 << 16)
def block_edits(turns: str, begin: str, end: str) -> tuple[int, str] | None:
    """The cheapest edits of a few ``turns`` that lead from state ``begin`` to ``end``."""
    best = None
    n = len(turns)
    # Nearby lengths first: they give a low cost early, which rules out most others.
    for length in sorted(range(2 * n + 3), key=lambda m: (abs(m - n), m)):
        for system in (False, True) if begin == "" and length else (False,):
            wanted = target(begin, length, system)
            if (wanted[-1:] or begin) != end:
                continue
            if best is None:
                # Deleting every turn and inserting the whole target is always possible, but for a system turn.
                most = n * (DELETE_COST + REROLE_COST + TRUNCATED_COST) + (length + 1) * INSERT_COST
            else:
                most = best[0]
            if max((length - n) * INSERT_COST, (n - length) * DELETE_COST) <= most:
                best = min(filter(None, (best, align(turns, wanted, most))), default=None)
    return best


def block_table(turns: str) -> Table:
    """The cheapest edits of a few ``turns`` between all states."""
    pairs = ((begin, end) for begin in STATES for end in STATES)
    return {pair: edits for pair in pairs if (edits := block_edits(turns, *pair))}


def combined(left: Table, right: Table) -> Table:
    """The cheapest edits of two neighbouring stretches of turns together."""
    ways: dict[tuple[str, str], list[tuple[int, str, str]]] = {}
    for (begin, middle), (cost, letters) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                ways.setdefault((begin, end), []).append((cost + more, letters, rest))
    best: Table = {}
    for pair, found in ways.items():
        least = min(cost for cost, _, _ in found)
        best[pair] = least, min(letters + rest for cost, letters, rest in found if cost == least)
    return best


def in_pairs(tables: list[Table]) -> Table:
    """All ``tables`` combined, neighbours first, as in a tree."""
    while len(tables) > 1:
        tables = [reduce(combined, tables[i : i + 2]) for i in range(0, len(tables), 2)]
    return tables[0]


def stretch_table(turns: str) -> Table:
    """The cheapest edits of any number of ``turns`` between all states."""
    return in_pairs([block_table(turns[i : i + BLOCK_TURNS]) for i in range(0, max(len(turns), 1), BLOCK_TURNS)])


def cheapest_edits(parts: list[str | Table]) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, given as turns or tables of its parts in order."""
    if len(parts) == 1 and isinstance(parts[0], str):
        ways = {end: block_edits(parts[0], "", end) for end in FINAL}
    else:
        table = in_pairs([stretch_table(part) if isinstance(part, str) else part for part in parts])
        ways = {end: table.get(("", end)) for end in FINAL}
    return min(way for way in ways.values() if way)


def _text_keys() -> list[Column]:
    """Two hashes that stand for a text wherever turns are compared or put in order."""
    return [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]


ORDER = ["turn", "role", "t1", "t2"]
_PART = (
    "conv_id long, part int, turns string, table array<struct<begin:string,end:string,cost:long,letters:string>>, "
    "blank long, duplicate long, truncated long, illegal long, first string, last string, low long, high long, numbers long"
)
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _streamed(df: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """The rows that ``work`` makes of the rows of each partition, read and written a batch at a time."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = work(_rows(batches))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=kinds)

    return df.mapInArrow(run, schema)


def _parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation of a sorted partition: its turns or their table, and what was counted."""
    for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
        letters, counts, illegal, first, last = [], Counter(), 0, None, None
        low, high, numbers = None, None, 0
        for row in own:
            initial, fault = row["initial"], row["fault"]
            counts[fault] += 1
            known = initial if initial in ("s", "u", "a") else "x"
            letters.append({"blank": "-", "duplicate": "-", "truncated": known.upper()}.get(fault, known))
            illegal += last is not None and last + initial not in LEGAL
            first, last = initial if first is None else first, initial
            if row["turn"] is not None and row["turn"] != high:
                low, high, numbers = row["turn"] if low is None else low, row["turn"], numbers + 1
        turns = "".join(letters)
        table = None
        if len(turns) > BLOCK_TURNS:
            table = [dict(begin=b, end=e, cost=c, letters=x) for (b, e), (c, x) in stretch_table(turns).items()]
        yield dict(
            conv_id=conv_id, part=TaskContext.get().partitionId(), turns=None if table else turns, table=table,
            blank=counts["blank"], duplicate=counts["duplicate"], truncated=counts["truncated"],
            illegal=illegal, first=first, last=last, low=low, high=high, numbers=numbers,
        )


def _report(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from the rows of its parts."""
    for row in rows:
        parts = row["parts"]
        totals = {name: sum(part[name] for part in parts) for name in ("blank", "duplicate", "truncated", "illegal", "numbers")}
        totals["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in pairwise(parts))
        numbered = [part for part in parts if part["numbers"]]
        distinct = totals.pop("numbers") - sum(a["high"] == b["low"] for a, b in pairwise(numbered))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0
        tables = [
            part["turns"] if part["table"] is None else {(t["begin"], t["end"]): (t["cost"], t["letters"]) for t in part["table"]}
            for part in parts
        ]
        cost, audit = cheapest_edits(tables)
        yield dict(conv_id=row["conv_id"], gaps=gaps, cost=cost, audit=audit, **totals)


def conversation_faults(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are in order of ``turn`` (missing numbers first), then role, then a hash of the
    text. The first fault of a turn counts: ``blank``, ``duplicate`` (role and text were
    there before) or ``truncated`` (no end of a sentence). ``gaps`` are missing turn
    numbers, ``illegal`` are neighbouring roles that may not follow each other. A missing
    text is blank, a missing role is an unknown one, and rows without ``conv_id`` form one
    conversation. ``cost`` and ``audit`` are those of the edits, one letter each.

    A conversation may be longer than one task can hold: only its audit is one value.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        *_text_keys(),
        F.when(text.rlike(BLANK), "blank").when(~text.rlike(ENDED), "truncated").alias("fault"),
    )
    same = Window.partitionBy("conv_id", "role", "t1", "t2").orderBy("turn")
    again = (F.row_number().over(same) > 1) & ~F.col("fault").eqNullSafe("blank")
    marked = saved(keyed.withColumn("fault", F.when(again, "duplicate").otherwise(F.col("fault"))))
    in_order = marked.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    lean = in_order.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    parts = _streamed(lean, _parts, _PART)
    fields = F.struct(*(name for name in parts.columns if name != "conv_id"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("parts"))
    return _streamed(whole, _report, _REPORT)


_TURN = "conv_id long, n long, role string, text string"


def _edited(rows: Iterator[dict]) -> Iterator[dict]:
    """The repaired turns of sorted rows, where each conversation begins with its audit."""
    for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
        n, last = 0, ""
        for letter in next(own)["audit"]:
            if letter == DELETE:
                next(own)
                continue
            row = {"text": ""} if letter == INSERT else next(own)
            role = row["role"] if letter == KEEP else NAMES[last]
            last = role[0]
            yield dict(conv_id=conv_id, n=n, role=role, text=row["text"])
            n += 1


def repaired_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """``conv_id``, ``n`` (from 0), ``role`` and ``text`` after the edits in ``faults``.

    ``faults`` is the result of :func:`conversation_faults` for the same ``turns``. The
    rows of a conversation follow each other in one partition, in order; they are read
    one after the other, so memory does not grow with the conversation.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        *_text_keys(),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("audit"),
    )
    both = rows.unionByName(faults.select("conv_id", "audit"), allowMissingColumns=True)
    together = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    lean = together.select("conv_id", "role", "text", "audit")
    return _streamed(lean, _edited, _TURN)


def _digests(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
        digest = hashlib.sha256()
        for row in own:
            digest.update(f"{chr(10) if row['n'] else ''}{row['role']}:{row['text']}".encode())
        yield dict(conv_id=conv_id, sha256=digest.hexdigest())


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of its lines ``role:text``, for the rows of :func:`repaired_turns` as they come."""
    return _streamed(repaired, _digests, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults, edits and digest of the repaired turns of each conversation.

    The digest of a conversation with nothing left is that of an empty text.
    """
    faults = saved(conversation_faults(turns))
    digests = turn_digests(repaired_turns(turns, faults)).withColumnRenamed("conv_id", "id")
    joined = faults.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
