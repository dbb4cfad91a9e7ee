"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns are kept (K, free), given another role (R, 3),
deleted (D, 4; a must for blank and repeated turns) or inserted without text
(I, 3); a truncated turn that stays costs 3 more.

What a turn may become depends only on its role's initial and its fault, so a
conversation is a list of runs of equal symbols.  The cost of everything after
a run, by state of the grammar, goes through the run by cached binary powers of
the symbol's min-plus matrix; the choices are then unrolled from the front, and
halves of equal runs are unrolled once.

Turns are range-partitioned by conversation and turn, so one long conversation
spans many tasks.  A first pass tells for the conversations at the edges of
each partition how they map costs and states; folding these few rows gives each
partition the state in which it starts and the costs that follow it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sitewatch.llm.tables import stored
from sitewatch.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
SOUND, TRUNCATED, BLANK, REPEATED = range(4)
#: Text that one task sorts, and that one row of repaired turns holds.
PARTITION_BYTES = 64 << 20
PIECE_BYTES = 1 << 20

# States of the grammar: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after the one turn that can be inserted.
INSERTED = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
#: What is still to be paid at the end of a conversation, by state.
AT_END = (0, 6, 3, 0)

Costs = tuple[int, ...]
Symbol = tuple[str, int]


EDGE_COLUMNS = "conv_id bigint, part int, place int, before array<int>, ends array<int>, initial string, turn bigint"
EDGE_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("before", pa.list_(pa.int32()))]
    + [("ends", pa.list_(pa.int32())), ("initial", pa.string()), ("turn", pa.int64())]
)
FOUND_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost", "first_turn", "last_turn", "n_turns")
FOUND_COLUMNS = (
    "conv_id bigint, part int, piece int, whole boolean, "
    + "".join(f"{c} bigint, " for c in FOUND_COUNTS)
    + "audit string, turns array<struct<role:string,text:string>>"
)
FOUND_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32()), ("piece", pa.int32()), ("whole", pa.bool_())]
    + [(c, pa.int64()) for c in FOUND_COUNTS]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


class Repaired(NamedTuple):
    report: DataFrame  # per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  # conv_id, piece, whole, turns: array of role and text, in order


def edits_of(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of the edits that use up one turn."""
    initial, fault = symbol
    options = [("D", 4, state)]
    if fault in (SOUND, TRUNCATED):
        extra = 3 if fault == TRUNCATED else 0
        if state in MOVES.get(initial, ()):
            options.append(("K", extra, MOVES[initial][state]))
        options.append(("R", extra + 3, INSERTED[state]))
    return options


@cache
def power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2^k turns of one symbol."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a[m] + half[m][j] for m in range(4)) for j in range(4)) for a in half)
    matrix = []
    for state in range(4):
        row, paid = [1 << 40] * 4, 0
        for _ in range(4):  # more insertions than states lead nowhere new
            for _, cost, after in edits_of(symbol, state):
                row[after] = min(row[after], paid + cost)
            state, paid = INSERTED[state], paid + 3
        matrix.append(tuple(row))
    return tuple(matrix)


@lru_cache(1 << 16)
def costs_before(symbol: Symbol, count: int, after: Costs) -> tuple[int, Costs]:
    """Costs before ``count`` equal turns: the least one, and what each state
    costs beyond it."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, k))
    return min(after), tuple(c - min(after) for c in after)


@lru_cache(1 << 12)
def choices(symbol: Symbol, count: int, state: int, after: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits (of equally cheap ones the first in the
    alphabet) of ``count`` equal turns, and the state they lead to."""
    if count > 1:
        half = 1 << (count - 1).bit_length() - 1
        first, state = choices(symbol, half, state, costs_before(symbol, count - half, after)[1])
        second, state = choices(symbol, count - half, state, after)
        return first + second, state
    least, before = costs_before(symbol, 1, after)
    letters = ""
    while True:
        due = least + before[state]
        options = [(letter, to) for letter, cost, to in edits_of(symbol, state) if cost + after[to] == due]
        if 3 + least + before[INSERTED[state]] == due:
            options.append(("I", INSERTED[state]))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


def plan(runs: list[tuple[Symbol, int]], state: int = START, after: Costs = AT_END) -> tuple[str, int, int, Costs]:
    """Letters for the runs, the state after them, the cost of it all with what
    follows, and the costs before them, of which the least is left out."""
    least, follow = 0, []
    for symbol, count in reversed(runs):
        follow.append(after)
        paid, after = costs_before(symbol, count, after)
        least += paid
    cost, letters = least + after[state], []
    for (symbol, count), costs in zip(runs, reversed(follow)):
        text, state = choices(symbol, count, state, costs)
        letters.append(text)
    return "".join(letters), state, cost, after


@cache
def all_costs() -> list[Costs]:
    """Every vector of costs that can stand between two turns."""
    found, new = {AT_END: None}, [AT_END]
    while new:
        after = new.pop()
        for symbol in [(initial, fault) for initial in "sua?" for fault in range(3)]:
            before = costs_before(symbol, 1, after)[1]
            if before not in found:
                found[before] = None
                new.append(before)
    return list(found)


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    copies: int
    fault: int


def symbols(turns: list[Turn]) -> list[tuple[Symbol, int]]:
    """Runs of equal symbols; further copies of a turn are repeated ones."""
    each = []
    for t in turns:
        initial = t.role[:1] if t.role[:1] in MOVES else "?"
        each.append(((initial, min(t.fault, BLANK)), 1))
        if t.copies > 1:
            each.append(((initial, BLANK), t.copies - 1))
    return [(symbol, sum(n for _, n in run)) for symbol, run in groupby(each, key=lambda s: s[0])]


def edited(turns: list[Turn], letters: str, state: int) -> Iterator[dict]:
    """The turns that the edits leave."""
    rest = (t for t in turns for _ in range(t.copies))
    for letter in letters:
        turn = None if letter == "I" else next(rest)
        if letter == "K":
            state = MOVES[turn.role[0]][state]
            yield {"role": turn.role, "text": turn.text}
        elif letter != "D":
            state = INSERTED[state]
            yield {"role": ROLE_NAMES[state], "text": turn.text if turn else ""}


def by_conversation(batches) -> Iterator[tuple[int, int, list[Turn]]]:
    """Conversation, partition and turns of sorted rows."""
    rows = ((r[0], r[1], Turn(*r[2:])) for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for (conv_id, part), own in groupby(rows, key=lambda r: r[:2]):
        yield conv_id, part, [r[2] for r in own]


def edges(batches) -> Iterator[pa.RecordBatch]:
    """How the first and last conversation of a partition pass on states and
    costs, for every possible start."""

    def row(place, found):
        conv_id, part, turns = found
        runs, costs = symbols(turns), all_costs()
        before = [costs.index(plan(runs, START, after)[3]) for after in costs]
        ends = [plan(runs, state, after)[1] for after in costs for state in range(4)]
        return conv_id, part, place, before, ends, turns[-1].role[:1], turns[-1].turn

    found = by_conversation(batches)
    rows, last = [row(0, first)] if (first := next(found, None)) else [], None
    for last in found:
        pass
    if last:
        rows.append(row(1, last))
    yield pa.RecordBatch.from_pylist([dict(zip(EDGE_SCHEMA.names, r)) for r in rows], EDGE_SCHEMA)


class Join(NamedTuple):
    """What a partition must know of a conversation that others hold too."""

    state: int = START
    after: Costs | None = None  # none: the conversation ends here
    initial: str | None = None
    turn: int | None = None


def joins(rows: list) -> dict[tuple[int, int], Join]:
    """By conversation and partition, for conversations in several ones."""
    costs, found = all_costs(), {}
    for _, group in groupby(sorted(rows, key=lambda r: (r["part"], r["place"])), key=lambda r: r["conv_id"]):
        own = list(group)
        if len(own) == 1:
            continue
        after, follow = costs.index(AT_END), []
        for r in reversed(own):
            follow.append(after)
            after = r["before"][after]
        state, initial, turn = START, None, None
        for r, after in zip(own, reversed(follow)):
            found[r["conv_id"], r["part"]] = Join(state, None if r is own[-1] else costs[after], initial, turn)
            state, initial, turn = r["ends"][4 * after + state], r["initial"], r["turn"]
    return found


def repair_part(turns: list[Turn], join: Join) -> tuple[dict, Iterator[dict]]:
    """Report of a conversation, or of a partition's part of it, and the turns
    that remain."""
    letters, state, cost, _ = plan(symbols(turns), join.state, join.after or AT_END)
    if join.after:
        cost -= join.after[state]
    else:
        letters += "I" * (AT_END[state] // 3)
    initials = ([] if join.initial is None else [join.initial]) + [t.role[:1] for t in turns]
    numbers = {t.turn for t in turns} - {None}
    count = lambda fault: sum(t.copies for t in turns if t.fault == fault)
    more = lambda *faults: sum(t.copies - 1 for t in turns if t.fault in faults)
    report = {
        "blank": count(BLANK),
        "duplicate": count(REPEATED) + more(SOUND, TRUNCATED),
        "truncated": count(TRUNCATED) - more(TRUNCATED),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])) + sum(t.copies - 1 for t in turns),
        "cost": cost,
        "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None),
        "n_turns": len(numbers - {join.turn}),
        "audit": letters,
    }
    return report, edited(turns, letters, join.state)


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn; only ASCII white space counts as blank."""
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    return (
        F.when(last == "", BLANK).when(repeated, REPEATED).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


def repair_conversations(turns: DataFrame) -> Repaired:
    """Cheapest repair of every conversation in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``; others are ignored).

    Turns follow by number, nulls first, then by role and text; a null role or
    text counts as empty.  ``gaps`` are the numbers missing between the lowest
    and the highest.  Of repeated rows all but the first are repeated turns.
    Roles count by their initial.  A conversation without turns has no row."""
    spark, size = turns.sparkSession, Observation()
    checkpoint_root(spark)
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), blank("role"), blank("text"))
    place, said = F.struct(F.col("turn").isNotNull().alias("known"), "turn"), F.sha2("text", 256).alias("said")
    again = turns.observe(size, F.sum(F.octet_length("text") + 64).alias("bytes")).groupBy("conv_id", "role", said)
    again = stored(again.agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last"), "repeated-turns")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size.get["bytes"] or 0) // PARTITION_BYTES)

    # Copies of a row meet before the shuffle; they need one place in the order.
    rows = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv_id", "role", "said")]
    rows = rows.withColumn("said", said).join(again.toDF("_conv_id", "_role", "_said", "first"), same, "left")
    rows = rows.withColumn("fault", fault(F.col("text"), F.coalesce(place > F.col("first"), F.lit(False))))
    order = ["conv_id", "turn", "role", "text"]
    ranged = rows.repartitionByRange(parts, "conv_id", "turn", "role", F.substring("text", 1, 100)).sortWithinPartitions(*order)
    ranged = ranged.select("conv_id", F.spark_partition_id().alias("part"), "turn", "role", "text", "copies", "fault").checkpoint()

    # At most two rows per partition.
    spans = joins(ranged.withColumn("text", F.lit("")).mapInArrow(edges, EDGE_COLUMNS).collect())

    def repair(batches):
        table = lambda rows: pa.RecordBatch.from_pylist(rows, FOUND_SCHEMA)
        rows, held = [], 0
        for conv_id, part, own in by_conversation(batches):
            join = spans.get((conv_id, part))
            report, left = repair_part(own, join or Join())
            piece, kept, length = 0, [], 0
            for t in left:
                if length > PIECE_BYTES:
                    yield table([{"conv_id": conv_id, "part": part, "piece": piece, "whole": False, "turns": kept}])
                    piece, kept, length = piece + 1, [], 0
                kept.append(t)
                length += len(t["text"])
            rows.append({"conv_id": conv_id, "part": part, "piece": piece, "whole": not join and not piece, "turns": kept} | report)
            held += length + 200
            if held > PIECE_BYTES:
                yield table(rows)
                rows, held = [], 0
        yield table(rows)

    found = stored(ranged.mapInArrow(repair, FOUND_COLUMNS), "repaired-conversations")
    totals = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "n_turns")]
    pieces = F.array_sort(F.collect_list(F.when(F.col("audit").isNotNull(), F.struct("part", "audit"))))
    report = found.groupBy("conv_id").agg(
        *totals, F.min("first_turn").alias("first"), F.max("last_turn").alias("last"), F.array_join(pieces["audit"], "").alias("audit")
    )
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("n_turns"), F.lit(0).cast("bigint")).alias("gaps")
    report = report.select("conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    number = (F.col("part").cast("bigint") * (1 << 32) + F.col("piece")).alias("piece")
    return Repaired(report, found.select("conv_id", number, "whole", "turns"))

