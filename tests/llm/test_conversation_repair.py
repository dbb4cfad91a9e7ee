"""Repairs against a plain search.  All conversations are made up for the test."""

import random

from plain_conversations import cheapest

from sitewatch.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def line(row):
    return f"{row['role']}:{row['text']}"


def found(spark, rows):
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    pieces = sorted(repaired.turns.collect(), key=lambda r: r["piece"])
    lines = {}
    for r in pieces:
        lines.setdefault(r["conv_id"], []).extend(map(line, r["turns"]))
    return {r["conv_id"]: r for r in repaired.report.collect()}, lines


def test_long_conversations_span_partitions(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows = [(1, i, rng.choice(roles), rng.choice(["Yes.", "No", " ", f"So {i}.", f"And {i}!", f"Or {i}"]), "x") for i in range(3000)]
    rows += [(2, i, "user" if i % 500 else "system", f"{i}.", "x") for i in range(2000)]
    rows += [(i, t, rng.choice(roles), f"{t}.", "x") for i in range(3, 60) for t in range(rng.randrange(1, 5))]
    report, lines = found(spark, rows)
    for conv_id in {r[0] for r in rows}:
        seen, turns = set(), []
        for _, _, role, text, _ in sorted(r for r in rows if r[0] == conv_id):
            fault = 2 if not text.strip() or (role, text) in seen else int(text[-1] not in ".!?")
            turns.append((role, text, fault))
            seen.add((role, text))
        cost, letters, want = cheapest(turns)
        assert (report[conv_id]["cost"], report[conv_id]["audit"], lines[conv_id]) == (cost, letters, want)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert report[conv_id]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert report[conv_id]["gaps"] == 0


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, "user", "Hi.", "x"), (1, 4, "assistant", "Ho.", "x"), (1, 9, "user", "Hi.", "x")]
    rows += [(2, 1, "user", "a.", "x")] * 5000  # one row many times
    rows += [(3, None, "assistant", "z" * 3_000_000 + ".", "x"), (3, None, "user", "y.", "x"), (None, 1, "user", "q.", "x")]
    report, lines = found(spark, rows)
    value = lambda i: tuple(report[i])[1:]
    assert value(1) == (4, 1, 1, 0, 1, 8, "DKKD") and lines[1] == ["user:Hi.", "assistant:Ho."]
    assert value(2) == (0, 0, 4999, 0, 4999, 4 * 4999 + 3, "K" + "D" * 4999 + "I")
    assert value(3)[5:] == (6, "IKKI") and [len(text) for text in lines[3]] == [5, 3_000_011, 7, 10]
    assert value(None)[5:] == (3, "KI")
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.turns.count() == 0
