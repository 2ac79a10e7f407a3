import hashlib

import pytest

from tillroll.llm import conversation_trie
from tillroll.llm.conversation_trie import prefix_trie


def by_hand(rows, more=()):
    """The trie built turn by turn, each subtree summed by walking it."""
    convs = {c: [] for c in [*more, *(r[0] for r in rows)] if c is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = set()
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == path)))
        found.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path), sum(not children(p) for p in under),
                   sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return found


SCHEMA = "conv_id long, turn long, role string, text string"
# made-up conversations
CHATS = [(c, t, "user" if t % 2 == 0 else "assistant", f"té{t} {c % 3 if t > 1 else ''}{c if t > 5 else ''}") for c in range(-4, 30) for t in range(c % 9)]
ODD = [(50, None, None, None), (50, 2, "user", "b"), (50, 1, "user", "a"), (51, 1, "", ""), (51, 7, "user", "a"), (None, 1, "user", "x"), (52, 1, "user", "a"), (52, 1, "user", "a")]


@pytest.mark.parametrize("part", [4096, 3])
def test_nodes_equal_those_by_hand(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_trie, "PART", part)  # the smaller size has conversations put together from parts
    monkeypatch.setattr(conversation_trie, "NAMES_BITS", part.bit_length())
    rows = CHATS + ODD + [(100 + k, 0, "user", "hello") for k in range(40)] + [(200, t, "user", "long") for t in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "'x' AS node")
    got = prefix_trie(frame, spark.createDataFrame([(7,), (-9,), (300,), (None,)], "conv_id long"))
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, [7, -9, 300])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).collect()] == [(5, 0, None, 1, 0, 1, 0)]
