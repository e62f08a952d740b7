"""The tree of shared openings, against plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from matchlake.llm.queries import conversation_openings


def expected(turns, silent=()):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [(r, x) for _, _, r, x in sorted(t)] for c, t in talks.items()}
    talks |= {c: [] for c in silent if c is not None and c not in talks}
    members = defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return out


def talks(rng):
    """Made-up turns: few distinct ones, so that openings are shared deeply."""
    turns = []
    for conv in range(60):
        turns += [(conv, k, rng.choice(["user", None]), rng.choice(["yes", "no way", "", None]))
                  for k in range(rng.randrange(1, 5))]
    chat = [(k, "user", f"turn {k} of a long talk") for k in range(21)]
    for conv, length in ((100, 21), (101, 21), (102, 18), (103, 16), (104, 8), (-7, 12)):
        turns += [(conv, *row) for row in chat[:length]]
    turns += [(105, k, "a", str(k)) for k in range(25)]          # alone from the first turn
    turns += [(106, None, "user", "yes"), (106, 5, "user", "yes"), (106, 5, "user", "yes"),
              (None, 1, "user", "yes"), (None, None, None, None), (107, 70_000, "b", "x"),
              (107, -70_000, "b", "y")]
    rng.shuffle(turns)
    return turns


def test_equals_plain_python(spark):
    turns, silent = talks(random.Random(2)), [1, 500, None, 500, -9]
    got = conversation_openings(
        spark.createDataFrame([(*t, "extra", 1) for t in turns],
                              "conv_id long, turn long, role string, text string, node string, block int"),
        spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    key = lambda r: (r[1], r[0])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(turns, silent), key=key)


@pytest.mark.parametrize("silent", [[], [3]])
def test_without_turns(spark, silent):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    assert [tuple(r) for r in conversation_openings(turns, ids).collect()] == (
        expected([], silent) if silent else [])
