"""The burst trie against nested dictionaries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tidewater.llm import conversation_trie as ct


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        turns = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        saved, leaves = (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0), 0 if children[p] else 1
        for s, n in map(below, children[p]):
            saved, leaves = saved + s, leaves + n
        totals[p] = (leaves, saved)
        return saved, leaves

    totals = {}
    if members:
        below(())
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *totals[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


@pytest.fixture(scope="module")
def rows():
    """Conversations made up for the test: common starts, copies, ties, nulls, repeated rows, missing first ones, a long text."""
    rng = random.Random(5)
    said = ["hello", "how are you", "Größe?", "", None, "fine", "x" * 1_200_000]
    out = []
    for c in range(160):
        if c % 15 == 0:
            continue
        for t in range(rng.randint(1, 11)):
            role = ["user", "assistant", None][t % 2 if rng.random() < 0.95 else 2]
            out.append((c, t if rng.random() < 0.97 else None, role, rng.choice(said[:3] if t < 3 else said[:6])))
    out += [(c, t, "user", "the same") for c in range(200, 240) for t in range(4)]
    return out + out[:9] + [(7, 1, "user", said[6]), (7, 1, "assistant", "tied"), (None, 0, "user", "nobody's")]


@pytest.mark.parametrize("burst", [256, 20, 3, 1])
def test_trie_equals_nested_dictionaries(spark, rows, monkeypatch, burst):
    monkeypatch.setattr(ct, "BURST", burst)
    table = spark.createDataFrame([(*r, "b", 1) for r in rows], "conv_id long, turn int, role string, text string, box string, depth int")
    got = [tuple(-1 if v is None else v for v in r) for r in ct.conversation_trie(table).collect()]
    assert sorted(got) == plain_trie(rows)


def test_no_rows_no_nodes(spark):
    assert ct.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
