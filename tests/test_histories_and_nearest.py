"""Runs, earlier rows, running sums and nearest sites against plain loops."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest

from tidewater.operators.histories import running_sums, runs, with_previous

SCHEMA = "ship int, at double, berth int"


@pytest.fixture(scope="module")
def history():
    """One ship holds most rows, and lies at one berth for longer than any range."""
    rng = random.Random(8)
    rows = [(1, float(t), 4 if 100 < t < 900 else rng.choice([None, 1, 1, 1, 2])) for t in range(1200)]
    rows += [(s, float(t), rng.choice([None, 1, 2])) for s in range(2, 40) for t in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    return rows


def test_runs_equal_a_plain_loop(spark, history):
    want = []
    for (ship, berth), own in groupby(sorted(history, key=lambda r: r[:2]), key=lambda r: (r[0], r[2])):
        own = list(own)
        if berth is not None:
            want.append((ship, berth, own[0][1], own[-1][1], len(own)))
    got = runs(spark.createDataFrame(history, SCHEMA).repartition(7), ["ship"], "at", "berth")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert runs(spark.createDataFrame([], SCHEMA), ["ship"], "at", "berth").count() == 0


def test_previous_row_and_running_sums(spark, history):
    table = spark.createDataFrame(history, SCHEMA)
    ordered = sorted(history, key=lambda r: r[:2])
    want = {b[:2]: a[2] if a[0] == b[0] else "none" for a, b in zip([(None,), *ordered], ordered)}
    got = with_previous(table, ["ship"], "at", ["berth"]).collect()
    assert {(r.ship, r.at): r.previous.berth if r.previous else "none" for r in got} == want and len(got) == len(history)
    summed = running_sums(table.selectExpr("ship", "floor(at / 3) as at", "1 as n"), ["ship"], "at", ["n"]).collect()
    assert all(r.n == sum(1 for s, t, _ in history if s == r.ship and t // 3 <= r.at) for r in summed)
