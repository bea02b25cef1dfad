"""Pairs of close points against all pairs, and what finding them moves."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tidewater.operators import close_pairs as cp
from tidewater.operators import density_peaks as dp

SCHEMA = "grp string, sid long, x double, y double, w long"


@pytest.mark.parametrize("flat", ["", "x", "y"])
def test_close_pairs_are_all_pairs_within_reach(spark, monkeypatch, flat):
    """Over many strips, in batches that end amid a strip, with repeated places, and with all points on one line."""
    for name, value in (("SQUARE", 16), ("MET", 4), ("HELD", 100)):
        monkeypatch.setattr(cp, name, value)
    rng = np.random.default_rng(5)
    rows, reach, wanted = [], {"wide": 0.1, "small": 1.0, "single": 1.0}, []
    for g, n in (("wide", 600), ("small", 60), ("single", 1)):
        at = {a: np.zeros(n) if a == flat else rng.normal(0, 2, n).round(2) for a in "xy"}
        own = [(g, i, float(x), float(y), i % 3 + 1) for i, (x, y) in enumerate(zip(at["x"], at["y"], strict=True))]
        rows += own
        for a, b in combinations(own, 2):
            d = float(np.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2))
            if d <= reach[g]:
                wanted.append((g, (a[1], a[4]), (b[1], b[4]), d))
    found = cp.close_pairs(spark.createDataFrame(rows, SCHEMA).repartition(3), "grp", reach).collect()
    assert sorted((r.grp, *sorted([(r.a_sid, r.a_w), (r.b_sid, r.b_w)]), r.d) for r in found) == sorted(wanted)


def test_strips_are_wider_than_the_reach(spark, monkeypatch):
    """However crowded a place is, no point goes to more than two strips."""
    monkeypatch.setattr(cp, "SQUARE", 16)
    rng = np.random.default_rng(6)
    rows = [("g", i, float(x), float(y), 1) for i, (x, y) in enumerate(rng.normal(0, 1, (20_000, 2)) ** 5)]
    borders = cp.strip_borders(spark.createDataFrame(rows, SCHEMA), "grp", {"g": 0.5})["g"]
    assert len(borders) > 3 and np.diff(borders).min() > 0.5


def test_sites_of_least_density_are_no_candidates(spark, monkeypatch):
    """A search for denser sites keeps only sites that are denser than one of those searching."""
    rows = [("g", i, float(i % 50), float(i // 50), i, i, 1000 * (i % 50 == 7)) for i in range(1000)]
    dens = spark.createDataFrame(rows, "grp string, sid long, x double, y double, min_id long, max_id long, rho_units long")
    kept, cut = [], dp.cut_lineage
    monkeypatch.setattr(dp, "cut_lineage", lambda df: kept.append(df.count()) or cut(df))
    found = dp.nearest_denser_sites(dens, dens.filter("rho_units = 0"), True, 980).select("sid", "parent_sid", "delta").collect()
    assert kept[0] == 20
    assert sorted(map(tuple, found)) == [(i, i - i % 50 + 7, float(abs(i % 50 - 7))) for i in range(1000) if i % 50 != 7]
