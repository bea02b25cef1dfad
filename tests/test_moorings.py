"""Stays, traffic and occupancy against plain loops; new moorings from a stream; positions in any store."""

from __future__ import annotations

import os
import random
from itertools import groupby

import numpy as np
import pytest

from tidewater.operators.density_peaks import ClusteringError
from tidewater.plans import positions
from tidewater.sources.positions import NUMERIC, PositionsTable

REPORT = "unique_id string, acquisition_time string, lng string, lat string, status string, contain string, source_file string"


@pytest.fixture(scope="module")
def history():
    """Made-up vessels; one has most reports. A position without a cluster isn't moored."""
    rng = random.Random(6)
    rows = [(1.0, float(t), rng.choice([1, 1, 1, 2, None])) for t in range(900)]
    return rows + [(float(v), float(rng.randint(0, 30) + 40 * k), rng.choice([1, 2, 3, None])) for v in range(2, 40) for k in range(rng.randint(1, 12))]


def plain_stays(history):
    out = []
    for (vessel, cluster), own in groupby(sorted(history, key=lambda r: r[:2]), key=lambda r: (r[0], r[2])):
        own = list(own)
        if cluster is not None:
            out.append((vessel, cluster, own[0][1], own[-1][1], len(own)))
    return out


def made_up_reports(rng, n, first, last):
    berths = [(120.0, 30.0), (120.5, 30.2), (121.0, 29.5)]
    out = []
    for i in range(n):
        x, y = berths[i % 3]
        out.append((str(rng.randint(1, 9)), str(rng.randint(first, last)), f"{x + rng.gauss(0, 0.003):.4f}", f"{y + rng.gauss(0, 0.003):.4f}",
                    rng.choice(["1", "1", "1", "0", "x"]), "0", "file"))
    return out


@pytest.mark.parametrize("fmt, options", [("parquet", {}), ("ORC", {}), ("json", {"compression": "gzip"}), ("csv", {"sep": "|"})])
def test_any_format_keeps_positions(spark, tmp_path, fmt, options):
    rows = [(1.0, 1e9 + 0.1, -0.1, 1e-17, 1.0, 3.0), (2.0, 1.5, 120.123456789012345, 1 / 3, 5.0, 0.0)]
    store = PositionsTable(spark, str(tmp_path / "store"), fmt, options)
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in NUMERIC))
    store.upsert(table)
    store.upsert(table.select(*reversed(NUMERIC)))
    assert sorted(map(tuple, store.read().collect())) == rows


def test_an_unknown_format_fails_with_its_name(spark, tmp_path):
    store = PositionsTable(spark, str(tmp_path / "store"), "nosuchformat")
    with pytest.raises(Exception, match="nosuchformat"):
        store.upsert(spark.createDataFrame([(1.0,) * 6], ", ".join(f"{c} double" for c in NUMERIC)))


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_positions_as_text_are_stored_compressed(spark, tmp_path, fmt):
    store = PositionsTable(spark, str(tmp_path / "store"), fmt)
    store.upsert(spark.createDataFrame([(1.0,) * 6], ", ".join(f"{c} double" for c in NUMERIC)))
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.startswith("part-")]
    assert files and all(f.endswith(".gz") for f in files)
    assert store.read().count() == 1
