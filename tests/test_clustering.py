"""Density-peak clustering: grid jobs against a brute-force model, parsers on odd lines, SQL parity."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import density_peaks as dp
from tidewater.operators.density_peaks import AUTO, LOCAL, DensityPeaks
from tidewater.plans import point_files
from tidewater.sources.coordinates import split_coordinate_csv, split_delimited_points


def brute_force(xy: np.ndarray, percent: int, dc_offset: int, highest: bool):
    """Every quantity of the method by direct all-pairs computation (numpy)."""
    n = len(xy)
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    iu = np.triu_indices(n, 1)
    nz = np.sort(d[iu][d[iu] > 0])
    m = percent * n // 100
    rank = m + dc_offset
    dc = nz[-1] if len(nz) < rank else nz[rank - 1]
    k_units = np.floor(np.exp(-((d / dc) ** 2)) * 1e9 + 0.5).astype(np.int64)
    np.fill_diagonal(k_units, 0)
    rho = k_units.sum(1)
    dmax = d.max()
    parent = np.full(n, -1)
    delta = np.full(n, dmax)
    for i in range(n):
        cand = np.where(rho > rho[i])[0]
        if len(cand):
            best = min(cand, key=lambda j: (d[i, j], -j if highest else j))
            parent[i], delta[i] = best, d[i, best]
    gamma = delta / dmax * (rho / rho.max())
    return dc, rho, parent, delta, gamma


def points_frame(spark, xy, group="g"):
    rows = [(group, i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    return spark.createDataFrame(rows, f"{dp.GROUP} string, id long, x double, y double")


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    a = rng.normal((0, 0), 0.5, (60, 2))
    b = rng.normal((5, 5), 0.7, (50, 2))
    c = rng.normal((0, 6), 0.3, (30, 2))
    xy = np.round(np.vstack([a, b, c, a[:8]]), 3)  # a few exact repeats
    return xy


@pytest.mark.parametrize("conv, offset, highest", [(AUTO, 0, True), (LOCAL, 1, False)])
def test_grid_matches_brute_force(spark, blobs, conv, offset, highest):
    percent = 30 if conv is AUTO else 20
    dc, rho, parent, delta, gamma = brute_force(blobs, percent, offset, highest)
    job = DensityPeaks(points_frame(spark, blobs), percent=percent, conventions=conv, k=None if conv is AUTO else 2)
    assert job.cutoffs()["g"].dc == pytest.approx(dc, abs=0)
    got = {r["id"]: r for r in job.point_graph().collect()}
    for i in range(len(blobs)):
        r = got[i]
        assert round(r["rho"] * 1e9) == rho[i]
        assert (r["parent_id"] if r["parent_id"] is not None else -1) == parent[i]
        assert r["delta"] == pytest.approx(delta[i], rel=1e-12)
        assert r["gamma"] == pytest.approx(gamma[i], rel=1e-9)
    labels = {r["id"]: r["cluster"] for r in job.point_labels().collect()}
    assert len(labels) == len(blobs)
    for i in range(len(blobs)):  # a point and its parent share a label unless the point is a centre
        if parent[i] >= 0 and labels[i] != labels[parent[i]]:
            assert i in {r["id"] for r in job.points.join(job.centers(), on=[dp.GROUP, "x", "y"]).collect()}


@pytest.mark.parametrize("highest", [True, False])
def test_nearest_denser_site_at_any_distance(spark, highest):
    """A tight crowd, a sparse one far away, a lone outlier and equal distances, all searched at once."""
    rng = np.random.default_rng(5)
    xy = np.vstack([rng.normal((120, 30), 1e-5, (150, 2)), rng.uniform(-50, 50, (60, 2)), [[181.0, 0.0]],
                    [[0.0, 80.0], [1.0, 80.0], [-1.0, 80.0], [0.0, 81.0]]])
    rho = rng.integers(0, 40, len(xy))
    rho[-4:] = 41, 42, 42, 42
    rows = [("g", i, float(x), float(y), int(r), i, i) for i, ((x, y), r) in enumerate(zip(xy, rho, strict=True))]
    dens = spark.createDataFrame(
        rows, f"{dp.GROUP} string, sid long, x double, y double, rho_units long, min_id long, max_id long").withColumn("rho_units", F.col("rho_units").cast("decimal(38,0)"))
    found = {r.sid: (r.parent_sid, r.delta) for r in dp.nearest_denser_sites(
        dens, dens.filter("rho_units < 42"), highest, len(rows)).collect()}
    assert len(found) == int((rho < 42).sum())
    for i, (parent, delta) in found.items():
        d = np.where(rho > rho[i], np.sqrt(((xy - xy[i]) ** 2).sum(axis=1)), np.inf)
        ties = np.flatnonzero(d == d.min())
        assert (parent, delta) == (ties.max() if highest else ties.min(), pytest.approx(d.min(), rel=1e-12))


def test_search_for_denser_sites_shuffles_no_met_cells(spark, monkeypatch, capsys):
    """A site meets hundreds of cells; only its least distance to them may be shuffled, or large harbours fill the disks."""
    rows = [("g", i, float(i % 20), float(i // 20), i * 7 % 40, i) for i in range(400)]
    dens = spark.createDataFrame(rows, f"{dp.GROUP} string, sid long, x double, y double, rho_units long, min_id long").withColumn("max_id", F.col("min_id"))
    cut = dp.cut_lineage

    def explained(df):
        df.explain()
        return cut(df)

    monkeypatch.setattr(dp, "cut_lineage", explained)
    assert dp.nearest_denser_sites(dens, dens.filter("rho_units < 39"), True, len(rows)).count() == 390
    plans = capsys.readouterr().out
    assert "partial_min(_far" in plans and "Window" not in plans


def test_search_radius_holds_the_wanted_pairs(spark, blobs):
    """The radius is the least on the ladder whose cells hold enough pairs, wherever on the ladder it lies."""
    job = DensityPeaks(points_frame(spark, blobs))
    info, span = job.info, max(np.ptp(blobs, axis=0))
    for target in (1, 50, 3000, info["g"].pairs):
        held = {}
        for lv in range(dp.RADIUS_LEVELS + 1):
            ratio = 2.0 ** (lv - dp.RADIUS_LEVELS + 2)
            _, w = np.unique(np.floor((blobs - blobs.min(axis=0)) / (span * ratio / math.sqrt(2))), axis=0, return_counts=True)
            _, same = np.unique(blobs, axis=0, return_counts=True)
            held[span * ratio] = (w * (w - 1) // 2).sum() - (same * (same - 1) // 2).sum()
        assert dp.search_radius(job.sites, info, {"g": target})["g"] == pytest.approx(min(r for r, n in held.items() if n >= target))


def test_summary_sizes_sum(spark, blobs):
    job = DensityPeaks(points_frame(spark, blobs), percent=30)
    rows = job.summary().collect()
    assert sum(r["size"] for r in rows) == len(blobs)
    assert all(r["radius"] >= 0 for r in rows)


def test_no_cutoff_for_coincident_points(spark):
    job = DensityPeaks(points_frame(spark, np.array([[1.0, 1.0]] * 5)), percent=30)
    assert job.cutoffs()["g"].error == "no_cutoff"


def test_parsers_on_odd_lines(spark):
    rows = [
        ("p/a.csv", 1, "id,vessel,longitude,latitude,speed"),
        ("p/a.csv", 2, "1,v1,120.5,26.1,3"),
        ("p/a.csv", 3, ""),
        ("p/a.csv", 4, '2,"v, two",120.6,26.2,1'),
        ("p/a.csv", 5, "3,v3,120.7,,1"),
        ("p/a.csv", 6, "4,v4,120.7,NaN,1"),
        ("p/a.csv", 7, "5,v5,120.8,26.3,0"),
        ("p/b.txt", 1, "1.5 2.5 3"),
        ("p/b.txt", 2, "1.5  2.5"),
        ("p/b.txt", 3, "7"),
        ("p/c.tsv", 1, "1\t2"),
        ("p/c.tsv", 2, "1\t2\t3"),
        ("p/c.tsv", 3, "NaN\t2"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    ok, bad = split_coordinate_csv(lines)
    assert sorted((r["line_no"], r["x"], r["y"]) for r in ok.collect()) == [(2, 120.5, 26.1), (7, 120.8, 26.3)]
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4, 5, 6]
    ok2, bad2 = split_delimited_points(lines)
    assert sorted((r["file_name"], r["line_no"]) for r in ok2.collect()) == [("p/b.txt", 1), ("p/c.tsv", 1)]
    assert len(bad2.collect()) == 4


def _duck(data_dir):
    con = duckdb.connect()
    path = os.path.join(data_dir, "sf0.01", "coordinate_lines.parquet")
    con.execute(f"CREATE VIEW coordinate_lines AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(rows):
    def v(x):
        return round(x, 9) if isinstance(x, float) and not math.isnan(x) else x
    return sorted(tuple(v(x) for x in r) for r in rows)


@pytest.mark.parametrize("name, job, sql", [
    ("cutoff_distance", point_files.cutoff_distance, point_files.CUTOFF_DISTANCE_SQL),
    ("decision_graph", point_files.decision_graph, point_files.DECISION_GRAPH_SQL),
    ("propagate_labels", point_files.propagate_labels, point_files.PROPAGATE_LABELS_SQL),
    ("cluster_summaries", point_files.cluster_summaries, point_files.CLUSTER_SUMMARIES_SQL),
])
def test_matches_all_pairs_sql(spark, data_dir, name, job, sql):
    want = _duck(data_dir).execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, os.path.join(data_dir, "sf0.01")).collect()]
    assert _norm(got) == _norm(want)


def test_pairs_within_radius_brute_force(spark, blobs):
    pts = points_frame(spark, blobs)
    got = {(r["i"], r["j"]): r["d"] for r in point_files.pairs_within(pts, 0.3).collect()}
    n = len(blobs)
    want = {}
    for i in range(n):
        for j in range(i + 1, n):
            d = math.dist(blobs[i], blobs[j])
            if d <= 0.3:
                want[(i, j)] = d
    assert set(got) == set(want)


def test_approximate_clusters_label_every_point(spark, blobs):
    out = dp.approximate_clusters(points_frame(spark, blobs), percent=30)
    assert out.select("id").distinct().count() == len(blobs)
    assert out.filter(F.col("cluster").isNull()).count() == 0


@pytest.mark.parametrize("highest", [True, False])
def test_most_denser_sites_are_found_in_strips(spark, monkeypatch, highest):
    """Few sites may be left to the search through cells, which writes several rows for each of them."""
    xy = np.array([(i % 60, i // 60) for i in range(3600)], float)  # a lattice has many equal distances
    rho = np.random.default_rng(3).integers(0, 500, len(xy))
    rows = [("g", i, float(x), float(y), int(r), i, i, int(rho.max())) for i, ((x, y), r) in enumerate(zip(xy, rho, strict=True))]
    dens = spark.createDataFrame(rows, f"{dp.GROUP} string, sid long, x double, y double, rho_units long, min_id long, max_id long, max_rho_units long")
    left, search = [], dp.nearest_denser_sites
    monkeypatch.setattr(dp, "nearest_denser_sites", lambda d, s, h, n: left.append(n) or search(d, s, h, n))
    job = DensityPeaks(dens.select(dp.GROUP, F.col("sid").alias("id"), "x", "y"), conventions=AUTO if highest else LOCAL)
    monkeypatch.setattr(job, "density", lambda: dens)
    found = {r.sid: (r.parent_sid, r.parent_id, r.delta) for r in job.parents().collect()}
    assert len(found) == len(xy) and sum(left) < len(xy) / 4
    for i in np.flatnonzero(rho < rho.max()):
        d = np.where(rho > rho[i], np.sqrt(((xy - xy[i]) ** 2).sum(axis=1)), np.inf)
        ties = np.flatnonzero(d == d.min())
        parent = ties.max() if highest else ties.min()
        assert found[i] == (parent, parent, d.min())
