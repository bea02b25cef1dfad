"""Inputs that once gave wrong or missing results: late peaks, tiny extents, tables stored as folders, odd pages."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.functions.html_text import text_of_element
from tidewater.operators import density_peaks as dp
from tidewater.operators.density_peaks import DensityPeaks
from tidewater.operators.hulls import diameters
from tidewater.plans import point_files
from tidewater.plans.judgments import written_year
from tidewater.streaming.pages import CaseExtractionStream


def first_peak(scores: list[float]) -> int:
    """The cluster count by its definition, over all scores at once."""
    n = len(scores)
    gaps = [scores[i] - scores[i + 1] for i in range(n - 1)] + [0.0]
    ratios = [gaps[i] / gaps[i + 1] if i < n - 1 and gaps[i + 1] else 0.0 for i in range(n)]
    return next((i + 2 for i in range(1, n - 1) if ratios[i] > ratios[i - 1] and ratios[i] > ratios[i + 1]), 2)


def test_cluster_count_of_one_group_ignores_the_others(spark):
    late = list(np.cumsum(1.0 + 0.01 * np.arange(300))[::-1] + 1000)  # falling ratios: no peak among the first scores
    late[250:] = [x / (1 + i) for i, x in enumerate(late[250:])]
    groups = {"early": [9.0, 8.9, 8.0, 7.9, 7.7, 3.0, 2.9], "late": sorted(late, reverse=True), "flat": [2.0, 1.0], "one": [1.0]}
    rows = [(g, float(s), i + 1) for g, x in groups.items() for i, s in enumerate(x)]
    found = dict(dp.estimate_k(spark.createDataFrame(rows, f"{dp.GROUP} string, gamma double, rank int")).collect())
    assert found == {g: first_peak(x) for g, x in groups.items()}


def test_cutoff_of_points_close_together_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    xy = np.array([120.0, 30.0]) + np.round(rng.uniform(0, 1e-4, (300, 2)), 8)
    rows = [("g", i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    job = DensityPeaks(spark.createDataFrame(rows, f"{dp.GROUP} string, id long, x double, y double"), percent=30)
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))[np.triu_indices(300, 1)]
    assert np.isclose(job.cutoffs()["g"].dc, np.sort(d[d > 0])[300 * 30 // 100 - 1], rtol=1e-9)


def test_ends_of_block_elements_separate_words():
    assert text_of_element('<div id="wenshu"><p>a</p>b<div>c</div>d</div>', "wenshu") == "a b c d"
    assert text_of_element('<div id="wenshu">a<center>b</center>c<del>d</del>e\vf</div>', "wenshu") == "a b cde f"


def test_each_file_gets_its_own_run_folders(spark, tmp_path):
    lines = ["id,vessel,longitude,latitude,speed"] + [f"{i},v,{120 + i % 3 + i / 50},{30 + i % 2},0" for i in range(20)]
    rows = [(f"points/berths {n}.csv", i + 1, x) for n in "ab" for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(os.path.join(tmp_path, "coordinate_lines.parquet"))
    root = str(tmp_path / "runs")
    for _ in range(2):
        labels = point_files.coordinate_file_clusters(spark, str(tmp_path), out_root=root)
    folders = sorted(os.listdir(root))
    assert len(folders) == 2 and all(sorted(os.listdir(os.path.join(root, f))) == ["result1", "result2"] for f in folders)
    run = os.path.join(root, folders[0], "result2")
    saved = [tuple(map(int, r)) for r in spark.read.csv(os.path.join(run, "labels")).collect()]
    assert saved == sorted((r.id, r.cluster) for r in labels.collect() if r.file_name.endswith("a.csv"))
    assert spark.read.csv(os.path.join(run, "location")).count() == 20 and spark.read.csv(os.path.join(run, "radius")).count() >= 1


@pytest.mark.parametrize("kind", ["cloud", "circle", "line", "grid", "one"])
def test_diameters_equal_all_pairs(spark, kind):
    rng = np.random.default_rng(5)
    turn = rng.uniform(0, 7, 500)
    xy = {"cloud": rng.normal(0, 1, (500, 2)), "circle": np.stack([np.cos(turn), np.sin(turn)], 1), "line": np.outer(turn, [1.0, 2.0]),
          "grid": rng.integers(0, 9, (500, 2)).astype(float), "one": np.ones((5, 2))}[kind]
    rows = [("g" if i % 5 else "h", float(x), float(y)) for i, (x, y) in enumerate(xy)]
    found = dict(diameters(spark.createDataFrame(rows, "grp string, x double, y double").repartition(3), "grp").collect())
    for g in "gh":
        own = np.array([r[1:] for r in rows if r[0] == g])
        assert np.isclose(found[g], np.sqrt(((own[:, None] - own[None]) ** 2).sum(-1)).max(), rtol=1e-15)


def test_years_need_four_chinese_digits(spark):
    rows = spark.createDataFrame([("二〇一四年",), ("二〇1四年",), ("2014年",), (None,)], "d string")
    assert [r[0] for r in rows.select(written_year(F.col("d"))).collect()] == [2014, None, None, None]


def test_streams_read_a_table_kept_as_one_file(spark, tmp_path):
    # Pages made up for the test.
    page = '<div id="wenshu"><p>某某市人民法院</p><p>（2014）某初字第{}号</p></div>'
    rows = [{"path": f"/in/t20140101_{i}.htm", "html": page.format(i)} for i in range(4)]
    for name in ("judgment_pages.parquet", "other.parquet"):
        pq.write_table(pa.Table.from_pylist(rows), os.path.join(tmp_path, name))
    stream = CaseExtractionStream(spark, os.path.join(tmp_path, "stream"))
    stream.run(os.path.join(tmp_path, "judgment_pages.parquet"))
    assert sum(x.count() for x in (stream.records(), stream.rejected()) if x is not None) == 4


def test_a_file_with_too_few_scores_does_not_hold_up_the_rest(spark, tmp_path):
    lines = ["0 0 1", "1 1 1"]  # two points, one score
    good = [f"{x} {y} 1" for x, y in [(0, 0), (0, 0.1), (0.1, 0), (0.2, 0.1), (9, 9), (9, 9.1), (9.1, 9), (5, 5)]]
    rows = [("points/blobs_bad.txt", i + 1, x) for i, x in enumerate(lines)]
    rows += [("points/blobs_good.txt", i + 1, x) for i, x in enumerate(good)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(
        os.path.join(tmp_path, "coordinate_lines.parquet"))
    out = os.path.join(tmp_path, "out")
    labels = point_files.fixed_k_clusters(spark, str(tmp_path), k=3, percent=60, out_root=out).collect()
    assert {r.file_name for r in labels} == {"points/blobs_good.txt"} and len(labels) == len(good)
    failed = spark.read.parquet(os.path.join(out, "failed")).collect()
    assert [r.file_name for r in failed] == ["points/blobs_bad.txt"] and "distinct" in failed[0].error


def test_page_stream_reads_a_table_of_many_files_across_a_restart(spark, tmp_path):
    # Pages made up for the test.
    page = '<div id="wenshu"><p>某某市人民法院</p><p>（2014）某初字第{}号</p></div>'
    pages = spark.createDataFrame([(f"/in/t20140101_{i}.htm", page.format(i)) for i in range(6)], "path string, html string")
    table = os.path.join(tmp_path, "judgment_pages.parquet")
    pages.limit(3).repartition(3).write.parquet(table)
    CaseExtractionStream(spark, os.path.join(tmp_path, "stream")).run(table)
    pages.subtract(pages.limit(3)).repartition(2).write.mode("append").parquet(table)
    stream = CaseExtractionStream(spark, os.path.join(tmp_path, "stream"))
    stream.run(table)
    found = [x.count() if x is not None else 0 for x in (stream.records(), stream.rejected())]
    assert sum(found) == 6
