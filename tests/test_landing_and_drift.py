"""Pages and lines that land as files, and the drift of live features."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from tidewater.operators import ships as S
from tidewater.plans import judgments
from tidewater.plans.ships import drift
from tidewater.streaming.scoring import TextScoringStream, parse_feature_lines, score_lines


def test_landing_report_counts_each_folder(spark, tmp_path):
    # Pages made up for the test.
    good = '<div id="wenshu"><p>某某市人民法院</p><p>（2014）某民初字第1号</p></div>'
    pages = [("/b/t1.htm", good), ("/a/t1.htm", good), ("/b/t2.htm", "<p>nothing</p>"), ("/b/deep/t2.htm", '<div id="wenshu">no number</div>'),
             ("/b/doc.htm", good), ("/c/doc.htm", good), ("t1.htm", good)]
    got = judgments.landing_report(spark, spark.createDataFrame(pages, "path string, html string"), str(tmp_path / "out"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        "": (1, 1, 0, 0, 0), "/a": (1, 1, 0, 0, 1), "/b": (3, 2, 1, 0, 1), "/b/deep": (1, 0, 0, 1, 1), "/c": (1, 1, 0, 0, 0)}
    assert spark.read.text(str(tmp_path / "out" / "report")).count() == 6
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 2


def test_text_lines_are_scored_once_across_a_restart(spark, tmp_path):
    records = [(f"v{i}", "n", 100.0 + i % 9, 20.0, 10.0, 1.0 + i % 2, 500.0 * (i % 3), "p", 1 + i % 3) for i in range(90)]
    usable = S.usable(S.ship_examples(spark.createDataFrame(
        records, "vessel_code string, vessel_name string, length_dm double, beam_dm double, depth_dm double, hull_type double, tonnage double, home_port string, shiptype int")))
    model = S.fit_decision_tree(usable, usable)
    landing = tmp_path / "landing"
    files = [["100 20 10 1 500", "100 20 10 1 500", "", "1 2 3"], ["100 20 10 1 500", "105\t20 10 2 1000 ", "a b c d e"], ["100 20 10 2 0"]]
    for k, lines in enumerate(files):
        (landing / f"day{k}").mkdir(parents=True)
        (landing / f"day{k}" / "lines.txt").write_text("\n".join(lines) + "\n")
        TextScoringStream(spark, str(tmp_path / "stream"), model).run(str(landing), trigger="0 seconds")
    stream = TextScoringStream(spark, str(tmp_path / "stream"), model)
    stream.run(str(landing), trigger="0 seconds")
    every = parse_feature_lines(spark.createDataFrame([(x,) for lines in files for x in lines], "line string"))
    columns = ["line", "features", "prediction", "predicted_label"]
    rows = lambda df: Counter((r[0], tuple(r[1]), r[2], r[3]) for r in df.select(columns).collect())
    assert rows(stream.predictions()) == rows(score_lines(model, every)) and stream.predictions().count() == 5
    assert Counter(r.reason for r in spark.read.parquet(stream.quarantine_path).collect()) == {"blank": 1, "wrong_width": 1, "bad_number": 1}


def test_drift_equals_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    training = np.round(rng.normal(10, 3, (300, 5)), 0)  # many ties
    live = {"2015-12": np.round(rng.normal(11, 3, (80, 5)), 0), "2016-01": training[:40], "2016-02": training[:30] + 1000}
    features = lambda x: [float(v) for v in x]
    rows = [(m, features(x)) for m, own in live.items() for x in own]
    table = spark.createDataFrame(rows, "month string, features array<double>")
    train = spark.createDataFrame([(features(x),) for x in training], "features array<double>")
    got = {(r.month, r.feature): r for r in drift(train, table).collect()}
    assert len(got) == 15
    for (month, feature), r in got.items():
        a, b = training[:, S.FEATURES.index(feature)], live[month][:, S.FEATURES.index(feature)]
        plain = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.concatenate([a, b]))
        assert np.allclose([r.drift, r.training_mean, r.live_mean], [plain, a.mean(), b.mean()])
        assert (r.training_rows, r.live_rows) == (len(a), len(b))
    alone = drift(train.limit(0), table).first()
    assert alone.training_rows == 0 and alone.drift is None and alone.training_mean is None
    assert drift(train, table.limit(0)).count() == 0
