"""Position ingest and ship-type jobs on small rows built here, odd rows included."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ships as S
from tidewater.sources.positions import PositionsTable, merge_positions, split_reports
from tidewater.streaming.scoring import parse_feature_lines

RAW = "unique_id string, acquisition_time string, lng string, lat string, status string, contain string, " \
      "source_file string"
REPORTS = [
    ("8000000007", "1450000000", "120.5", "26.1", "1", "0", "rx1/a.csv"),
    ("8000000007", "1450000000", "120.5", "26.1", "1", "0", "rx1/a.csv"),  # exact repeat
    ("8000000007", "1450000000", "120.6", "26.1", "5", "0", "rx1/b.csv"),  # same key, other values
    ("unique_id", "acquisition_time", "lng", "lat", "status", "contain", "rx1/a.csv"),  # header as a row
    ("8000000008", "1450000001", "181.000000", "26.1", "0", "", "rx1/a.csv"),
    ("8000000008", "1450000002", "N/A", "26.1", "0", "0", "rx1/a.csv"),
    ("8000000008", "1450000003", "120.1", "26.1", " 1", "0", "rx1/a.csv"),
    ("8000000008", "1450000004", "120.1", "26.1", "1.0", "0", "rx1/a.csv"),
    ("8000000008", "2015-12-05 10:22:31", "120.1", "26.1", "1", "0", "rx1/a.csv"),
    ("8000000009", " 1450000005 ", "181.000000", "26.1", "3", "0", "rx2/a.csv"),
    ("8000000009", "1450000006", None, "26.1", None, None, "rx2/a.csv"),
]


def test_validation_reasons(spark):
    raw = spark.createDataFrame(REPORTS, RAW)
    valid, rejected = split_reports(raw)
    reasons = sorted((r["acquisition_time"], r["reason"]) for r in rejected.collect())
    assert reasons == sorted([
        ("acquisition_time", "status_not_digits"), ("1450000001", "bad_number"), ("1450000002", "bad_number"),
        ("1450000003", "status_not_digits"), ("1450000004", "status_not_digits"),
        ("2015-12-05 10:22:31", "bad_number"), ("1450000006", "status_not_digits")])
    assert valid.count() + rejected.count() == len(REPORTS)
    merged = {(r["unique_id"], r["acquisition_time"]): r for r in merge_positions(valid).collect()}
    assert set(merged) == {(8000000007.0, 1450000000.0), (8000000009.0, 1450000005.0)}
    assert merged[(8000000009.0, 1450000005.0)]["lng"] == 181.0


def test_upsert_is_idempotent(spark, tmp_path):
    valid, _ = split_reports(spark.createDataFrame(REPORTS, RAW))
    table = PositionsTable(spark, str(tmp_path / "positions"))
    table.upsert(valid.limit(100))
    first = sorted(tuple(r) for r in table.read().collect())
    table.upsert(valid)
    table.upsert(valid, load_id="again")
    table.upsert(valid, load_id="again")
    assert sorted(tuple(r) for r in table.read().collect()) == first


def test_ship_examples_and_split(spark):
    rows = [
        ("a", "n", 100.0, 20.0, 10.0, 1.0, 500.0, "p", 1),
        ("b", "", 100.0, 20.0, None, 1.0, 500.0, None, 2),
        ("c", "n", 100.0, 20.0, 10.0, 2.0, float("nan"), "p", 3),
        ("d", "n", -1.0, 20.0, 10.0, 2.0, 500.0, "p", 4),
        ("e", "n", -1.0, 20.0, 10.0, 2.0, 500.0, "p", None),
        ("f", "n", -1.0, 20.0, 10.0, 2.0, 500.0, "p", 3),
    ]
    df = spark.createDataFrame(rows, "vessel_code string, vessel_name string, length_dm double, beam_dm double, "
                                     "depth_dm double, hull_type double, tonnage double, home_port string, "
                                     "shiptype int")
    ex = {r["vessel_code"]: r for r in S.ship_examples(df).collect()}
    assert ex["a"]["label"] == 0.0 and ex["a"]["features"] == [100.0, 20.0, 10.0, 1.0, 500.0]
    assert ex["b"]["reason"] == "missing_feature" and ex["c"]["reason"] == "missing_feature"
    assert ex["d"]["reason"] == "bad_label" and ex["e"]["reason"] == "bad_label"
    assert ex["f"]["label"] == 2.0 and ex["f"]["features"][0] == -1.0
    once = sorted((r["vessel_code"], r["set"]) for r in S.ship_examples(df).withColumn("set", S.split_set()).collect())
    again = sorted((r["vessel_code"], r["set"]) for r in
                   S.ship_examples(df.repartition(3)).withColumn("set", S.split_set()).collect())
    assert once == again


def test_feature_line_reasons(spark):
    rows = [(1, "1310 180 350 350 8500"), (2, "1\t2  3 4 5  "), (3, "   "), (4, ""), (5, " 1 2 3 4 5"),
            (6, "1 2 3 4"), (7, "1 2 3 4 5 6"), (8, "1 n/a 3 4 5"), (9, "1.2.3 2 3 4 5"), (10, "1.31e3 2 3 4 5")]
    df = spark.createDataFrame(rows, "seq long, line string").withColumn("received_at", F.current_timestamp())
    got = {r["seq"]: (r["reason"], r["features"]) for r in parse_feature_lines(df).collect()}
    assert got[1] == (None, [1310.0, 180.0, 350.0, 350.0, 8500.0])
    assert got[2] == (None, [1.0, 2.0, 3.0, 4.0, 5.0])
    assert got[3][0] == "blank" and got[4][0] == "blank"
    assert got[5][0] == "bad_number"
    assert got[6][0] == "wrong_width" and got[7][0] == "wrong_width"
    assert got[8][0] == "bad_number" and got[9][0] == "bad_number"
    assert got[10] == (None, [1310.0, 2.0, 3.0, 4.0, 5.0])


@pytest.fixture(scope="module")
def ship_folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_models_meet_floors(spark, ship_folder):
    from tidewater.plans import ships

    tree = ships.ship_type_decision_tree(spark, ship_folder).first()
    assert tree["accuracy"] >= 0.80
    forest = ships.ship_type_random_forest(spark, ship_folder).first()
    assert forest["accuracy"] >= 0.82
    trip = ships.model_round_trip(spark, ship_folder).first()
    assert trip["mismatches"] == 0 and trip["rows"] == tree["test_rows"]


def test_examples_of_one_full_task_are_dealt_evenly(spark):
    examples = spark.range(1000).coalesce(1)
    dealt = S.spread(examples, rows=300)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 300
    assert S.spread(examples, rows=1000).rdd.getNumPartitions() == 1
