"""Jobs against their plain-SQL statements (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tidewater.plans import judgments, point_files, positions, ships

TABLES = ["coordinate_lines", "position_reports", "judgment_pages", "ship_records", "feature_lines"]

CASES = [
    ("parse_delimited_points", point_files.parse_delimited_points_job, point_files.DELIMITED_POINTS_SQL),
    ("max_distance", point_files.max_distance, point_files.MAX_DISTANCE_SQL),
    ("pairwise_distances_within", point_files.pairwise_distances_within, point_files.PAIRWISE_DISTANCES_WITHIN_SQL),
    ("fixed_k_clusters", point_files.fixed_k_clusters, point_files.FIXED_K_CLUSTERS_SQL),
    ("rejected_position_reports", positions.rejected_position_reports, positions.REJECTED_POSITION_REPORTS_SQL),
    ("document_ids", judgments.document_ids, judgments.DOCUMENT_IDS_SQL),
    ("duplicate_judgments", judgments.duplicate_judgments, judgments.DUPLICATE_JUDGMENTS_SQL),
    ("ship_examples", ships.ship_examples, ships.SHIP_EXAMPLES_SQL),
    ("label_index", ships.label_index, ships.LABEL_INDEX_SQL),
    ("feature_categories", ships.feature_categories, ships.FEATURE_CATEGORIES_SQL),
]


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 9)
        if isinstance(x, list | tuple):
            return tuple(v(y) for y in x)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, "sf0.01", f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, duck, name, job, sql):
    want = duck.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, os.path.join(data_dir, "sf0.01")).collect()]
    assert _norm(got) == _norm(want)
