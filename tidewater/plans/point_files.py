"""Jobs over point files held as lines (table ``coordinate_lines``).

Every job takes ``(spark, folder)`` and returns a DataFrame; each file is
clustered on its own, all files in the same Spark jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import density_peaks as dp
from tidewater.operators.density_peaks import AUTO, LOCAL, DensityPeaks
from tidewater.operators.grid import HALF_NEIGHBOURHOOD, neighbour_join, with_cell
from tidewater.functions.columns import euclid
from tidewater.session import new_output_path, output_dir, read_table
from tidewater.sources.cluster_runs import write_cluster_runs, write_label_files
from tidewater.sources.coordinates import (
    all_points,
    parse_coordinate_csv,
    parse_delimited_points,
    split_coordinate_csv,
    split_delimited_points,
)

LINES = "coordinate_lines"
SWEEP_PERCENTS = (10, 20, 30, 40, 50)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES).select("file_name", "line_no", "line")


def _grouped(points: DataFrame) -> DataFrame:
    return points.select(F.col("file_name").alias(dp.GROUP), "id", "x", "y")


def csv_points(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted points of the comma-separated files."""
    return parse_coordinate_csv(_lines(spark, folder))


def csv_clustering(spark: SparkSession, folder: str, percent: int = 30) -> DensityPeaks:
    return DensityPeaks(_grouped(csv_points(spark, folder)), percent=percent, conventions=AUTO)


def _info_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema=schema)


def _ungroup(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(dp.GROUP, "file_name")


# --------------------------------------------------------------------- parsing
def parse_coordinate_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered points of every comma-separated file; rejected lines are quarantined."""
    lines = _lines(spark, folder)
    _, rejected = split_coordinate_csv(lines)
    _quarantine(spark, rejected, "coordinate_csv")
    return parse_coordinate_csv(lines)


def parse_delimited_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered points of every space- and tab-separated file; rejected lines are quarantined."""
    lines = _lines(spark, folder)
    _, rejected = split_delimited_points(lines)
    _quarantine(spark, rejected, "delimited_points")
    return parse_delimited_points(lines)


def _quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> str:
    path = new_output_path(spark, f"quarantine/{name}")
    rejected.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------------ clustering
def cutoff_distance(spark: SparkSession, folder: str, percent: int = 30) -> DataFrame:
    """Kernel width dc per comma-separated file, with n, m and the non-zero pair count."""
    info = csv_clustering(spark, folder, percent).cutoffs()
    rows = [{"file_name": g, "n": gi.n, "m": gi.m, "pairs": gi.pairs,
             "dc": gi.dc if gi.error is None else None, "error": gi.error} for g, gi in info.items()]
    return _info_frame(spark, rows, "file_name string, n long, m long, pairs long, dc double, error string")


def approximate_cutoff_distance(spark: SparkSession, folder: str, percent: int = 30,
                                rank_error: float = 0.01) -> DataFrame:
    """dc per file to within a rank error of max(1, rank_error * m), for very large files."""
    job = DensityPeaks(_grouped(csv_points(spark, folder)), percent=percent, rank_tolerance=rank_error)
    info = job.cutoffs()
    rows = [{"file_name": g, "n": gi.n, "m": gi.m, "dc": gi.dc if gi.error is None else None}
            for g, gi in info.items()]
    return _info_frame(spark, rows, "file_name string, n long, m long, dc double")


def local_density(spark: SparkSession, folder: str) -> DataFrame:
    """Quantised Gaussian-kernel density of every point, and its share of the file's greatest."""
    return _ungroup(csv_clustering(spark, folder).point_density()).select(
        "file_name", "id", "rho", "rho_norm")


def nearest_denser(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest strictly denser point of every point, and the distance to it."""
    return _ungroup(csv_clustering(spark, folder).point_graph()).select(
        "file_name", "id", "parent_id", "delta")


def decision_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Density, distance to a denser point, centre score and score rank of every point."""
    return _ungroup(csv_clustering(spark, folder).point_graph()).select(
        "file_name", "id", "rho", "delta", "parent_id", "gamma", "rank")


def estimate_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic cluster count and number of distinct scores per file."""
    info = csv_clustering(spark, folder).cluster_counts()
    rows = [{"file_name": g, "k": gi.k, "distinct_scores": gi.distinct_scores}
            for g, gi in info.items() if gi.error is None]
    return _info_frame(spark, rows, "file_name string, k int, distinct_scores long")


def select_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Every point holding one of its file's k highest distinct scores, labelled by rank."""
    job = csv_clustering(spark, folder)
    centres = job.centers().select(dp.GROUP, "x", "y", "cluster", "gamma")
    return _ungroup(job.points.join(centres, on=[dp.GROUP, "x", "y"])).select(
        "file_name", "id", "cluster", "gamma")


def propagate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every point, from the first centre up its parent chain, and the links followed."""
    return _ungroup(csv_clustering(spark, folder).point_labels()).select("file_name", "id", "cluster", "steps")


def coordinate_file_clusters(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Cluster every comma-separated file with an automatic k and save a run folder for each."""
    job = csv_clustering(spark, folder)
    failed = [g for g, gi in job.cutoffs().items() if gi.error]
    labels = _ungroup(job.point_labels()).select("file_name", "id", "x", "y", "cluster")
    root = out_root or os.path.join(output_dir(spark), "coordinate_file_clusters")
    write_cluster_runs(root, labels, _ungroup(job.summary()), labels, by="file_name")
    if failed:
        # Files that cannot be clustered are reported, the rest are kept.
        spark.createDataFrame([(f, "no_cutoff") for f in failed], "file_name string, error string") \
            .write.mode("append").parquet(os.path.join(root, "failed"))
    return labels


def cluster_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, size and mean member-to-centre distance of each automatic cluster per file."""
    return _ungroup(csv_clustering(spark, folder).summary()).select(
        "file_name", "cluster", "center_id", "center_x", "center_y", "size", "radius")


def cutoff_sweep(spark: SparkSession, folder: str, percents=SWEEP_PERCENTS) -> DataFrame:
    """dc, k and distinct scores per file for several neighbour percentages."""
    points = _grouped(csv_points(spark, folder))
    base = DensityPeaks(points)
    sites = base.sites
    rows = []
    for percent in percents:
        job = DensityPeaks(points, percent=percent, sites=sites)
        info = job.cluster_counts()
        for g, gi in info.items():
            ok = gi.error is None
            rows.append({"file_name": g, "percent": int(percent), "m": gi.m, "dc": gi.dc if ok else None,
                         "k": gi.k if ok else None, "distinct_scores": gi.distinct_scores if ok else None})
    return _info_frame(spark, rows,
                       "file_name string, percent int, m long, dc double, k int, distinct_scores long")


def fixed_k_clusters(spark: SparkSession, folder: str, k: int = 2, percent: int = 20,
                     out_root: str | None = None) -> DataFrame:
    """Cluster each space-separated file with a given k and the single-machine conventions.

    Files without two distinct points, or with fewer than k distinct centre scores, are
    listed under ``failed`` beside the label files.
    """
    points = parse_delimited_points(_lines(spark, folder)).filter(F.col("file_name").endswith(".txt"))
    job = DensityPeaks(_grouped(points), percent=percent, conventions=LOCAL, k=k)
    labels = _ungroup(job.point_labels()).select("file_name", "id", "cluster")
    root = out_root or os.path.join(output_dir(spark), "fixed_k_clusters")
    write_label_files(root, labels)
    failed = [(g, gi.error) for g, gi in job.info.items() if gi.error]
    if failed:
        # Files that cannot be clustered are reported, the rest are kept.
        spark.createDataFrame(failed, "file_name string, error string").write.mode("append").parquet(os.path.join(root, "failed"))
    return labels


# ------------------------------------------------------------------- distances
def max_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Point count and diameter of every point file."""
    job = DensityPeaks(_grouped(all_points(_lines(spark, folder))))
    dm = job.diameters()
    rows = [{"file_name": g, "n": gi.n, "dmax": dm[g]} for g, gi in job.info.items()]
    return _info_frame(spark, rows, "file_name string, n long, dmax double")


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Unordered point pairs (i < j) of the same group within ``radius``, with their distance."""
    cells = with_cell(points.withColumn("_r", F.lit(float(radius))), "x", "y", "_r", "c_")
    a = cells.select(dp.GROUP, F.col("id").alias("a_id"), F.col("x").alias("a_x"), F.col("y").alias("a_y"),
                     "c_cx", "c_cy")
    b = cells.select(dp.GROUP, F.col("id").alias("b_id"), F.col("x").alias("b_x"), F.col("y").alias("b_y"),
                     F.col("c_cx").alias("b_cx"), F.col("c_cy").alias("b_cy"))
    j = neighbour_join(a, b, dp.GROUP, ("c_cx", "c_cy"), ("b_cx", "b_cy"), "b_id", HALF_NEIGHBOURHOOD)
    j = j.filter(~F.col("_same_cell") | (F.col("a_id") < F.col("b_id")))
    j = j.withColumn("d", euclid(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")))
    return j.filter(F.col("d") <= F.lit(float(radius))).select(
        dp.GROUP, F.least("a_id", "b_id").alias("i"), F.greatest("a_id", "b_id").alias("j"), "d")


def pairwise_distances_within(spark: SparkSession, folder: str, radius: float = 0.0005) -> DataFrame:
    """All pairs of points of the same file within ``radius``."""
    points = _grouped(all_points(_lines(spark, folder)))
    return _ungroup(pairs_within(points, radius))


# ------------------------------------------------------------------ plain SQL statements
# All-pairs statement of the clustering rules, in plain SQL over the table
# ``coordinate_lines`` (DuckDB dialect). It shares no code or plan with the
# grid jobs above, so tests compare the two.
COORDINATE_CSV_POINTS_SQL = r"""
WITH csv_lines AS (
    SELECT file_name, line_no, string_split(line, ',') AS f
    FROM coordinate_lines
    WHERE file_name LIKE '%.csv' AND NOT coalesce(contains(line, 'longitude'), false)
), csv_values AS (
    SELECT file_name, line_no, f[3] AS xs, f[4] AS ys FROM csv_lines
), csv_ok AS (
    SELECT file_name, line_no, CAST(xs AS DOUBLE) AS x, CAST(ys AS DOUBLE) AS y
    FROM csv_values
    WHERE regexp_full_match(xs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(ys, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS BIGINT) AS id, x, y
FROM csv_ok
"""

DENSITY_PEAKS_TEMPLATE_SQL = r"""
WITH points AS (__POINTS__),
sizes AS (
    SELECT file_name, count(*) AS n, CAST(floor(__PERCENT__ * count(*) / 100) AS BIGINT) AS m FROM points GROUP BY 1
), pairs AS (
    SELECT a.file_name, a.id AS i, b.id AS j,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
    FROM points a JOIN points b ON a.file_name = b.file_name AND a.id <> b.id
), nonzero AS (
    SELECT file_name, d, row_number() OVER (PARTITION BY file_name ORDER BY d) AS r
    FROM pairs WHERE i < j AND d > 0
), nonzero_stats AS (
    SELECT file_name, count(*) AS pairs, max(d) AS largest FROM nonzero GROUP BY 1
), cutoffs AS (
    SELECT s.file_name, s.n, s.m, coalesce(z.pairs, 0) AS pairs,
           CASE WHEN s.m + __OFFSET__ = 0 OR coalesce(z.pairs, 0) = 0 THEN NULL
                WHEN z.pairs < s.m + __OFFSET__ THEN z.largest
                ELSE (SELECT d FROM nonzero q WHERE q.file_name = s.file_name AND q.r = s.m + __OFFSET__) END AS dc
    FROM sizes s LEFT JOIN nonzero_stats z USING (file_name)
), diameters AS (
    SELECT p.file_name, coalesce(max(q.d), 0) AS dmax
    FROM points p LEFT JOIN pairs q ON q.file_name = p.file_name GROUP BY 1
), densities AS (
    SELECT p.file_name, p.id,
           coalesce(sum(CAST(floor(exp(-((q.d / c.dc) * (q.d / c.dc))) * 1000000000 + 0.5) AS BIGINT)), 0)
               AS rho_units
    FROM points p JOIN cutoffs c ON c.file_name = p.file_name AND c.dc IS NOT NULL
    LEFT JOIN pairs q ON q.file_name = p.file_name AND q.i = p.id
    GROUP BY 1, 2
), normed AS (
    SELECT *, max(rho_units) OVER (PARTITION BY file_name) AS max_units FROM densities
), parents AS (
    SELECT file_name, i AS id, j AS parent_id, d AS delta FROM (
        SELECT q.file_name, q.i, q.j, q.d,
               row_number() OVER (PARTITION BY q.file_name, q.i ORDER BY q.d, q.j __TIE__) AS r
        FROM pairs q
        JOIN normed a ON a.file_name = q.file_name AND a.id = q.i
        JOIN normed b ON b.file_name = q.file_name AND b.id = q.j
        WHERE b.rho_units > a.rho_units
    ) WHERE r = 1
), graph AS (
    SELECT n.file_name, n.id, CAST(n.rho_units AS DOUBLE) / 1000000000 AS rho,
           CASE WHEN n.max_units > 0 THEN CAST(n.rho_units AS DOUBLE) / CAST(n.max_units AS DOUBLE) END AS rho_norm,
           coalesce(p.delta, dm.dmax) AS delta, p.parent_id, dm.dmax
    FROM normed n LEFT JOIN parents p USING (file_name, id) JOIN diameters dm USING (file_name)
), scored AS (
    SELECT *, (delta / dmax) * rho_norm AS gamma FROM graph
), ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY gamma DESC) AS INTEGER) AS rank FROM scored
)
"""



def density_peaks_sql(points_sql: str, percent: int, rank_offset: int, tie: str) -> str:
    """The all-pairs statement for one set of conventions (``tie`` is 'DESC' for the highest id)."""
    return (DENSITY_PEAKS_TEMPLATE_SQL.replace("__POINTS__", points_sql).replace("__PERCENT__", str(int(percent)))
            .replace("__OFFSET__", str(int(rank_offset))).replace("__TIE__", tie))


ALL_PAIRS_DECISION_GRAPH_SQL = density_peaks_sql(COORDINATE_CSV_POINTS_SQL, 30, 0, "DESC")

CUTOFF_DISTANCE_SQL = ALL_PAIRS_DECISION_GRAPH_SQL + r"""
SELECT file_name, n, m, pairs, dc, CASE WHEN dc IS NULL THEN 'no_cutoff' END AS error FROM cutoffs
"""

LOCAL_DENSITY_SQL = ALL_PAIRS_DECISION_GRAPH_SQL + r"""
SELECT file_name, id, rho, rho_norm FROM graph
"""

NEAREST_DENSER_SQL = ALL_PAIRS_DECISION_GRAPH_SQL + r"""
SELECT file_name, id, parent_id, delta FROM graph
"""

DECISION_GRAPH_SQL = ALL_PAIRS_DECISION_GRAPH_SQL + r"""
SELECT file_name, id, rho, delta, parent_id, gamma, rank FROM ranked
"""

CLUSTER_COUNT_TAIL_SQL = r""", distinct_scores AS (
    SELECT file_name, gamma,
           row_number() OVER (PARTITION BY file_name ORDER BY gamma DESC) - 1 AS i,
           count(*) OVER (PARTITION BY file_name) AS total
    FROM (SELECT DISTINCT file_name, gamma FROM scored)
), gaps AS (
    SELECT *, CASE WHEN i = total - 1 THEN 0
                   ELSE gamma - lead(gamma) OVER (PARTITION BY file_name ORDER BY i) END AS s
    FROM distinct_scores
), ratios AS (
    SELECT *, CASE WHEN i = total - 1 OR lead(s) OVER (PARTITION BY file_name ORDER BY i) = 0 THEN 0
                   ELSE s / lead(s) OVER (PARTITION BY file_name ORDER BY i) END AS r
    FROM gaps
), peaks AS (
    SELECT *, lag(r) OVER (PARTITION BY file_name ORDER BY i) AS r_prev,
              lead(r) OVER (PARTITION BY file_name ORDER BY i) AS r_next
    FROM ratios
), counts AS (
    SELECT file_name,
           CAST(coalesce(min(i) FILTER (WHERE i > 0 AND i < total - 1 AND r > r_prev AND r > r_next) + 2, 2)
                AS INTEGER) AS k,
           CAST(max(total) AS BIGINT) AS distinct_scores
    FROM peaks GROUP BY 1
), centres AS (
    SELECT g.file_name, g.id, g.rank AS cluster, g.gamma
    FROM ranked g JOIN counts c USING (file_name) WHERE g.rank <= c.k
), chains AS (
    WITH RECURSIVE walk(file_name, id, cur, steps) AS (
        SELECT file_name, id, id, 0 FROM ranked
        UNION ALL
        SELECT w.file_name, w.id, g.parent_id, w.steps + 1
        FROM walk w JOIN ranked g ON g.file_name = w.file_name AND g.id = w.cur
        WHERE NOT EXISTS (SELECT 1 FROM centres c WHERE c.file_name = w.file_name AND c.id = w.cur)
    )
    SELECT * FROM walk
), labels AS (
    SELECT w.file_name, w.id, c.cluster, CAST(w.steps AS INTEGER) AS steps
    FROM chains w JOIN centres c ON c.file_name = w.file_name AND c.id = w.cur
)
"""

CLUSTER_COUNT_CTES_SQL = ALL_PAIRS_DECISION_GRAPH_SQL + CLUSTER_COUNT_TAIL_SQL

ESTIMATE_CLUSTER_COUNT_SQL = CLUSTER_COUNT_CTES_SQL + r"""
SELECT file_name, k, distinct_scores FROM counts
"""

SELECT_CENTERS_SQL = CLUSTER_COUNT_CTES_SQL + r"""
SELECT file_name, id, CAST(cluster AS INTEGER) AS cluster, gamma FROM centres
"""

PROPAGATE_LABELS_SQL = CLUSTER_COUNT_CTES_SQL + r"""
SELECT file_name, id, CAST(cluster AS INTEGER) AS cluster, steps FROM labels
"""

COORDINATE_FILE_CLUSTERS_SQL = CLUSTER_COUNT_CTES_SQL + r"""
SELECT l.file_name, l.id, p.x, p.y, CAST(l.cluster AS INTEGER) AS cluster
FROM labels l JOIN points p USING (file_name, id)
"""

CLUSTER_SUMMARIES_SQL = CLUSTER_COUNT_CTES_SQL + r""", anchors AS (
    SELECT c.file_name, c.cluster, min(c.id) AS center_id FROM centres c GROUP BY 1, 2
)
SELECT a.file_name, CAST(a.cluster AS INTEGER) AS cluster, a.center_id, cp.x AS center_x, cp.y AS center_y,
       count(*) AS size,
       avg(sqrt((p.x - cp.x) * (p.x - cp.x) + (p.y - cp.y) * (p.y - cp.y))) AS radius
FROM anchors a
JOIN points cp ON cp.file_name = a.file_name AND cp.id = a.center_id
JOIN labels l ON l.file_name = a.file_name AND l.cluster = a.cluster
JOIN points p ON p.file_name = l.file_name AND p.id = l.id
GROUP BY a.file_name, a.cluster, a.center_id, cp.x, cp.y
"""


# ------------------------------------------------------------------- spectral
def _tsv_points(spark: SparkSession, folder: str) -> DataFrame:
    points = parse_delimited_points(_lines(spark, folder)).filter(F.col("file_name").endswith(".tsv"))
    return _grouped(points)


def normalized_distance_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised all-pairs distance graph of each tab-separated file; bad files are reported aside."""
    from tidewater.operators.spectral import normalized_distance_graph as graph_of

    graph, errors = graph_of(_tsv_points(spark, folder))
    _ungroup(errors).write.mode("errorifexists").parquet(new_output_path(spark, "normalized_distance_graph/errors"))
    return _ungroup(graph).select("file_name", "i", "j", "w")


def spectral_embedding(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k eigenpairs of largest magnitude of each tab-separated file's normalised distance graph."""
    from tidewater.operators.spectral import leading_eigenpairs

    found = leading_eigenpairs(_tsv_points(spark, folder), k=k)
    return _ungroup(found).select("file_name", "component", "id", "eigenvalue", "value")


DELIMITED_POINTS_SQL = r"""
WITH raw AS (
    SELECT file_name, line_no, file_name LIKE '%.txt' AS is_txt,
           CASE WHEN file_name LIKE '%.txt' THEN string_split(line, ' ') ELSE string_split(line, chr(9)) END AS f
    FROM coordinate_lines
    WHERE file_name LIKE '%.txt' OR file_name LIKE '%.tsv'
), ok AS (
    SELECT file_name, line_no, CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y
    FROM raw
    WHERE CASE WHEN is_txt THEN len(f) >= 2 ELSE len(f) = 2 END
      AND regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS BIGINT) AS id, x, y
FROM ok
"""

ALL_POINTS_SQL = "SELECT * FROM (" + COORDINATE_CSV_POINTS_SQL + ") UNION ALL SELECT * FROM (" \
    + DELIMITED_POINTS_SQL + ")"

MAX_DISTANCE_SQL = r"""
WITH points AS (""" + ALL_POINTS_SQL + r"""),
far AS (
    SELECT a.file_name, max(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS dmax
    FROM points a JOIN points b ON a.file_name = b.file_name AND a.id < b.id GROUP BY 1
)
SELECT file_name, count(*) AS n, coalesce(max(far.dmax), 0.0) AS dmax
FROM points LEFT JOIN far USING (file_name) GROUP BY 1
"""

PAIRWISE_DISTANCES_WITHIN_SQL = r"""
WITH points AS (""" + ALL_POINTS_SQL + r"""),
pairs AS (
    SELECT a.file_name, a.id AS i, b.id AS j,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
    FROM points a JOIN points b ON a.file_name = b.file_name AND a.id < b.id
)
SELECT file_name, i, j, d FROM pairs WHERE d <= 0.0005
"""

FIXED_K_CLUSTERS_SQL = density_peaks_sql(
    "SELECT * FROM (" + DELIMITED_POINTS_SQL + ") WHERE file_name LIKE '%.txt'", 20, 1, "ASC") + r""", centres AS (
    SELECT file_name, id, rank - 1 AS cluster FROM ranked WHERE rank <= 2
), chains AS (
    WITH RECURSIVE walk(file_name, id, cur) AS (
        SELECT file_name, id, id FROM ranked
        UNION ALL
        SELECT w.file_name, w.id, g.parent_id
        FROM walk w JOIN ranked g ON g.file_name = w.file_name AND g.id = w.cur
        WHERE NOT EXISTS (SELECT 1 FROM centres c WHERE c.file_name = w.file_name AND c.id = w.cur)
    )
    SELECT * FROM walk
)
SELECT w.file_name, w.id, CAST(c.cluster AS INTEGER) AS cluster
FROM chains w JOIN centres c ON c.file_name = w.file_name AND c.id = w.cur
"""

CUTOFF_SWEEP_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + density_peaks_sql(COORDINATE_CSV_POINTS_SQL, p, 0, "DESC") + CLUSTER_COUNT_TAIL_SQL
    + f"""
SELECT c.file_name, {p} AS percent, c.m, c.dc, n.k, n.distinct_scores
FROM cutoffs c LEFT JOIN counts n USING (file_name))""" for p in SWEEP_PERCENTS)
