"""Jobs over vessel position reports (table ``position_reports``).

Ingest validates and upserts reports into the keyed positions table; the
mooring jobs cluster moored positions by density peaks, describe the
clusters and drill into one of them.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import density_peaks as dp
from tidewater.operators.density_peaks import AUTO, DensityPeaks
from tidewater.operators.indexing import dense_index
from tidewater.session import cut_lineage, new_output_path, output_dir, read_table
from tidewater.sources.cluster_runs import write_cluster_run
from tidewater.sources.positions import (
    KEY,
    PositionsTable,
    content_version,
    merge_positions,
    moored_points,
    saved_once,
    split_reports,
)

REPORTS = "position_reports"
MOORING_GROUP = "moored"
DRILL_CLUSTER = 3
DRILL_PATH = (3, 1)


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORTS).select(
        "unique_id", "acquisition_time", "lng", "lat", "status", "contain", "source_file")


def _folder_key(folder: str) -> str:
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def positions_table(spark: SparkSession, folder: str) -> PositionsTable:
    """The positions table fed from the reports of ``folder``."""
    return PositionsTable(spark, os.path.join(output_dir(spark), "positions", _folder_key(folder)))


# --------------------------------------------------------------------- ingest
def ingest_position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the reports, quarantine refused lines and upsert the rest; returns the table."""
    valid, rejected = split_reports(raw_reports(spark, folder))
    rejected.write.mode("errorifexists").parquet(new_output_path(spark, "quarantine/position_reports"))
    table = positions_table(spark, folder)
    # Named for its input, a load that is already in the table is skipped.
    table.upsert(valid, content_version(spark, os.path.join(folder, f"{REPORTS}.parquet")))
    return table.read()


def positions_store_round_trip(spark: SparkSession, folder: str, formats: tuple[str, ...] = ("parquet", "orc", "json", "csv"),
                               options: dict[str, str] | None = None) -> DataFrame:
    """Write the positions to a store of each format, twice, and compare what is read back.

    ``mismatches`` counts positions that aren't found with exactly their six values. ``options`` go
    to every format. A format that Spark doesn't find fails with its name.
    """
    rows = cut_lineage(positions(spark, folder))
    written, out = rows.count(), []
    for fmt in formats:
        store = PositionsTable(spark, new_output_path(spark, f"stores/{fmt}"), fmt, options)
        store.upsert(rows)
        store.upsert(rows)
        # Both sides hold a key once, so one join by key counts everything.
        kept = [F.col(f"kept.{c}") == F.col(f"back.{c}") for c in rows.columns]
        both = rows.withColumn("_kept", F.lit(True)).alias("kept").join(
            store.read().withColumn("_back", F.lit(True)).alias("back"), reduce(and_, kept[:len(KEY)]), "full")
        read_back, equal = both.agg(F.count("_back"), F.count_if(reduce(and_, kept))).first()
        out.append((store.fmt, written, read_back, written - equal))
    return spark.createDataFrame(out, "format string, written long, read_back long, mismatches long")


def rejected_position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that ingestion refuses, with the first reason each fails."""
    _, rejected = split_reports(raw_reports(spark, folder))
    return rejected


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions defined by the reports of ``folder`` (what ingestion upserts)."""
    valid, _ = split_reports(raw_reports(spark, folder))
    return merge_positions(valid)


# --------------------------------------------------------------------- mooring
def mooring_points(spark: SparkSession, folder: str, until: float | None = None) -> DataFrame:
    """Moored positions numbered 0..n-1 by (unique_id, acquisition_time); those before ``until`` if it is given."""
    pts = moored_points(positions(spark, folder))
    if until is not None:
        pts = pts.filter(F.col("acquisition_time") < until)
    numbered = dense_index(pts, [], KEY, id_col="id")
    return numbered.select("id", "x", "y", *KEY)


class MooringJob:
    """Clustering of the moored points of one folder, with drill-downs, computed once.

    ``until`` leaves out positions reported at that time or later.
    """

    def __init__(self, spark: SparkSession, folder: str, percent: int = 30, until: float | None = None):
        self.spark = spark
        self.percent = percent
        self.points = cut_lineage(mooring_points(spark, folder, until))
        grouped = self.points.select(F.lit(MOORING_GROUP).alias(dp.GROUP), "id", "x", "y")
        self.top = DensityPeaks(grouped, percent=percent, conventions=AUTO)
        self._labels = None

    def labels(self) -> DataFrame:
        if self._labels is None:
            lab = self.top.point_labels().select("id", "cluster")
            self._labels = cut_lineage(lab)
        return self._labels

    def clustered(self) -> bool:
        """Whether the points have a clustering."""
        found = self.top.cutoffs()
        return bool(found) and not found[MOORING_GROUP].error

    def drill(self, path: tuple[int, ...]) -> tuple[DensityPeaks, DataFrame]:
        """Re-cluster along ``path``; returns the last level's job and its point labels."""
        labels = self.labels()
        job = self.top
        for depth, label in enumerate(path):
            members = labels.filter(F.col("cluster") == label).select("id")
            if members.limit(1).count() == 0:
                raise dp.ClusteringError(f"cluster {label} does not exist at level {depth}")
            subset = self.points.join(members, on="id", how="left_semi")
            grouped = subset.select(F.lit(MOORING_GROUP).alias(dp.GROUP), "id", "x", "y")
            job = DensityPeaks(grouped, percent=self.percent, conventions=AUTO)
            bad = [g for g, gi in job.cutoffs().items() if gi.error]
            if bad or not job.info:
                raise dp.ClusteringError(f"cluster {label} at level {depth} cannot be clustered (no cutoff)")
            labels = cut_lineage(job.point_labels().select("id", "cluster"))
        return job, labels


def saved_moorings(spark: SparkSession, folder: str, until: float | None = None, job: MooringJob | None = None) -> DataFrame:
    """Moored points with their ``cluster``, from the run saved for the present reports.

    Without such a run the points are clustered and saved, by ``job`` if it is given.
    """
    root = os.path.join(output_dir(spark), "saved_moorings", moorings_version(spark, folder, until))

    def make() -> DataFrame:
        made = job or MooringJob(spark, folder, until=until)
        if not made.clustered():
            raise dp.ClusteringError("the moored positions cannot be clustered: no two of them lie apart, or there are too few")
        if not job:
            write_cluster_run(os.path.join(root, "runs"), made.labels(), _summary(made.top), made.points)
        return made.points.join(made.labels(), "id")

    return saved_once(spark, os.path.join(root, "labels"), make)


def moorings_version(spark: SparkSession, folder: str, until: float | None = None) -> str:
    """A name for the moored positions of ``folder``.

    With ``until`` it depends on the older positions alone, so reports that land later keep it.
    """
    if until is None:
        return content_version(spark, os.path.join(folder, f"{REPORTS}.parquet"))
    points = moored_points(positions(spark, folder)).filter(F.col("acquisition_time") < until)
    n, told = points.agg(F.count("*"), F.sum(F.xxhash64(*points.columns).cast("decimal(38, 0)"))).first()
    return hashlib.sha1(f"{_folder_key(folder)} {until} {n} {told}".encode()).hexdigest()[:16]


def _summary(job: DensityPeaks) -> DataFrame:
    return job.summary().select("cluster", "center_id", "center_x", "center_y", "size", "radius")


def mooring_clusters(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Cluster all moored points (automatic k); save the run and the drill-down of cluster 3."""
    job = MooringJob(spark, folder)
    labels = job.labels()
    root = out_root or os.path.join(output_dir(spark), "mooring_clusters", _folder_key(folder))
    locations = job.points.select("id", "x", "y")
    write_cluster_run(root, labels, _summary(job.top), locations)
    if job.clustered():
        saved_moorings(spark, folder, job=job)  # for the jobs that need the labels only
    try:
        sub_job, sub_labels = job.drill((DRILL_CLUSTER,))
        sub_locations = job.points.join(sub_labels.select("id"), on="id", how="left_semi").select("id", "x", "y")
        write_cluster_run(root, sub_labels, _summary(sub_job), sub_locations)
    except dp.ClusteringError as exc:
        spark.createDataFrame([(str(exc),)], "error string").write.mode("errorifexists").text(
            new_output_path(spark, "mooring_clusters/drill_errors"))
    return labels


def mooring_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, size and mean radius of each mooring cluster."""
    return _summary(MooringJob(spark, folder).top)


def mooring_decision_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Density, distance to a denser point and centre score of every moored point."""
    g = MooringJob(spark, folder).top.point_graph()
    return g.select("id", "rho", "delta", "parent_id", "gamma", "rank")


def mooring_drill_down(spark: SparkSession, folder: str, cluster: int = DRILL_CLUSTER) -> DataFrame:
    """Sub-cluster of every member of one mooring cluster, re-clustered on its own and saved as a run folder."""
    job, labels = MooringJob(spark, folder).drill((cluster,))
    write_cluster_run(os.path.join(output_dir(spark), "mooring_drill_down"), labels, job.summary(), job.points)
    return labels.select("id", F.col("cluster").alias("sub_cluster"))


def mooring_drill_down_summary(spark: SparkSession, folder: str, cluster: int = DRILL_CLUSTER) -> DataFrame:
    """Centre, size and mean radius of each sub-cluster of the drill-down."""
    sub_job, _ = MooringJob(spark, folder).drill((cluster,))
    return _summary(sub_job).withColumnRenamed("cluster", "sub_cluster")


def merge_labels(labels: DataFrame, sub_labels: DataFrame) -> DataFrame:
    """Re-clustered points take ``sub_cluster + K`` (K the greatest label); others keep theirs."""
    top = labels.agg(F.max("cluster").alias("_k"))
    merged = labels.join(sub_labels.select("id", "sub_cluster"), on="id", how="left").crossJoin(F.broadcast(top))
    return merged.select("id", F.coalesce(F.col("sub_cluster") + F.col("_k"), F.col("cluster"))
                         .cast("int").alias("cluster"))


def merge_subclusters(spark: SparkSession, folder: str, cluster: int = DRILL_CLUSTER) -> DataFrame:
    """The full labelling with the drill-down folded in above the existing labels."""
    job = MooringJob(spark, folder)
    _, sub = job.drill((cluster,))
    return merge_labels(job.labels(), sub.withColumnRenamed("cluster", "sub_cluster"))


def nested_drill_down(spark: SparkSession, folder: str, path: tuple[int, ...] = DRILL_PATH) -> DataFrame:
    """Labels at the last level of a chain of drill-downs along ``path``."""
    _, labels = MooringJob(spark, folder).drill(tuple(path))
    return labels.select("id", F.lit(len(path)).cast("int").alias("depth"), "cluster")


def cluster_vessel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports, distinct vessels and time span per mooring cluster."""
    joined = saved_moorings(spark, folder)
    # Reduce to one row per (cluster, vessel) first, so a hot vessel costs one row per task.
    per_vessel = joined.groupBy("cluster", "unique_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("acquisition_time").alias("_t0"),
        F.max("acquisition_time").alias("_t1"))
    return per_vessel.groupBy("cluster").agg(
        F.sum("_n").alias("points"), F.count(F.lit(1)).alias("vessels"),
        F.min("_t0").alias("first_time"), F.max("_t1").alias("last_time"))


def position_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the reports table as a stream into the positions table; returns the table.

    Progress is kept per input folder, so running again resumes where the
    last run stopped and adds nothing already applied.
    """
    from tidewater.streaming.positions import PositionStream

    root = os.path.join(output_dir(spark), "position_stream", _folder_key(folder))
    stream = PositionStream(spark, root)
    stream.run(os.path.join(folder, f"{REPORTS}.parquet"))
    return stream.positions()


def approximate_mooring_clusters(spark: SparkSession, folder: str, percent: int = 30) -> DataFrame:
    """Approximate density-peak labels of all moored points, with bounded work per point."""
    pts = mooring_points(spark, folder).select(F.lit(MOORING_GROUP).alias(dp.GROUP), "id", "x", "y")
    return dp.approximate_clusters(pts, percent=percent).select("id", "cluster")


# The validation rules as a plain SQL statement (DuckDB dialect), used by the tests.
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NUMBER_OK = " AND ".join(
    f"coalesce(regexp_full_match(trim({c}), {_DECIMAL}) AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)), false)"
    for c in ["unique_id", "acquisition_time", "lng", "lat", "contain"])
REJECTED_POSITION_REPORTS_SQL = f"""
WITH checked AS (
    SELECT unique_id, acquisition_time, lng, lat, status, contain, source_file,
           coalesce(regexp_full_match(status, '[0-9]+'), false) AS status_ok,
           {_NUMBER_OK} AS numbers_ok
    FROM position_reports
)
SELECT unique_id, acquisition_time, lng, lat, status, contain, source_file,
       CASE WHEN NOT status_ok THEN 'status_not_digits' ELSE 'bad_number' END AS reason
FROM checked WHERE NOT (status_ok AND numbers_ok)
"""
