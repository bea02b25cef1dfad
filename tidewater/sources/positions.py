"""Vessel position reports: validation, quarantine and the keyed positions table.

Raw reports arrive as text columns. A line is valid when its status is all
ASCII digits and all six fields are finite decimal numbers (blanks around a
number allowed); the others are quarantined with the first failing reason.

The positions table is keyed by (unique_id, acquisition_time). It is kept as
an append-only log of validated rows, one committed folder per load; reading
it reduces the log per key with ``min`` over the value columns. That merge is
associative, commutative and idempotent, so the table does not depend on the
order or batching of loads, and a load applied twice (say after a restart)
changes nothing: upserts are exactly-once by construction.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import is_decimal, parse_decimal

RAW_COLUMNS = ["unique_id", "acquisition_time", "lng", "lat", "status", "contain", "source_file"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
NUMERIC = ["unique_id", "acquisition_time", "lng", "lat", "status", "contain"]
KEY = ["unique_id", "acquisition_time"]
VALUES = ["lng", "lat", "status", "contain"]
POSITION_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in NUMERIC])
MOORED = 1.0


def read_raw_reports(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Receiver CSV files as all-string columns; ``source_file`` is the landing file."""
    df = spark.read.csv(path, schema=T.StructType(RAW_SCHEMA.fields[:6]), header=header)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def rejection_reason() -> F.Column:
    """First failing check of a raw line, NULL for a valid line."""
    status_ok = F.coalesce(F.col("status").rlike(r"\A[0-9]+\z"), F.lit(False))
    numbers_ok = F.lit(True)
    for c in ["unique_id", "acquisition_time", "lng", "lat", "contain"]:
        numbers_ok = numbers_ok & is_decimal(c, strip=True)
    return F.when(~status_ok, F.lit("status_not_digits")).when(~numbers_ok, F.lit("bad_number"))


def split_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines cast to the six doubles, and rejected raw lines with ``reason``."""
    tagged = raw.withColumn("reason", rejection_reason())
    valid = tagged.filter(F.col("reason").isNull()).select(
        *[parse_decimal(c, strip=True).alias(c) for c in NUMERIC])
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    return valid, rejected


def merge_positions(rows: DataFrame) -> DataFrame:
    """One row per key: the least value tuple among the rows with that key.

    Partial aggregation combines map-side, so a vessel holding a third of all
    reports still shuffles only one row per (vessel, time) per task.
    """
    merged = rows.groupBy(*KEY).agg(F.min(F.struct(*VALUES)).alias("_v"))
    return merged.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUES]).select(*NUMERIC)


# ------------------------------------------------------------------ table on storage
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` whose write finished (they hold a ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            sub = st.getPath()
            if fs.exists(sub.suffix("/_SUCCESS")):
                out.append(sub.toString())
    return sorted(out)


def content_version(spark: SparkSession, path: str) -> str:
    """A short name for what ``path`` holds now: it changes when files are added, removed or replaced."""
    fs, p = _fs(spark, path)
    held, status = fs.getContentSummary(p), fs.getFileStatus(p)
    told = (p.toString(), held.getLength(), held.getFileCount(), status.getModificationTime())
    return hashlib.sha1(repr(told).encode()).hexdigest()[:16]


def saved_once(spark: SparkSession, root: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table saved under ``root``; ``make`` gives it if nothing is saved there yet."""
    if not committed_folders(spark, root):
        make().write.parquet(os.path.join(root, uuid.uuid4().hex))
    return spark.read.parquet(committed_folders(spark, root)[0])


class PositionsTable:
    """The keyed positions table: a log of loads, merged on read, in any storage format.

    With ``path``, every load is a folder of files of format ``fmt``. Without one, ``options``
    name a table of an outside store, which loads are appended to. ``options`` are the
    format's own, for writing and reading.
    """

    def __init__(self, spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt.lower()
        # Positions as text take several times the room of other formats unless they are compressed.
        text = {"csv": {"header": "true", "compression": "gzip"}, "json": {"compression": "gzip"}}
        self.options = text.get(self.fmt, {}) | (options or {})
        self.log = os.path.join(path, "log") if path else None

    def load_name(self, load_id: str) -> str:
        return os.path.join(self.log, f"load={load_id}")

    def has_load(self, load_id: str) -> bool:
        return path_exists(self.spark, os.path.join(self.load_name(load_id), "_SUCCESS"))

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Add validated rows. A load id already committed is skipped, so retries are no-ops."""
        writer = rows.select(*NUMERIC).write.format(self.fmt).options(**self.options)
        if not self.path:
            writer.mode("append").save()
            return
        load_id = load_id or uuid.uuid4().hex
        if self.has_load(load_id):
            return
        target = self.load_name(load_id)
        if path_exists(self.spark, target):
            # An earlier attempt died mid-write: leave it (it has no marker) and write beside it.
            target = self.load_name(f"{load_id}-retry-{uuid.uuid4().hex[:8]}")
        writer.mode("errorifexists").save(target)

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if not self.path:
            loads = reader.load()
        elif folders := committed_folders(self.spark, self.log):
            # A schema would be matched with a CSV file by place, not by name.
            loads = (reader if self.fmt == "csv" else reader.schema(POSITION_SCHEMA)).load(folders)
        else:
            return self.spark.createDataFrame([], POSITION_SCHEMA)
        return merge_positions(loads.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC]))


def moored_points(positions: DataFrame, status: float = MOORED) -> DataFrame:
    """Positions with the given status as points: ``x`` = lng, ``y`` = lat, with the key."""
    return positions.filter(F.col("status") == status).select(
        F.col("lng").alias("x"), F.col("lat").alias("y"), *KEY)
