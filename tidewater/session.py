"""Session helpers: building a local session and finding shared storage.

On a cluster the session is given and ``spark.checkpoint.dir`` names a shared
folder; iterative jobs cut their lineage there. Only a local session without
that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "spark.tidewater.output.dir"


def local_session(cores: int = 8, app: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs, with AQE and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    In this order: the setting ``spark.checkpoint.dir``, the folder the context
    already has, and on a local master a fresh private folder. On a cluster
    without either, every executor would write to its own disk, so this fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_KEY, None) or current
    if not path:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    if current is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for a job's own tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession) -> str:
    """Folder for a job's side outputs (run folders, reports, models).

    Taken from the session setting ``spark.tidewater.output.dir``; without it, a
    folder ``outputs`` under the checkpoint folder is used.
    """
    return spark.conf.get(OUTPUT_KEY, None) or os.path.join(checkpoint_dir(spark), "outputs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the result.

    Reliable checkpoints survive executor loss, unlike cached blocks, and keep
    the plans of iterative jobs short.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the output folder for one run of job ``name``.

    Each run writes to its own folder, so no run overwrites or removes what
    another wrote.
    """
    import time

    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(output_dir(spark), name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
