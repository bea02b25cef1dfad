"""Continuous case extraction as judgment pages land (Structured Streaming).

Each micro-batch is extracted exactly like the batch job; records and
rejected pages are written to folders named by the batch id. A batch whose
folders already committed is skipped when it is replayed after a restart, and
an interrupted write (no ``_SUCCESS`` marker) is ignored by readers, so every
page ends up in the final sets exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import judgments as J
from tidewater.sources.positions import committed_folders, path_exists
from tidewater.streaming.source import FILES_AT_ONCE, load_stream

PAGE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("html", T.StringType())])


class CaseExtractionStream:
    """A restartable extraction stream rooted at ``root``: records, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.records_path = os.path.join(root, "records")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.checkpoint = os.path.join(root, "checkpoint")

    def _write_once(self, df: DataFrame, folder: str, batch_id: int) -> None:
        target = os.path.join(folder, f"batch={batch_id:012d}")
        if path_exists(self.spark, os.path.join(target, "_SUCCESS")):
            return
        if path_exists(self.spark, target):
            target = f"{target}-retry-{os.urandom(4).hex()}"
        df.write.mode("errorifexists").parquet(target)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        records, rejected = J.extract(batch, materialize=True)
        self._write_once(records, self.records_path, batch_id)
        self._write_once(rejected, self.quarantine_path, batch_id)

    def run(self, source: str, name_glob: str | None = None, fmt: str = "parquet",
            max_files_per_trigger: int = FILES_AT_ONCE, available_now: bool = True, processing_time: str = "10 seconds"):
        """Start the stream over page files of ``fmt`` in ``source``; waits when ``available_now``."""
        reader = self.spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
        if name_glob:
            reader = reader.option("pathGlobFilter", name_glob)
        stream = load_stream(self.spark, reader.format(fmt), source).select("path", "html")
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def _read(self, folder: str) -> DataFrame | None:
        parts = committed_folders(self.spark, folder)
        if not parts:
            return None
        # A replayed batch may have committed twice under different names: keep one copy per batch.
        by_batch: dict[str, str] = {}
        for p in parts:
            key = os.path.basename(p).split("-retry-")[0]
            by_batch.setdefault(key, p)
        return self.spark.read.parquet(*sorted(by_batch.values()))

    def records(self) -> DataFrame | None:
        return self._read(self.records_path)

    def rejected(self) -> DataFrame | None:
        return self._read(self.quarantine_path)
