"""Live scoring of feature lines with a saved ship-type model (Structured Streaming).

Lines are parsed with column expressions; lines that cannot be scored go to a
quarantine sink and never stop the stream. The model is loaded once when the
stream starts and applied per row, without state. Both sinks are Spark's file
sink, whose commit log makes every micro-batch land exactly once, so a
restart from the checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from tidewater.functions.columns import DECIMAL_PATTERN, full_match
from tidewater.streaming.source import load_stream

WIDTH = 5
LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Add ``features`` (five doubles) and ``reason`` ('blank', 'bad_number', 'wrong_width' or NULL).

    Fields are separated by runs of spaces and tabs; trailing blanks are
    ignored, while leading blanks make an empty first field (which fails).
    """
    line = F.col("line")
    trimmed = F.regexp_replace(line, r"[ \t]+$", "")
    fields = F.split(trimmed, r"[ \t]+", -1)
    blank = F.coalesce(line.rlike(r"\A[ \t]*\z"), F.lit(True))
    all_numbers = F.forall(fields, lambda f: full_match(f, DECIMAL_PATTERN))
    reason = (F.when(blank, F.lit("blank"))
              .when(~all_numbers, F.lit("bad_number"))
              .when(F.size(fields) != WIDTH, F.lit("wrong_width")))
    values = F.transform(fields, lambda f: f.try_cast("double"))
    return lines.withColumn("reason", reason).withColumn(
        "features", F.when(F.col("reason").isNull(), values))


def score_lines(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """``prediction`` (class index) and ``predicted_label`` (decoded) for parsed valid lines."""
    ok = parsed.filter(F.col("reason").isNull()).withColumn("vector", array_to_vector("features"))
    out = model.transform(ok)
    return out.withColumn("predicted_label", F.col("predicted_label_text").cast("double"))


class ScoringStream:
    """A restartable scoring stream rooted at ``root``: predictions, quarantine and checkpoints.

    Reads Parquet files of ``seq, received_at, line``.
    """

    kept = ("seq", "received_at")  # what a prediction keeps of its line

    def __init__(self, spark: SparkSession, root: str, model: PipelineModel):
        self.spark = spark
        self.root = root
        self.model = model
        self.predictions_path = os.path.join(root, "predictions")
        self.quarantine_path = os.path.join(root, "quarantine")

    def lines(self, source: str, reader: DataStreamReader) -> DataFrame:
        return load_stream(self.spark, reader.schema(LINE_SCHEMA).format("parquet"), source).select("seq", "received_at", "line")

    def run(self, source: str, name_glob: str | None = None, trigger: str = "1 second",
            max_files_per_trigger: int = 1, until_caught_up: bool = True):
        """Start both sinks on a processing-time trigger; when ``until_caught_up``, stop once all is scored."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        if name_glob:
            reader = reader.option("pathGlobFilter", name_glob)
        parsed = parse_feature_lines(self.lines(source, reader))
        scored = score_lines(self.model, parsed).select(*self.kept, "features", "prediction", "predicted_label")
        rejected = parsed.filter(F.col("reason").isNotNull()).select(*dict.fromkeys([*self.kept, "line"]), "reason")
        queries = [
            scored.writeStream.format("parquet").option("path", self.predictions_path)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint", "predictions"))
            .trigger(processingTime=trigger).start(),
            rejected.writeStream.format("parquet").option("path", self.quarantine_path)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint", "quarantine"))
            .trigger(processingTime=trigger).start(),
        ]
        if until_caught_up:
            for q in queries:
                q.processAllAvailable()
            for q in queries:
                q.stop()
        return queries

    def predictions(self) -> DataFrame:
        return self.spark.read.parquet(self.predictions_path)


class TextScoringStream(ScoringStream):
    """Scores plain text files as they land in a folder or its subfolders.

    A line has no number or time: equal lines stay separate rows, each scored once.
    """

    kept = ("line",)

    def lines(self, source: str, reader: DataStreamReader) -> DataFrame:
        return load_stream(self.spark, reader.option("recursiveFileLookup", "true").format("text"), source).select(F.col("value").alias("line"))


def hourly_counts(predictions: DataFrame) -> DataFrame:
    """Scored lines per hour window of ``received_at`` (UTC) and predicted label."""
    w = F.window("received_at", "1 hour")
    return predictions.groupBy(w.alias("w"), "predicted_label").agg(F.count(F.lit(1)).alias("lines")).select(
        F.col("w.start").alias("window_start"), "predicted_label", "lines")
