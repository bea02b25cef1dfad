"""The corpus pipeline: documents become a deduplicated, decontaminated, weighted mix of token blocks.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), works on
everything that the one before it kept, and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` applies them to the documents of a
folder, writing each stage's result to the shared folder and reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import stages
from tidewater.session import read_table, scratch_path

STAGES = [
    ("quality rules", stages.quality_rules),
    ("near-duplicates", stages.near_duplicates),
    ("benchmark decontamination", stages.benchmark_decontamination),
    ("source mix", stages.source_mix),
    ("token blocks", stages.token_blocks),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
