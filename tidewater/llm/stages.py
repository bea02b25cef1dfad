"""Stages of the corpus pipeline: (spark, docs, folder) in, documents out; the last gives what it stored.

In every stage a null text counts as an empty one, texts are read whole, an empty
table gives an empty result, and further columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import remove_contaminated
from tidewater.llm.jobs import END_ID
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import near_duplicate_components
from tidewater.llm.quality import remove_failing
from tidewater.llm.tables import own_names
from tidewater.llm.token_counts import default_tokenizer
from tidewater.llm.token_store import read_token_store, write_token_store
from tidewater.session import cut_lineage, read_table, scratch_path


@own_names
def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates of a document that stays, and without repeated rows."""
    grouped = cut_lineage(near_duplicate_components(docs).filter("component is not null").select("component", "doc_id", "row"))
    first = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    others = cut_lineage(grouped.select("row").distinct().join(first, "row", "left_anti").withColumnRenamed("row", "_row"))
    unique = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(others, "_row", "left_anti")
    return unique.dropDuplicates(["_row"]).select(docs.columns)


@own_names
def mixed_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes its document."""
    mixed = mix_documents(docs).filter("copies > 0").select(F.col("row").alias("_row"), "copies")
    # Equal rows ask for the same copies; each input row gets its own.
    mixed = cut_lineage(mixed.groupBy("_row").agg(F.max("copies").alias("_copies")))
    return docs.join(mixed, F.xxhash64(F.lit(17), "doc_id", "text", "source") == F.col("_row")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does; repeated rows are judged alike."""
    return remove_failing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of five-word shingles, the one with the smallest id; of equal rows, one."""
    return first_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark; repeated rows go or stay together."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, as often as the mix of sources takes them."""
    return mixed_copies(docs)


def token_blocks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents' token ids as a byte-plane store and lists what it holds."""
    path = scratch_path(spark, "token-store")
    write_token_store(docs, path, default_tokenizer(), END_ID)
    return read_token_store(spark, path)
