"""The operators applied to a folder of tables: each job takes (spark, folder) and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.conversation_trie import conversation_trie
from tidewater.llm.decontamination import find_overlaps
from tidewater.llm.fingerprints import fingerprint_components
from tidewater.llm.line_dedup import repeated_lines
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import near_duplicate_components
from tidewater.llm.personal_data import PATTERNS, sanitise
from tidewater.llm.phrases import mine_phrases
from tidewater.llm.quality import measure_documents, with_verdicts
from tidewater.llm.repeated_passages import remove_repeated_passages
from tidewater.llm.token_counts import count_tokens, default_tokenizer
from tidewater.llm.token_store import read_token_store, write_token_store
from tidewater.llm.toxicity import fit_sentence_model, labelled_sample, score_toxicity
from tidewater.session import cut_lineage, read_table, scratch_path

CONTEXT_TOKENS = 1024
END_ID = 2


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a new byte-plane store, read it back and list what it holds per document."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), path, default_tokenizer(), END_ID)
    return read_token_store(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix half as large again as the corpus takes from every document."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen four fifths of the labelled ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_sentence_model(*labelled_sample(docs, labels.filter(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_start", "worst_end", "worst_score", "n_offending")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules for documents and hosts keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return with_verdicts(cut_lineage(measure_documents(docs).drop("text"))).select(
        "doc_id", F.col("q_words").alias("n_words"), F.col("q_word_chars").alias("word_chars"),
        F.col("q_symbols").alias("n_symbols"), F.col("q_dup_lines").alias("n_dup_lines"),
        F.col("q_repeat_words").alias("n_repeat_words"), F.col("q_failed").alias("base_failed"),
        F.col("q_kept").alias("kept"), F.col("q_host_rate").alias("host_rate"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    found = sanitise(read_table(spark, folder, "documents"))
    count = {k: F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PATTERNS}
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *count.values(), F.sha2(F.expr(listed.format("filter(spans, s -> s.kind <> 'term')")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and how many words agree. Clean documents have no row."""
    found = find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "equal_words")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    found = near_duplicate_components(read_table(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lines, counted from 0, that each document loses because an earlier line has nearly the same words."""
    return repeated_lines(read_table(spark, folder, "documents")).groupBy("row", "doc_id").agg(
        F.count("*").alias("n_removed"), F.sort_array(F.collect_list("at")).alias("removed_lines")).drop("row")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that nearly equal ones form."""
    return fingerprint_components(read_table(spark, folder, "documents"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed phrases of every language, best first."""
    return mine_phrases(read_table(spark, folder, "documents"))


def conversation_trie_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct start of the conversations, with what storing it once would save."""
    return conversation_trie(read_table(spark, folder, "conversations"))
