"""Token counts per document, without building the ids of words that are one token."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.tokenizing import token_counter

SCHEMA = "doc_id long, n_bytes long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document's whole text.

    Returns ``doc_id, n_bytes, n_tokens``, one row per input row. A null text
    counts as empty: 0 bytes, 0 tokens. Repeated rows stay repeated, null ids
    stay null, other columns are ignored. Special strings inside a text count
    as the tokenizer counts them. No row meets another, so nothing is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column(1):
                value = text.as_py() or ""
                sizes.append(len(value.encode()))
                tokens.append(counter.count(value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, SCHEMA)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
