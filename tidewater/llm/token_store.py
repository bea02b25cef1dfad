"""Token ids on disk as byte planes: fixed-size blocks, one compressed plane per id byte.

The high bytes of token ids hardly vary and the low bytes hardly repeat. Stored
apart, the former shrink to almost nothing. A store is a folder of Parquet files
with one row per block:

``part, block``      position: parts in document order, blocks from 0 within a part
``n_ids``            ids in the block; ``BLOCK_IDS`` in all but a part's last block
``first_doc``        number within the part of the first document with ids here
``doc_ids``          ids of the documents with token ids here, in order
``doc_ends``         where each of them ends in the block
``continued``        whether the last of them goes on in the next block
``planes``           byte k of every id, compressed with zstandard, for k = 0 to 3

These columns are the index: a reader finds a document's block from them and
decompresses only that one. The planes of a block are bounded, so neither side
holds more than a block and one document at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import chunk_encoder

BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("first_doc", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32())), ("continued", pa.bool_()),
    ("planes", pa.list_(pa.binary())),
])
BLOCK_DDL = ("part int, block int, n_ids int, first_doc long, doc_ids array<long>, doc_ends array<int>, "
             "continued boolean, planes array<binary>")
PIECE_SCHEMA = pa.schema([
    ("part", pa.int32()), ("doc", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
    ("ids_crc32", pa.int64()), ("ids", pa.binary()),
])
PIECE_DDL = "part int, doc long, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of ``ids``, each compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    raw = b"".join(zstandard.ZstdDecompressor().decompress(p, max_output_size=n_ids) for p in planes)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, n_ids).T).view("<u4").reshape(-1)


class BlockWriter:
    """Cuts the ids of one part's documents, in order, into blocks of ``block_ids``."""

    def __init__(self, part: int, block_ids: int):
        self.part, self.size = part, block_ids
        self.block, self.doc, self.first_doc = 0, 0, 0
        self.buffer, self.held = [], 0
        self.doc_ids, self.ends = [], []

    def _cut(self, continued: bool) -> dict:
        row = {
            "part": self.part, "block": self.block, "n_ids": self.held, "first_doc": self.first_doc,
            "doc_ids": self.doc_ids, "doc_ends": self.ends, "continued": continued,
            "planes": to_planes(np.concatenate(self.buffer)),
        }
        self.block, self.first_doc = self.block + 1, self.doc + (not continued)
        self.buffer, self.held, self.doc_ids, self.ends = [], 0, [], []
        return row

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[dict]:
        """Takes one document; gives every block that it fills."""
        while len(ids):
            piece, ids = ids[: self.size - self.held], ids[self.size - self.held :]
            self.buffer.append(piece)
            self.held += len(piece)
            self.doc_ids.append(doc_id)
            self.ends.append(self.held)
            if self.held == self.size:
                yield self._cut(continued=len(ids) > 0)
        self.doc += 1

    def close(self) -> Iterator[dict]:
        """Gives the last, shorter block."""
        if self.held:
            yield self._cut(continued=False)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document's whole text and write the store at ``path``.

    Ids are in ascending order of ``doc_id`` (null first, repeated ids side by
    side in order of their text), each document followed by ``end_id``. A null
    text is an empty one and gives ``end_id`` alone. An empty table gives an
    empty store. Columns besides ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = chunk_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        writer = BlockWriter(TaskContext.get().partitionId(), block_ids)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                for row in writer.add(doc_id, ids):
                    yield pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)
        for row in writer.close():
            yield pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

    ordered = (
        docs.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) tie")
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    )
    # The planes are compressed already.
    ordered.mapInArrow(encode, BLOCK_DDL).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    counts its end id, and ``ids_crc32`` is the unsigned checksum of its ids as
    little-endian 32-bit integers. Documents cut by a block's end are put
    together from their pieces; all others are done within their block.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["n_ids"])
                found, begin, last = [], 0, len(row["doc_ids"]) - 1
                for k, (doc_id, end) in enumerate(zip(row["doc_ids"], row["doc_ends"], strict=True)):
                    raw = ids[begin:end].tobytes()
                    # A piece of a longer document keeps its ids until all its pieces have met.
                    cut = (k == last and row["continued"]) or (k == 0 and row["block"] > 0)
                    found.append({
                        "part": row["part"], "doc": row["first_doc"] + k, "doc_id": doc_id,
                        "start": row["block"] * block_ids + begin, "n_tokens": end - begin,
                        "ids_crc32": None if cut else zlib.crc32(raw), "ids": raw if cut else None,
                    })
                    begin = end
                yield pa.RecordBatch.from_pylist(found, PIECE_SCHEMA)

    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per part, however long the parts are.
    parts = totals.select(
        "part",
        F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"),
    )
    block_ids = blocks.agg(F.max("n_ids")).first()[0] or 1
    found = blocks.mapInArrow(pieces, PIECE_DDL)
    whole = found.filter("ids is null").select("part", "doc_id", "start", "n_tokens", "ids_crc32")
    joined = (
        found.filter("ids is not null").groupBy("part", "doc")
        .agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens"),
             F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
        .select("part", "doc_id", "start", "n_tokens",
                F.crc32(F.expr("aggregate(pieces, cast('' as binary), (a, p) -> concat(a, p.ids))")).alias("ids_crc32"))
    )
    return (
        whole.unionByName(joined).join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )
