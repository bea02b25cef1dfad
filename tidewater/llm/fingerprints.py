"""Near-duplicate documents by 64-bit SimHash, searched with Golay codes.

Every 23-bit word is at most three bits from one codeword of the binary Golay
code. A word is filed under the nearest codeword and, if that is three bits away,
under the five that are four bits away. Two words that differ in two bits or fewer
then share a codeword, so equal codewords find them without trying out errors.

A fingerprint is cut into three segments. Of two fingerprints that differ in two
bits, one segment is equal. The key is that segment as it is and a codeword of the
23 bits after it: about 34 bits, which stay selective with billions of texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import LOWER
from tidewater.llm.tables import stored
from tidewater.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # start and length, in bits
GOLAY_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
PAIRED = 48  # texts in a bucket up to which all its pairs are compared


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is set if more than half of its hashed three-word shingles have it.

    A-Z are lower-cased and words end at ASCII blanks. Repeated shingles count as
    often as they occur; fewer words than a shingle make one shingle, none make zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(SHINGLE_WORDS, len(words))
    ends, starts = ends[size - 1 :] - 1, np.concatenate([[0], ends])[: len(words) - size + 1]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, bits long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, divided by the generator: zero for codewords."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return rest


def golay_errors() -> np.ndarray:
    """By syndrome, the six error patterns that lead to a word's codewords; all six are equal within two bits of one."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(GOLAY_BITS), n)])
    syndromes, weights = _syndromes(patterns), np.array([int(p).bit_count() for p in patterns])
    table = np.zeros((1 << CHECK_BITS, 6), np.int64)
    near, far = weights <= 3, weights == 4
    table[syndromes[near]] = patterns[near][:, None]
    order = np.argsort(syndromes[far], kind="stable")
    # The words three bits off have five codewords at four bits, and only they do.
    table[syndromes[far][order].reshape(-1, 5)[:, 0], 1:] = patterns[far][order].reshape(-1, 5)
    return table


def search_keys(unique: DataFrame) -> DataFrame:
    """``bucket, bits``: the buckets of every fingerprint; those within two bits of each other share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = golay_errors()
        for batch in batches:
            bits = np.asarray(batch.column(0)).view(np.uint64)
            buckets = []
            for k, (start, length) in enumerate(SEGMENTS):
                turned = bits >> np.uint64(start) | (bits << np.uint64(64 - start) if start else np.uint64(0))
                exact = (turned & np.uint64((1 << length) - 1)).astype(np.int64)
                rest = (turned >> np.uint64(length) & np.uint64((1 << GOLAY_BITS) - 1)).astype(np.int64)
                codewords = (rest[:, None] ^ errors[_syndromes(rest)]) >> CHECK_BITS  # twelve bits tell a codeword
                buckets.append(k << 60 | exact[:, None] << 12 | codewords)
            buckets = np.sort(np.hstack(buckets), axis=1)
            new = np.ones(buckets.shape, bool)
            new[:, 1:] = buckets[:, 1:] != buckets[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[new]), pa.array(np.repeat(bits.view(np.int64), new.sum(axis=1)))], names=["bucket", "bits"])

    return unique.select("bits").mapInArrow(run, "bucket long, bits long")


def close_pairs(unique: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints which differ in at most two bits.

    In buckets of few texts, all pairs are compared. The pairs of a crowded one would
    grow with its square. Its members are filed under each of the 65 fingerprints within
    one bit of them instead: those that meet there differ in two bits at most, and any two
    that do so meet. No more than 65 can meet, and linking them to the smallest is enough.
    """
    keys = stored(search_keys(unique), "fingerprint-buckets")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(keys.join(shared, "bucket"), "shared-buckets")
    few = shared.filter(F.col("n") <= PAIRED)
    pairs = few.select("bucket", F.col("bits").alias("a")).join(few.select("bucket", F.col("bits").alias("b")), "bucket").filter(
        f"a < b and bit_count(a ^ b) <= {MAX_BITS}").select("a", "b")
    crowded = shared.filter(F.col("n") > PAIRED).select("bits").distinct()
    around = F.expr("array_append(transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)), bits)")
    met = crowded.select("bits", F.explode(around).alias("centre")).groupBy("centre").agg(
        F.min("bits").alias("a"), F.collect_list("bits").alias("all")).filter("size(all) > 1")
    return pairs.unionByName(met.select("a", F.explode("all").alias("b")).filter("a <> b")).distinct()


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are connected by steps of at most two bits.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: 16 hexadecimal
    digits, and the smallest id in the group. Null, empty and blank texts have fingerprint
    zero and are linked like any other. A null id is never the smallest; a group
    without ids has a null ``component_id``. Rows with one id keep their own fingerprints,
    an empty table gives an empty one, and other columns of ``docs`` are ignored. Texts of any length are read
    whole; their shingles are hashed in blocks.
    """
    found = stored(fingerprints(docs), "fingerprints")
    unique = cut_lineage(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(unique))
    placed = unique.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("bits", "component_id")
    return found.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
