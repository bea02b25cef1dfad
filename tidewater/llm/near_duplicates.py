"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every document gets ``HASHES`` minima of its shingles. Bands of minima propose
candidates; of the minima themselves only the two lowest bits are kept, packed
into six numbers. Equal bits occur by chance in a quarter of places, which the
estimate corrects, and pairs whose estimate is hopeless are dropped before their
texts are compared.

Documents with equal sets are one class, and only classes are compared. Every
member of a band's bucket is compared with one pivot first, which joins most
copies of a text. Only members that the bucket's main component has not taken
in are then compared with the members of other components, and only if the shingles that
no other such text has leave the pair a chance. Heavily edited copies of one text have many of
those, so they don't meet each other by the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored
from tidewater.operators.grid import maybe_broadcast
from tidewater.session import cut_lineage

BANDS, BAND_ROWS = 27, 4
HASHES = 192  # the first BANDS * BAND_ROWS of them make the bands
MARGIN = 0.19  # at a limit of 80%, the estimate falls this far short once in five million pairs
REMEMBERED = 200_000  # hashed words a worker keeps
SMALL_IDS = 1_000_000
SKETCH = "row long, doc_id long, n_shingles long, class long, bits array<long>, bands array<long>"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_known: dict[bytes, int] = {}


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashed shingles of a text, sorted.

    A-Z are lower-cased and words end at ASCII blanks. A text of fewer words
    than a shingle is one shingle; one without words has none.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return np.zeros(0, np.uint64)
    if len(_known) > REMEMBERED:
        _known.clear()
    for t in tokens:
        if t not in _known:
            _known[t] = xxhash.xxh64_intdigest(t)
    hashed = np.fromiter(map(_known.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    mixed = np.full(len(tokens) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashed[k : len(hashed) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray, seed: int = 11) -> np.ndarray:
    """``HASHES`` MinHash values of a set."""
    rng = np.random.default_rng(seed)
    salts = rng.integers(1, 2**63, (HASHES, 2), dtype=np.uint64) | np.uint64(1)
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        x = shingles[None, at : at + 2048] * salts[:, :1]
        x ^= x >> np.uint64(32)
        x *= salts[:, 1:]
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest ^ (lowest >> np.uint64(31))


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Set size, class, packed low bits and band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.uint64(2) * np.arange(32, dtype=np.uint64)
        for batch in batches:
            sizes, classes, bits, bands = [], [], [], []
            for text in batch.column(2):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                if not len(s):
                    classes.append(None), bits.append([]), bands.append([])
                    continue
                classes.append(xxhash.xxh64_intdigest(s.tobytes()) - 2**63)
                m = minima(s)
                low = (m & np.uint64(3)).reshape(-1, 32)
                bits.append(np.bitwise_or.reduce(low << place, axis=1).view(np.int64).tolist())
                bands.append([xxhash.xxh64_intdigest(b.tobytes(), k) - 2**63 for k, b in enumerate(m[: BANDS * BAND_ROWS].reshape(BANDS, -1))])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(bits, longs), pa.array(bands, longs)], names=["row", "doc_id", "n_shingles", "class", "bits", "bands"])

    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SKETCH)


def texts_of(wanted: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, text`` of each class in ``wanted``."""
    rows, _ = maybe_broadcast(cut_lineage(wanted.distinct().join(classes.select("class", "row"), "class")), SMALL_IDS)
    return cut_lineage(
        docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(rows, "row")
        .groupBy("class").agg(F.first("text").alias("text")))


def shared_sizes(wanted: DataFrame, docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``class, common``: how many shingles of each class in ``wanted`` another one has too; classes with none are left out."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = shingle_set(text.as_py(), words).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k)), pa.array(own)], names=["class", "shingle"])

    # A shingle's texts are told apart by their least and greatest class, so a common one gathers no list.
    found = stored(texts_of(wanted, docs, classes).select("class", "text").mapInArrow(shingles, "class long, shingle long"), "contested-shingles")
    lone = found.groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("last")).filter(F.col("class") == F.col("last"))
    own = found.groupBy("class").count().join(lone.groupBy("class").agg(F.count("*").alias("lone")), "class", "left")
    return own.select("class", (F.col("count") - F.coalesce("lone", F.lit(0))).alias("common")).filter("common > 0")


def confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of classes ``a, b`` whose full sets have ``percent`` of their union in common."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("class")), docs, classes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, held = b, shingle_set(text_b.as_py(), words)
                x = shingle_set(text_a.as_py(), words)
                both = len(np.intersect1d(x, held, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(held) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.select("a", "b").join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def likely(percent: int) -> str:
    """SQL: whether sizes and the collision-corrected estimate leave a pair a chance.

    Compares ``size, bits`` with ``size_b, bits_b``.
    """
    unequal = " + ".join(
        f"bit_count(((bits[{k}] ^ bits_b[{k}]) | shiftrightunsigned(bits[{k}] ^ bits_b[{k}], 1)) & 6148914691236517205L)"
        for k in range(HASHES // 32))
    return (f"100 * least(size, size_b) >= {percent} * greatest(size, size_b) "
            f"and (1 - ({unequal}) / {HASHES} - 0.25) / 0.75 >= {percent / 100 - MARGIN}")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that near-duplicate links connect.

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` of their union in common. Returns ``row, doc_id, n_shingles,
    component_id, kept, component``, one row per input row: the smallest id reachable,
    whether it is the document's own, and a key of the group, which tells groups with one id
    apart. Null and empty texts have no shingles and no key, and are linked with nothing. Rows with one id keep their own texts. A link of exactly
    the limit is missed with a chance of about one in a million.
    """
    sketched = cut_lineage(sketch(docs, words))
    classes = cut_lineage(
        sketched.filter("class is not null").groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.count("*").alias("copies"),
             F.first("bits").alias("bits"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    members = classes.select(F.explode("bands").alias("band"), "class", "bits", "size", "copies", "first_id")
    # A bucket's pivot is the text with the most exact copies, then the oldest.
    pivots = members.groupBy("band").agg(
        F.count("*").alias("n"), F.max(F.struct("copies", -F.col("first_id"), "class", "size", "bits")).alias("p")
    ).filter("n > 1").select("band", F.col("p.class").alias("b"), F.col("p.size").alias("size_b"), F.col("p.bits").alias("bits_b"))
    shared = cut_lineage(members.drop("copies", "first_id").join(pivots, "band"))
    chance = F.expr(likely(percent))
    pairs = shared.withColumnRenamed("class", "a").filter((F.col("a") != F.col("b")) & chance).select("a", "b").distinct()
    links = cut_lineage(confirmed(cut_lineage(pairs), docs, classes, words, percent))
    parts = connected_components(links)

    placed = cut_lineage(
        shared.select("band", "class", "size", "bits").join(parts, F.col("class") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "class")).drop("node"))
    main = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("m"), F.count("*").alias("parts")).filter("parts > 1").select(
        "band", F.col("m.component").alias("main"))
    unsettled = cut_lineage(placed.join(main, "band"))
    # No pair has more in common than its text with fewer shared shingles.
    common = shared_sizes(unsettled.select("class"), docs, classes, words)
    unsettled = cut_lineage(unsettled.join(common, "class").filter(100 * F.col("common") >= percent * F.col("size")))
    reachable = F.expr(f"100 * least(common, common_b) >= {percent} * (size + size_b - least(common, common_b))")
    strays = unsettled.filter("component <> main").select(
        "band", F.col("class").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b"), F.col("common").alias("common_b"),
        F.col("component").alias("other"))
    rest = unsettled.withColumnRenamed("class", "a").join(
        strays, (unsettled["band"] == strays["band"]) & (F.col("component") != F.col("other"))
        # Two strays meet once.
        & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("b"))) & reachable & chance).select("a", "b").distinct()
    found = confirmed(cut_lineage(rest), docs, classes, words, percent)
    # Components stand for the links already found.
    parts = connected_components(parts.toDF("a", "b").unionByName(found))

    ids = classes.select("class", "first_id").join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(smallest, "component").select("class", "component", "component_id")
    return sketched.join(ids, "class", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).select(
        "row", "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "component")
