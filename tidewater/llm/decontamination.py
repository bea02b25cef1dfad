"""Benchmark decontamination by spaced seeds.

A seed is a hash of some words of a window, chosen by a fixed mask; words at
the other places may differ. Training documents that share a seed with a
benchmark item are compared with it word by word around the hit, so copies
with replaced words are found too. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import own_names
from tidewater.operators.grid import maybe_broadcast
from tidewater.session import cut_lineage

# Each mask with the lengths of the items it is for. Together they hit every passage that SIMILARITY
# accepts, wherever its replaced words are; items of up to four words must agree in all.
ANY = 1 << 30
MASKS = {
    "1101011": (7, ANY), "1011101": (7, ANY), "111011": (7, ANY), "1100111": (10, 12),
    "1111": (4, 6), "11011": (5, 6), "10111": (5, 5), "11101": (5, 5), "111": (3, 3), "11": (2, 2), "1": (1, 1),
}
OVERLAP_WORDS = 15
SIMILARITY = 0.8
WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)"
SMALL_ROWS = 200_000
SMALL_WORDS = 2_000_000  # words of all items that every executor may hold


def _seeds(words: DataFrame, keys: list[str], masks: list[str], items: bool = False) -> DataFrame:
    """One row per window and mask: ``keys``, ``at`` and ``seed``, the hash of the words that the mask keeps.

    Of ``items``, each gets only the masks for its length.
    """
    hashed = words.select(*keys, F.expr("transform(words, w -> xxhash64(w))").alias("h"))
    parts = []
    for mask in masks:
        low, high = MASKS[mask] if items else (len(mask), ANY)
        kept = ", ".join(f"h[i + {j}]" for j, c in enumerate(mask) if c == "1")
        parts.append(f"if(size(h) between {low} and {high}, "
                     f"transform(sequence(0, greatest(size(h) - {len(mask)}, 0)), i -> xxhash64('{mask}', {kept})), "
                     "cast(array() as array<bigint>))")
    return hashed.filter(F.size("h") >= min(map(len, masks))).select(*keys, F.explode(F.array(*[F.expr(p) for p in parts])).alias("s")).select(
        *keys, F.posexplode("s").alias("at", "seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, overlap: int = OVERLAP_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A passage counts if ``overlap`` words in a row (or the whole item, if it is
    shorter) agree with the document in at least ``similarity`` of their places.
    Returns ``row, doc_id, item_id, equal_words``, one row per document and item;
    ``row`` is a hash of id and text, which tells documents with one id apart.
    Case and punctuation don't count. Null and empty texts match
    nothing. Equal rows of either table give one result.
    """
    train = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = cut_lineage(benchmark.select("item_id", F.expr(WORDS).alias("words")).dropna().dropDuplicates().select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words"))
    lengths = [r.n for r in items.select(F.least(F.size("words"), F.lit(15)).alias("n")).distinct().collect()]
    masks = [m for m, (low, high) in MASKS.items() if any(low <= n <= high for n in lengths)] or list(MASKS)[:1]
    seeds, _ = maybe_broadcast(cut_lineage(_seeds(items, ["item"], masks, items=True).withColumnRenamed("at", "item_at")), SMALL_ROWS)
    hits = (
        _seeds(train.select("row", F.expr(WORDS).alias("words")), ["row"], masks).join(seeds, "seed")
        # Hits on one diagonal compare the same words.
        .groupBy("row", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.sort_array(F.collect_set("item_at")).alias("hits"))
    )
    hits, _ = maybe_broadcast(cut_lineage(hits.withColumnRenamed("row", "hit_row")), SMALL_ROWS // 10)
    # Words of items join here only, so that seeds and hits stay narrow however long an item is.
    item_words = items.withColumnRenamed("words", "item_words")
    if (items.agg(F.sum(F.size("words"))).first()[0] or 0) <= SMALL_WORDS:
        item_words = F.broadcast(item_words)
    found = train.join(hits, F.col("row") == F.col("hit_row")).join(item_words, "item").withColumn("words", F.expr(WORDS))
    equal = found.withColumn("same", F.expr(
        "transform(item_words, (w, i) -> if(i + shift >= 0 and i + shift < size(words) and words[greatest(i + shift, 0)] = w, 1, 0))")
    ).withColumn("need", F.least(F.lit(overlap), F.size("item_words")))
    best = equal.withColumn("equal_words", F.expr("""
        array_max(transform(hits, h -> array_max(transform(
            sequence(greatest(0, least(h, size(same) - need) - need + 1), least(h, size(same) - need)),
            s -> aggregate(slice(same, s + 1, need), 0, (a, x) -> a + x)))))"""))
    # Written before it is filtered: a filter pushed below would take the texts apart again for every word.
    best = cut_lineage(best.select("row", "doc_id", "item_id", "need", "equal_words"))
    return best.filter(F.col("equal_words") >= similarity * F.col("need")).groupBy("row", "doc_id", "item_id").agg(
        F.max("equal_words").alias("equal_words"))


@own_names
def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns and repeated rows stay as they are."""
    found, _ = maybe_broadcast(cut_lineage(find_overlaps(docs, benchmark).select(F.col("row").alias("_hit")).distinct()), SMALL_ROWS)
    return docs.join(found, F.xxhash64("doc_id", "text") == F.col("_hit"), "left_anti")
