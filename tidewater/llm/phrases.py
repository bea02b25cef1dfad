"""Fixed phrases of two to four words, mined with counting quotient filters.

Frequent words get dense numbers, so a phrase packs into 128 bits. An invertible
permutation spreads the packed phrases evenly; the leading bits are the quotient,
which names a page of the filter, and the page keeps all other bits as the
remainder. Nothing is lost: a page is a sorted list of remainders with counters,
and the permutation is undone to read phrases back. Each task builds the filter of
its texts, and the pages of all tasks are merged page by page.

No phrase is more frequent than its parts. Pairs are counted first; phrases of three
and four words are counted only where a bitmap of the frequent pairs allows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.near_duplicates import LOWER
from tidewater.llm.tables import stored
from tidewater.operators.indexing import dense_index
from tidewater.session import cut_lineage

MIN_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
BREAKS = ".,;:!?\n\x0b\x0c\r"
UPPER, LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Frequent words that are sent to every worker at most; more are joined instead.
SENT_WORDS, SENT_BYTES = 1_000_000, 64_000_000
BLOCK = 4096  # words of a text that stay together when words are joined
BUFFER = 1_500_000  # words whose phrases a task counts at once
PAGE_WORDS = 1_000_000  # words of the corpus for each page
BITMAP_BITS = 27
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
TO_TOKENS = bytes(32 if b == 9 else 10 if chr(b) in BREAKS else LOWER[b] for b in range(128)) + bytes(range(128, 256))


def permuted(high: np.ndarray, low: np.ndarray, back: bool = False) -> np.ndarray:
    """The upper half of packed phrases, mixed with the lower one; ``back`` undoes it."""
    a, b = (np.uint64(f) for f in FACTORS)
    mask = low * b
    mask = (mask ^ mask >> np.uint64(32)) * a
    if back:
        a, b = (np.uint64(pow(f, -1, 2**64)) for f in FACTORS)
        high = high * b
        return (high ^ high >> np.uint64(32)) * a ^ mask
    high = (high ^ mask) * a
    return (high ^ high >> np.uint64(32)) * b


def summed(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct remainders with the sums of their counters."""
    order = np.lexsort((low, high)) if low.any() else np.argsort(high)
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(high)])
    return high[first], low[first], np.add.reduceat(n[order], first, dtype=n.dtype) if len(first) else n


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, f`` of every word of ``docs`` (``lang, text``)."""
    words = F.split(F.translate("text", UPPER, LOWERED), r"[ \t.,;:!?\x0A-\x0D]+")
    return docs.select("lang", F.explode(words).alias("word")).filter("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("f"))


def numbered_texts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Texts as word numbers: ``words, own``; 0 for rare words and ends of pieces.

    Phrases start in the first ``own`` words of a row; the rest are the start of the next row.
    """
    size = vocabulary.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("word")), F.lit(0))).first()
    if size[0] <= SENT_WORDS and size[1] <= SENT_BYTES:
        return _numbered_by_worker(docs, vocabulary)
    return _numbered_by_join(docs, vocabulary)


def _numbered_by_worker(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.select("lang", "word", "id").toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nothing stands between two blanks, so that is no word; -1 is left out below.
        ids: dict[str, dict[bytes, int]] = {}
        for lang, word, i in zip(*(c.to_pylist() for c in sent.value.columns), strict=True):
            ids.setdefault(lang, {b"": -1})[word.encode()] = i
        for batch in batches:
            texts = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = text.as_py().encode().translate(TO_TOKENS).replace(b"\n", b" \n ").split(b" ")
                found = np.fromiter(map(ids.get(lang, {}).get, tokens, repeat(0)), np.int32, len(tokens))
                texts.append(found[found >= 0])
            ends = np.cumsum([0, *map(len, texts)], dtype=np.int32)
            words = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*texts, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.diff(ends))], names=["words", "own"])

    return docs.select("lang", "text").mapInArrow(run, "words array<int>, own int")


def _numbered_by_join(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    tokens = F.split(F.regexp_replace(F.translate("text", UPPER, LOWERED), r"[.,;:!?\x0A-\x0D]", " \n "), r"[ \t]+")
    placed = stored(docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "lang", F.posexplode(F.filter(tokens, lambda w: w != "")).alias("at", "word")), "placed-words")
    blocks = F.expr(f"if(at >= {BLOCK} and at % {BLOCK} < {LONGEST - 1}, array(at div {BLOCK}, at div {BLOCK} - 1), array(at div {BLOCK}))")
    return placed.join(vocabulary.select("lang", "word", "id"), ["lang", "word"], "left").select(
        "row", "at", F.coalesce("id", F.lit(0)).cast("int").alias("id"), F.explode(blocks).alias("block")).groupBy("row", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "id"))).id.alias("words")).select("words", F.lit(BLOCK).alias("own"))


def count_phrases(texts: DataFrame, lengths: tuple[int, ...], page_bits: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``phrase, f, place`` of all phrases of these lengths that occur ``MIN_COUNT`` times or more.

    ``phrase`` lists word numbers and ``place`` is the phrase's bit in a bitmap. With such a bitmap
    of ``pairs``, phrases that hold another pair are passed over.
    """
    sent = texts.sparkSession.sparkContext.broadcast(pairs)
    to_place = np.uint64(64 - BITMAP_BITS)

    def pages(rows: list[np.ndarray], own: list[int]) -> Iterator[pa.RecordBatch]:
        gap = np.zeros(LONGEST, np.int32)
        words = np.concatenate([x for r in rows for x in (r, gap)]).astype(np.uint64)
        begins = np.concatenate([np.arange(len(r) + LONGEST) < n for r, n in zip(rows, own, strict=True)])[: 1 - LONGEST]
        at = [words[k : len(words) - LONGEST + 1 + k] for k in range(LONGEST)]
        known = np.ones(len(words) - 1, bool)
        if sent.value is not None:
            place = permuted(words[:-1] << np.uint64(32) | words[1:], np.zeros(1, np.uint64)) >> to_place
            known = (sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        highs, lows = [], []
        for n in lengths:
            good = begins & np.logical_and.reduce([at[k] > 0 for k in range(n)] + [known[k : len(begins) + k] for k in range(n - 1)])
            w = [at[k][good] if k < n else np.zeros(good.sum(), np.uint64) for k in range(LONGEST)]
            lows.append(w[2] << np.uint64(32) | w[3])
            highs.append(permuted(w[0] << np.uint64(32) | w[1], lows[-1]))
        high = np.concatenate(highs)
        high, low, n = summed(high, np.concatenate(lows), np.ones(len(high), np.uint32))
        page = (high >> np.uint64(64 - page_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(page, prepend=-1))
        cut = lambda x: pa.array([p.tobytes() for p in np.split(x, starts[1:])] if len(starts) else [], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(page[starts]), cut(high), cut(low), cut(n)], names=["page", "high", "low", "n"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, own, held = [], [], 0
        for batch in batches:
            for words, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                rows.append(words.values.to_numpy(zero_copy_only=False))
                own.append(n)
                held += len(rows[-1])
                if held >= BUFFER:
                    yield from pages(rows, own)
                    rows, own, held = [], [], 0
        if rows:
            yield from pages(rows, own)

    def merge(page: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(page.column(name).to_pylist()), kind)
        high, low, n = summed(read("high", np.uint64), read("low", np.uint64), read("n", np.uint32).astype(np.int64))
        often = n >= MIN_COUNT
        high, low, n = high[often], low[often], n[often]
        first = permuted(high, low, back=True)
        half = np.uint64(2**32 - 1)
        words = np.stack([first >> np.uint64(32), first & half, low >> np.uint64(32), low & half], axis=1).astype(np.int32)
        phrases = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum((words > 0).sum(axis=1))]).astype(np.int32)), pa.array(words[words > 0]))
        return pa.table({"phrase": phrases, "f": n, "place": (high >> to_place).astype(np.int64)})

    filters = texts.mapInArrow(build, "page long, high binary, low binary, n binary")
    return filters.groupBy("page").applyInArrow(merge, "phrase array<int>, f long, place long")


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases`` as bits: 16 MB, whatever their number."""
    place = F.col("place") + 1  # Spark numbers bits from 1
    found = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for bucket, bits in found.collect():
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return out


def scored_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrase, a, l, r, score`` of phrases by their weakest cut, without those that longer ones cover."""
    cuts = phrases.select("phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
    part = lambda name, size: counts.select(F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    cuts = cuts.withColumns({"l_part": F.expr("slice(phrase, 1, k)"), "r_part": F.expr(f"slice(phrase, k + 1, {LONGEST})")}).join(
        part("l", 1), "l_part").join(part("r", 1), "r_part")
    # 38 digits hold the product for any count.
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))"))
    weakest = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c")).select("phrase", "a", "c.l", "c.r", "c.score")
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))")
    covered = phrases.filter("size(phrase) > 2").select(F.explode(inner).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer"))
    return weakest.join(covered, "phrase", "left").filter(f"longer is null or 100 * longer < {COVERED_PERCENT} * a").drop("longer")


def mine_phrases(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z are lower-cased; texts are cut at ``BREAKS`` and words at blanks and tabs. A phrase occurs
    ``a`` times, 30 at least, and its weakest cut leaves parts that occur ``l`` and ``r`` times; ``n`` counts the
    language's words. Equal scores are ranked by ``a``, then by the phrase's bytes. Phrases
    are dropped if a longer one has 80% of their occurrences. A null language counts as ``und``, null
    and empty texts hold nothing, repeated rows count as often as they occur, an empty table gives an
    empty one, and other columns are ignored. Long texts are counted in blocks.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = stored(word_counts(docs), "word-counts")
    totals = cut_lineage(every.groupBy("lang").agg(F.sum("f").alias("n")))
    vocabulary = cut_lineage(dense_index(every.filter(F.col("f") >= MIN_COUNT), [], ["lang", "word"]).withColumn("id", (F.col("id") + 1).cast("int")))
    texts = stored(numbered_texts(docs, vocabulary), "numbered-texts")
    words = totals.agg(F.sum("n")).first()[0] or 0
    page_bits = max(5, (words // PAGE_WORDS).bit_length())
    pairs = stored(count_phrases(texts, (2,), page_bits), "frequent-pairs")
    longer = count_phrases(texts, tuple(range(3, LONGEST + 1)), page_bits, bitmap(pairs))
    phrases = stored(pairs.unionByName(longer).drop("place"), "frequent-phrases")
    scored = scored_phrases(phrases, phrases.unionByName(vocabulary.select(F.array("id").alias("phrase"), "f")))
    spelled = scored.select("*", F.posexplode("phrase").alias("at", "id")).join(vocabulary.select("id", "lang", "word"), "id").groupBy(
        "lang", "phrase", "a", "l", "r", "score").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word"))).word, " ").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    # Spark keeps the first rows of every task before it gathers a language.
    best = spelled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
