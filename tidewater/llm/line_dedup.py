"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Ordered by rarity, two sets with enough in
common must share one of their first few words, so only those are joined on.
Sizes, the words' places and a 128-bit parity map of each set rule out nearly all
other pairs before whole sets are compared; none of these drops a similar pair.
Lines with equal sets are one class. Lines are compared with the earliest line
that shares one of their rarest words first; only those that stay are compared
with all others. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import own_names, stored
from tidewater.operators.grid import maybe_broadcast

FREQUENCY_GROUPS = 1 << 14  # words are counted in this many groups, which bounds the table of counts
HEAD_WORDS = 3  # rarest words of a line by which it meets the earliest lines
SMALL_CLASSES = 200_000
WORDS = r"array_distinct(transform(regexp_extract_all(lower(line), r'[\p{L}\p{N}]+', 0), w -> xxhash64(w)))"


def _parity(half: int) -> str:
    """SQL: 64 bits, each telling whether an odd number of the set's words falls on it."""
    return (f"aggregate(words, 0L, (s, w) -> if((w & 64) = {64 * half}, s ^ shiftleft(1L, cast(w & 63 as int)), s))")


def _later_of_similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Of every pair ``a, b`` of classes that share ``percent`` of their union, the ``class`` that begins later."""
    pairs = stored(pairs, "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "line-classes")
    wanted, _ = maybe_broadcast(wanted, SMALL_CLASSES)
    sets = stored(lines.join(wanted, "class").groupBy("class").agg(
        F.min(F.struct("doc_id", "row", "at")).alias("place"), F.first("words").alias("words")), "line-sets")
    both = pairs.join(sets.toDF("a", "place_a", "words_a"), "a").join(sets.toDF("b", "place_b", "words_b"), "b")
    common = F.size(F.array_intersect("words_a", "words_b"))
    return both.filter(100 * common >= percent * (F.size("words_a") + F.size("words_b") - common)).select(
        F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b")).alias("class")).distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The lines that share ``percent`` of their words with an earlier line of the corpus.

    Earlier means in a document with a smaller id, or above in the same one; a
    line that is itself removed still counts. Returns ``row, doc_id, at``, with ``at``
    counting lines from 0; ``row`` is a hash of id and text. Of equal rows the
    lines are listed once. Lines without a word, null and empty texts are never listed.
    """
    lines = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.posexplode(F.split("text", "\n")).alias("at", "line"))
    # Written before it is filtered, so that every line is taken apart once. Repeated words cost a few bits each in Parquet.
    lines = stored(lines.select("row", "doc_id", "at", F.sort_array(F.expr(WORDS)).alias("words")).select(
        "*", F.size("words").alias("size"), F.xxhash64("words").alias("class")), "lines").filter("size > 0")

    group = F.expr(f"cast(pmod(w, {FREQUENCY_GROUPS}) as int)")
    counts = lines.select(F.explode("words").alias("w")).groupBy(group.alias("g")).count()
    known = dict(counts.collect())
    # A constant of the plan; as a column it would be copied into every row.
    order = "cast(split('" + ",".join(str(known.get(g, 0)) for g in range(FREQUENCY_GROUPS)) + "', ',') as array<long>)"
    # Sorted by these numbers, a set's rarest words come first: the count stands above 40 bits of the word.
    ranked = (f"sort_array(transform(words, w -> shiftleft(least({order}[cast(pmod(w, {FREQUENCY_GROUPS}) as int)], 4194303L), 40)"
              " | (w & 1099511627775L)))")
    classes = lines.select(
        "class", "size", F.struct("doc_id", "row", "at").alias("place"), F.expr(_parity(0)).alias("even"), F.expr(_parity(1)).alias("odd"),
        F.expr(f"slice({ranked}, 1, size - cast(ceil(size * {percent} / 100) as int) + 1)").alias("prefix"))
    classes = stored(classes.groupBy("class").agg(
        F.min("place").alias("place"), *[F.first(c).alias(c) for c in ("size", "even", "odd", "prefix")]), "line-classes")

    def prefixes(of: DataFrame, *more: str) -> DataFrame:
        return of.select("class", "size", "even", "odd", *more, F.posexplode("prefix").alias("i", "word"))

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` whose sizes, words left after the shared one, and parities allow enough in common."""
        least = f"ceil({percent} * (size + size_b) / {100 + percent})"
        return pairs.filter(
            f"class <> b and 100 * least(size, size_b) >= {percent} * greatest(size, size_b) and least(size - i, size_b - i_b) >= {least} "
            f"and bit_count(even ^ even_b) + bit_count(odd ^ odd_b) <= size + size_b - 2 * {least}"
        ).select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()

    rarest = prefixes(classes.withColumn("prefix", F.slice("prefix", 1, HEAD_WORDS)), "place")
    heads = rarest.groupBy("word").agg(
        F.count("*").alias("n"), F.min(F.struct("place", "class", "size", "even", "odd", "i")).alias("h")).filter("n > 1").select(
        "word", *[F.col(f"h.{c}").alias(n) for c, n in (("class", "b"), ("size", "size_b"), ("even", "even_b"), ("odd", "odd_b"), ("i", "i_b"))])
    gone = stored(_later_of_similar(possible(rarest.drop("place").join(heads, "word")), lines, percent), "later-lines")
    others = prefixes(classes).toDF("b", "size_b", "even_b", "odd_b", "i_b", "word")
    staying = prefixes(classes.join(gone, "class", "left_anti"))
    gone = gone.unionByName(_later_of_similar(possible(staying.join(others, "word")), lines, percent)).distinct()
    # Every later line of a class repeats its first; the first goes if it resembles an earlier class.
    starts = classes.select("class", "place").join(gone, "class", "left_anti").select("place.row", "place.doc_id", "place.at")
    places = lines.select("row", "doc_id", "at").distinct()
    return places.join(
        starts, places["doc_id"].eqNullSafe(starts["doc_id"]) & (places["row"] == starts["row"]) & (places["at"] == starts["at"]), "left_anti")


@own_names
def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` lists; all rows and columns stay."""
    gone = repeated_lines(docs, percent).groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("_gone"))
    kept = F.expr("array_join(filter(split(text, '\\n'), (l, i) -> not array_contains(_gone, i)), '\\n')")
    return docs.join(gone, F.xxhash64("doc_id", "text") == F.col("_row"), "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)
