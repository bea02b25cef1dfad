"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks.

The mix is a row of slots, each ``block_words`` long. Slot i holds the source
whose stretch of the cumulative weights contains the i-th golden-ratio point,
so that every stretch of the mix has nearly the target shares. A source that the
points meet too seldom for its target gets its missing slots at the end. Within its
source, the r-th slot takes the r-th block of the source's documents, which lie
end to end in shuffled order; a source that must give more than it has starts
over. Only sizes are joined, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

GOLDEN = (math.sqrt(5) - 1) / 2
BLOCK_WORDS = 4096
RUN_ROWS = 1_000  # documents or slots that one running sum goes over
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def capped_targets(sizes: dict, weights: dict, budget: float, max_repeats: float) -> dict:
    """Shares of ``budget`` by weight; none above ``max_repeats`` times its size, the excess shared again by weight."""
    targets, open_sources = {}, {s for s in sizes if sizes[s] > 0}
    while open_sources:
        left = budget - sum(targets.values())
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total >= max_repeats * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_sources}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def _running_start(rows: DataFrame, group: str, run: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``amount`` over all earlier rows of the group.

    A group is cut into runs. The sums of whole runs are added up first, so no
    task orders more than one run, however large the group is.
    """
    runs = rows.groupBy(group, run).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, run, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(runs, [group, run]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
    )


def mix_documents(
    docs: DataFrame,
    weights=cyclic_weights,
    budget_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document the mix takes.

    ``weights`` maps the list of sources to a weight for each; there are few
    sources, so their sizes and targets are settled in one place. Returns
    ``row, doc_id, source, size, source_size, target, taken, copies``: one row
    per input row, ``row`` telling rows with the same id apart; ``taken`` counts
    repeats and is at most ``max_repeats`` times ``size``; ``copies`` is the number
    of whole documents nearest to ``taken``, for mixes that don't cut documents.

    A null source is a source of its own. Null or empty texts have size 0 and
    are never taken. An empty table gives an empty result. The order of documents depends
    only on their ids, texts and ``seed``, so reruns agree.
    """
    spark = docs.sparkSession
    # Repeated rows are told apart by their number among their equals.
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text", "source").alias("row"),
    )
    twins = Window.partitionBy("row").orderBy("doc_id")
    sized = cut_lineage(sized.withColumn("twin", F.row_number().over(twins)))
    totals = {r.source: (r.size, r.n) for r in
              sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes = {s: size for s, (size, _) in totals.items()}
    targets = capped_targets(sizes, weights(list(sizes)), budget_share * sum(sizes.values()), max_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan, edge, all_words = [], 0.0, max(sum(targets.values()), 1.0)
    for i, s in enumerate(names):
        share = targets[s] / all_words
        plan.append((i, s, sizes[s], targets[s], round(targets[s]), edge, edge + share, totals[s][1] // RUN_ROWS + 1))
        edge += share
    sources = F.broadcast(spark.createDataFrame(
        plan, "src int, name string, source_size long, target double, quota long, low double, high double, runs long"))

    # Golden-ratio points leave every stretch short by a few slots at most; spare ones are not used, missing ones added.
    n_slots = math.ceil(all_words / block_words) + 64 * len(names)
    slots = (
        spark.range(n_slots).withColumn("point", (F.col("id") * GOLDEN) % 1.0).withColumn("run", F.expr(f"id div {RUN_ROWS}"))
        .join(sources, F.expr("point >= low and point < high")).withColumn("one", F.lit(1))
        .select("src", "quota", "id", "run", "one")
    )
    slots = _running_start(slots, "src", "run", ["id"], "one", "block").select("src", "quota", "block")
    met = slots.groupBy("src").agg(F.count("*").alias("met"))
    missing = (
        sources.join(met, "src", "left").withColumn("met", F.coalesce("met", F.lit(0)))
        .withColumn("needed", F.expr(f"(quota + {block_words - 1}) div {block_words}")).filter("met < needed")
        .select("src", "quota", F.explode(F.expr("sequence(met, needed - 1)")).alias("block"))
    )
    slots = (
        slots.unionByName(missing)
        .withColumn("block_start", F.col("block") * block_words)
        .withColumn("block_end", F.least(F.col("block_start") + block_words, "quota"))
        .filter("block_start < block_end").select("src", "block", "block_start", "block_end")
    )

    line = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
    line = line.withColumn("run", F.pmod(F.shiftright("row", 20), F.col("runs")))
    line = _running_start(line, "src", "run", ["row", "twin"], "size", "start")
    pieces = (
        line.filter("size > 0")
        .select("src", "row", "twin", "size", F.explode(F.expr(
            f"transform(sequence(0, {max_repeats - 1}), e -> start + e * source_size)")).alias("start"))
        .withColumn("end", F.col("start") + F.col("size"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    )
    taken = (
        pieces.join(slots, ["src", "block"])
        .groupBy("row", "twin")
        .agg(F.sum(F.greatest(F.least("end", "block_end") - F.greatest("start", "block_start"), F.lit(0))).alias("taken"))
    )
    return (
        line.join(taken, ["row", "twin"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .select("row", "twin", "doc_id", "source", "size", "source_size", "target", "taken",
                F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("copies"))
    )
