"""Removal of passages that occur more than once, by prefix doubling over sampled positions.

The rank of a string of 2h bytes is made from the ranks of its halves, so ranks
of growing length cost one step each; here they are 64-bit fingerprints, which every task
computes alike. Ranking every position of a large corpus in every round would
move each byte many times over. But strings that are equal agree on which of
their short parts ranks lowest. So the rounds are:

1. Rank the ``SEED_BYTES``-byte strings. Every string of ``length`` bytes is
   represented by the lowest-ranked seed in it; neighbouring strings with the same one
   form a run. Runs whose seed occurs nowhere else are unique and drop out.
2. Rank whole runs. A run that occurs twice has only repeated strings.
3. What is left are the edges of repeats. Neighbouring strings of a run overlap in
   most of their bytes; where this core occurs once, none of them is repeated.
4. The single strings that remain are ranked.

Rounds meet in Spark by grouping ranks. Counts come before rows move, so a
passage in very many documents is no heavy group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

SEED_BYTES = 64
CORES = 4  # parts of a run, each with a core of its own
SMALL_RUNS = 2_000_000  # runs, at 16 bytes each, that may be sent to every executor
BLOCK_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "row long, seed long, rank long, start int, n int, place int, " + ", ".join(f"core{j} int" for j in range(CORES))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rank of two ranked neighbours."""
    x = (a ^ (b + ODD + (a << np.uint64(6)))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def _byte_ranks() -> np.ndarray:
    """A well-mixed rank for each byte; pairs of small numbers would collide."""
    x = np.arange(1, 257, dtype=np.uint64) * ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_RANKS = _byte_ranks()


def _ranks(data: bytes, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Ranks of all strings of each of the ``lengths``, by doubling."""
    rank, size, found = BYTE_RANKS[np.frombuffer(data, np.uint8)], 1, {}
    while True:
        for n in lengths:
            if size <= n < 2 * size:
                found[n] = rank if n == size else _pair(rank[: len(rank) - (n - size)], rank[n - size :])
        if size * 2 > max(lengths):
            return [found[n] for n in lengths]
        rank = _pair(rank[:-size], rank[size:])
        size *= 2


def _part_width(length: int) -> int:
    """Number of neighbouring strings that share a core: a run has at most ``length - SEED_BYTES + 1``."""
    return -(-(length - SEED_BYTES + 1) // CORES)


def _lowest(x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of every ``width`` neighbours and the place of its first occurrence, by doubling."""
    at, size = np.arange(len(x), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        right = x[step:] < x[:-step]
        x, at, size = np.where(right, x[step:], x[:-step]), np.where(right, at[step:], at[:-step]), size + step
    return x, at


def _blocks(data: bytes, length: int, *others: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Start, and ranks of all strings of ``length`` and of each other length, for a block of a long text at a time."""
    for at in range(0, len(data) - length + 1, BLOCK_BYTES):
        yield at, _ranks(data[at : at + BLOCK_BYTES + length - 1], (length, *others))


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text: ``row, seed, rank, start, n, place, core0 ...``, for ``n`` strings from byte ``start`` on.

    Their seed lies at byte ``place``. Part j of a run has the strings that start from ``j * width`` to
    ``(j + 1) * width - 1`` bytes before it, and ``core{j}`` is a short rank of the bytes that they all hold.
    """
    width = _part_width(length)

    names = ["row", "seed", "rank", "start", "n", "place", *(f"core{j}" for j in range(CORES))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for at, (ranks, seeds, cores) in _blocks((text.as_py() or "").encode(), length, SEED_BYTES, length - width + 1):
                    seeds, places = _lowest(seeds, length - SEED_BYTES + 1)
                    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
                    ends = np.r_[starts[1:], len(seeds)]
                    whole = _pair(_pair(ranks[starts], ranks[ends - 1]), (ends - starts).astype(np.uint64))
                    place = places[starts]
                    # Parts without a string in the run may lie outside the text; what they get isn't used.
                    core = [cores[np.clip(place - j * width, 0, len(cores) - 1)].astype(np.uint32).view(np.int32) for j in range(CORES)]
                    parts.append((seeds[starts], whole, starts + at, ends - starts, place + at, *core))
                    rows.append(np.full(len(starts), row, np.int64))
            if rows:
                seeds, whole, *numbers = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows)), pa.array(seeds.view(np.int64)), pa.array(whole.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in numbers)], names=names)

    return docs.select("row", "text").mapInArrow(run, RUNS)


def _strings_of(texts: DataFrame, length: int) -> DataFrame:
    """Ranks of the single strings in the listed runs of every text: ``row, start, rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, starts, sizes in zip(
                    batch.column(0).to_pylist(), batch.column(1), batch.column(2), batch.column(3), strict=True):
                starts, sizes = np.array(starts.as_py()), np.array(sizes.as_py())
                wanted = np.sort(np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))
                for at, (ranks,) in _blocks(text.as_py().encode(), length):
                    own = wanted[(wanted >= at) & (wanted < at + BLOCK_BYTES)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), row, np.int64)), pa.array(own.astype(np.int32)),
                         pa.array(ranks[own - at].view(np.int64))], names=["row", "start", "rank"])

    return texts.mapInArrow(run, "row long, start int, rank long")


def _with_repeated_core(edges: DataFrame, length: int) -> DataFrame:
    """The parts of runs whose core occurs in another run too: ``row, start, n``."""
    width = _part_width(length)
    parts = edges.select("row", "seed", "start", "n", "place", F.posexplode(F.array(*[f"core{j}" for j in range(CORES)])).alias("part", "core"))
    parts = parts.select(
        "row", "seed", "part", "core", F.greatest("start", F.col("place") - (F.col("part") + 1) * width + 1).alias("start"),
        F.least(F.col("start") + F.col("n"), F.col("place") - F.col("part") * width + 1).alias("end")).filter("start < end")
    key = ["seed", "part", "core"]
    repeated = parts.groupBy(key).agg(F.count("*").alias("times")).filter("times > 1").select(key)
    return parts.join(repeated, key, "left_semi").select("row", "start", (F.col("end") - F.col("start")).alias("n"))


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which starts anywhere else too.

    Texts are UTF-8 bytes; strings don't cross documents and are judged on the
    input. Returns ``row, doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``, one
    row per input row. ``kept`` are the remaining bytes, which may cut a
    character. Null and empty texts have nothing to remove; equal rows remove each other.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    runs = stored(find_runs(named, length), "runs")
    ranked = runs.groupBy("seed", "rank").agg(F.count("*").alias("times"), F.min("row").alias("first_row"))
    seeds = ranked.groupBy("seed").agg(F.count("*").alias("kinds"), F.max("times").alias("most"))
    seeds = seeds.filter("kinds > 1 or most > 1")
    ranked = stored(ranked.join(seeds.select("seed", "kinds"), "seed").select("rank", "times", "first_row", "kinds"), "ranked")
    cores = [f"core{j}" for j in range(CORES)]
    live = stored(runs.join(ranked, "rank").select(
        "row", "seed", "start", "n", "place", *cores, (F.col("times") > 1).alias("whole"),
        # One copy of a repeated run speaks for it where its seed has other runs.
        ((F.col("kinds") > 1) & ((F.col("times") == 1) | (F.col("row") == F.col("first_row")))).alias("edge")), "live-runs")
    parts = stored(_with_repeated_core(live.filter("edge"), length), "edge-parts")
    edges = parts.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("e")).select(
        "row", F.col("e.start").alias("starts"), F.col("e.n").alias("sizes"))
    if parts.count() <= SMALL_RUNS:
        edges = F.broadcast(edges)
    strings = stored(_strings_of(named.join(edges, "row").select("row", "text", "starts", "sizes"), length), "edge-strings")
    repeated = strings.groupBy("rank").agg(F.count("*").alias("times")).filter("times > 1").select("rank")
    covered = (
        live.filter("whole").select("row", "start", "n")
        .unionByName(strings.join(repeated, "rank").select("row", "start", F.lit(1).alias("n")))
        .groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("c"))
        .select("row", F.col("c.start").alias("starts"), F.col("c.n").alias("sizes"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, doc_id, text, starts, sizes in zip(*(batch.column(k) for k in range(5)), strict=True):
                data = (text.as_py() or "").encode()
                step = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    first, n = np.array(starts.as_py()), np.array(sizes.as_py())
                    np.add.at(step, first, 1)
                    np.add.at(step, first + n - 1 + length, -1)
                gone = np.cumsum(step)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(data) else 0
                out.append({"row": row.as_py(), "doc_id": doc_id.as_py(), "n_bytes": len(data), "n_removed": int(gone.sum()),
                            "n_spans": spans, "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    return named.join(covered, "row", "left").select("row", "doc_id", "text", "starts", "sizes").mapInArrow(
        cut, "row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
