"""The prefix tree of conversations, built as a burst trie.

A container holds whole conversations that start with the same turns. Containers
above ``BURST`` conversations burst: their common start becomes a head of the trie,
and the next turn decides the new container. The rest are sorted, and one sweep over a
sorted container yields its nodes. What a head needs from below is summed over the
containers and heads that name it, so no task sees more than a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.operators.grid import maybe_broadcast

BURST = 256
SHARED = 5  # conversations that start like the first of them
LONGEST_START = 8
NOBODY = hashlib.sha256().hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def turn_lists(rows: DataFrame) -> DataFrame:
    """``conv_id, turns, sizes``: hashes of each conversation's turns in order, and their texts' UTF-8 bytes.

    Rows of one conversation with the same ``turn`` are ordered by role, then text.
    """
    rows = rows.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = ["conv_id", "numbered", "turn"]
    tied, _ = maybe_broadcast(rows.groupBy(place).count().filter("count > 1").select(*place, F.lit(True).alias("tied")))
    # Texts travel only where they decide the order.
    deciding = [F.when(F.col("tied"), F.col(c)).alias(c) for c in ("role", "text")]
    told = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    turn = F.struct("numbered", "turn", *deciding, told.alias("id"), F.octet_length("text").cast("long").alias("size"))
    return rows.join(tied, place, "left").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all")).select(
        "conv_id", F.col("all.id").alias("turns"), F.col("all.size").alias("sizes"))


def with_shared_starts(conversations: DataFrame) -> DataFrame:
    """Every conversation with its first turns replaced by those of the first of its five ids.

    The checksum of the id says how many, zero to eight.
    """
    names = ("turns", "sizes")
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(SHARED))
    starts = conversations.filter(F.col("conv_id") == base).select(
        F.col("conv_id").alias("base"), *[F.slice(c, 1, LONGEST_START).alias(f"first_{c}") for c in names])
    n = (F.crc32(F.col("conv_id").cast("string")) % (LONGEST_START + 1)).cast("int")

    def joined(c: str) -> Column:
        own = F.slice(c, F.col("n") + 1, F.greatest(F.size(c), F.lit(1)))
        return F.when(F.col(f"first_{c}").isNull(), own).otherwise(F.concat(F.slice(f"first_{c}", F.lit(1), F.col("n")), own)).alias(c)

    return conversations.withColumns({"base": base, "n": n}).join(starts, "base", "left").select("conv_id", *map(joined, names))


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one: ``turns, sizes, first_id, copies, ends``, the digest of their ids in order.

    A digest needs its ids one after another. They pass through the task as a stream, so their number doesn't matter.
    """
    key = F.md5(F.array_join(F.transform("turns", F.hex), ","))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, n, ends = None, None, 0, None
        for batch in batches:
            out = []
            for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if k != last:
                    if n:
                        out.append((first, n, ends.hexdigest()))
                    last, first, n, ends = k, i, 0, hashlib.sha256()
                ends.update(b",%d" % i if n else b"%d" % i)
                n += 1
            yield rows(out)
        if n:
            yield rows([(first, n, ends.hexdigest())])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["conv_id", "copies", "ends"])

    groups = conversations.select(key.alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        digest, "conv_id long, copies long, ends string")
    return conversations.join(groups, "conv_id").withColumnRenamed("conv_id", "first_id")


def swept(container: list[dict]) -> list[tuple]:
    """The nodes of one container, from its conversations in the order of their turns.

    The first node is the container's common start. A node ends with the last conversation that passes it,
    and then counts towards the one above.
    """
    top = container[0]["depth"]
    nodes: list[list] = []  # first_id, depth, parent, members, children, leaves, saved, ends
    path: list[int] = []
    before: list[bytes] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = nodes[path.pop()]
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node.pop()
            if path:
                above = nodes[path[-1]]
                above[0], above[3] = min(above[0], node[0]), above[3] + node[3]
                above[4], above[5], above[6] = above[4] + 1, above[5] + node[5], above[6] + node[6]

    for row in container:
        turns, sizes = row["turns"], row["sizes"]
        same = top
        while same < min(len(turns), len(before)) and turns[same] == before[same]:
            same += 1
        close(same - top + 1)
        for depth in range(top + len(path), len(turns) + 1):
            path.append(len(nodes))
            nodes.append([row["first_id"], depth, path[-2] if len(path) > 1 else None, 0, 0, 0, 0, NOBODY, sizes[depth - 1] if depth else 0])
        end = nodes[path[-1]]
        end[0], end[3], end[7] = min(end[0], row["first_id"]), end[3] + row["copies"], row["ends"]
        before = turns
    close(0)
    return [(n[0], n[1], container[0]["parent_id"] if n[2] is None else nodes[n[2]][0], *n[3:]) for n in nodes]


def sweep(containers: DataFrame) -> DataFrame:
    """The nodes of all containers; their first nodes also name the heads ``above`` them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in NODE.split(", ")] + [("above", pa.list_(pa.binary()))])
        for _, own in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["box"]):
            container = list(own)
            nodes = swept(container)
            columns = [*zip(*nodes, strict=True), [container[0]["above"]] + [None] * (len(nodes) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return containers.repartition("box").sortWithinPartitions("box", "turns").mapInArrow(run, f"{NODE}, above array<binary>")


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct start of the distinct ``conversations``, the empty one included."""
    waiting = stored(conversations.withColumns({
        "box": F.lit(b""), "depth": F.lit(0), "parent_id": F.lit(None).cast("long"), "above": F.array().cast("array<binary>")}), "trie-containers")
    kept, heads = [], []
    while True:
        ends = F.max(F.when(F.size("turns") == F.col("depth"), F.col("ends")))
        last = F.first(F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0))
        full = stored(waiting.groupBy("box").agg(
            F.count("*").alias("held"), F.min("first_id").alias("conv_id"), F.sum("copies").alias("n_convs"), last.alias("size"),
            ends.alias("ends"), F.first("depth").alias("depth"), F.first("parent_id").alias("parent_conv_id"), F.first("above").alias("above"),
        ).filter(F.col("held") > BURST), "trie-heads")
        burst, n = maybe_broadcast(full.select("box", F.col("conv_id").alias("head_id")))
        if not n:
            kept.append(waiting)
            break
        kept.append(waiting.join(burst, "box", "left_anti"))
        heads.append(full)
        turn = F.get("turns", F.col("depth"))
        waiting = stored(waiting.join(burst, "box").filter(F.size("turns") > F.col("depth")).select(
            "turns", "sizes", "first_id", "copies", "ends", F.unhex(F.md5(F.concat("box", turn))).alias("box"),
            (F.col("depth") + 1).alias("depth"), F.col("head_id").alias("parent_id"), F.array_append("above", F.col("box")).alias("above")), "trie-containers")

    containers = kept[0]
    for more in kept[1:]:
        containers = containers.unionByName(more)
    nodes = stored(sweep(containers), "trie-nodes")
    found = nodes.drop("above")
    if heads:
        crowded = heads[0]
        for more in heads[1:]:
            crowded = crowded.unionByName(more)
        saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")
        below = nodes.filter("above is not null").select("above", "n_leaves", "saved_tokens", F.lit(1).alias("child")).unionByName(
            crowded.select("above", F.lit(0).alias("n_leaves"), saved, F.lit(1).alias("child"))).select(
            F.posexplode("above").alias("at", "box"), F.size("above").alias("levels"), "n_leaves", "saved_tokens", "child")
        sums = below.groupBy("box").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.count(F.when(F.col("at") == F.col("levels") - 1, 1)).alias("n_children"))
        found = found.unionByName(crowded.join(sums, "box").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("below") + saved).alias("saved_tokens"), F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")))
    return found


def conversation_trie(rows: DataFrame) -> DataFrame:
    """The prefix tree of the conversations in ``rows`` (``conv_id, turn, role, text``), after starts were shared.

    A node is a distinct sequence of first turns. It has the smallest id and the number of the conversations that start with
    it, its parent's smallest id, its children, the leaves below it, the bytes that storing every turn once
    would save below it, and a digest of the ids that end there. Turns are ordered by number, missing
    ones first, equal ones by role and text, and repeated rows are turns of their own. Missing roles and texts are empty. Rows without
    ``conv_id`` belong to no conversation, other columns are ignored, and no rows give no nodes. Of a turn,
    however long, 24 bytes are kept; a conversation's turns are held together.
    """
    return build_trie(distinct_conversations(stored(with_shared_starts(turn_lists(rows)), "conversations")))
