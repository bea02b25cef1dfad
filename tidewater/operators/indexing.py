"""Dense, gap-free row numbers without funnelling a group through one task.

``row_number()`` over a window that has no partition (or one huge partition)
sorts every row in a single task. Instead the rows are range-partitioned on
(group, order), each partition is sorted locally, and every row takes its
position within its partition; a small table of per-partition counts then
turns positions into global ranks. Only that table, one row per partition
and group, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_index(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: the 0-based rank of each row by ``order_cols`` within its group.

    The order must be unique within a group for the numbering to be
    repeatable. The result is checkpointed, so later recomputation (for
    example after a lost executor) cannot renumber rows.
    """
    spark = df.sparkSession
    order_names = []
    staged = df
    for i, c in enumerate(order_cols):
        if isinstance(c, str):
            order_names.append(c)
        else:
            name = f"_order{i}"
            staged = staged.withColumn(name, c)
            order_names.append(name)
    keys = [*group_cols, *order_names]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))

    counts = tagged.groupBy("_part", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offsets = cut_lineage(offsets.select("_part", *group_cols, "_first", "_start"))
    # One row per (partition, group) pair: bounded by partitions + groups.
    if offsets.count() <= 200_000:
        offsets = F.broadcast(offsets)
    out = tagged.join(offsets, on=["_part", *group_cols], how="inner").withColumn(
        id_col, (F.col("_start") + F.col("_mid") - F.col("_first")).cast("long")
    )
    drop = ["_part", "_first", "_start", "_mid"] + [n for n in order_names if n.startswith("_order")]
    return out.drop(*drop)
