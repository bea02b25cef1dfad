"""Ordered histories: unbroken runs, earlier rows and running sums, however long one group is.

A window over a group sorts it in one task, and a single vessel may hold a third of all
rows. Here rows are range-partitioned by group and order, so a long group is cut into
ranges. Windows run within a range, and one small row for each group and range carries
what must cross the borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.grid import maybe_broadcast
from tidewater.session import cut_lineage

PART = "_part"


def in_ranges(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """``df`` with ``_part``, the number of the range that holds a row. Equal orders share a range."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *group, order).withColumn(PART, F.spark_partition_id()))


def runs(df: DataFrame, group: list[str], order: str, state: str) -> DataFrame:
    """Unbroken runs of equal ``state`` in each group: the group, the state, ``first``, ``last`` and ``rows``.

    ``order`` must be unique within a group. Rows without a state end a run and form none.
    """
    placed = in_ranges(df.select(*group, order, state), group, order)
    own = Window.partitionBy(PART, *group).orderBy(order)
    begins = F.when(F.lag(F.struct(state)).over(own) == F.struct(state), 0).otherwise(1)
    pieces = placed.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(own)).groupBy(
        PART, *group, "_run", state).agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count("*").alias("rows"))
    ends = placed.groupBy(PART, *group).agg(F.min(order).alias("_from"), F.max(order).alias("_to"))
    pieces = cut_lineage(pieces.join(ends, [PART, *group]).withColumn("_border", F.expr("first = _from or last = _to")))
    # Only the first and last run of a range can go on in another one.
    across = Window.partitionBy(*group).orderBy("first")
    goes_on = (F.lag(F.struct(state)).over(across) == F.struct(state)) & (F.lag(PART).over(across) != F.col(PART))
    stitched = pieces.filter("_border").withColumn("_begins", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_begins").over(across)).groupBy(*group, "_run", state).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    columns = [*group, state, "first", "last", "rows"]
    return pieces.filter("not _border").select(columns).unionByName(stitched.select(columns)).filter(F.col(state).isNotNull())


def with_previous(df: DataFrame, group: list[str], order: str, columns: list[str], name: str = "previous") -> DataFrame:
    """Adds ``name``, a struct of ``columns`` of the row before; null for a group's first row. ``order`` must be unique."""
    placed = in_ranges(df, group, order)
    values = F.struct(*columns)
    lasts = placed.groupBy(PART, *group).agg(F.max_by(values, F.col(order)).alias("_last"))
    before = lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(*group).orderBy(PART))).filter("_before is not null")
    before, _ = maybe_broadcast(cut_lineage(before.drop("_last")))
    own = Window.partitionBy(PART, *group).orderBy(order)
    return placed.withColumn("_lag", F.lag(values).over(own)).join(before, [PART, *group], "left").withColumn(
        name, F.coalesce("_lag", "_before")).drop(PART, "_lag", "_before")


def running_sums(df: DataFrame, group: list[str], order: str, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` summed over the group's rows up to each row; equal orders are summed together."""
    placed = in_ranges(df, group, order)
    sums = placed.groupBy(PART, *group).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before, _ = maybe_broadcast(cut_lineage(sums.select(PART, *group, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])))
    own = Window.partitionBy(PART, *group).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(before, [PART, *group]).withColumns(
        {c: F.sum(c).over(own) + F.col(f"_{c}") for c in columns}).drop(PART, *[f"_{c}" for c in columns])
