"""Grid-cell neighbour joins: pairs of points within a radius without all pairs.

Points are bucketed into square cells of a chosen width. Two points closer
than the width always lie in the same or adjacent cells, so an equi-join on
cell keys (one side copied to its neighbour cells) finds every such pair.

A crowded cell would put all its pairs in one task. Cells holding more than
``HOT_CELL_ROWS`` rows of the build side are split: their build rows are
spread over salt buckets, and the probe rows aimed at them are copied to
every bucket, so each task sees at most about ``HOT_CELL_ROWS`` build rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_CELL_ROWS = 2048
SMALL_TABLE_ROWS = 100_000

# Cell offsets covering each unordered pair of neighbouring cells once.
HALF_NEIGHBOURHOOD = [(0, 0), (1, 0), (1, 1), (0, 1), (-1, 1)]
FULL_NEIGHBOURHOOD = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def with_cell(df: DataFrame, x: str, y: str, width: Column | str, prefix: str) -> DataFrame:
    """Add ``{prefix}cx`` and ``{prefix}cy``, the cell of (x, y) for cells of ``width``."""
    w = F.col(width) if isinstance(width, str) else width
    return df.withColumn(f"{prefix}cx", F.floor(F.col(x) / w).cast("long")).withColumn(
        f"{prefix}cy", F.floor(F.col(y) / w).cast("long")
    )


def maybe_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> tuple[DataFrame, int]:
    """Broadcast ``df`` only when its row count is proven small. Returns it and the count."""
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows


def neighbour_join(
    probe: DataFrame,
    build: DataFrame,
    group: str,
    probe_cell: tuple[str, str],
    build_cell: tuple[str, str],
    build_key: str,
    offsets: list[tuple[int, int]],
) -> DataFrame:
    """Join each probe row with the build rows of its own and neighbouring cells.

    ``probe`` and ``build`` must have disjoint column names apart from
    ``group``. The result has every probe column, every build column and
    ``_same_cell`` (true when the offset was (0, 0)), for cells reached
    through ``offsets``.
    """
    bcx, bcy = build_cell
    pcx, pcy = probe_cell
    hot = (
        build.groupBy(group, bcx, bcy)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > HOT_CELL_ROWS)
        .select(
            group,
            F.col(bcx).alias("_tcx"),
            F.col(bcy).alias("_tcy"),
            F.ceil(F.col("_rows") / HOT_CELL_ROWS).cast("int").alias("_salts"),
        )
    ).cache()
    hot, hot_rows = maybe_broadcast(hot)

    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    exploded = probe.select("*", F.explode(offs).alias("_o")).select(
        *[F.col(c) for c in probe.columns],
        (F.col(pcx) + F.col("_o.dx")).alias("_tcx"),
        (F.col(pcy) + F.col("_o.dy")).alias("_tcy"),
        ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)).alias("_same_cell"),
    )
    keyed_build = build.withColumn("_tcx", F.col(bcx)).withColumn("_tcy", F.col(bcy))
    if hot_rows == 0:
        hot.unpersist()
        return exploded.join(keyed_build, on=[group, "_tcx", "_tcy"], how="inner").drop("_tcx", "_tcy")

    salted_build = keyed_build.join(hot, on=[group, "_tcx", "_tcy"], how="left").withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(build_key)), F.coalesce(F.col("_salts"), F.lit(1)))
    ).drop("_salts")
    salted_probe = exploded.join(hot, on=[group, "_tcx", "_tcy"], how="left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_probe.join(salted_build, on=[group, "_tcx", "_tcy", "_salt"], how="inner").drop(
        "_tcx", "_tcy", "_salt"
    )
