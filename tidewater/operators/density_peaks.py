"""Density-peak clustering (Rodriguez and Laio, Science 2014) as Spark jobs.

Each group of points (a file, or the whole mooring set) is clustered on its
own, all groups in the same jobs. The steps:

1. Points with identical coordinates are collapsed into weighted *sites*, so a
   berth reported a million times is one row with weight 1e6.
2. ``dc``, the kernel width, is the m-th smallest non-zero pairwise distance,
   m = floor(percent * n / 100). Weighted pairs are counted within a
   radius that holds at least m, then a bucket histogram narrows to the exact
   value. Nothing close to all pairs is ever built.
3. Density uses a Gaussian kernel rounded to units of 1e-9 and summed as exact
   decimals, so ties are exact. The rounded kernel is zero beyond 4.63 dc, so
   pairs within that distance are all that count.
4. The parent of a point is its nearest strictly denser point. Most are found
   in one pass over narrow strips. For the others the search descends a
   hierarchy of cells that know their greatest density, and meets only the
   sites of the cells left.
5. Scores ``gamma = delta / dmax * rho / max(rho)``, the first local peak of
   the ratio of successive gaps between the sorted distinct scores gives the cluster count k, the points holding the k highest scores
   are centres, and every other point inherits a label by pointer jumping up
   its parent chain.

``AUTO`` follows the distributed program's conventions (m-th distance, ties to
the highest id, labels from 1, k estimated); ``LOCAL`` the single-machine
ones ((m+1)-th distance, ties to the lowest id, labels from 0, k given).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import euclid
from tidewater.operators.close_pairs import close_pairs
from tidewater.operators.grid import maybe_broadcast
from tidewater.operators.hulls import diameters
from tidewater.operators.indexing import dense_index
from tidewater.operators.strips import nearest_denser_in_strips
from tidewater.session import cut_lineage

GROUP = "grp"
KERNEL_UNITS = 1_000_000_000
# round(exp(-(d/dc)^2) * 1e9) is 0 once (d/dc)^2 > ln(2e9), i.e. d > 4.6278 dc.
KERNEL_REACH = 4.63
RHO_TYPE = T.DecimalType(38, 0)
SUM_BITS = 30  # low bits of a density that are summed on their own
HISTOGRAM_BUCKETS = 1024
EXACT_TAIL_ROWS = 20_000
# The parent search cuts a group's extent into 2 ** CELL_BITS cells a side at its finest, LEVEL_BITS at a time.
CELL_BITS = 24
LEVEL_BITS = 3
FEW_SITES = 32  # candidate sites for each searching one, on average, from which cells are not cut further


class ClusteringError(ValueError):
    """A group cannot be clustered (no cutoff, too few distinct scores, ...)."""


@dataclass(frozen=True)
class Conventions:
    dc_rank_offset: int = 0
    parent_tie: str = "highest"
    first_label: int = 1
    estimate_k: bool = True


AUTO = Conventions()
LOCAL = Conventions(dc_rank_offset=1, parent_tie="lowest", first_label=0, estimate_k=False)


@dataclass
class GroupInfo:
    n: int
    sites: int
    sum_w2: int
    minx: float
    maxx: float
    miny: float
    maxy: float
    m: int = 0
    pairs: int = 0
    dc: float | None = None
    dmax: float | None = None
    k: int | None = None
    distinct_scores: int | None = None
    error: str | None = None
    extra: dict = field(default_factory=dict)


def collapse_sites(points: DataFrame) -> DataFrame:
    """One row per distinct (group, x, y): weight and the least and greatest point id."""
    return points.groupBy(GROUP, "x", "y").agg(
        F.count(F.lit(1)).alias("w"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ).withColumn("sid", F.col("min_id"))


def _group_table(spark: SparkSession, values: dict[str, dict], schema: str) -> DataFrame:
    rows = [{GROUP: g, **v} for g, v in values.items()]
    df = spark.createDataFrame(rows, schema=f"{GROUP} string, {schema}")
    return F.broadcast(df) if len(rows) <= 100_000 else df


class DensityPeaks:
    """Lazy, cached stages of density-peak clustering over ``points``.

    ``points`` has columns ``grp`` (group key), ``id`` (unique within the
    group), ``x`` and ``y``. Each stage runs once and is checkpointed.
    """

    def __init__(self, points: DataFrame, percent: int = 30, conventions: Conventions = AUTO,
                 k: int | None = None, rank_tolerance: float | None = None,
                 sites: DataFrame | None = None, fixed_dc: dict[str, float] | None = None):
        self.spark = points.sparkSession
        self.points = points.select(F.col(GROUP).cast("string").alias(GROUP), "id", "x", "y")
        self.percent = int(percent)
        self.conv = conventions
        self.fixed_k = k
        self.rank_tolerance = rank_tolerance
        self._sites = sites
        self.fixed_dc = fixed_dc
        self._info: dict[str, GroupInfo] | None = None
        self._density = None
        self._parents = None
        self._graph = None
        self._ranks = None
        self._centers = None
        self._labels = None

    # ------------------------------------------------------------------ sites
    @property
    def sites(self) -> DataFrame:
        if self._sites is None:
            self._sites = cut_lineage(collapse_sites(self.points))
        return self._sites

    @property
    def info(self) -> dict[str, GroupInfo]:
        if self._info is None:
            stats = self.sites.groupBy(GROUP).agg(
                F.sum("w").alias("n"),
                F.count(F.lit(1)).alias("sites"),
                F.sum(F.col("w").cast(RHO_TYPE) * F.col("w")).alias("sum_w2"),
                F.min("x").alias("minx"), F.max("x").alias("maxx"),
                F.min("y").alias("miny"), F.max("y").alias("maxy"),
            ).collect()  # one row per group
            info = {}
            for r in stats:
                gi = GroupInfo(int(r["n"]), int(r["sites"]), int(r["sum_w2"]),
                               r["minx"], r["maxx"], r["miny"], r["maxy"])
                gi.m = (self.percent * gi.n) // 100
                gi.pairs = (gi.n * gi.n - gi.sum_w2) // 2
                info[r[GROUP]] = gi
            self._info = info
        return self._info

    def _ok_groups(self) -> dict[str, GroupInfo]:
        self.cutoffs()
        return {g: gi for g, gi in self.info.items() if gi.error is None}

    def _sites_of(self, groups) -> DataFrame:
        names = list(groups)
        if len(names) == len(self.info):
            return self.sites
        return self.sites.filter(F.col(GROUP).isin(names))

    # -------------------------------------------------------------- diameter
    def diameters(self) -> dict[str, float]:
        """Greatest pairwise distance per group (0 for a single site)."""
        todo = {g: gi for g, gi in self.info.items() if gi.dmax is None}
        if not todo:
            return {g: gi.dmax for g, gi in self.info.items()}
        for g, gi in todo.items():
            if gi.sites <= 1:
                gi.dmax = 0.0
        todo = {g: gi for g, gi in todo.items() if gi.sites > 1}
        if todo:
            for g, d in diameters(self._sites_of(todo), GROUP).collect():  # one row per group
                self.info[g].dmax = d
        return {g: gi.dmax for g, gi in self.info.items()}

    # ---------------------------------------------------------------- cutoff
    def cutoffs(self) -> dict[str, GroupInfo]:
        """dc per group; groups without one get ``error = 'no_cutoff'``."""
        if getattr(self, "_cutoffs_done", False):
            return self.info
        if self.fixed_dc is not None:
            for g, gi in self.info.items():
                if self.fixed_dc.get(g) is None:
                    gi.error = "no_cutoff"
                else:
                    gi.dc = float(self.fixed_dc[g])
            self._cutoffs_done = True
            return self.info
        offset = self.conv.dc_rank_offset
        search = {}
        for g, gi in self.info.items():
            target = gi.m + offset
            if (offset == 0 and gi.m == 0) or gi.pairs == 0:
                gi.error = "no_cutoff"
            elif gi.pairs < target:
                gi.extra["dc_is_dmax"] = True
            else:
                search[g] = target
        if any(gi.extra.get("dc_is_dmax") for gi in self.info.values()):
            dm = self.diameters()
            for g, gi in self.info.items():
                if gi.extra.get("dc_is_dmax"):
                    gi.dc = dm[g]
        if search:
            tol = None
            if self.rank_tolerance is not None:
                tol = {g: max(1.0, self.rank_tolerance * self.info[g].m) for g in search}
            for g, dc in order_statistic(self._sites_of(search), self.info, search, tol).items():
                self.info[g].dc = dc
        self._cutoffs_done = True
        return self.info

    # --------------------------------------------------------------- density
    def density(self) -> DataFrame:
        """Per site: ``rho_units`` (exact, units of 1e-9) and the site columns."""
        if self._density is None:
            groups = self._ok_groups()
            sites = self._sites_of(groups)
            params = _group_table(self.spark, {g: {"dc": gi.dc} for g, gi in groups.items()}, "dc double")
            pairs = close_pairs(sites, GROUP, {g: gi.dc * KERNEL_REACH for g, gi in groups.items()}).join(params, on=GROUP)
            ratio = F.col("d") / F.col("dc")
            k = F.floor(F.exp(-(ratio * ratio)) * KERNEL_UNITS + 0.5).cast("long")
            # Each pair adds to both its sites and goes straight into the sums; pairs are never written. A sum is kept
            # in two longs, as decimals would leave the generated code.
            added = pairs.withColumn("_k", k).select(GROUP, F.explode(F.array(
                F.struct(F.col("a_sid").alias("sid"), (F.col("b_w") * F.col("_k")).alias("c")),
                F.struct(F.col("b_sid").alias("sid"), (F.col("a_w") * F.col("_k")).alias("c")))).alias("_p"),
            ).select(GROUP, "_p.sid", "_p.c")
            sums = added.groupBy(GROUP, "sid").agg(
                F.sum(F.shiftright("c", SUM_BITS)).alias("_high"),
                F.sum(F.col("c").bitwiseAND(F.lit((1 << SUM_BITS) - 1))).alias("_low"),
            ).select(GROUP, "sid", (F.col("_high").cast(RHO_TYPE) * (1 << SUM_BITS) + F.col("_low")).cast(RHO_TYPE).alias("_near"))
            dens = sites.join(sums, on=[GROUP, "sid"], how="left").withColumn(
                "rho_units",
                ((F.col("w") - 1).cast(RHO_TYPE) * KERNEL_UNITS + F.coalesce(F.col("_near"), F.lit(0).cast(RHO_TYPE)))
                .cast(RHO_TYPE),
            ).drop("_near")
            maxes = dens.groupBy(GROUP).agg(F.max("rho_units").alias("max_rho_units"))
            dens = dens.join(F.broadcast(maxes), on=GROUP)
            dens = dens.withColumn("rho", (F.col("rho_units").cast("double") / KERNEL_UNITS)).withColumn(
                "rho_norm",
                F.when(F.col("max_rho_units") > 0,
                       F.col("rho_units").cast("double") / F.col("max_rho_units").cast("double")),
            )
            self._density = cut_lineage(dens)
        return self._density

    # ---------------------------------------------------------------- parent
    def parents(self) -> DataFrame:
        """Per site: ``parent_sid``, ``parent_id`` (NULL at roots) and ``delta``."""
        if self._parents is not None:
            return self._parents
        dens = self.density()
        groups = self._ok_groups()
        dmax = self.diameters()
        highest = self.conv.parent_tie == "highest"
        roots = dens.filter(F.col("rho_units") == F.col("max_rho_units"))
        searching = dens.filter(F.col("rho_units") < F.col("max_rho_units")).select(GROUP, "sid", "x", "y", "rho_units")
        dm = _group_table(self.spark, {g: {"dmax": dmax[g]} for g in groups}, "dmax double")
        root_rows = roots.join(dm, on=GROUP).select(
            GROUP, "sid", F.lit(None).cast("long").alias("parent_sid"),
            F.lit(None).cast("long").alias("parent_id"), F.col("dmax").alias("delta"))
        greatest = dens.agg(F.max("rho_units")).first()[0]
        if greatest and greatest < 2**63:
            tops = dens.groupBy(GROUP).agg(F.max("max_rho_units").alias("max_rho_units"))
            near = cut_lineage(nearest_denser_in_strips(dens.select(
                GROUP, "sid", F.col("max_id" if highest else "min_id").alias("id"), "x", "y", F.col("rho_units").cast("long").alias("rho"),
            ), GROUP, highest, sum(gi.sites for gi in groups.values())))
            root_rows = root_rows.unionByName(near.filter("settled").select(GROUP, "sid", "parent_sid", "parent_id", "delta"))
            # The margin leaves the exact distance to the search that follows.
            searching = cut_lineage(near.filter("not settled").join(F.broadcast(tops), GROUP).filter("rho < max_rho_units").select(
                GROUP, "sid", "x", "y", F.col("rho").alias("rho_units"), (F.col("delta") * (1 + 1e-9)).alias("_best")))
        if n_searching := searching.count():
            root_rows = root_rows.unionByName(nearest_denser_sites(dens, searching, highest, n_searching))
        self._parents = cut_lineage(root_rows)
        return self._parents

    # ----------------------------------------------------------------- graph
    def graph(self) -> DataFrame:
        """Per site: density, parent, delta, gamma and the dense rank of gamma (1 = best)."""
        if self._graph is not None:
            return self._graph
        groups = self._ok_groups()
        dmax = self.diameters()
        dm = _group_table(self.spark, {g: {"dmax": dmax[g]} for g in groups}, "dmax double")
        g = self.density().join(self.parents(), on=[GROUP, "sid"]).join(dm, on=GROUP)
        g = g.withColumn("gamma", (F.col("delta") / F.col("dmax")) * F.col("rho_norm"))
        distinct = g.select(GROUP, "gamma").filter(F.col("gamma").isNotNull()).distinct()
        ranked = dense_index(distinct, [GROUP], [-F.col("gamma")], id_col="_pos")
        ranked = ranked.select(GROUP, "gamma", (F.col("_pos") + 1).cast("int").alias("rank"))
        self._ranks = cut_lineage(ranked)
        self._graph = cut_lineage(g.join(self._ranks, on=[GROUP, "gamma"], how="left"))
        return self._graph

    # ---------------------------------------------------------- cluster count
    def cluster_counts(self) -> dict[str, GroupInfo]:
        """k and the number of distinct scores per group."""
        if all(gi.k is not None for gi in self._ok_groups().values()):
            return self.info
        self.graph()
        groups = self._ok_groups()
        counts = dict(self._ranks.groupBy(GROUP).agg(F.max("rank")).collect())
        for g, gi in groups.items():
            gi.distinct_scores = int(counts.get(g, 0) or 0)
        if not self.conv.estimate_k or self.fixed_k is not None:
            for gi in groups.values():
                gi.k = int(self.fixed_k)
            return self.info
        for g, k in estimate_k(self._ranks).collect():
            if g in groups:
                groups[g].k = int(k)
        for gi in groups.values():
            gi.k = gi.k or 2
        return self.info

    # --------------------------------------------------------------- centres
    def centers(self) -> DataFrame:
        """Centre sites: ``cluster`` is the rank of the site's gamma (from the first label)."""
        if self._centers is not None:
            return self._centers
        info = self.cluster_counts()
        groups = self._ok_groups()
        if not self.conv.estimate_k:
            short = [g for g, gi in groups.items() if gi.distinct_scores < gi.k]
            for g in short:
                groups.pop(g).error = f"fewer than {self.fixed_k} distinct centre scores"
        ks = _group_table(self.spark, {g: {"k": info[g].k} for g in groups}, "k int")
        c = self.graph().join(ks, on=GROUP).filter(F.col("rank") <= F.col("k"))
        c = c.withColumn("cluster", (F.col("rank") - 1 + self.conv.first_label).cast("int"))
        self._centers = cut_lineage(c.select(GROUP, "sid", "min_id", "max_id", "x", "y", "w", "gamma", "cluster"))
        return self._centers

    # ---------------------------------------------------------------- labels
    def labels(self) -> DataFrame:
        """Per site: ``cluster`` and ``steps`` (parent links followed to a centre)."""
        if self._labels is not None:
            return self._labels
        centers = self.centers().select(GROUP, "sid", "cluster")
        # A group that got no centres (too few scores) has no labels either, and must not be waited for.
        placed = self.graph().select(GROUP, "sid", "parent_sid").join(centers.select(GROUP).distinct(), GROUP, "left_semi")
        nodes = placed.join(centers, on=[GROUP, "sid"], how="left")
        nodes = nodes.select(
            GROUP, "sid",
            F.when(F.col("cluster").isNotNull(), F.col("sid")).otherwise(F.col("parent_sid")).alias("ptr"),
            F.when(F.col("cluster").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
            F.col("cluster").isNotNull().alias("is_center"),
            F.col("cluster"),
        )
        nodes = cut_lineage(nodes)
        # A node is finished once it holds a label; centres start finished.
        while nodes.filter(F.col("cluster").isNull()).limit(1).count() > 0:
            target = nodes.select(
                GROUP, F.col("sid").alias("ptr"), F.col("ptr").alias("p_ptr"), F.col("steps").alias("p_steps"),
                F.col("is_center").alias("p_center"), F.col("cluster").alias("p_cluster"))
            open_ = nodes.filter(F.col("cluster").isNull()).join(target, on=[GROUP, "ptr"], how="left")
            moved = open_.select(
                GROUP, "sid",
                F.when(F.col("p_center"), F.col("ptr")).otherwise(F.col("p_ptr")).alias("ptr"),
                F.when(F.col("p_center"), F.col("steps")).otherwise(F.col("steps") + F.col("p_steps")).alias("steps"),
                F.lit(False).alias("is_center"),
                F.col("p_cluster").alias("cluster"),
            )
            nodes = cut_lineage(nodes.filter(F.col("cluster").isNotNull()).unionByName(moved))
        self._labels = nodes.select(GROUP, "sid", "cluster", F.col("steps").cast("int").alias("steps"))
        return self._labels

    # --------------------------------------------------------------- summary
    def summary(self) -> DataFrame:
        """Per group and cluster: centre (lowest centre id), size and mean distance to it."""
        centres = self.centers().groupBy(GROUP, "cluster").agg(
            F.min(F.struct("min_id", "x", "y")).alias("c")).select(
            GROUP, "cluster", F.col("c.min_id").alias("center_id"),
            F.col("c.x").alias("center_x"), F.col("c.y").alias("center_y"))
        centres, _ = maybe_broadcast(centres)
        members = self.labels().join(self.sites, on=[GROUP, "sid"]).join(centres, on=[GROUP, "cluster"])
        dist = euclid(F.col("x"), F.col("y"), F.col("center_x"), F.col("center_y"))
        return members.groupBy(GROUP, "cluster", "center_id", "center_x", "center_y").agg(
            F.sum("w").alias("size"), F.sum(F.col("w") * dist).alias("_total")
        ).withColumn("radius", F.col("_total") / F.col("size")).drop("_total")

    # ---------------------------------------------------------- point views
    def point_graph(self) -> DataFrame:
        """Per point: rho, rho_norm, delta, parent_id, gamma, rank."""
        g = self.graph().select(GROUP, "x", "y", "rho", "rho_norm", "delta", "parent_id", "gamma", "rank")
        return self.points.join(g, on=[GROUP, "x", "y"])

    def point_labels(self) -> DataFrame:
        """Per point: cluster and steps."""
        lab = self.labels().join(self.sites.select(GROUP, "sid", "x", "y"), on=[GROUP, "sid"])
        return self.points.join(lab.drop("sid"), on=[GROUP, "x", "y"])

    def point_density(self) -> DataFrame:
        d = self.density().select(GROUP, "x", "y", "rho", "rho_norm")
        return self.points.join(d, on=[GROUP, "x", "y"])


# ---------------------------------------------------------------------------
# Stage helpers shared by the class above.
# ---------------------------------------------------------------------------


def _closest(open_cells: DataFrame, meet: Callable[[DataFrame], DataFrame], distance: str) -> DataFrame:
    """What ``meet`` gives for ``open_cells`` within each site's least ``distance``, which becomes its ``_best``.

    ``meet`` leaves out what lies beyond ``_best``. It runs twice, so that one number for each site is
    shuffled and not everything the site meets, which can be hundreds of rows.
    """
    least = meet(open_cells).groupBy(GROUP, "a_sid").agg(F.min(distance).alias("_best"))
    return meet(open_cells.drop("_best").join(least, [GROUP, "a_sid"]))


def nearest_denser_sites(dens: DataFrame, pending: DataFrame, highest: bool, probes: int) -> DataFrame:
    """Per site of ``pending``: the nearest denser site of its group, at any distance.

    ``pending`` may have a column ``_best``, a distance within which there is one.

    Descends a hierarchy of cells that know their greatest density and the
    bounding box of their sites. At each level a site keeps the cells that hold
    something denser and are no farther than the far corner of the best of them,
    so few cells per site remain and no site is compared with a whole region.
    """
    box = dens.groupBy(GROUP).agg(
        F.min("x").alias("_x0"), F.min("y").alias("_y0"),
        (F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")) / 2**CELL_BITS).alias("_side"))

    def cell(axis: str) -> Column:
        return F.least(F.floor((F.col(axis) - F.col(f"_{axis}0")) / F.col("_side")), F.lit(2**CELL_BITS - 1)).cast("long")

    # Densities are compared very often, and longs much faster than decimals.
    greatest = dens.agg(F.max("rho_units")).first()[0]
    exact = "long" if greatest < 2**63 else RHO_TYPE
    # No search ends at a site of the least density. Often most sites have it, as they lie alone.
    least = pending.groupBy(GROUP).agg(F.min("rho_units").alias("_least"))
    placed = cut_lineage(dens.join(F.broadcast(box), GROUP).join(F.broadcast(least), GROUP).filter("rho_units > _least").select(
        GROUP, F.col("sid").alias("b_sid"), F.col("x").alias("b_x"), F.col("y").alias("b_y"), F.col("rho_units").cast(exact).alias("b_rho"),
        F.col("max_id" if highest else "min_id").alias("b_id"), cell("x").alias("_fx"), cell("y").alias("_fy")))
    searching = [GROUP, "a_sid", "a_x", "a_y", "a_rho", "_best"]
    bound = F.col("_best") if "_best" in pending.columns else F.lit(math.inf)
    open_cells = pending.select(GROUP, "sid", "x", "y", F.col("rho_units").cast(exact), bound).toDF(*searching).withColumns(
        {"_cx": F.lit(0), "_cy": F.lit(0)})
    for shift in range(CELL_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        cells, _ = maybe_broadcast(placed.groupBy(
            GROUP, F.shiftright("_fx", shift).alias("_nx"), F.shiftright("_fy", shift).alias("_ny")).agg(
            F.max("b_rho").alias("_rho"), F.count("*").alias("_n"), F.min("b_x").alias("_left"), F.max("b_x").alias("_right"),
            F.min("b_y").alias("_low"), F.max("b_y").alias("_high"),
        ).withColumns({"_cx": F.shiftright("_nx", LEVEL_BITS), "_cy": F.shiftright("_ny", LEVEL_BITS)}))

        def meet_cells(searched: DataFrame, cells: DataFrame = cells) -> DataFrame:
            # The margin keeps cells at exactly the best distance in spite of rounding.
            return searched.select(*searching, "_cx", "_cy").join(cells, [GROUP, "_cx", "_cy"]).filter("_rho > a_rho").select(
                *searching, F.col("_nx").alias("_cx"), F.col("_ny").alias("_cy"), "_n",
                F.expr("hypot(greatest(_left - a_x, a_x - _right, 0), greatest(_low - a_y, a_y - _high, 0))").alias("_near"),
                F.expr("least(_best, hypot(greatest(a_x - _left, _right - a_x), greatest(a_y - _low, _high - a_y)))").alias("_far"),
            ).filter("_near <= _best * (1 + 1e-9)")

        open_cells = cut_lineage(_closest(open_cells, meet_cells, "_far").select(*searching, "_cx", "_cy", "_n"))
        if open_cells.agg(F.sum("_n")).first()[0] <= FEW_SITES * probes:
            break
    sites = placed.withColumns({"_cx": F.shiftright("_fx", shift), "_cy": F.shiftright("_fy", shift)})

    def meet_sites(searched: DataFrame) -> DataFrame:
        return searched.select(*searching, "_cx", "_cy").join(sites, [GROUP, "_cx", "_cy"]).filter("b_rho > a_rho").withColumn(
            "d", euclid(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"))).filter("d <= _best * (1 + 1e-9)")

    pick, extreme = (F.max_by, F.max) if highest else (F.min_by, F.min)
    return _closest(open_cells, meet_sites, "d").filter("d = _best").groupBy(GROUP, F.col("a_sid").alias("sid")).agg(
        pick("b_sid", "b_id").alias("parent_sid"), extreme("b_id").alias("parent_id"), F.min("d").alias("delta"))


RADIUS_LEVELS = 48


def search_radius(sites: DataFrame, info: dict[str, GroupInfo], targets: dict[str, int]) -> dict[str, float]:
    """Per group, a radius holding at least ``targets[g]`` non-zero pairs, found without building pairs.

    Two points in one square cell of width r/sqrt(2) are within r of each
    other, so counting points per cell gives a lower bound on the pairs within
    r. Among a ladder of radii (span * 2^-46 up to 2 * span) the smallest whose
    bound reaches the target is found by halving the ladder, as each radius
    deals out all sites once. It is returned (4 * span, which holds every pair,
    when none reaches it).
    Coincident points are not counted, since only non-zero distances rank.
    """
    spans = {g: max(info[g].maxx - info[g].minx, info[g].maxy - info[g].miny, 1e-300) for g in targets}
    top = RADIUS_LEVELS - 2
    low, high = dict.fromkeys(targets, 0), dict.fromkeys(targets, RADIUS_LEVELS)
    while levels := {g: (low[g] + high[g]) // 2 for g in targets if low[g] < high[g]}:
        reached = groups_reached(sites, info, targets, spans, levels)
        for g, lv in levels.items():
            if g in reached:
                high[g] = lv
            else:
                low[g] = lv + 1
    return {g: spans[g] * 2.0 ** (high[g] - top) for g in targets}


def groups_reached(sites: DataFrame, info: dict[str, GroupInfo], targets: dict[str, int], spans: dict[str, float],
                   levels: dict[str, int]) -> set[str]:
    """The groups whose cells of their level hold ``targets[g]`` non-zero pairs."""
    # Cells are counted from the group's corner, or far-away coordinates would overflow their numbers.
    params = _group_table(sites.sparkSession, {
        g: {"_cell": spans[g] * 2.0 ** (lv - (RADIUS_LEVELS - 2)) / math.sqrt(2.0), "_minx": info[g].minx, "_miny": info[g].miny}
        for g, lv in levels.items()}, "_cell double, _minx double, _miny double")
    per_cell = sites.join(params, on=GROUP).groupBy(
        GROUP, F.floor((F.col("x") - F.col("_minx")) / F.col("_cell")).alias("cx"), F.floor((F.col("y") - F.col("_miny")) / F.col("_cell")).alias("cy"),
    ).agg(F.sum("w").cast("double").alias("cw"))
    bounds = per_cell.groupBy(GROUP).agg(F.sum(F.col("cw") * (F.col("cw") - 1) / 2).alias("pairs"))
    return {g for g, pairs in bounds.collect() if pairs - (info[g].sum_w2 - info[g].n) / 2 >= targets[g]}  # one row per group


def order_statistic(sites: DataFrame, info: dict[str, GroupInfo], targets: dict[str, int],
                    tolerance: dict[str, float] | None = None) -> dict[str, float]:
    """The ``targets[g]``-th smallest non-zero pair distance per group, pairs weighted.

    With ``tolerance``, stops as soon as the rank error is within it.
    """
    spark = sites.sparkSession
    settled = search_radius(sites, info, targets)
    cand = cut_lineage(close_pairs(sites, GROUP, settled).select(GROUP, "d", (F.col("a_w") * F.col("b_w")).cast("double").alias("wt")))
    state = {g: {"lo": 0.0, "hi": settled[g], "base": 0.0} for g in settled}
    result: dict[str, float] = {}
    while state:
        bounds = _group_table(
            spark, {g: {"lo": s["lo"], "hi": s["hi"]} for g, s in state.items()}, "lo double, hi double")
        c = cand.join(bounds, on=GROUP).filter((F.col("d") >= F.col("lo")) & (F.col("d") <= F.col("hi")))
        span = F.col("hi") - F.col("lo")
        bucket = F.when(span > 0, F.least(F.lit(HISTOGRAM_BUCKETS - 1),
                                          F.floor((F.col("d") - F.col("lo")) / span * HISTOGRAM_BUCKETS)
                                          .cast("int"))).otherwise(F.lit(0))
        hist = c.groupBy(GROUP, bucket.alias("b")).agg(
            F.sum("wt").alias("wt"), F.min("d").alias("lo"), F.max("d").alias("hi"),
            F.count(F.lit(1)).alias("rows")).collect()  # at most groups x buckets rows
        per_group: dict[str, list] = {}
        for row in hist:
            per_group.setdefault(row[GROUP], []).append(row)
        exact_tail = {}
        for g in list(state):
            s = state[g]
            need = targets[g] - s["base"]
            cum = 0.0
            chosen = None
            for row in sorted(per_group.get(g, []), key=lambda r: r["b"]):
                if cum + row["wt"] >= need:
                    chosen = row
                    break
                cum += row["wt"]
            if chosen is None:  # fewer pairs than the target: take the largest seen
                result[g] = max(r["hi"] for r in per_group[g])
                del state[g]
                continue
            tol = tolerance.get(g) if tolerance else None
            if chosen["lo"] == chosen["hi"]:
                result[g] = chosen["lo"]
                del state[g]
            elif tol is not None and chosen["wt"] <= tol:
                result[g] = chosen["hi"]
                del state[g]
            elif chosen["rows"] <= EXACT_TAIL_ROWS:
                exact_tail[g] = (chosen["lo"], chosen["hi"], s["base"] + cum)
                del state[g]
            else:
                state[g] = {"lo": chosen["lo"], "hi": chosen["hi"], "base": s["base"] + cum}
        if exact_tail:
            bounds = _group_table(spark, {g: {"lo": v[0], "hi": v[1]} for g, v in exact_tail.items()},
                                  "lo double, hi double")
            rows = cand.join(bounds, on=GROUP).filter(
                (F.col("d") >= F.col("lo")) & (F.col("d") <= F.col("hi"))
            ).groupBy(GROUP, "d").agg(F.sum("wt").alias("wt")).collect()  # bounded by EXACT_TAIL_ROWS per group
            by_group: dict[str, list] = {}
            for row in rows:
                by_group.setdefault(row[GROUP], []).append((row["d"], row["wt"]))
            for g, (_, _, base) in exact_tail.items():
                cum = base
                for d, wt in sorted(by_group[g]):
                    cum += wt
                    if cum >= targets[g]:
                        result[g] = d
                        break
    return result


def estimate_k(ranked: DataFrame) -> DataFrame:
    """First-peak cluster count per group: ``grp, k``.

    ``ranked`` holds grp, gamma, rank (1 = highest) for all distinct scores.
    Neighbouring scores meet by joins on the rank, so a group's scores are
    never gathered in one task. A group without a peak has two clusters.
    """

    def beside(df: DataFrame, value: str, name: str, step: int) -> DataFrame:
        """Adds ``name``, the ``value`` of the row ``step`` places further on; null beyond the ends."""
        other = df.select(GROUP, (F.col("i") - step).alias("i"), F.col(value).alias(name))
        return df.join(other, [GROUP, "i"], "left")

    scores = ranked.select(GROUP, (F.col("rank") - 1).alias("i"), "gamma")
    # s_i = g_i - g_(i+1); 0 for the last distinct score.
    gaps = beside(scores, "gamma", "next", 1).select(
        GROUP, "i", F.coalesce(F.col("gamma") - F.col("next"), F.lit(0.0)).alias("s"))
    # r_i = s_i / s_(i+1); 0 for the last or when s_(i+1) is 0.
    ratios = cut_lineage(beside(gaps, "s", "next", 1).select(
        GROUP, "i", F.when(F.col("next") != 0, F.col("s") / F.col("next")).otherwise(0.0).alias("r")))
    sided = beside(beside(ratios, "r", "r_next", 1).select(GROUP, "i", "r", "r_next"), "r", "r_prev", -1)
    peak = F.when((F.col("r") > F.col("r_prev")) & (F.col("r") > F.col("r_next")), F.col("i"))
    return sided.groupBy(GROUP).agg((F.coalesce(F.min(peak), F.lit(0)) + 2).cast("int").alias("k"))


def cluster_points(points: DataFrame, percent: int = 30, conventions: Conventions = AUTO,
                   k: int | None = None) -> DensityPeaks:
    """Convenience constructor for :class:`DensityPeaks`."""
    return DensityPeaks(points, percent=percent, conventions=conventions, k=k)


def approximate_clusters(points: DataFrame, percent: int = 30, rank_error: float = 0.01,
                         cell_fraction: float = 0.25) -> DataFrame:
    """Approximate density-peak labels with bounded work per point: ``grp, id, cluster``.

    dc is estimated to within a rank error of ``rank_error * m``. Points are
    then snapped to square cells of width ``cell_fraction * dc``; each
    occupied cell becomes one weighted site at its points' mean position, and
    the exact method runs on the sites with that dc. Every point takes its
    cell's label. Per point the work is one hash into a cell; the clustering
    itself grows with the number of occupied cells, which is bounded by the
    area covered, not by the number of reports.
    """
    pts = points.select(F.col(GROUP).cast("string").alias(GROUP), "id", "x", "y")
    estimate = DensityPeaks(pts, percent=percent, rank_tolerance=rank_error)
    info = estimate.cutoffs()
    dcs = {g: gi.dc for g, gi in info.items() if gi.error is None and gi.dc}
    if not dcs:
        raise ClusteringError("no group has a cutoff distance")
    widths = _group_table(points.sparkSession, {g: {"_cell": d * cell_fraction} for g, d in dcs.items()},
                          "_cell double")
    celled = pts.join(widths, on=GROUP).select(
        GROUP, "id", "x", "y",
        F.floor(F.col("x") / F.col("_cell")).cast("long").alias("_cx"),
        F.floor(F.col("y") / F.col("_cell")).cast("long").alias("_cy"))
    celled = cut_lineage(celled)
    cells = celled.groupBy(GROUP, "_cx", "_cy").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("w"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    cells = cut_lineage(cells.withColumn("sid", F.col("min_id")))
    job = DensityPeaks(cells.select(GROUP, F.col("min_id").alias("id"), "x", "y"), percent=percent,
                       sites=cells.select(GROUP, "x", "y", "w", "min_id", "max_id", "sid"), fixed_dc=dcs)
    cell_labels = job.labels().join(cells.select(GROUP, "sid", "_cx", "_cy"), on=[GROUP, "sid"])
    return celled.join(cell_labels.select(GROUP, "_cx", "_cy", "cluster"), on=[GROUP, "_cx", "_cy"]).select(
        GROUP, "id", "cluster")
