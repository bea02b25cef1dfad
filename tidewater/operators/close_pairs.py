"""All pairs of points within a distance, found strip by strip.

The plane is cut into strips of x that hold about as many points each and are at least as wide as the
distance. A point goes to its own strip and to those on its right that begin within the distance, so
nearly every point is shuffled once. Tasks read a strip in order of y, and a point meets the rows after
it until they lie too far off. A pair belongs to the strip that is home to the one farther right.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQUARE = 1024  # points in a square as wide as a strip, if they are spread evenly
MET = 64  # points that a point should meet at most, on average; more strips are made if it meets more
MOST_STRIPS = 4096
HELD = 250_000  # rows a task takes on at once
PAIRS = 50_000  # pairs a task gathers before it hands them on


def strip_borders(points: DataFrame, group: str, reach: dict[str, float]) -> dict[str, np.ndarray]:
    """Where the strips of each group begin, without the first; at least ``reach`` apart."""
    sizes = points.groupBy(group).agg(F.count("*").alias("n"), (F.max("y") - F.min("y")).alias("height")).collect()  # one row per group
    strips = {}
    for g, n, height in sizes:
        share = min(1.0, reach[g] / height) if height else 1.0
        strips[g] = math.ceil(max(math.sqrt(n / SQUARE), min(MOST_STRIPS, n * share / MET)))
    most = max(strips.values(), default=1)
    if most == 1:
        return {g: np.empty(0) for g in strips}
    cuts = points.groupBy(group).agg(F.percentile_approx("x", [i / most for i in range(1, most)], 4 * most))
    borders = {}
    for g, found in cuts.collect():  # one row per group
        kept: list[float] = []
        for x in found[::max(1, most // strips[g])]:
            if not kept or x - kept[-1] > reach[g]:
                kept.append(x)
        borders[g] = np.array(kept)
    return borders


def close_rows(rows: pd.DataFrame, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of ``rows`` of one strip, in order of ``y``, and their distances; not those met before or at home elsewhere."""
    x, y, home, met = (rows[c].to_numpy() for c in ("x", "y", "home", "met"))
    a = np.arange(len(rows))
    for k in range(1, len(rows)):
        a = a[:np.searchsorted(a, len(rows) - k)]
        a = a[y[a + k] - y[a] <= reach]
        if not len(a):
            break
        b = a + k
        dx, dy = x[b] - x[a], y[b] - y[a]
        d = np.sqrt(dx * dx + dy * dy)
        close = (d <= reach) & (home[a] | home[b]) & ~(met[a] & met[b])
        yield a[close], b[close], d[close]


def close_pairs(points: DataFrame, group: str, reach: dict[str, float]) -> DataFrame:
    """Every unordered pair of ``points`` of a group that lie within its ``reach``: ``group, a_sid, a_w, b_sid, b_w, d``.

    ``points`` has the string column ``group``, and ``sid, x, y, w``.
    """
    borders = strip_borders(points, group, reach)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for g, own in frame.groupby(group, sort=False):
                x = own["x"].to_numpy()
                first, last = (np.searchsorted(borders[g], at, "right") for at in (x, x + reach[g] * (1 + 1e-9)))
                yield own.assign(strip=first, home=True)
                for k in range(1, int((last - first).max()) + 1):
                    yield own[last >= first + k].assign(strip=(first + k)[last >= first + k], home=False)

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def found() -> Iterator[pd.DataFrame]:
            rows = pd.concat(held, ignore_index=True)
            held.clear()
            for (g, _), own in rows.groupby([group, "strip"], sort=False):
                ready: list[pd.DataFrame] = []
                for a, b, d in close_rows(own, reach[g]):
                    if len(a):
                        ready.append(pd.DataFrame({group: g} | {
                            f"{side}_{c}": own[c].to_numpy()[at] for side, at in (("a", a), ("b", b)) for c in ("sid", "w")} | {"d": d}))
                    if sum(map(len, ready)) >= PAIRS:
                        yield pd.concat(ready)
                        ready = []
                if ready:
                    yield pd.concat(ready)
            # The strip may go on: rows near its end meet those that follow.
            held.append(own[own["y"] >= own["y"].iloc[-1] - reach[g] * (1 + 1e-9)].assign(met=True))

        new = 0
        for frame in frames:
            held.append(frame.assign(met=False))
            new += len(frame)
            if new >= HELD:
                yield from found()
                new = 0
        if new:
            yield from found()

    dealt = points.select(group, "sid", "x", "y", "w").mapInPandas(
        deal, f"{group} string, sid long, x double, y double, w long, strip int, home boolean")
    return dealt.repartition(group, "strip").sortWithinPartitions(group, "strip", "y").mapInPandas(
        meet, f"{group} string, a_sid long, a_w long, b_sid long, b_w long, d double")
