"""Diameters of point sets: the two points farthest apart are corners of the convex hull.

Every task reduces its points to hulls, one for each group, and the hulls of a group are
merged. Only corners are compared with each other, never whole regions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

HELD = 1_000_000  # points a task holds before it reduces them


def corners(xy: np.ndarray) -> np.ndarray:
    """The corners of the convex hull of ``xy`` (n x 2), by Andrew's monotone chain."""
    xy = np.unique(xy, axis=0)
    if len(xy) > 8:
        # Points inside the quadrilateral of the extreme ones are no corners.
        a, b, c, d = (xy[i] for i in (xy[:, 0].argmin(), xy[:, 1].argmin(), xy[:, 0].argmax(), xy[:, 1].argmax()))
        left = [(q[0] - p[0]) * (xy[:, 1] - p[1]) - (q[1] - p[1]) * (xy[:, 0] - p[0]) > 0 for p, q in ((a, b), (b, c), (c, d), (d, a))]
        xy = xy[~np.logical_and.reduce(left)]

    def chain(points: list[list[float]]) -> list[list[float]]:
        out: list[list[float]] = []
        for x, y in points:
            while len(out) > 1 and (out[-1][0] - out[-2][0]) * (y - out[-2][1]) <= (out[-1][1] - out[-2][1]) * (x - out[-2][0]):
                out.pop()
            out.append([x, y])
        return out[:-1]

    points = xy.tolist()
    return np.array(chain(points) + chain(points[::-1]) if len(points) > 1 else points).reshape(-1, 2)


def diameter(xy: np.ndarray) -> float:
    """The greatest distance between two of the points ``xy``."""
    hull = corners(xy)
    best = 0.0
    for x, y in hull:
        dx, dy = hull[:, 0] - x, hull[:, 1] - y
        best = max(best, float(np.sqrt(dx * dx + dy * dy).max()))
    return best


def diameters(points: DataFrame, group: str) -> DataFrame:
    """``group, dmax`` of points with the string column ``group`` and ``x, y``; a single place has diameter 0."""

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def hulls() -> pd.DataFrame:
            own = pd.concat(held).groupby(group, dropna=False)[["x", "y"]]
            return pd.concat([pd.DataFrame(corners(p.to_numpy()), columns=["x", "y"]).assign(**{group: g}) for g, p in own])[[group, "x", "y"]]

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) > HELD:
                held = [hulls()]
                if len(held[0]) > HELD // 2:  # many groups: pass their hulls on
                    yield held.pop()
        if held and sum(map(len, held)):
            yield hulls()

    def widest(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({group: own[group].iloc[:1], "dmax": [diameter(own[["x", "y"]].to_numpy())]})

    schema = f"{group} string, x double, y double"
    return points.select(group, "x", "y").mapInPandas(reduce, schema).groupBy(group).applyInPandas(widest, f"{group} string, dmax double")
