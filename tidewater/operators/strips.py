"""Nearest denser points inside strips of the plane, found in one pass over the points.

Points are dealt into strips of x that hold about as many each, and every task reads its strip in
order of y. A point looks at the rows before and after it until they lie farther off in y than the
nearest denser point found. Where that one is also nearer than both sides of the strip, no other
strip can hold a better one. All others are left open, with what was found as a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SQUARE = 1024  # points in a square as wide as a strip, if they are spread evenly
LOOKED_AT = 1024  # rows that a point looks at on either side before it is left open
HELD = 250_000  # rows a task holds at once


def nearest_denser_rows(x: np.ndarray, y: np.ndarray, rho: np.ndarray, ids: np.ndarray, highest: bool) -> tuple[np.ndarray, ...]:
    """For points in order of ``y``: the row of the nearest denser one (-1: none), its distance, and whether that is settled.

    Of denser points at the same distance the one with the highest id counts, or with the lowest.
    """
    n = len(x)
    order = ids if highest else -ids
    best, row, ends = np.full(n, np.inf), np.full(n, -1), np.zeros(n, int)
    looking = {1: np.arange(n), -1: np.arange(n)}
    for k in range(1, min(n, LOOKED_AT + 1)):
        for side in looking:
            a = looking[side]
            a = a[a < n - k] if side > 0 else a[a >= k]
            b = a + side * k
            dy = y[b] - y[a]
            beyond = np.abs(dy) > best[a]
            ends[a[beyond]] += 1
            a, b, dy = a[~beyond], b[~beyond], dy[~beyond]
            looking[side] = a
            dx = x[b] - x[a]
            d = np.sqrt(dx * dx + dy * dy)
            better = (rho[b] > rho[a]) & ((d < best[a]) | ((d == best[a]) & (order[b] > order[row[a]])))
            best[a[better]], row[a[better]] = d[better], b[better]
        if not any(map(len, looking.values())):
            break
    return row, best, (ends == 2) & (best < x - x.min()) & (best < x.max() - x)


def nearest_denser_in_strips(points: DataFrame, group: str, highest: bool, count: int) -> DataFrame:
    """``points`` with ``parent_sid, parent_id, delta`` of the nearest denser point in reach, and ``settled``.

    ``points`` has the string column ``group``, and ``sid, id, x, y, rho`` with whole numbers as
    ``rho``; ``count`` is about their number. Where ``settled`` is false, ``delta`` is only an upper bound.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def found() -> Iterator[pd.DataFrame]:
            for _, own in pd.concat(held, ignore_index=True).groupby(group, sort=False, dropna=False):
                row, best, settled = nearest_denser_rows(*(own[c].to_numpy() for c in ("x", "y", "rho", "id")), highest)
                yield own.assign(parent_sid=own["sid"].to_numpy()[row], parent_id=own["id"].to_numpy()[row], delta=best, settled=settled)

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= HELD:
                yield from found()
                held = []
        if sum(map(len, held)):
            yield from found()

    strips = points.select(group, "sid", "id", "x", "y", "rho").repartitionByRange(math.ceil(math.sqrt(count / SQUARE)), group, "x")
    return strips.sortWithinPartitions(group, "y").mapInPandas(
        search, f"{group} string, sid long, id long, x double, y double, rho long, parent_sid long, parent_id long, delta double, settled boolean")
