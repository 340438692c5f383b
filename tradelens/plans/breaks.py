"""Years in which a country's trade leaves its former course abruptly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Years that a steady course lasts at least.
SHORTEST_RUN = 3


def line_fits(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares lines through the points i to j, for all i (rows) and j (columns).

    Returns the squared distances, and the slopes and heights at the mean point ``x``;
    cells with fewer than two points mean nothing.
    """
    n = len(x)
    x, y = x - x.mean(), y - y.mean()

    def over(values: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(values))
        return total[None, 1:] - total[:n, None]

    count = np.maximum(np.arange(1, n + 1)[None, :] - np.arange(n)[:, None], 1)
    mean_x, mean_y = over(x) / count, over(y) / count
    spread = np.maximum(over(x * x) - count * mean_x**2, 0.5)  # that of two neighbouring years
    slope = (over(x * y) - count * mean_x * mean_y) / spread
    return np.maximum(over(y * y) - count * mean_y**2 - slope**2 * spread, 0), slope, mean_y - slope * mean_x


def best_runs(x: np.ndarray, y: np.ndarray, penalty: float) -> list[tuple[int, float]]:
    """Where the best cut into straight runs begins a new one, and how far ``y`` jumps there.

    The best cut of the first j points ends in some last run, before which the
    cut is the best one again.
    """
    n = len(x)
    distance, slope, height = line_fits(x, y)
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(SHORTEST_RUN, n + 1):
        first = np.arange(end - SHORTEST_RUN + 1)
        total = cost[first] + distance[first, end - 1] + penalty
        start[end] = int(total.argmin())
        cost[end] = total[start[end]]
    edges = [n]
    while edges[-1]:
        edges.append(int(start[edges[-1]]))
    edges.reverse()
    jumps, center = [], x.mean()
    for before, at, after in zip(edges, edges[1:], edges[2:], strict=False):
        value = [slope[i, j - 1] * (x[at] - center) + height[i, j - 1] for i, j in ((before, at), (at, after))]
        jumps.append((at, float(np.exp(value[1] - value[0]))))
    return jumps


def reporting_breaks(yearbook: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Breaks in the yearly totals of each country, from the annual yearbook.

    The logarithms of the totals are cut into straight runs of at least three
    years; every further run must reduce the squared distances by ``penalty``.
    ``jump_factor`` is the total at the start of a run over what the preceding
    run would have led to.
    """
    totals = yearbook.where("country is not null and category is null and flow is null and total_usd > 0")
    series = totals.select("country", "year", F.log(F.col("total_usd").cast("double")).alias("y"))

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        found = best_runs(rows["year"].to_numpy(float), rows["y"].to_numpy(), penalty) if len(rows) >= 2 * SHORTEST_RUN else []
        years = rows["year"].to_numpy()
        return pd.DataFrame({"country": rows["country"].iloc[0], "year": [years[at] for at, _ in found], "jump_factor": [jump for _, jump in found]}, columns=["country", "year", "jump_factor"])

    # One row per year: a country's series is small, whatever the feed.
    return series.groupBy("country").applyInPandas(breaks, "country string, year int, jump_factor double")
