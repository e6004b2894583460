"""Phases of the daily series in which a total followed one straight line."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fit runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHASE_SCHEMA = "target string, phase int, start_date date, end_date date, days bigint, slope double"


def _moments(x, y) -> np.ndarray:
    """Running sums of x, y, xx, xy and yy as exact integers, from none to all days."""
    x, y = np.array([int(v) for v in x], dtype=object), np.array([int(v) for v in y], dtype=object)
    return np.vstack([np.zeros((1, 5), dtype=object), np.cumsum(np.stack([x, y, x * x, x * y, y * y], axis=1), axis=0)])


def _spreads(moments: np.ndarray, start, end: int):
    """Days, and their number times the summed squares of x, of both and of y around the means."""
    days = np.asarray(end - start, dtype=object)
    x, y, xx, xy, yy = (moments[end] - moments[start]).T
    return days, days * xx - x * x, days * xy - x * y, days * yy - y * y


def best_borders(moments: np.ndarray, least: int) -> list[int]:
    """Where each phase starts, and the number of days: the split with the smallest criterion.

    For n days, K phases and E, the summed squared distances from the phases' lines, that
    is n ln(E / n) + 3 K ln(n); if lines can meet all days, the fewest that do.  For
    every number of phases, the best split up to a day extends a best split up to an earlier one.
    """
    n = len(moments) - 1
    if n < 2 * least:
        return [0, n]
    error = np.full((n // least + 1, n + 1), np.inf)
    error[0, 0] = 0
    came_from = np.zeros(error.shape, dtype=int)
    for end in range(least, n + 1):
        days, x, both, y = _spreads(moments, np.arange(end - least + 1), end)
        distance = ((x * y - both * both) / (days * x)).astype(float)
        total = error[:-1, :end - least + 1] + distance
        came_from[1:, end], error[1:, end] = total.argmin(axis=1), total.min(axis=1)
    errors = error[1:, n]
    if errors.min() == 0:
        phases = int(errors.argmin()) + 1
    else:
        phases = int(np.argmin(n * np.log(errors / n) + 3 * np.arange(1, len(errors) + 1) * np.log(n))) + 1
    borders = [n]
    for k in range(phases, 0, -1):
        borders.append(int(came_from[k, borders[-1]]))
    return borders[::-1]


def flow_phases(series: DataFrame, least: int = 28) -> DataFrame:
    """Split the indexed daily series into phases of at least ``least`` days that each follow a line.

    ``series`` is that of :func:`fundflow.operators.flows.indexed_series`: one row per
    calendar day at most, so each total's series fits one task.  Fewer days than
    ``least`` are one phase; one day has no slope.
    """
    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day_index")
        moments = _moments(days["day_index"], days["total"])
        borders, dates = best_borders(moments, least), days["report_date"].tolist()
        rows = []
        for phase, (start, end) in enumerate(zip(borders, borders[1:]), 1):
            _, x, both, _ = _spreads(moments, start, end)
            rows.append((days["target"].iloc[0], phase, dates[start], dates[end - 1], end - start, both / x if x else None))
        return pd.DataFrame(rows, columns=["target", "phase", "start_date", "end_date", "days", "slope"])

    totals = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("total")) for t in ("purchase", "redeem")])
    return series.select("report_date", "day_index", F.inline(totals)).groupBy("target").applyInPandas(fit, PHASE_SCHEMA)
