"""Forecasts of many short series at once, one group of rows for each series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Periods whose median may be the forecast; 0 means all.
WINDOWS = (6, 12, 24, 0)
#: Past periods on which the windows are compared.
TRIALS = 12


def steady_level(history: np.ndarray, horizon: int = 3) -> float:
    """The median of the window that would have foretold the last periods with the least error.

    A median is not moved by single huge orders.  An empty history gives 0.
    """
    if not len(history):
        return 0.0

    def error(window: int) -> float:
        origins = range(max(1, len(history) - TRIALS), len(history))
        return sum(np.abs(history[t: t + horizon] - np.median(history[:t][-window:])).sum() for t in origins)

    return float(np.median(history[-min(WINDOWS, key=error):]))


def forecast_groups(totals: DataFrame, key: str, first: int, last: int, horizon: int = 3) -> DataFrame:
    """The last ``horizon`` known periods and as many to come, with a forecast for each.

    ``totals`` has key, period (a whole number) and quantity, at most one row for
    each key and period, so a group never has more rows than there are periods
    from ``first`` to ``last``.  Periods without a row count as 0.  Returns key,
    period, actual (NULL for periods to come) and forecast; the known periods
    are forecast from those before them.
    """
    kind = totals.schema[key].dataType.simpleString()

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1)
        series[rows["period"].to_numpy() - first] = rows["quantity"].fillna(0).to_numpy()
        known = series[-horizon:]
        periods = np.arange(last - len(known) + 1, last + horizon + 1)
        levels = [steady_level(series[: -horizon], horizon)] * len(known) + [steady_level(series, horizon)] * horizon
        return pd.DataFrame({key: rows[key].iloc[0], "period": periods, "forecast": levels,
                             "actual": pd.array([int(x) for x in known] + [None] * horizon, dtype="Int64")})

    return totals.select(key, "period", "quantity").groupBy(key).applyInPandas(
        forecast, f"{key} {kind}, period int, forecast double, actual bigint")
