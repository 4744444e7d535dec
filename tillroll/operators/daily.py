"""What a store's daily revenue tells: the days on which its level changed, and what the coming week will bring.

Both start from one row per store and day, which Spark forms before the shuffle. A store's series is as long as the log has
days, however many purchases it has, and is worked on as one array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_day, store_key

WEEK = 7
#: How far a new week moves the expected revenue of a weekday; each store takes the rate that would have served it best.
RATES = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0])


def _daily_revenue(purchases: DataFrame) -> DataFrame:
    """``place, day, revenue`` over rows with a store, a price and a real day."""
    sales = purchases.select(store_key("place").alias("place"), calendar_day("date").alias("day"), "price")
    return sales.where("place IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL").groupBy("place", "day").agg(F.sum("price").alias("revenue"))


def best_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series into runs of at least so many values, for the least total of squared differences from the runs'
    means and the penalty, as a multiple of the mean squared difference from the mean of all, for every cut.

    Ties go to fewer cuts, then to the earlier first cut. Returns the starts of all runs.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred**2)]
    per_cut = penalty * squares[-1] / n
    # Totals that differ by less than rounding are ties.
    same = 1e-12 * float(np.sum(values**2))
    # For every start: the least total from there to the end, its number of cuts, and where its first run ends.
    total, cuts, first_end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n], cuts[n] = -per_cut, -1
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = spread + total[ends] + per_cut
        near = np.flatnonzero(whole <= whole.min() + same)
        best = near[np.argmin(cuts[ends[near]])]
        total[start], cuts[start], first_end[start] = whole[best], cuts[ends[best]] + 1, ends[best]
    starts = [0]
    while n > shortest and first_end[starts[-1]] < n:
        starts.append(int(first_end[starts[-1]]))
    return starts


def store_revenue_breaks(purchases: DataFrame, shortest: int = WEEK, strictness: float = 3.0) -> DataFrame:
    """The runs of days on which a store's daily revenue kept its level: ``place, first_day, last_day, days, avg_revenue``.

    A cut must save more than ``strictness * ln(days)`` times the mean squared difference from the mean of all days. Days
    without sales are missing, not zero, and a store with fewer days than ``shortest`` has one run.
    """

    def runs(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        values, days = frame["revenue"].to_numpy(float), frame["day"].to_numpy()
        starts = np.array(best_cuts(values, shortest, strictness * np.log(len(values))))
        ends = np.r_[starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({"place": frame["place"].iloc[0], "first_day": days[starts], "last_day": days[ends - 1], "days": ends - starts, "avg_revenue": means})

    schema = "place string, first_day date, last_day date, days bigint, avg_revenue double"
    return _daily_revenue(purchases).groupBy("place").applyInPandas(runs, schema)


def expected_week(weeks: np.ndarray) -> np.ndarray:
    """What the next week will bring, from a row of seven days for every past week; days before the first are NaN.

    Each weekday's expected value moves towards what every new week brings by one of RATES: the one whose expectations
    came nearest to the past weeks, by the sum of their absolute errors.
    """
    expected = np.full((len(RATES), WEEK), np.nan)
    errors = np.zeros(len(RATES))
    for week in weeks:
        step = week - expected
        errors += np.nansum(np.abs(step), axis=1)
        expected = np.where(np.isnan(expected), week, expected + RATES[:, None] * np.nan_to_num(step))
    best = expected[np.argmin(errors)]
    # A weekday that the history does not reach brings what the others do.
    return np.where(np.isnan(best), np.nanmean(best), best)


def store_revenue_forecast(purchases: DataFrame) -> DataFrame:
    """Each store's expected revenue on the seven days after the log's last day: ``place, day, revenue``.

    A store's history runs from its first day to the last day of the log; days without sales count as 0.
    """
    daily = _daily_revenue(purchases)
    # The last day of the log is a single row.
    last = F.broadcast(daily.groupBy().agg(F.max("day").alias("last")))

    def forecast(frame: pd.DataFrame) -> pd.DataFrame:
        last = np.datetime64(frame["last"].iloc[0], "D")
        # Days ahead of the coming week, so that a week of history is one row.
        ago = (last - frame["day"].to_numpy("datetime64[D]")).astype(int)
        weeks = np.zeros(-(-(ago.max() + 1) // WEEK) * WEEK)
        weeks[len(weeks) - 1 - ago] = frame["revenue"].to_numpy()
        weeks[: len(weeks) - 1 - ago.max()] = np.nan
        days = last + np.arange(1, WEEK + 1)
        return pd.DataFrame({"place": frame["place"].iloc[0], "day": days, "revenue": expected_week(weeks.reshape(-1, WEEK))})

    return daily.join(last, F.lit(True)).groupBy("place").applyInPandas(forecast, "place string, day date, revenue double")
