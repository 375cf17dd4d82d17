"""When monthly trends changed, and how sure a change at a known date is.

The monthly series come from one aggregate over all visits and hold at most one entry for each month of the study. Each
class's series then goes to a small numpy function, as Spark has no function for optimal cuts or correlated errors.
"""

from __future__ import annotations

from fractions import Fraction
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxsurv.operators.trends import BREAK_MONTH, monthly_cases

MIN_MONTHS = 12
LAGS = 12
EFFECTS = ("level", "slope", "excess_cases")


def _line(y: np.ndarray, first: int) -> tuple[float, float]:
    """Intercept and slope of the least-squares line through ``y`` at the times ``first``, ``first`` + 1, ..."""
    t = np.arange(first, first + len(y), dtype=float)
    slope = float(((t - t.mean()) * y).sum() / ((t - t.mean()) ** 2).sum()) if len(y) > 1 else 0.0
    return float(y.mean()) - slope * float(t.mean()), slope


def best_cuts(counts: list[int], min_months: int = MIN_MONTHS) -> tuple[int, ...]:
    """Where to cut a series into lines so that squared error and number of cuts together cost least.

    Minimises ``error / mean + 3 * cuts * ln(months)`` over all cuttings into pieces of ``min_months`` or more. The errors
    are exact fractions, so that ties go to the fewest and then the earliest cuts.
    """
    n, total = len(counts), sum(counts)
    if n < 2 * min_months:
        return ()
    sums = np.cumsum([[0, 0, 0], *([c, c * t, c * c] for t, c in enumerate(counts))], axis=0, dtype=object)

    def error(a: int, b: int) -> Fraction:
        y, ty, yy = sums[b] - sums[a]
        size = b - a
        spread = Fraction(size * (size * size - 1), 12)
        return yy - Fraction(y * y, size) - (ty - Fraction(y * (a + b - 1), 2)) ** 2 / spread

    errors = {(a, b): error(a, b) for a in range(n) for b in range(a + min_months, n + 1) if a == 0 or a >= min_months}
    best = {b: (errors[0, b], ()) for b in range(min_months, n + 1)}
    chosen, cost = (), float(best[n][0] * n / total)
    for cuts in range(1, n // min_months):
        best = {b: min((best[a][0] + errors[a, b], (*best[a][1], a)) for a in range(cuts * min_months, b - min_months + 1))
                for b in range((cuts + 1) * min_months, n + 1)}
        now = float(best[n][0] * n / total) + 3 * cuts * log(n)
        if now < cost - 1e-9:
            chosen, cost = best[n][1], now
    return chosen


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("m")
    counts, months = series["n"].to_numpy(), [f"{m:%Y%m}" for m in series["m"]]
    bounds, rows, before = [0, *best_cuts(counts.tolist()), len(counts)], [], None
    for number, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        start, slope = _line(counts[a:b], a)
        change = None if before is None else round(start + slope * a - before[0] - before[1] * a, 6)
        rows.append((series["drug_class"].iloc[0], number, months[a], months[b - 1], int(counts[a:b].sum()), round(slope, 6) if b - a > 1 else None, change))
        before = start, slope
    return pd.DataFrame(rows, columns=["drug_class", "segment", "first_month", "last_month", "n_cases", "slope", "level_change"])


def trend_breaks(enriched: DataFrame) -> DataFrame:
    """Segments of each class's monthly cases between the months in which its trend changed, found without a given date.

    ``slope`` is the change per month; ``level_change`` the step from the previous segment's line, continued, to this one.
    """
    return monthly_cases(enriched).select("drug_class", "m", "n").groupBy("drug_class").applyInPandas(
        _segments, "drug_class string, segment int, first_month string, last_month string, n_cases long, slope double, level_change double")


def interruption(y: np.ndarray, at: int, lags: int = LAGS) -> list[tuple[float, float]] | None:
    """Estimate and standard error of the change in level and slope at time ``at``, and of the cases it added since.

    One regression with a line before and a line from ``at`` on. The errors allow for months that are correlated with up to
    ``lags`` earlier ones (Newey-West). None if a side has fewer than two months.
    """
    n, t = len(y), np.arange(len(y), dtype=float)
    if at < 2 or n - at < 2:
        return None
    after = t >= at
    x = np.column_stack([~after, ~after * (t - at), after, after * (t - at)]).astype(float)
    inverse = np.linalg.inv(x.T @ x)
    fitted = inverse @ x.T @ y
    moved = x * (y - x @ fitted)[:, None]
    middle = moved.T @ moved
    for lag in range(1, min(lags, n - 1) + 1):
        cross = moved[lag:].T @ moved[:-lag]
        middle += (1 - lag / (lags + 1)) * (cross + cross.T)
    covariance = inverse @ middle @ inverse
    since = float((n - at) * (n - at - 1) / 2)
    effects = np.array([[-1, 0, 1, 0], [0, -1, 0, 1], [at - n, -since, n - at, since]], float)
    return [(float(e @ fitted), float(np.sqrt(max(0.0, e @ covariance @ e)))) for e in effects]


def interruption_effects(enriched: DataFrame, break_month: str = BREAK_MONTH) -> DataFrame:
    """How certain the change in each class's monthly cases at ``break_month`` is, and how many cases it added."""
    def effects(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("m")
        at = int((pd.to_datetime(series["m"]) < pd.Timestamp(break_month)).sum())
        found = interruption(series["n"].to_numpy(dtype=float), at) or [(None, None)] * len(EFFECTS)
        rows = [(series["drug_class"].iloc[0], name, *((None,) * 4 if error is None else (
            round(x, 6) for x in (value, error, value - 1.96 * error, value + 1.96 * error)))) for name, (value, error) in zip(EFFECTS, found)]
        return pd.DataFrame(rows, columns=["drug_class", "effect", "estimate", "std_error", "ci_low", "ci_high"])

    return monthly_cases(enriched).select("drug_class", "m", "n").groupBy("drug_class").applyInPandas(
        effects, "drug_class string, effect string, estimate double, std_error double, ci_low double, ci_high double")
