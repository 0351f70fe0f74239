"""Forecast demand using Holt's linear trend method (double exponential smoothing).

Level and trend are updated daily, treating missing days as zero sales::

    new level = alpha * sales + (1 - alpha) * (level + trend)
    new trend = beta * (new level - level) + (1 - beta) * trend

The update is linear: it multiplies (level, trend) by a fixed transition matrix and adds the day's
sales contribution. The final state is therefore the sum of each day's contribution times that
matrix raised to its age. This replaces a recursion over every calendar day with one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALPHA, BETA = 0.2, 0.05

# A discriminant within this tolerance of zero is treated as a repeated eigenvalue.
_TOLERANCE = 1e-14


def _recurrence(trace: float, determinant: float, steps: Column) -> Column:
    """Return u(steps), where u(0) = 0, u(1) = 1, u(k+1) = trace * u(k) - determinant * u(k-1)."""
    half_trace = trace / 2
    discriminant = trace * trace / 4 - determinant
    if abs(discriminant) < _TOLERANCE:
        return steps * half_trace ** F.greatest(steps - 1, F.lit(0))
    root = math.sqrt(abs(discriminant))
    if discriminant > 0:
        return ((half_trace + root) ** steps - (half_trace - root) ** steps) / (
            2 * root
        )
    return (
        math.hypot(half_trace, root) ** steps
        * F.sin(math.atan2(root, half_trace) * steps)
        / root
    )


def _final_states(demand: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Compute each SKU's ``level`` and ``trend`` as of its ``last_date``."""
    gain, decay = alpha * beta, 1 - alpha
    sku_window = Window.partitionBy("sku_id")
    sales = F.zeroifnull("units_sold")
    is_first = F.col("date") == F.col("first_date")
    daily = demand.withColumns(
        {
            "first_date": F.min("date").over(sku_window),
            "last_date": F.max("date").over(sku_window),
        }
    )
    # Same-day contribution of sales to level and trend. The first day initializes the level.
    level = sales * F.when(is_first, 1).otherwise(alpha)
    trend = sales * F.when(is_first, 0).otherwise(gain)

    # The transition matrix is M = [[decay, decay], [-gain, 1 - gain]], with determinant ``decay``.
    # By the Cayley-Hamilton theorem, M^age = u(age + 1) * I + u(age) * (M - trace * I).
    trace = decay + 1 - gain
    age = F.datediff("last_date", "date")
    u = _recurrence(trace, decay, age)
    u_next = _recurrence(trace, decay, age + 1)
    return daily.groupBy("sku_id", "last_date").agg(
        F.sum(u_next * level + u * ((gain - 1) * level + decay * trend)).alias("level"),
        F.sum(u_next * trend - u * (gain * level + decay * trend)).alias("trend"),
    )


def smoothed_forecast(
    demand: DataFrame, alpha: float = ALPHA, beta: float = BETA, horizon_days: int = 7
) -> DataFrame:
    """Forecast daily sales per SKU; ``alpha`` and ``beta`` are level and trend smoothing factors."""
    horizon = F.col("horizon_days")
    forecast_days = _final_states(demand, alpha, beta).withColumn(
        "horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    return forecast_days.select(
        "sku_id",
        horizon,
        F.date_add("last_date", horizon).alias("forecast_date"),
        F.greatest(F.col("level") + horizon * F.col("trend"), F.lit(0)).alias(
            "forecast_units"
        ),
    )
