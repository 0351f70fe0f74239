"""Select a forecasting method for each SKU using a weekly rolling-origin backtest.

Each SKU's daily sales are held in one array, whose size is bounded by the date range. A single pass
updates every method's state and, at each origin, accumulates the squared forecast errors for the
following week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.analytics.demand import sales_histories
from quayline.analytics.smoothing import ALPHA, BETA
from quayline.functions.columns import record

METHODS = ("last_week", "mean_28", "smoothing", "intermittent")

FIRST_ORIGIN = 28
DAYS_PER_WEEK = 7

# Smoothing factor for demand size and inter-demand interval (Croston, 1972).
INTERMITTENT_ALPHA = 0.1

# Errors within this tolerance are ties, which are resolved in favour of the simpler method.
TIE_TOLERANCE = 1e-6


def select_methods(demand: DataFrame) -> DataFrame:
    """Compute each method's ``rmse`` over a SKU's ``forecast_days`` and flag the best as ``chosen``.

    Forecast origins are the SKU's days 28, 35 and so on, provided a full week follows. Forecasts
    use no data after their origin. SKUs without an origin are excluded.
    """
    num_origins = F.floor((F.size("sales") - FIRST_ORIGIN) / DAYS_PER_WEEK)
    histories = sales_histories(demand).filter(num_origins > 0)
    null_double = F.lit(None).cast("double")
    initial_state = record(
        **dict.fromkeys(("level", "trend", "size", "gap"), null_double),
        last_sale=F.lit(0),
        squares=F.lit([0.0] * len(METHODS)),
    )
    # Each step first scores the previous day's forecasts, if that day was an origin.
    days = F.sequence(F.lit(1), F.size("sales") - DAYS_PER_WEEK + 1)
    sse = F.aggregate(days, initial_state, _update_forecast_state)["squares"]
    rmse = F.transform(sse, lambda total: F.sqrt(total / (DAYS_PER_WEEK * num_origins)))
    scores = histories.select(
        "sku_id", (DAYS_PER_WEEK * num_origins).alias("days"), rmse.alias("errors")
    )

    is_near_best = F.transform(
        "errors", lambda error: error - F.array_min("errors") <= TIE_TOLERANCE
    )
    # With a non-outer explode, Spark would evaluate the backtest again to filter out empty arrays.
    return scores.select(
        "*", F.posexplode_outer("errors").alias("place", "rmse")
    ).select(
        "sku_id",
        F.get(F.lit(list(METHODS)), "place").alias("method"),
        F.col("days").alias("forecast_days"),
        "rmse",
        (F.array_position(is_near_best, True) == F.col("place") + 1).alias("chosen"),
    )


def _update_forecast_state(state: Column, day: Column) -> Column:
    units = F.get("sales", day - 1).cast("double")
    origin = day - 1
    is_origin = (origin >= FIRST_ORIGIN) & (
        (origin - FIRST_ORIGIN) % DAYS_PER_WEEK == 0
    )
    sse = F.zip_with(
        state["squares"], _squared_errors(state, origin), lambda a, b: a + b
    )
    level = ALPHA * units + (1 - ALPHA) * (state["level"] + state["trend"])
    trend = BETA * (level - state["level"]) + (1 - BETA) * state["trend"]

    def update_croston(field: str, observed: Column) -> Column:
        smoothed = F.coalesce(
            state[field] + INTERMITTENT_ALPHA * (observed - state[field]), observed
        )
        return F.when(units > 0, smoothed).otherwise(state[field])

    return record(
        level=F.coalesce(level, units),
        trend=F.coalesce(trend, F.lit(0.0)),
        size=update_croston("size", units),
        gap=update_croston("gap", day - state["last_sale"]),
        last_sale=F.when(units > 0, day).otherwise(state["last_sale"]),
        squares=F.when(is_origin, sse).otherwise(state["squares"]),
    )


def _squared_errors(state: Column, origin: Column) -> Column:
    """Return each method's sum of squared errors (SSE) over the week after ``origin``."""

    def sum_array(
        values: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, finish)

    def compute_sse(forecast: Callable[[Column], Column]) -> Column:
        actuals = F.slice("sales", origin + 1, DAYS_PER_WEEK)
        return sum_array(
            F.transform(
                actuals, lambda units, index: (units - forecast(index + 1)) ** 2
            )
        )

    trailing_sales = F.slice("sales", origin - FIRST_ORIGIN + 1, FIRST_ORIGIN)
    return F.array(
        compute_sse(
            lambda horizon: F.get("sales", origin + horizon - DAYS_PER_WEEK - 1)
        ),
        sum_array(
            trailing_sales,
            lambda total: compute_sse(lambda horizon: total / FIRST_ORIGIN),
        ),
        compute_sse(
            lambda horizon: F.greatest(
                state["level"] + horizon * state["trend"], F.lit(0)
            )
        ),
        compute_sse(
            lambda horizon: F.coalesce(state["size"] / state["gap"], F.lit(0.0))
        ),
    )
