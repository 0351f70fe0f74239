"""Tests that closed-form Holt smoothing matches the daily recurrence across parameter values."""

import pytest

from quayline.analytics.smoothing import smoothed_forecast
from tests.support import day, make_df, collect_tuples

SALES = {1: 12, 2: None, 3: 9, 7: 30, 8: 31, 20: 25, 21: 60}


@pytest.mark.parametrize(
    ("alpha", "beta"),
    [(0.2, 0.05), (0.3, 0.6), (0.75, 1 / 3), (1.0, 1.0), (0.5, 0.0)],
    ids=["damped", "oscillating", "repeated root", "no memory", "no trend"],
)
def test_forecast_matches_holt_recurrence(spark, alpha, beta):
    level, trend = SALES[1], 0.0
    for day_num in range(2, max(SALES) + 1):
        new_level = alpha * (SALES.get(day_num) or 0) + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend

    rows = [("A", day(day_num), units) for day_num, units in SALES.items()]
    demand_df = make_df(spark, "sku_id string, date date, units_sold bigint", rows)
    forecast_df = smoothed_forecast(demand_df, alpha, beta, horizon_days=2)
    assert dict(
        collect_tuples(forecast_df, "forecast_date", "forecast_units")
    ) == pytest.approx({day(22): level + trend, day(23): level + 2 * trend})
