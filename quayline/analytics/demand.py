"""Demand patterns, from the demand table.

The table has one row per SKU and day. A window over one SKU is therefore bounded by the calendar,
a few thousand rows for a decade, however popular the SKU is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.dates import iso_weekday, week_start
from quayline.functions.pricing import net_price, promotion_flag
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls

MOVING_AVERAGE_DAYS = (7, 28)


def weekly_summary(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and promoted rows per product type and ISO week; unknown SKUs have no type."""
    per_sku = demand.groupBy("sku_id", week_start("date").alias("week_start")).agg(
        F.count("*").alias("row_count"),
        F.sum(promotion_flag()).alias("promoted_rows"),
        F.sum("units_sold").alias("units_sold"),
        F.sum(F.col("units_sold") * net_price()).alias("revenue"),
    )
    typed = lookup_join(per_sku, products.select("sku_id", "product_type"), ["sku_id"])
    sums = ("row_count", "promoted_rows", "units_sold", "revenue")
    return typed.groupBy("product_type", "week_start").agg(
        F.weekofyear("week_start").alias("week"),
        F.count("*").alias("sku_count"),
        *(F.sum(name).alias(name) for name in sums),
    )


def daily_series(demand: DataFrame) -> DataFrame:
    """A gap-free series per SKU: absent days sell nothing, and the last known price carries on.

    Each row expands into the days up to the next one, so no calendar is joined and the whole
    series takes a single shuffle.
    """
    by_day = Window.partitionBy("sku_id").orderBy("date")
    spans = demand.withColumns(
        {
            "span_end": F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), "date"),
            "price": F.last("price", ignorenulls=True).over(by_day),
        }
    )
    observed = F.col("day") == F.col("date")
    days = spans.withColumn("day", F.explode(F.sequence("date", "span_end"))).select(
        "sku_id",
        F.col("day").alias("date"),
        observed.alias("observed"),
        F.when(observed, F.zeroifnull("units_sold")).otherwise(0).alias("units_sold"),
        "price",
    )
    # A sliding frame is summed afresh for every row; the difference of two running totals is not.
    days = days.withColumns(
        {
            "total": F.sum("units_sold").over(by_day),
            "day_count": F.row_number().over(by_day),
        }
    )
    means = {
        f"mean_{length}": (F.col("total") - F.lag("total", length, 0).over(by_day))
        / F.least("day_count", F.lit(length))
        for length in MOVING_AVERAGE_DAYS
    }
    return days.withColumns(means).drop("total", "day_count")


def sales_histories(demand: DataFrame) -> DataFrame:
    """Each SKU's ``sales`` on all days of its ``daily_series``, with 0 for negative ones."""
    day = F.struct("date", F.greatest("units_sold", F.lit(0)).alias("units"))
    in_order = F.sort_array(F.collect_list(day))["units"]
    return daily_series(demand).groupBy("sku_id").agg(in_order.alias("sales"))


def seasonality(demand: DataFrame) -> DataFrame:
    """Each SKU's mean sales per weekday and per month, relative to its mean over all days."""
    days = drop_nulls(demand, ["units_sold"]).withColumns(
        {"weekday": iso_weekday(F.col("date")), "month": F.month("date")}
    )
    means = (
        days.unpivot(
            ["sku_id", "units_sold"],
            ["weekday", "month"],
            "period_kind",
            "period_number",
        )
        .groupBy("sku_id", "period_kind", "period_number")
        .agg(
            F.count("*").alias("observed_days"),
            F.avg("units_sold").alias("mean_units"),
            F.sum(F.col("units_sold").cast("double")).alias("units"),
        )
    )
    all_periods = Window.partitionBy("sku_id", "period_kind")
    overall = F.sum("units").over(all_periods) / F.sum("observed_days").over(
        all_periods
    )
    return means.withColumn("seasonal_index", F.try_divide("mean_units", overall)).drop(
        "units"
    )


def detect_sales_spikes(
    demand: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    factor: float = 3,
) -> DataFrame:
    """The days on which a SKU sold more than ``factor`` times its mean of the weeks before."""
    units = F.col("units_sold").cast("double")
    before = (
        Window.partitionBy("sku_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    days = drop_nulls(demand, ["units_sold"]).withColumn(
        "day_number", F.unix_date("date")
    )
    days = days.withColumns(
        {
            "baseline_days": F.count("*").over(before),
            "baseline_units": F.sum(units).over(before),
        }
    )
    baseline_days = F.col("baseline_days")
    baseline_units = F.col("baseline_units")
    has_baseline = (baseline_days >= min_baseline_days) & (baseline_units > 0)
    # Cross-multiplied, because an inexact mean could tip a day that sits exactly on the limit.
    exceeds = units * baseline_days > factor * baseline_units
    baseline_mean = baseline_units / baseline_days
    return days.filter(has_baseline & exceeds).select(
        "sku_id",
        "date",
        "units_sold",
        "baseline_days",
        baseline_mean.alias("baseline_mean"),
        (units / baseline_mean).alias("spike_ratio"),
        promotion_flag().alias("promotions"),
        "web_traffic",
    )


def promotion_lift(demand: DataFrame) -> DataFrame:
    """Each SKU's mean sales on promoted days against those on regular days."""

    def mean_where(condition: Column, name: str) -> Column:
        return F.avg(F.when(condition, F.col(name)))

    promoted = promotion_flag() == 1
    return (
        drop_nulls(demand, ["units_sold"])
        .groupBy("sku_id")
        .agg(
            F.count_if(promoted).alias("promoted_days"),
            F.count_if(~promoted).alias("regular_days"),
            mean_where(promoted, "units_sold").alias("promoted_mean"),
            mean_where(~promoted, "units_sold").alias("regular_mean"),
            mean_where(promoted, "discount_percent").alias("mean_discount"),
        )
        .withColumn("lift", F.try_divide("promoted_mean", "regular_mean"))
    )


def price_elasticity(
    demand: DataFrame, min_days: int = 10, min_price_spread: float = 0.01
) -> DataFrame:
    """Per SKU, the slope of log sales on log net price: the % change in sales per % in price.

    The slope is null where the logged price varies less than ``min_price_spread``.
    """
    logged = demand.filter((net_price() > 0) & (F.col("units_sold") > 0)).withColumns(
        {"log_price": F.ln(net_price()), "log_units": F.ln("units_sold")}
    )
    slope = (
        F.when(F.stddev_pop("log_price") < min_price_spread, None)
        .when(F.min("units_sold") == F.max("units_sold"), 0)
        .otherwise(F.regr_slope("log_units", "log_price"))
    )
    fits = logged.groupBy("sku_id").agg(
        F.count("*").alias("observed_days"),
        slope.alias("elasticity"),
        F.exp(F.avg("log_price")).alias("typical_price"),
        F.exp(F.avg("log_units")).alias("typical_units"),
    )
    return fits.filter(F.col("observed_days") >= min_days)
