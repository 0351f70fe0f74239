"""An incrementally trained model and the decisions derived from it.

An *observation* is a numeric value for a subject on a given day, such as a SKU's sales or whether
a delivery on a lane was late. The *model* is each subject's exponentially weighted mean and
variance, with a half-life of ``HALF_LIFE_DAYS``. The weighted sums merge exactly, so each batch of
observations updates the model without rereading history, and the result equals a fit on the full
dataset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.analytics.inventory import safety_stock
from quayline.analytics.logistics import is_late, travels
from quayline.analytics.vendors import (
    RISK_MIN_BAD_SHARE,
    RISK_MIN_ORDERS,
    failed_inspection,
)
from quayline.frames import union_all, union_labelled
from quayline.functions.geo import grid_cell
from quayline.operators.dedup import keep_first, keep_last
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls
from quayline.schema.feeds import DESTINATION, ORIGIN, ROW_SEQ, get_feed_columns

HALF_LIFE_DAYS = 60
# Estimate today as this quantile of the series' last days. One future outlier would skew the max.
TODAY_QUANTILE = 0.99
# Observations dated more than this many days in the future are treated as data entry errors.
MAX_DAYS_AHEAD = 90
# The current day needs this share of a typical day's volume, and must be the third such in a month.
BUSY_SHARE = 0.01
BUSY_DAYS = 3
BUSY_WITHIN_DAYS = 31
# The typical day has this rank by volume, which is robust to a few spikes and many outlier dates.
USUAL_DAY_RANK = 7
# Weight, in deliveries, of the carrier's overall late rate when smoothing its rate on one lane.
LANE_PRIOR_DELIVERIES = 5
# No change is recommended for safety stock within this fraction of the target.
BUFFER_TOLERANCE = 0.2

INPUT_COLUMNS = {
    ROW_SEQ: "bigint",
    **get_feed_columns("date", "sku_id", "units_sold", "warehouse_id", "safety_stock"),
    **get_feed_columns(
        "po_id", "vendor_id", "po_date", "promised_delivery_date", "inspection_results"
    ),
    **get_feed_columns(
        "shipment_id", *ORIGIN, *DESTINATION, "status", "shipping_carrier"
    ),
    **get_feed_columns("estimated_delivery_date", "actual_delivery_date"),
}

SERIES_KEY = ["topic", "subject", "detail"]
# ``item`` distinguishes a series' observations on the same day. An observation that ``amends``
# another adds to its value without increasing the count.
OBSERVATION_KEY = [*SERIES_KEY, "item", "day", "amends"]

_SUM_COLUMNS = ("weight", "total", "squares")
MODEL_COLUMNS = {
    **dict.fromkeys(SERIES_KEY, "string"),
    "day": "date",
    **dict.fromkeys((*_SUM_COLUMNS, "latest"), "double"),
}


def _fact_struct(
    topic: str, subject: str, day: str, value: Column, item: str = "", detail: str = ""
) -> Column:
    return F.struct(
        F.lit(topic).alias("topic"),
        F.col(subject).alias("subject"),
        (F.col(detail) if detail else F.lit("")).alias("detail"),
        (F.col(item) if item else F.lit("")).alias("item"),
        F.col(day).alias("day"),
        F.lit(False).alias("amends"),
        value.cast("double").alias("value"),
    )


def extract_facts(df: DataFrame) -> DataFrame:
    """Extract all observations, including duplicates, from a DataFrame with ``INPUT_COLUMNS``."""
    lane = F.when(
        travels(), F.concat_ws(" to ", grid_cell(ORIGIN), grid_cell(DESTINATION))
    )
    promised = "promised_delivery_date"
    delivered = "actual_delivery_date"
    # An order is counted once, at its first delivered parcel, and marked late at its first late one.
    base_value = F.when(is_late(promised).isNotNull(), 0)
    late_amendment = _fact_struct(
        "late", "vendor_id", "po_date", F.when(is_late(promised), 1), item="po_id"
    )
    facts = F.array(
        _fact_struct("sales", "sku_id", "date", F.col("units_sold")),
        _fact_struct(
            "lead_time",
            "sku_id",
            "po_date",
            F.datediff(promised, "po_date"),
            item="po_id",
        ),
        _fact_struct(
            "lane",
            "lane",
            delivered,
            is_late(),
            item="shipment_id",
            detail="shipping_carrier",
        ),
        _fact_struct("late", "vendor_id", "po_date", base_value, item="po_id"),
        late_amendment.withField("amends", F.lit(True)),
        _fact_struct(
            "buffer", "sku_id", "date", F.col("safety_stock"), detail="warehouse_id"
        ),
        _fact_struct(
            "quality", "vendor_id", "po_date", failed_inspection(), item="po_id"
        ),
    )
    exploded = df.withColumn("lane", lane).select(ROW_SEQ, F.inline(facts))
    return drop_nulls(exploded, OBSERVATION_KEY).filter(F.col("value") >= 0)


def deduplicate_observations(
    facts: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Return one row per observation not in ``seen``, keeping the first ``value`` of duplicates."""
    first_value = F.min_by("value", ROW_SEQ).alias("value")
    if seen is None:
        return facts.groupBy(*OBSERVATION_KEY).agg(first_value)
    # Aggregating the union avoids the second shuffle and the two sorts of an anti join.
    seen_keys = seen.select(*OBSERVATION_KEY, F.lit(True).alias("seen"))
    combined = union_all([facts.withColumn("seen", F.lit(False)), seen_keys])
    merged = combined.groupBy(*OBSERVATION_KEY).agg(
        first_value, F.bool_or("seen").alias("seen")
    )
    return merged.filter(~F.col("seen")).drop("seen")


def estimate_current_day(observations_per_day: Mapping[int, int]) -> int:
    """Return the latest day with sustained activity, in days since the Unix epoch.

    Outlier dates have too few observations or too few busy days nearby to qualify. Falls back to
    the busiest day if the history is too short.
    """
    counts = observations_per_day
    typical_count = min(sorted(counts.values())[-USUAL_DAY_RANK:], default=0)
    busy_days = sorted(
        day for day, count in counts.items() if count >= BUSY_SHARE * typical_count
    )
    spans = zip(busy_days, busy_days[BUSY_DAYS - 1 :])
    candidates = (last for first, last in spans if last - first <= BUSY_WITHIN_DAYS)
    return max([max(busy_days, key=counts.get, default=0), *candidates])


def _decay_factor(age_days: Column) -> Column:
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def update_model(
    new_observations: DataFrame, model: DataFrame | None = None
) -> DataFrame:
    """Merge observations into the model, whose sums are weighted as of each series' last day."""
    value = F.col("value")
    daily = new_observations.groupBy(*SERIES_KEY, "day").agg(
        F.count_if(~F.col("amends")).cast("double").alias("weight"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
        F.max(value).alias("latest"),
    )
    if model is not None:
        daily = daily.unionByName(model)
    # Spark's fast prefix sort uses only the first column. Topic has low cardinality, so prepend a hash.
    daily = daily.withColumn("_hash", F.xxhash64(*SERIES_KEY))
    series_key = ["_hash", *SERIES_KEY]
    # Each series is already aggregated by day, so the date range bounds the window partition size.
    with_age = daily.withColumn(
        "age", F.datediff(F.max("day").over(Window.partitionBy(*series_key)), "day")
    )
    decayed_sums = (
        F.sum(F.col("fade") * F.col(name)).alias(name) for name in _SUM_COLUMNS
    )
    with_decay = with_age.withColumn("fade", _decay_factor(F.col("age")))
    latest = F.max(F.when(F.col("age") == 0, F.col("latest"))).alias("latest")
    return (
        with_decay.groupBy(*series_key)
        .agg(F.max("day").alias("day"), *decayed_sums, latest)
        .drop("_hash")
    )


def _current_rates(model: DataFrame) -> DataFrame:
    """Add each series' mean ``value``, ``variance`` and ``evidence`` (its weight as of today).

    A subject with no new observations keeps its mean, but its evidence continues to decay.
    """
    weight = F.col("weight")
    last_day = F.unix_date("day")
    today = model.select(F.percentile(last_day, TODAY_QUANTILE)).scalar()
    mean = F.col("total") / weight
    return model.withColumns(
        {
            "value": mean,
            "variance": F.greatest(F.col("squares") / weight - mean * mean, F.lit(0)),
            "evidence": weight * _decay_factor(F.greatest(today - last_day, F.lit(0))),
        }
    )


def _filter_topics(rates: DataFrame, *topics: str) -> DataFrame:
    return rates.filter(F.col("topic").isin(*topics))


def _recommend_safety_stock(rates: DataFrame, inventory: DataFrame) -> DataFrame:
    sales = _filter_topics(rates, "sales").withColumnsRenamed(
        {"value": "mean_demand", "variance": "demand_variance"}
    )
    lead_times = _filter_topics(rates, "lead_time").select(
        "subject",
        F.col("value").alias("mean_lead_days"),
        F.col("variance").alias("lead_variance"),
    )
    stored = inventory.select(
        "sku_id", "warehouse_id", "safety_stock", F.lit(False).alias("live")
    )
    live = _filter_topics(rates, "buffer").select(
        "subject", "detail", "latest", F.lit(True)
    )
    latest = keep_last(stored.union(live), ["sku_id", "warehouse_id"], ["live"])
    stock_by_sku = (
        latest.groupBy("sku_id").agg(F.sum("safety_stock")).toDF("subject", "held")
    )
    current_stock = F.zeroifnull("held")
    target_stock = F.col("value")
    advice = (
        F.when(current_stock < target_stock * (1 - BUFFER_TOLERANCE), "raise")
        .when(current_stock > target_stock * (1 + BUFFER_TOLERANCE), "lower")
        .otherwise("keep")
    )
    sku_stats = sales.join(lead_times, "subject").join(stock_by_sku, "subject", "left")
    return sku_stats.withColumn("value", safety_stock()).withColumn("advice", advice)


def _preferred_carriers(rates: DataFrame) -> DataFrame:
    lanes = _filter_topics(rates, "lane")
    evidence = F.col("evidence")
    carriers = lanes.groupBy("detail").agg(
        (F.sum("total") / F.sum("weight")).alias("overall")
    )
    lane_weight = evidence / (evidence + LANE_PRIOR_DELIVERIES)
    risk = lane_weight * F.col("value") + (1 - lane_weight) * F.col("overall")
    candidates = lookup_join(lanes, carriers, ["detail"]).withColumn("value", risk)
    lowest_risk = keep_first(candidates, ["subject"], ["value", "detail"])
    return lowest_risk.withColumnRenamed("detail", "advice")


def _vendors_at_risk(rates: DataFrame) -> DataFrame:
    at_risk = (F.col("evidence") >= RISK_MIN_ORDERS) & (
        F.col("value") >= RISK_MIN_BAD_SHARE
    )
    return (
        _filter_topics(rates, "late", "quality")
        .filter(at_risk)
        .withColumnRenamed("topic", "advice")
    )


def derive_decisions(model: DataFrame, inventory: DataFrame) -> DataFrame:
    """Derive decisions from the model: one row per ``decision``, ``subject`` and ``advice``.

    * ``demand_forecast``: a SKU's expected daily sales.
    * ``safety_buffer``: the recommended safety stock, and whether to raise or lower the current
      level. That level is the latest reported by each warehouse, falling back to ``inventory``.
    * ``route_priority``: the carrier least likely to be late on a lane, and that probability.
    * ``vendor_alert``: a vendor whose share of ``late`` or poor ``quality`` orders is too high.

    ``evidence`` is the weight of a row's observations as of today, and ``as_of`` their latest date.
    """
    rates = _current_rates(model)
    decisions = {
        "demand_forecast": _filter_topics(rates, "sales"),
        "safety_buffer": _recommend_safety_stock(rates, inventory),
        "route_priority": _preferred_carriers(rates),
        "vendor_alert": _vendors_at_risk(rates),
    }
    return union_labelled(decisions, "decision").select(
        "decision",
        "subject",
        "advice",
        "value",
        "evidence",
        F.col("day").alias("as_of"),
    )
