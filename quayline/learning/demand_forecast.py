"""Forecast daily demand from sales history, calendar, prices, promotions and web traffic.

Every SKU has a profile: its mean log sales and the mean of each signal. One regression, shared by
all SKUs, predicts mean-centred log sales from the mean-centred signals. Profiles are stored as a
table, so the number of SKUs is unlimited, and a SKU with a short history benefits from pooled data.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import to_ddl
from quayline.functions.columns import aliased
from quayline.functions.pricing import paid_share, promotion_flag
from quayline.learning.backtest import Backtest, Quality, record_backtest
from quayline.learning.features import FEATURES, FeatureSet
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls
from quayline.sources.files import Folder

RIDGE_PENALTY = 0.001

# Exceeds the log of any bigint count, so this cap only keeps predictions finite.
MAX_LOG_SALES = 44


def _log_sales() -> Column:
    return F.log1p(F.greatest("units_sold", F.lit(0)))


def _signals() -> dict[str, Column]:
    return {
        "list_price": F.ln("price"),
        "markdown": F.ln(paid_share()),
        "promoted": promotion_flag(),
        "price_gap": F.ln("competitor_price") - F.ln("price"),
        "traffic": F.log1p("web_traffic"),
    }


def _profile_aggregates() -> dict[str, Column]:
    return {
        "baseline_units": F.avg("units_sold"),
        "usual_sales": F.avg(_log_sales()),
        **{f"usual_{name}": F.avg(signal) for name, signal in _signals().items()},
    }


def _day_features() -> FeatureSet:
    product_type = F.lower(F.trim("product_type"))
    weekday = F.weekday("date")
    return FeatureSet(
        numbers={
            name: signal - F.col(f"usual_{name}") for name, signal in _signals().items()
        },
        categories={
            "weekday": weekday,
            "type_weekday": F.concat_ws("/", product_type, weekday),
            "type_month": F.concat_ws("/", product_type, F.month("date")),
        },
    )


def _with_profiles(demand: DataFrame, products: DataFrame, model_dir: str) -> DataFrame:
    """Join each row to its SKU profile, falling back to the overall profile for unseen SKUs."""
    spark = demand.sparkSession
    overall_profile = Folder(spark, model_dir).read_json("overall_profile.json")
    schema = to_ddl({"sku_id": "string", **dict.fromkeys(overall_profile, "double")})
    profiles = spark.read.schema(schema).parquet(f"{model_dir}/sku_profiles")
    skus = profiles.join(products.select("sku_id", "product_type"), "sku_id", "full")
    fallbacks = {name: mean or 0.0 for name, mean in overall_profile.items()}
    return lookup_join(demand, skus, ["sku_id"]).fillna(fallbacks)


def fit(demand: DataFrame, products: DataFrame, model_dir: str) -> None:
    """Train on rows with non-null sales and save the profiles and model to a new directory."""
    spark = demand.sparkSession
    profile_aggs = aliased(_profile_aggregates())
    history = drop_nulls(demand, ["units_sold"])
    history.groupBy("sku_id").agg(*profile_aggs).write.parquet(
        f"{model_dir}/sku_profiles"
    )
    overall_profile = history.agg(*profile_aggs).first().asDict()
    Folder(spark, model_dir).add_json("overall_profile.json", overall_profile)

    if overall_profile["baseline_units"] is None:
        # Fitting fails on an empty dataset. One all-null row gives a model that predicts 0.
        history = history.unionByName(spark.range(1).select(), allowMissingColumns=True)
    enriched_df = _with_profiles(history, products, model_dir)
    features_df = _day_features().sized_for(enriched_df).add_to(enriched_df)
    train_df = features_df.select(
        FEATURES, (_log_sales() - F.col("usual_sales")).alias("label")
    )
    # Spark ML reads the training data twice: once to fit and once for the training summary.
    train_df.persist()
    try:
        model = LinearRegression(solver="l-bfgs", regParam=RIDGE_PENALTY).fit(train_df)
    finally:
        train_df.unpersist()
    model.save(f"{model_dir}/regression")


def predict(demand: DataFrame, products: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_units`` and the mean ``baseline_units`` for comparison."""
    model = LinearRegressionModel.load(f"{model_dir}/regression")
    log_sales = F.least(
        F.col("usual_sales") + F.col("prediction"), F.lit(MAX_LOG_SALES)
    )
    predicted_units = F.greatest(F.expm1(log_sales), F.lit(0)).alias("predicted_units")
    features = _day_features().of_width(model.numFeatures)
    scored_df = model.transform(
        features.add_to(_with_profiles(demand, products, model_dir))
    )
    return scored_df.select(*demand.columns, "baseline_units", predicted_units)


def _evaluate_predictions(predictions: DataFrame) -> Quality:
    units_sold = F.col("units_sold")
    model_error = F.sum(F.abs(F.col("predicted_units") - units_sold))
    baseline_error = F.sum(F.abs(F.col("baseline_units") - units_sold))
    metrics_df = predictions.agg(
        F.count(units_sold).alias("labelled_rows"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
        F.try_divide(model_error, baseline_error).alias("error_ratio"),
    )
    return metrics_df.first().asDict()


def backtest(
    demand: DataFrame, products: DataFrame, model_dir: str, holdout_days: int = 28
) -> Backtest:
    """Train on all but the last ``holdout_days`` days of data, then evaluate on those days."""
    max_epoch_day = demand.agg(F.unix_date(F.max("date"))).first()[0] or 0
    is_holdout = F.col("date") > F.date_from_unix_date(
        F.lit(max_epoch_day - holdout_days)
    )
    fit(demand.filter(~is_holdout), products, model_dir)
    predictions = predict(demand.filter(is_holdout), products, model_dir).select(
        "date", "sku_id", "units_sold", "baseline_units", "predicted_units"
    )
    return record_backtest(predictions, _evaluate_predictions, model_dir)
