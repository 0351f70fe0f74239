"""Fit, save, apply and evaluate a probabilistic binary classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.frames import frame_from_records
from quayline.learning.backtest import Quality
from quayline.learning.features import FEATURES, FeatureSet
from quayline.operators.shaping import drop_nulls

RIDGE_PENALTY = 0.01

# Each iteration scans the training data. A tighter tolerance does not change the holdout metrics.
CONVERGENCE_TOLERANCE = 1e-3


def fit_classifier(
    df: DataFrame, features: FeatureSet, label_col: str, path: str
) -> None:
    """Fit and save a logistic regression on the rows whose Boolean ``label_col`` is not null.

    One row with null features is added per class, as in Laplace smoothing, so that the model can
    be fitted even when the training data is empty or has only one class.
    """
    prior_df = frame_from_records(
        df.sparkSession, [(True,), (False,)], {label_col: "boolean"}
    ).coalesce(1)
    labelled_df = drop_nulls(df, [label_col]).unionByName(
        prior_df, allowMissingColumns=True
    )
    features_df = features.sized_for(labelled_df).add_to(labelled_df)
    train_df = features_df.select(
        FEATURES, F.col(label_col).cast("double").alias("label")
    )
    regression = LogisticRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=CONVERGENCE_TOLERANCE
    )
    regression.fit(train_df).save(path)


def with_probability(
    df: DataFrame, features: FeatureSet, path: str, output_col: str
) -> DataFrame:
    """Add the positive-class probability predicted by the model saved at ``path``."""
    model = LogisticRegressionModel.load(path)
    scored_df = model.transform(features.of_width(model.numFeatures).add_to(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def classifier_quality(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> Quality:
    """Compute calibration metrics and ROC AUC over the rows with a non-null label."""
    labelled_df = drop_nulls(scored_df, [label_col]).withColumn(
        "label", F.col(label_col).cast("double")
    )
    calibration = labelled_df.agg(
        F.count("*").alias("labelled_rows"),
        F.avg(probability_col).alias("mean_probability"),
        F.avg("label").alias("observed_share"),
    ).first()
    has_both_classes = 0 < (calibration.observed_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    auc = evaluator.evaluate(labelled_df) if has_both_classes else None
    return {**calibration.asDict(), "area_under_roc": auc}
