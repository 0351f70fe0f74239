"""Save holdout predictions and evaluation metrics alongside the model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayline.sources.files import Folder
from quayline.workspace import write_and_reread

log = logging.getLogger(__name__)

Quality = Mapping[str, float | None]


@dataclass(frozen=True)
class Backtest:
    """Predictions on the holdout set and their evaluation metrics."""

    predictions: DataFrame
    quality: Quality


def record_backtest(
    predictions: DataFrame, evaluate: Callable[[DataFrame], Quality], model_dir: str
) -> Backtest:
    """Write ``predictions`` and ``quality.json`` into the model's folder."""
    saved_df = write_and_reread(predictions, f"{model_dir}/predictions")
    metrics = evaluate(saved_df)
    Folder(saved_df.sparkSession, model_dir).add_json("quality.json", metrics)
    log.info("Held-out quality of %s: %s", model_dir, metrics)
    return Backtest(saved_df, metrics)
