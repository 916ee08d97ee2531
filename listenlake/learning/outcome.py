"""Result type and metrics reporting for model training jobs."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from listenlake.storage import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's saved predictions and evaluation metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def report_metrics(
    predictions: DataFrame, output_dir: str, **metrics: float | None
) -> ModelResult:
    """Log the metrics and keep them as ``metrics.json`` in the job's output folder."""
    logger.info("Model quality in %s: %s", output_dir, metrics)
    files.create_text_file(
        predictions.sparkSession, f"{output_dir}/metrics.json", json.dumps(metrics)
    )
    return ModelResult(predictions, metrics)
