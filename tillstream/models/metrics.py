"""Model evaluation and metrics reporting."""

import logging
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from tillstream import folders

log = logging.getLogger(__name__)


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    labelled = predictions.selectExpr(
        f"{score_col} AS score", f"double({label_col}) AS label"
    ).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)


def report_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, object]
) -> None:
    """Log model or run metrics and write them to ``metrics.json`` in ``output_dir``."""
    log.info("%s: %s", output_dir, dict(metrics))
    folders.write_json(spark, f"{output_dir}/metrics.json", dict(metrics))
