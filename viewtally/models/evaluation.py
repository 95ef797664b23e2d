"""Compute and report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewtally.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def quality(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the ``cases`` count, ``true_rate``, ``mean_score`` and exact ``roc_auc``.

    ``roc_auc`` is null unless both classes are present.
    """
    cases = predictions.selectExpr(
        f"{score_col} AS score", f"double({label_col}) AS label"
    )
    count, positive_rate, mean_score = cases.selectExpr(
        "count(*)", "avg(label)", "avg(score)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    roc_auc = evaluator.evaluate(cases) if count and 0 < positive_rate < 1 else None
    metrics = {"true_rate": positive_rate, "mean_score": mean_score, "roc_auc": roc_auc}
    return predictions.sparkSession.range(1, numPartitions=1).select(
        lit(count).cast("long").alias("cases"),
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )


def report_quality(table: StoredTable, metrics: DataFrame) -> None:
    """Store and log a model's evaluation metrics, one row per method compared."""
    for row in table.overwrite(metrics).read().collect():
        logger.info("%s: %s", table.spec.name, row.asDict())
