"""Predict whether a view that has just started will be completed.

The model consists of a table of completion rates per viewer, title and setting, and a logistic
regression that combines those three rates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnotnull, lit, ln

from viewtally.functions.measures import finished
from viewtally.models import classifier, evaluation
from viewtally.operators.skew import salted_lookup_join
from viewtally.operators.tags import unpivot_tags
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import materialize, output_folder

COMPLETION_RATES = TableSpec("completion_prediction/rates", key=["tag", "tag_value"])
PREDICTIONS = TableSpec("completion_prediction/scores", compact=False)
COMPLETION_QUALITY = TableSpec("completion_prediction/quality")

FACTORS = ("user_id", "title", "setting")

# Additive smoothing: pseudo-count added to both the completed and abandoned views of every rate.
_PRIOR_VIEWS = 10


def completion_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2017, 8, 1),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Train on the views before ``cutoff`` and predict the completion probability of the rest.

    An unseen or null viewer or title defaults to a 50% completion rate. Evaluation metrics for the
    scored views are stored with the model path.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    train_views = _labelled_views(inputs.views(Period(end=cutoff)))
    outcomes = materialize(
        train_views.groupBy(*FACTORS, "finished").agg(expr("count(*) AS weight"))
    )
    rates = (
        COMPLETION_RATES.at(spark, out_dir)
        .overwrite(_completion_rates(outcomes))
        .read()
    )

    # Use leave-one-out rates to avoid target leakage: a view's outcome is unknown when predicting.
    examples = _with_signals(outcomes, rates, own=col("finished"))
    model = classifier.fit(
        examples.withColumnRenamed("finished", "label"), len(FACTORS)
    )
    model_path = classifier.save(model, f"{out_dir}/completion_prediction/models")

    test_views = _with_signals(_labelled_views(inputs.views(Period(cutoff))), rates)
    test_df = test_views.select(
        "user_id", "first_event", "inventory_id", "finished", "signals"
    )
    predictions = classifier.predict(model_path, test_df, "probability")
    stored = PREDICTIONS.at(spark, out_dir).overwrite(predictions).read()
    metrics = evaluation.quality(stored, "probability", "finished").withColumn(
        "model", lit(model_path)
    )
    evaluation.report_quality(COMPLETION_QUALITY.at(spark, out_dir), metrics)
    return stored


def _labelled_views(views: DataFrame) -> DataFrame:
    """Label views that have a runtime. ``setting`` combines device, delivery mode and runtime."""
    runtime_bucket = "least(runtime DIV 1800, 4)"
    return views.filter("runtime IS NOT NULL").select(
        "user_id",
        "title",
        "first_event",
        "inventory_id",
        expr(
            f"concat_ws('|', device, action_type, string({runtime_bucket})) AS setting"
        ),
        finished().alias("finished"),
    )


def _completion_rates(outcomes: DataFrame) -> DataFrame:
    return (
        unpivot_tags(outcomes, FACTORS, keep=["finished", "weight"])
        .groupBy("tag", "tag_value")
        .agg(
            expr("sum(if(finished, weight, 0)) AS completed"),
            expr("sum(if(finished, 0, weight)) AS abandoned"),
        )
    )


def _with_signals(
    df: DataFrame, rates: DataFrame, own: Column | None = None
) -> DataFrame:
    """Add each factor's completion log-odds, leaving out one view with outcome ``own`` if given."""

    def smooth_count(count_col: str, outcome: bool) -> Column:
        smoothed = expr(f"coalesce({count_col}, 0) + {_PRIOR_VIEWS}")
        if own is None:
            return smoothed
        return smoothed - (isnotnull(count_col) & (own == outcome)).cast("int")

    lookups = {
        factor: rates.filter(f"tag = '{factor}'").selectExpr(
            f"tag_value AS {factor}", f"(completed, abandoned) AS of_{factor}"
        )
        for factor in FACTORS
    }
    odds = [
        smooth_count(f"of_{factor}.completed", True)
        / smooth_count(f"of_{factor}.abandoned", False)
        for factor in FACTORS
    ]
    return salted_lookup_join(df, lookups).withColumn("signals", array(*map(ln, odds)))
