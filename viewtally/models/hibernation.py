"""Predict which of this week's viewers will be inactive next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.functions.dates import week_end
from viewtally.models import classifier, evaluation
from viewtally.operators.habits import aggregate_viewer_activity
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import materialize, output_folder

RISKS = TableSpec("hibernation_risk/scores", key=["user_id"])
RISK_QUALITY = TableSpec("hibernation_risk/quality")

_CUMULATIVE_WINDOW = "OVER (PARTITION BY user_id ORDER BY week_end)"
_FOUR_WEEK_WINDOW = "OVER (PARTITION BY user_id ORDER BY week_end RANGE 21 PRECEDING)"
_TENURE_WEEKS = f"(datediff(week_end, min(week_end) {_CUMULATIVE_WINDOW}) / 7 + 1)"

# Viewer features, computed as of the end of each week in which the viewer was active.
SIGNALS = {
    "views": "ln(started_views)",
    "active_days": "active_days",
    "days_since_last_view": "datediff(week_end, last_view_at)",
    "recent_pace": f"ln(sum(active_days) {_FOUR_WEEK_WINDOW} / least({_TENURE_WEEKS}, 4))",
    "usual_pace": f"ln(sum(active_days) {_CUMULATIVE_WINDOW} / {_TENURE_WEEKS})",
    "share_of_weeks_active": f"count(*) {_CUMULATIVE_WINDOW} / {_TENURE_WEEKS}",
    "unfamiliarity": f"1 / {_TENURE_WEEKS}",
    "is_subscriber": "int(source_rows IS NOT NULL)",
    "is_new_subscriber": "int((datediff(week_end, first_activity) BETWEEN 0 AND 27) IS TRUE)",
}


def hibernation_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Score the previous week's viewers by their risk of inactivity in the anchor week.

    The model is trained on every earlier pair of consecutive weeks. The anchor week is held out and
    only supplies the ``hibernated`` label. Its evaluation metrics are stored with the model path.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    holdout_week = Period.week(anchor)
    last_week_end = Period.previous_week(anchor).last_day
    history = inputs.views(Period(end=holdout_week.start))
    subscribers = conform_subscribers(inputs.table("subscribers"))
    viewer_weeks = materialize(
        _weekly_viewer_signals(history, subscribers, anchor.weekday())
    )

    is_last_week = col("week_end") == last_week_end
    model = classifier.fit(
        viewer_weeks.filter(~is_last_week).withColumn("weight", lit(1.0)), len(SIGNALS)
    )
    model_path = classifier.save(model, f"{out_dir}/hibernation_risk/models")

    risks = classifier.predict(
        model_path,
        viewer_weeks.filter(is_last_week).select("user_id", "signals"),
        "risk",
    )
    active_viewers = (
        inputs.views(holdout_week)
        .selectExpr("user_id", "false AS hibernated")
        .distinct()
    )
    outcomes = risks.join(active_viewers, "user_id", "left").fillna(
        True, ["hibernated"]
    )
    stored = RISKS.at(spark, out_dir).overwrite(outcomes).read()
    metrics = evaluation.quality(stored, "risk", "hibernated").withColumn(
        "model", lit(model_path)
    )
    evaluation.report_quality(RISK_QUALITY.at(spark, out_dir), metrics)
    return stored


def _weekly_viewer_signals(
    views: DataFrame, subscribers: DataFrame, weekday: int
) -> DataFrame:
    """Build features per viewer and active week, labelled by inactivity in the following week."""
    activity = aggregate_viewer_activity(
        views.withColumn("week_end", week_end("day", weekday)), ["week_end"]
    )
    return activity.join(subscribers, "user_id", "left").selectExpr(
        "user_id",
        "week_end",
        f"CAST(array({', '.join(SIGNALS.values())}) AS array<double>) AS signals",
        f"NOT lead(week_end) {_CUMULATIVE_WINDOW} <=> week_end + 7 AS label",
    )
