"""Lookalike model that targets add-on offers at subscribers who watch like existing holders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, expr, lit, ln

from viewtally.models import classifier, evaluation
from viewtally.models.tastes import genre_counts, genre_mixes
from viewtally.operators.records import union_all
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN, TIERS
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import materialize, output_folder, run_concurrently

OFFERS = TableSpec("addon_propensity/offers", key=["user_id"])
PROPENSITY_QUALITY = TableSpec("addon_propensity/quality")


def addon_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    addon: str = "SPORT",
    folds: int = 3,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Score add-on propensity for subscribers with views, and store non-holders as an offer list.

    The features are genre mix, view count and base tier. Predictions are out-of-fold: subscribers
    are split into folds, and each fold is scored by a model trained only on the other folds.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    extra_features = [
        ln("views"),
        *(expr(f"double(tier <=> '{tier}')") for tier in TIERS),
    ]
    mixes = genre_mixes(genre_counts(inputs.views()))
    examples = materialize(
        mixes.viewers.join(
            conform_subscribers(inputs.table("subscribers")), "user_id"
        ).select(
            "user_id",
            array_contains("addons", addon).alias("label"),
            mixes.vector(extra_features).alias("signals"),
        )
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = expr(f"pmod(xxhash64(user_id), {folds}) = {fold}")
        train_df = examples.filter(~in_fold).withColumn("weight", lit(1.0))
        model = classifier.fit(
            train_df, mixes.genres + len(extra_features), penalty=0.02
        )
        return classifier.predict(model, examples.filter(in_fold), "propensity")

    scored = union_all(
        run_concurrently(spark, [partial(score_fold, fold) for fold in range(folds)])
    )
    OFFERS.at(spark, out_dir).overwrite(
        scored.filter("NOT label").select("user_id", "propensity")
    )
    metrics = evaluation.quality(scored, "propensity", "label")
    evaluation.report_quality(PROPENSITY_QUALITY.at(spark, out_dir), metrics)
    return scored.withColumnRenamed("label", f"has_{addon.lower()}")
