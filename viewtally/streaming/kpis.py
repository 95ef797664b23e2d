"""Daily KPIs, updated incrementally as views arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from viewtally.functions.measures import ADDITIVE_MEASURES, ratio, sum_columns
from viewtally.operators.kpis import sum_additive_counts
from viewtally.operators.reach import CHURN_LOOKBACK, active_days, weekly_churn
from viewtally.operators.records import union_all
from viewtally.operators.subscribers import UNKNOWN_TIER, conform_subscribers
from viewtally.periods import DaySet, Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import TAGS, require_known
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.streaming.deliveries import DeliveryStream
from viewtally.workspace import materialize, task_count

WEEKLY_AUDIENCE = TableSpec("live/weekly_audience", key=["day"], dated_by="day")
TIER_DAYS = TableSpec("live/by_tier", key=["day", "tier"], dated_by="day")

# Target number of (viewer, day) pairs to sort per task.
VIEWER_DAYS_PER_TASK = 500_000

_CHURN_COUNTS = ("weekly_active_users", "previous_users", "lapsed_users")
_TAG_COUNTS = (
    "started_views",
    "daily_active_users",
    "completed_views",
    "views_with_runtime",
    "total_seconds",
)


def stream_daily_tag_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tag: str = "device",
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally update daily KPIs per tag value, with exact distinct viewer counts.

    Each micro-batch's counts are added to the stored totals. A state table tracks the viewers
    already counted for each day and tag value, so none is counted twice.
    """
    require_known("tags", [tag], TAGS)
    key = ["day", tag]
    viewer_key = ["day", tag, "user_id"]
    report = TableSpec(f"live/by_{tag}", key, dated_by="day").at(spark, out_dir)
    columns = [tag, "user_id", "duration", "runtime"]
    deliveries = DeliveryStream(Inputs(spark, data_dir, span), report, columns)
    state_table = deliveries.ledger(dated_by="day")

    def process_batch(views_df: DataFrame, batch_id: int) -> None:
        totals_df = materialize(sum_additive_counts(views_df, viewer_key))
        days = DaySet.of(totals_df)
        new_viewers_df = _anti_join_ledger(
            state_table, totals_df.select(*viewer_key).dropna(), days
        )
        delta_df = union_all(
            [totals_df, new_viewers_df.withColumn("daily_active_users", lit(1))]
        )
        delta_df = delta_df.groupBy(*key).agg(*sum_columns(*_TAG_COUNTS))
        old_df = report.matching(delta_df, key, days)
        report.patch(
            old_df,
            old_df.union(delta_df).groupBy(*key).agg(*sum_columns(*_TAG_COUNTS)),
            batch_id,
        )
        state_table.append(new_viewers_df, batch_id)

    deliveries.drain(
        deliveries.views(*ADDITIVE_MEASURES).dropna(subset=[tag]), process_batch
    )
    return report.read()


def stream_weekly_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally update trailing-week reach and churn for each day.

    The counts are additive across viewers, so they are computed only for the micro-batch's viewers,
    with and without their new active days, and the delta is added to the stored totals.
    """
    report = WEEKLY_AUDIENCE.at(spark, out_dir)
    deliveries = DeliveryStream(Inputs(spark, data_dir, span), report, ["user_id"])
    state_table = deliveries.ledger(dated_by="day")

    def process_batch(views_df: DataFrame, batch_id: int) -> None:
        active_df = materialize(active_days(views_df))
        days = DaySet.of(active_df)
        history_df = state_table.matching(
            active_df, ["user_id"], days.widened(CHURN_LOOKBACK, CHURN_LOOKBACK)
        )
        history_df = materialize(history_df)
        affected_days = days.widened(after=CHURN_LOOKBACK)
        num_partitions = task_count(
            spark, active_df.count() + history_df.count(), VIEWER_DAYS_PER_TASK
        )
        # Force a sort-merge join: these pairs compress so well that Spark would broadcast millions.
        seen_df = history_df.repartition(num_partitions, *active_df.columns).hint(
            "merge"
        )
        new_df = active_df.repartition(num_partitions, *active_df.columns).join(
            seen_df, active_df.columns, "left_anti"
        )
        new_df = materialize(new_df)

        def compute_signed_counts(viewer_days_df: DataFrame, sign: int) -> DataFrame:
            churn_df = weekly_churn(
                viewer_days_df.repartition(num_partitions, "user_id"),
                span.widened(after=1),
            )
            return churn_df.select(
                "day", *((sign * col(c)).alias(c) for c in _CHURN_COUNTS)
            )

        stored_dfs = [report.read(affected_days)] if report.exists() else []
        partials_df = union_all(
            [
                compute_signed_counts(history_df.union(new_df), 1),
                compute_signed_counts(history_df, -1),
                *stored_dfs,
            ]
        )
        totals_df = (
            partials_df.filter(affected_days.contains("day"))
            .groupBy("day")
            .agg(*sum_columns(*_CHURN_COUNTS))
        )
        kpis_df = totals_df.withColumn(
            "hibernation", ratio("lapsed_users", "previous_users")
        )
        report.replace(
            affected_days,
            kpis_df.filter("weekly_active_users + previous_users > 0"),
            batch_id,
        )
        state_table.append(new_df, batch_id)

    deliveries.drain(deliveries.views(), process_batch)
    return report.read()


def stream_tier_viewing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally update daily views and viewing time per subscription tier.

    Each micro-batch is pre-aggregated by viewer and day, so high-volume accounts do not skew the
    subscriber join. Its totals are then added to the stored totals exactly once.
    """
    inputs = Inputs(spark, data_dir, span)
    report = TIER_DAYS.at(spark, out_dir)
    tiers_df = conform_subscribers(inputs.table("subscribers")).select(
        "user_id", "tier"
    )

    def process_batch(views_df: DataFrame, batch_id: int) -> None:
        days = DaySet.of(views_df)
        partials_df = (
            views_df.groupBy("day", "user_id")
            .agg(
                expr("count(*) AS started_views"),
                expr("sum(duration) AS total_seconds"),
            )
            .join(tiers_df, "user_id", "left")
            .fillna(UNKNOWN_TIER, ["tier"])
            .drop("user_id")
        )
        if report.exists():
            partials_df = partials_df.unionByName(report.read(days))
        totals_df = partials_df.groupBy(*TIER_DAYS.key).agg(
            *sum_columns("started_views", "total_seconds")
        )
        report.replace(days, totals_df, batch_id)

    deliveries = DeliveryStream(inputs, report, ["user_id", "duration"])
    deliveries.drain(deliveries.views(), process_batch)
    return report.read()


def _anti_join_ledger(
    state_table: StoredTable, df: DataFrame, days: DaySet
) -> DataFrame:
    """Return rows not in the state table, semi-joining it first to avoid a shuffle if ``df`` is small."""
    return df.join(state_table.matching(df, df.columns, days), df.columns, "left_anti")
