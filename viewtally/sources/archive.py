"""Validated views partitioned by month, with a quarantine table for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.schemas import require_known
from viewtally.sources.tables import TableSpec
from viewtally.workspace import output_folder, run_concurrently

ACCEPTED = "ok"

MONTHLY_VIEWS = TableSpec(
    "monthly_views", dated_by="first_event", grain="month", compact=False
)
REJECTED_VIEWS = TableSpec("quarantine/views")


def time_status(span: Period) -> Column:
    """Return the rejection reason for a row's start time, or null if it is within the span."""
    null_check = when(isnull("first_event"), "no_time")
    return null_check.when(~span.contains("first_event"), "out_of_span")


def row_status(span: Period) -> Column:
    """Return the first validation check that a row fails, or ``ok``."""
    return (
        time_status(span)
        .when(isnull("user_id"), "no_user")
        .when(isnull("inventory_id"), "no_content")
        .otherwise(ACCEPTED)
    )


class ViewArchive:
    """The monthly views table and its quarantine table in ``out_dir``."""

    def __init__(
        self, spark: SparkSession, out_dir: str | None, span: Period = REPORTING_SPAN
    ) -> None:
        out_dir = output_folder(spark, out_dir)
        self.span = span
        self.months = MONTHLY_VIEWS.at(spark, out_dir)
        self.quarantine = REJECTED_VIEWS.at(spark, out_dir)

    def load(self, interactions: DataFrame) -> ViewArchive:
        """Write the rows unchanged and without a shuffle, replacing any prior load of the span."""
        checked = interactions.withColumn("status", row_status(self.span))
        is_accepted = col("status") == ACCEPTED
        writes = (
            lambda: self.months.replace(
                self.span, checked.filter(is_accepted).drop("status")
            ),
            lambda: self.quarantine.overwrite(checked.filter(~is_accepted)),
        )
        run_concurrently(interactions.sparkSession, writes)
        return self

    def read(
        self, period: Period = Period(), columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the views in a period, such as ``Period.week(anchor)``, with partition pruning.

        A period outside the span returns an empty DataFrame with the same schema.
        """
        views = self.months.read(period & self.span)
        require_known("columns", columns or (), views.columns)
        return views.select(*(columns or views.columns))
