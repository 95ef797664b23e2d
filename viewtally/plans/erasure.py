"""Erase viewers' data from the stored views and the report derived from them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from viewtally.functions.dates import start_day
from viewtally.operators.kpis import audience_kpis
from viewtally.operators.skew import salted_lookup_join
from viewtally.periods import DaySet, Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs, as_views
from viewtally.sources.parcels import repartition_by_day
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import materialize, output_folder

logger = logging.getLogger(__name__)

# Rows are repartitioned by day on the initial write, so rewriting a day needs no shuffle.
STORED_VIEWS = TableSpec(
    "erasable/views", dated_by="filed_on", grain="day", compact=False
)
TITLE_DAYS = TableSpec(
    "erasable/title_by_day", ["day", "title"], dated_by="day", grain="day"
)

# Partition date for rows with a null start time.
_NULL_DATE_SENTINEL = date(1900, 1, 1)


def erase_viewers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    users: DataFrame | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Delete the given viewers' stored views and return the updated daily title report.

    ``users`` needs a ``user_id`` column and defaults to viewers without a subscriber record. Both
    tables are created if missing from ``out_dir``. Only affected day partitions are rewritten.

    Superseded files written by this call are deleted. Jobs never delete files from earlier runs,
    so those folders are logged as a warning, and erasure is complete only once they are removed.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    views_table = STORED_VIEWS.at(spark, out_dir)
    report_table = TITLE_DAYS.at(spark, out_dir)
    if not views_table.exists():
        partition_date = coalesce(start_day(), lit(_NULL_DATE_SENTINEL))
        interactions = inputs.table("interactions").withColumn(
            "filed_on", partition_date
        )
        views_table.overwrite(repartition_by_day(interactions, "filed_on"))
    stored_views = views_table.read()
    if not report_table.exists():
        report_table.overwrite(_daily_title_metrics(stored_views, span))

    viewer_days = materialize(
        stored_views.select("user_id", "filed_on").dropna().distinct()
    )
    if users is None:
        users = viewer_days.join(inputs.table("subscribers"), "user_id", "left_anti")
    users_to_erase = materialize(users.select("user_id").distinct())
    if affected_days := DaySet.of(
        viewer_days.join(users_to_erase, "user_id", "left_semi"), "filed_on"
    ):
        retained_views = salted_lookup_join(
            views_table.read(affected_days), {"user_id": users_to_erase}, "left_anti"
        )
        # Update the report first: until the views are deleted, a retry finds the same days again.
        report_table.replace(affected_days, _daily_title_metrics(retained_views, span))
        views_table.replace(affected_days, retained_views)
    for table in (views_table, report_table):
        _delete_superseded_folders(table)
    return report_table.read()


def _daily_title_metrics(interactions: DataFrame, span: Period) -> DataFrame:
    views = as_views(
        interactions.filter(span.contains("first_event")).filter("title IS NOT NULL")
    )
    kpis = audience_kpis(views, TITLE_DAYS.key)
    return kpis.select(*TITLE_DAYS.key, "started_views", "viewers", "total_seconds")


def _delete_superseded_folders(table: StoredTable) -> None:
    if remaining_folders := table.clear_own_unused():
        logger.warning(
            "erased rows may remain in these unused folders: %s",
            " ".join(remaining_folders),
        )
