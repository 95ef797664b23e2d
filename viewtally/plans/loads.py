"""Load raw inputs into clean tables and quarantine invalid rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from viewtally.functions.dates import month_label
from viewtally.operators.catalog import asset_genre_counts, guide_genre_counts
from viewtally.operators.kpis import audience_kpis
from viewtally.operators.packages import PackageRules, classify_packages
from viewtally.operators.records import union_all
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.archive import ACCEPTED, ViewArchive
from viewtally.sources.day_folders import append_delivery, read_stored_interactions
from viewtally.sources.documents import (
    read_documents,
    require_unique_key,
    write_documents,
)
from viewtally.sources.inputs import Inputs, as_views
from viewtally.sources.line_files import (
    channel_names,
    parse_channel_lines,
    parse_package_lines,
    read_lines,
    read_numbered_lines,
    write_lines,
)
from viewtally.sources.schemas import INPUT_TABLES
from viewtally.sources.tables import TableSpec
from viewtally.workspace import output_folder, scratch_path, run_concurrently

USERS = TableSpec("users", key=["user_id"])
USER_PACKAGES = TableSpec("user_packages", key=["user_id"])
CHANNELS = TableSpec("channels", key=["channel_id"])
ASSETS = TableSpec("asset_metadata", key=["inventory_id"])
GUIDE = TableSpec("guide_entries", key=["entry_id"])


def quarantine_table(spec: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for rows rejected by a table's latest load."""
    return TableSpec(f"quarantine/{spec.name}")


def load_monthly_interactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write raw views partitioned by month and return reconciliation totals by status and month.

    Input that does not match the declared schema is rejected. Use ``ViewArchive.read`` to read
    any date range of the archived views.
    """
    archive = ViewArchive(spark, out_dir, span)
    archive.load(Inputs(spark, data_dir).checked("interactions"))
    written = union_all([archive.read(), archive.quarantine.read()]).fillna(
        ACCEPTED, ["status"]
    )
    views = as_views(written).withColumn(
        "month", when(span.contains("day"), col("month"))
    )
    return audience_kpis(views, ["status", "month"]).select(
        "status",
        month_label().alias("month"),
        expr("started_views AS row_count"),
        "viewers",
        "total_seconds",
    )


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivered: Period = Period(),
    name: str | None = None,
) -> DataFrame:
    """Append rows loaded in a period, unchanged, to an interactions table partitioned by start day.

    The table is written to ``out_dir``, which other jobs can then use as their input folder. Loads
    are idempotent: a delivery is identified by ``name``, which defaults to its path and period. It
    is rejected if any of its files does not match the declared schema. Returns the full table.
    """
    source = Inputs(spark, data_dir)
    target = Inputs(spark, output_folder(spark, out_dir))
    interactions = source.checked("interactions")
    if delivered != Period():
        interactions = interactions.filter(delivered.contains("load_date"))
    append_delivery(
        target, name or f"{source.path('interactions')} {delivered}", interactions
    )
    return read_stored_interactions(target)


def load_interactions_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split: date = date(2017, 8, 1),
) -> DataFrame:
    """Write interactions partitioned by start day: those loaded before ``split``, then the rest."""
    out_dir = output_folder(spark, out_dir)
    load_delivery(spark, data_dir, out_dir, delivered=Period(end=split))
    return load_delivery(spark, data_dir, out_dir, delivered=Period(split))


def load_subscribers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per subscriber with their first activity, highest tier and all add-ons."""
    subscribers = Inputs(spark, data_dir).table("subscribers")
    rejected = subscribers.filter("user_id IS NULL")
    return _overwrite_with_quarantine(
        USERS, out_dir, conform_subscribers(subscribers), rejected
    )


def load_package_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_path: str | None = None,
    rules: PackageRules = PackageRules(),
) -> DataFrame:
    """Load each user's billing tier and premium add-on from the billing system's text files.

    If ``text_path`` is omitted, the files are first recreated from the ``package_lines`` table.
    """
    if text_path is None:
        text_path = scratch_path(spark)
        write_lines(Inputs(spark, data_dir).table("package_lines"), text_path)
    parsed = parse_package_lines(read_lines(spark, text_path))
    return _overwrite_with_quarantine(
        USER_PACKAGES,
        out_dir,
        classify_packages(parsed.accepted, rules),
        parsed.rejected,
    )


def load_channel_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_path: str | None = None,
) -> DataFrame:
    """Load the lookup table of channel IDs and current names from the channel list text file.

    If ``text_path`` is omitted, the numbered lines are read from the ``channel_lines`` table.
    """
    if text_path is None:
        lines = Inputs(spark, data_dir).table("channel_lines")
    else:
        lines = read_numbered_lines(spark, text_path)
    return _overwrite_with_quarantine(
        CHANNELS, out_dir, channel_names(lines), parse_channel_lines(lines).rejected
    )


def load_catalog_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Load the asset catalogue and programme guide from JSON exports and count entries per genre.

    ``export_dir`` contains the ``asset_metadata`` and ``guide_entries`` folders. If omitted, the
    input tables are exported first. A collection with a missing or duplicate key is not written.
    """
    out_dir = output_folder(spark, out_dir)
    export_root = export_dir or scratch_path(spark)

    def load_export(spec: TableSpec) -> DataFrame:
        path = f"{export_root}/{spec.name}"
        if export_dir is None:
            write_documents(Inputs(spark, data_dir).table(spec.name), path)
        documents = read_documents(spark, path, INPUT_TABLES[spec.name])
        require_unique_key(documents, *spec.key)
        return spec.at(spark, out_dir).overwrite(documents).read()

    assets, guide = run_concurrently(
        spark, [partial(load_export, ASSETS), partial(load_export, GUIDE)]
    )
    counts = {"assets": asset_genre_counts(assets), "guide": guide_genre_counts(guide)}
    return union_all(
        df.selectExpr(f"'{name}' AS source", "*") for name, df in counts.items()
    )


def _overwrite_with_quarantine(
    spec: TableSpec, out_dir: str | None, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Overwrite a table and its quarantine table with a full load, and return the stored rows."""
    spark = accepted.sparkSession
    out_dir = output_folder(spark, out_dir)
    table = spec.at(spark, out_dir)
    quarantine = quarantine_table(spec).at(spark, out_dir)
    run_concurrently(
        spark,
        [partial(table.overwrite, accepted), partial(quarantine.overwrite, rejected)],
    )
    return table.read()
