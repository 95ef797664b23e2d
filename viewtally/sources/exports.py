"""Adapters for exports with camelCase field names, timezone-aware timestamps and array fields."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit
from pyspark.sql.types import ArrayType, StructType

from viewtally.sources.day_folders import append_delivery, read_stored_interactions
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import SUBSCRIBERS, VIEW, require_known

# Maps export field names to column names. Other fields keep their names.
FIELD_NAMES = {
    "actionType": "action_type",
    "channelID": "channel_id",
    "channelName": "channel_name",
    "contentType": "content_type",
    "firstEvent": "first_event",
    "inventoryID": "inventory_id",
    "releaseYear": "release_year",
    "userID": "user_id",
    "firstActivity": "first_activity",
    "basicPackage": "basic_package",
    "additionalPackage": "additional_package",
    "additionalPackages": "additional_package",
}


def read_view_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union Parquet view exports, typically one per month, with the declared schema.

    Genre arrays are cast to strings like ``[drama, comedy]``. Only the user, asset and start time
    columns are required; other missing columns are filled with nulls.
    """
    required = ("user_id", "inventory_id", "first_event")
    exports = (
        spark.read.parquet(path).withColumnsRenamed(FIELD_NAMES) for path in paths
    )
    return reduce(
        DataFrame.union,
        (_conform_to_schema(export, VIEW, required) for export in exports),
    )


def read_subscriber_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet subscriber export with the declared schema, exploding any tier array."""
    export = spark.read.parquet(path).withColumnsRenamed(FIELD_NAMES)
    require_known("columns", ["basic_package"], export.columns)
    if isinstance(export.schema["basic_package"].dataType, ArrayType):
        export = export.withColumn("basic_package", explode_outer("basic_package"))
    return _conform_to_schema(export, SUBSCRIBERS, ["user_id"])


def import_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    view_paths: Sequence[str] = (),
    subscriber_path: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Append view exports to the interactions table in ``data_dir``, partitioned by start date.

    Each export is loaded only once, as a delivery dated ``load_date`` (today by default).
    Subscribers can also be imported if their table does not exist yet. Returns all stored
    interactions.
    """
    inputs = Inputs(spark, data_dir)
    load_date_col = lit(load_date or date.today())
    for path in view_paths:
        views = read_view_exports(spark, [path])
        append_delivery(inputs, path, views.withColumn("load_date", load_date_col))
    if subscriber_path:
        read_subscriber_export(spark, subscriber_path).write.parquet(
            inputs.path("subscribers")
        )
    return read_stored_interactions(inputs)


def _conform_to_schema(
    export: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    require_known("columns", required, export.columns)
    missing_cols = {
        name: lit(None) for name in schema.names if name not in export.columns
    }
    cast_cols = [col(field.name).cast(field.dataType) for field in schema]
    return export.withColumns(missing_cols).select(*cast_cols)
