"""Declared schemas of the raw inputs. Timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_NUMBER = LongType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per started view. Duration is seconds watched; runtime is programme length in seconds.
VIEW = _struct(
    action_type=_TEXT,
    category=_TEXT,
    channel_id=_TEXT,
    channel_name=_TEXT,
    city=_TEXT,
    content_type=_TEXT,
    device=_TEXT,
    duration=_NUMBER,
    season=_NUMBER,
    episode=_NUMBER,
    first_event=_TIME,
    inventory_id=_TEXT,
    runtime=_NUMBER,
    title=_TEXT,
    release_year=_TEXT,
    user_id=_TEXT,
)

# Dimension columns that reports can group views by.
TAGS = (
    "action_type",
    "category",
    "channel_id",
    "channel_name",
    "city",
    "content_type",
    "device",
    "inventory_id",
    "release_year",
    "title",
)

INTERACTIONS = StructType([*VIEW.fields, StructField("load_date", DateType())])

SUBSCRIBERS = _struct(
    user_id=_TEXT,
    first_activity=_TIME,
    basic_package=_TEXT,
    additional_package=ArrayType(_TEXT),
)

NUMBERED_LINES = _struct(line_no=_NUMBER, line=_TEXT)

ASSET_METADATA = _struct(inventory_id=_TEXT, title=_TEXT, genre=_TEXT)

GUIDE_ENTRIES = _struct(
    entry_id=_TEXT,
    channel_id=_TEXT,
    title=_TEXT,
    starts_at=_TIME,
    ends_at=_TIME,
    category=ArrayType(_struct(value=_TEXT, lang=_TEXT)),
)

INPUT_TABLES = {
    "interactions": INTERACTIONS,
    "subscribers": SUBSCRIBERS,
    "package_lines": NUMBERED_LINES,
    "channel_lines": NUMBERED_LINES,
    "asset_metadata": ASSET_METADATA,
    "guide_entries": GUIDE_ENTRIES,
    "tracked_titles": _struct(title=_TEXT, title_id=_TEXT),
    "tracked_channels": _struct(channel_id=_TEXT),
}


class SchemaError(ValueError):
    """Raised when an input or argument does not match the declared schema."""


def require_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` on missing or extra columns or type mismatches, ignoring order."""
    actual_cols = {column.simpleString() for column in actual}
    expected_cols = {column.simpleString() for column in expected}
    if actual_cols != expected_cols:
        missing = sorted(expected_cols - actual_cols)
        extra = sorted(actual_cols - expected_cols)
        raise SchemaError(f"{name}: missing {missing}, unexpected {extra}")


def require_known(kind: str, requested: Iterable[str], allowed: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any requested name is not in ``allowed``."""
    choices = list(allowed)
    unknown = [name for name in requested if name not in choices]
    if unknown:
        raise SchemaError(f"unknown {kind} {unknown}; choose from {choices}")
