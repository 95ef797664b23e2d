"""The raw input tables, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.dates import start_day, start_hour, start_month, week_end
from viewtally.functions.measures import per_view_measures
from viewtally.periods import DaySet, Period, Weeks
from viewtally.settings import REPORTING_SPAN, WEEK_ENDS_ON
from viewtally.sources.filesystem import Location
from viewtally.sources.footers import find_file_missing_columns
from viewtally.sources.schemas import INPUT_TABLES, SchemaError, require_schema
from viewtally.workspace import task_count

# A large interactions table should be partitioned by this column, the date of first_event.
DATE_PARTITION = "event_date"

# On-disk size of about 300,000 views, which fit in one task even when exploded by tag.
BYTES_PER_TASK = 6 * 2**20


@dataclass(frozen=True)
class Inputs:
    """The tables in ``data_dir``, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str
    span: Period = REPORTING_SPAN

    def __post_init__(self) -> None:
        if not date.min < self.span.start < self.span.end < date.max:
            raise ValueError(
                f"the reporting span needs a start and a later end, not {self.span}"
            )

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without filtering or validation."""
        return self._read(name).drop(DATE_PARTITION)

    def checked(self, name: str) -> DataFrame:
        """Like ``table``, but raise ``SchemaError`` if a file differs from the declared schema."""
        expected = INPUT_TABLES[name]
        try:
            df = self.spark.read.parquet(self.path(name), mergeSchema=True)
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaError(
                f"{name}: its files disagree about a column's type"
            ) from error
        require_schema(name, df.drop(DATE_PARTITION).schema, expected)
        if file := find_file_missing_columns(
            self.spark, df.inputFiles(), expected.names
        ):
            raise SchemaError(f"{name}: {file} lacks a declared column")
        return self.table(name)

    def views(
        self, days: Period | DaySet = Period(), include_start: bool = True
    ) -> DataFrame:
        """Read the views that start on ``days``, clamped to the reporting span.

        Adds the calendar columns that reports group by: ``day``, ``hour``, ``month`` (its first
        day) and ``week_end``. If ``include_start`` is false, views at the exact start of the
        period are excluded.
        """
        df = self._read("interactions")
        for column in (DATE_PARTITION, "first_event"):
            if column in df.columns:
                df = df.filter(self.span.contains(column)).filter(days.contains(column))
        if not include_start:
            df = df.filter(f"first_event > DATE '{(days & self.span).start}'")
        return as_views(df.drop(DATE_PARTITION))

    def weekly_views(self, weeks: Weeks, ends: DaySet | None = None) -> DataFrame:
        """Read the views in ``weeks``, or in the weeks ending on ``ends``, and set ``week_end``."""
        days = weeks.period if ends is None else ends.widened(before=6)
        return self.views(days).withColumn("week_end", week_end("day", weeks.weekday))

    def tasks(self, days: Period = Period()) -> int:
        """Estimate the number of tasks for the views in ``days`` from the table size."""
        table_bytes = Location(self.spark, self.path("interactions")).size()
        fraction = (days & self.span).days / self.span.days
        return task_count(self.spark, table_bytes * fraction, BYTES_PER_TASK)

    @property
    def weeks(self) -> Weeks:
        """The weeks that end within the span."""
        return Weeks.ending_in(self.span, WEEK_ENDS_ON)

    def tracked_channels(self) -> DataFrame:
        """Return distinct tracked channel ids; the manually maintained list has duplicates."""
        return self.table("tracked_channels").distinct()

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))


def as_views(interactions: DataFrame) -> DataFrame:
    """Add the calendar columns and additive per-view measures that the operators require."""
    return interactions.withColumns(
        {
            "day": start_day(),
            "hour": start_hour(),
            "month": start_month(),
            "week_end": week_end("first_event", WEEK_ENDS_ON),
            **per_view_measures(),
        }
    )
