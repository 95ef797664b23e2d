"""Keyed Parquet tables with atomic commits.

Spark's partition overwrite deletes a partition before moving the new files in, so a failure
between the two steps loses data. Here every write goes to a new folder and is then committed
atomically by publishing a manifest that lists the table's current folders:

    <table>/data/<write id>/period=2017-04-01/part-*.parquet
    <table>/versions/00000003.json

Uncommitted writes are never visible, readers are isolated from writes, and writes never delete
files. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, trunc
from pyspark.sql.types import StructType

from viewtally.periods import DaySet, Period
from viewtally.sources.filesystem import Location
from viewtally.sources.parcels import deduplicate_new_rows
from viewtally.workspace import output_folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "period"

# In patched tables, 1 marks an inserted row and -1 marks a retraction.
_SIGN_COLUMN = "_sign"

# Streaming appends trigger compaction once a partition has more than this many folders.
MAX_FOLDERS = 12

# Maximum concurrent partition writers per task; beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class TableSpec:
    """The name and storage layout of a table.

    If ``dated_by`` is set, the table is partitioned by that non-null date or timestamp column,
    truncated to ``grain``. This enables partition pruning on reads and updates.

    If ``compact`` is set, rows are rebalanced into well-sized files and sorted by key, so lookups
    can skip row groups. Tables as large as the raw views disable it to avoid the shuffle.
    """

    name: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    grain: Literal["day", "week", "month"] = "month"
    compact: bool = True

    def at(self, spark: SparkSession, out_dir: str | None) -> StoredTable:
        """Return this table under ``out_dir``, or under a new shared folder if it is unset."""
        return StoredTable(spark, f"{output_folder(spark, out_dir)}/{self.name}", self)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batch: int = -1

    def holds(self, batch: int | None) -> bool:
        return batch is not None and batch <= self.batch


class StoredTable:
    """A versioned table at ``path``, created on first write.

    ``append``, ``replace`` and ``patch`` accept a micro-batch ID, which is committed with the data.
    This makes them idempotent: a committed batch is skipped if it is replayed after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.spec = spec
        self._own_folders: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table using the spec in its latest manifest."""
        manifest = _read_latest_manifest(spark, path)
        if manifest is None:
            raise FileNotFoundError(f"no table is stored at {path}")
        return cls(spark, path, TableSpec(**manifest["spec"]))

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which increments with each commit."""
        return self._current().number

    def read(self, days: Period | DaySet | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows whose ``dated_by`` falls within ``days``."""
        return _apply_retractions(self._stored(days))

    def matching(
        self, df: DataFrame, on: Sequence[str], days: Period | DaySet | None = None
    ) -> DataFrame:
        """Like ``read``, but semi-joined with ``df`` on the join keys ``on``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``df``.
        """
        if not self.exists():
            return df.limit(0)
        stored_df = self._stored(days)
        matched_df = stored_df.join(df.select(*on).distinct(), list(on), "left_semi")
        return _apply_retractions(matched_df.select(stored_df.columns))

    def overwrite(self, df: DataFrame) -> StoredTable:
        """Overwrite the entire table with ``df``."""
        return self._publish(self._current(), df, self._write(df))

    def append(self, df: DataFrame, batch: int | None = None) -> StoredTable:
        """Append ``df`` without checking keys. Streaming appends also compact small folders."""
        current = self._current(fitting=df)
        if current.holds(batch):
            return self
        folders = current.folders + self._write(df)
        if batch is not None:
            folders = self._merge_small(df.schema, folders)
        return self._publish(current, df, folders, batch)

    def insert_new(
        self, df: DataFrame, days: Period | DaySet | None = None
    ) -> StoredTable:
        """Insert rows whose key is not already in the table, leaving existing rows unchanged.

        ``days`` limits the scan for existing keys and must cover all of ``df``. Date-partitioned
        tables that are not ``compact`` also deduplicate ``df`` by key, in which case the key must
        determine the row's day.
        """
        if self.spec.key and self.spec.dated_by and not self.spec.compact:
            stored_df = self.read(days) if self.exists() else df.limit(0)
            df = deduplicate_new_rows(df, stored_df, self.spec.key, self.spec.dated_by)
        elif self.exists():
            df = _null_safe_anti_join(df, self.read(days), self.spec.key)
        return self.append(df)

    def upsert(self, df: DataFrame) -> StoredTable:
        """Upsert whole rows by key, rewriting only the affected partitions.

        Keys must be unique in ``df``.
        """
        if self.spec.dated_by not in (None, *self.spec.key):
            raise ValueError(
                f"{self.spec.name} must have {self.spec.dated_by} in its key"
            )
        current = self._current(fitting=df)
        written = self._write(df)
        partitions = {self._partition_of(folder) for folder in written}
        affected = [
            folder
            for folder in current.folders
            if self._partition_of(folder) in partitions
        ]
        if affected:
            stored_df = self._scan(df.schema, affected)
            updates_df = self._scan(df.schema, written)
            written += self._write(
                _null_safe_anti_join(stored_df, updates_df, self.spec.key)
            )
        return self._publish(
            current, df, _exclude_folders(current.folders, affected) + written
        )

    def replace(
        self, days: Period | DaySet, df: DataFrame, batch: int | None = None
    ) -> StoredTable:
        """Overwrite the data for ``days`` with ``df``, whose rows must fall within those days."""
        current = self._current(fitting=df)
        if current.holds(batch):
            return self
        affected = self._folders_of(current, days)
        if affected:
            retained_df = self._scan(df.schema, affected).filter(
                ~days.contains(self.spec.dated_by)
            )
            df = df.unionByName(retained_df)
        folders = _exclude_folders(current.folders, affected) + self._write(df)
        return self._publish(current, df, folders, batch)

    def patch(self, old_df: DataFrame, new_df: DataFrame, batch: int) -> StoredTable:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the delta.

        Rows are retracted by appending them with a negative sign, which ``read`` nets out. A
        patched table must not receive any other kind of write or contain duplicate rows.
        """
        signed_df = new_df.withColumn(_SIGN_COLUMN, lit(1)).unionByName(
            old_df.withColumn(_SIGN_COLUMN, lit(-1))
        )
        return self.append(_collapse_signed_rows(signed_df), batch)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which are safe to delete while no job runs."""
        write_ids = Location(self.spark, f"{self.path}/data").names()
        all_folders = [
            folder
            for write_id in write_ids
            for folder in self._folders_in(f"data/{write_id}")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in _exclude_folders(all_folders, self._current().folders)
        ]

    def clear_own_unused(self) -> list[str]:
        """Delete the ``unused_folders`` written by this instance and return the remaining ones."""
        for folder in self._own_folders.intersection(self.unused_folders()):
            Location(self.spark, folder).remove()
        return self.unused_folders()

    def _stored(self, days: Period | DaySet | None) -> DataFrame:
        current = self._current()
        if current.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(current.schema)
        if days is None:
            return self._scan(schema, current.folders)
        df = self._scan(schema, self._folders_of(current, days))
        return df.filter(days.contains(self.spec.dated_by))

    def _merge_small(self, schema: StructType, folders: list[str]) -> list[str]:
        """Compact partitions that exceed ``MAX_FOLDERS`` and return the updated folder list.

        A folder larger than all smaller ones combined is skipped to limit write amplification: a
        row is rewritten only when its folder doubles in size, so large histories stay untouched.
        """
        partitions, to_compact = defaultdict(list), []
        for folder in folders:
            partitions[self._partition_of(folder)].append(folder)
        for candidates in (
            group for group in partitions.values() if len(group) > MAX_FOLDERS
        ):
            sizes = {
                name: Location(self.spark, f"{self.path}/{name}").size()
                for name in candidates
            }
            while len(sizes) > 2 and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            to_compact += sizes
        if not to_compact:
            return folders
        df = self._scan(schema, to_compact)
        compacted_df = _collapse_signed_rows(df) if _SIGN_COLUMN in df.columns else df
        return _exclude_folders(folders, to_compact) + self._write(compacted_df)

    def _current(self, fitting: DataFrame | None = None) -> _Version:
        manifest = _read_latest_manifest(self.spark, self.path)
        if manifest is None:
            return _Version()
        current = _Version(**manifest["version"])
        if fitting is not None:
            stored_schema = StructType.fromJson(current.schema).simpleString()
            if fitting.schema.simpleString() != stored_schema:
                raise ValueError(
                    f"{self.path} holds {stored_schema}, not {fitting.schema.simpleString()}"
                )
        return current

    def _publish(
        self,
        current: _Version,
        df: DataFrame,
        folders: list[str],
        batch: int | None = None,
    ) -> StoredTable:
        if current.number == 0 or folders != current.folders:
            number = current.number + 1
            schema = df.schema.jsonValue()
            version = _Version(
                number, schema, folders, current.batch if batch is None else batch
            )
            manifest = json.dumps(
                {"spec": asdict(self.spec), "version": asdict(version)}
            )
            Location(self.spark, f"{self.path}/versions").publish_text(
                f"{number:08d}.json", manifest
            )
            logger.info("published version %d of %s", number, self.path)
        return self

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return the folders written."""
        spec = self.spec
        write_dir = f"data/{uuid.uuid4().hex}"
        partition_cols = []
        if spec.dated_by:
            day = to_date(spec.dated_by)
            period_start = day if spec.grain == "day" else trunc(day, spec.grain)
            df = df.withColumn(_PARTITION_COLUMN, period_start)
            partition_cols = [_PARTITION_COLUMN]
        if spec.compact:
            df = df.hint("rebalance", *partition_cols)
            if spec.key:
                df = df.sortWithinPartitions(*partition_cols, *spec.key)
        elif partition_cols:
            df = _with_concurrent_writers(df)
        df.write.parquet(f"{self.path}/{write_dir}", partitionBy=partition_cols or None)
        folders = self._folders_in(write_dir)
        self._own_folders.update(f"{self.path}/{folder}" for folder in folders)
        return folders

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self.spec.dated_by:
            return [write_dir]
        names = Location(self.spark, f"{self.path}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _folders_of(self, version: _Version, days: Period | DaySet) -> list[str]:
        if not self.spec.dated_by:
            raise ValueError(f"{self.spec.name} is not kept by date")
        return [
            folder
            for folder in version.folders
            if days.overlaps(self._partition_of(folder))
        ]

    def _partition_of(self, folder: str) -> Period:
        if not self.spec.dated_by:
            return Period()
        start = date.fromisoformat(folder.rpartition("=")[2])
        if self.spec.grain == "month":
            return Period(start, (start + timedelta(days=31)).replace(day=1))
        return Period(
            start, start + timedelta(days=7 if self.spec.grain == "week" else 1)
        )


def _read_latest_manifest(spark: SparkSession, path: str) -> dict | None:
    versions_dir = Location(spark, f"{path}/versions")
    names = [name for name in versions_dir.names() if name.endswith(".json")]
    return json.loads((versions_dir / names[-1]).read_text()) if names else None


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a session that writes with one open file per partition.

    By default a task sorts its rows by partition first, which buffers its entire input. The
    setting is session-scoped, so it is applied to a cloned session to avoid affecting other jobs.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for option, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Static configs cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            write_session.conf.set(option, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _collapse_signed_rows(signed_df: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that net to zero."""
    net_df = signed_df.groupBy(signed_df.drop(_SIGN_COLUMN).columns).agg(
        F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN)
    )
    return net_df.filter(col(_SIGN_COLUMN) != 0)


def _apply_retractions(df: DataFrame) -> DataFrame:
    """Remove retracted rows and drop the sign column, if present."""
    return (
        _collapse_signed_rows(df).drop(_SIGN_COLUMN)
        if _SIGN_COLUMN in df.columns
        else df
    )


def _exclude_folders(folders: list[str], excluded: list[str]) -> list[str]:
    return sorted(set(folders) - set(excluded))


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` whose key is not in ``right_df``, treating nulls as equal."""
    if not key:
        raise ValueError("the table has no key")
    join_condition = " AND ".join(
        f"mine.`{column}` <=> theirs.`{column}`" for column in key
    )
    return left_df.alias("mine").join(
        right_df.alias("theirs"), expr(join_condition), "left_anti"
    )
