"""Streaming file source for the interactions table."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from viewtally.sources.filesystem import Location
from viewtally.sources.inputs import Inputs, as_views
from viewtally.sources.schemas import INTERACTIONS
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import materialize

# Minimum number of micro-batches for a backlog, and maximum number of files in each.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

_ROWS_PER_SPLIT_FILE = 50_000


class DeliveryStream:
    """A stream of the given interaction ``columns`` that feeds one target table.

    The checkpoint and state table (``ledger``) are stored in the target table's folder, since the
    three are only valid together.

    If the interactions table is a folder, each file that lands in it is a delivery. A single file
    cannot be streamed incrementally, so it is split into deliveries in row order, which is also
    arrival order. If the file changes, its new rows are delivered too, and an error is raised if
    any previously delivered rows are missing.
    """

    def __init__(
        self, inputs: Inputs, table: StoredTable, columns: Sequence[str]
    ) -> None:
        self.inputs = inputs
        self.folder = Location(inputs.spark, f"{table.path}/stream")
        self.columns = list(dict.fromkeys(["first_event", *columns]))

    def rows(self) -> DataFrame:
        """Return an unfiltered stream of the delivered rows."""
        return self._read().select(*self.columns)

    def views(self, *derived_cols: str) -> DataFrame:
        """Return a stream of views in the reporting span, with ``day`` and ``derived_cols``."""
        in_span_df = self._read().filter(self.inputs.span.contains("first_event"))
        return as_views(in_span_df).select(*self.columns, "day", *derived_cols)

    def ledger(self, dated_by: str | None = None) -> StoredTable:
        """Return the table that persists the job's state across micro-batches."""
        return TableSpec("ledger", (), dated_by, "week").at(
            self.inputs.spark, self.folder.path
        )

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each available micro-batch and its ID, then stop.

        An interrupted batch is replayed after a restart, so ``process_batch`` must be
        idempotent. An aggregated stream emits only the groups that changed.
        """
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self) -> DataFrame:
        spark = self.inputs.spark
        source = Location(spark, self.inputs.path("interactions"))
        if is_single_file := source.is_file():
            source = self._cut_into_deliveries(source)
        files_per_batch = min(
            max(source.file_count() // MIN_BATCHES, 1), MAX_FILES_PER_BATCH
        )
        # The default maxFileAge would skip files that arrive with a week-old modification time.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = spark.readStream.schema(INTERACTIONS).options(**options)
        return reader.parquet(source.path, recursiveFileLookup=is_single_file)

    def _cut_into_deliveries(self, file: Location) -> Location:
        """Split the file's new rows into deliveries, in one subfolder per version of the file."""
        deliveries_dir = self.folder / "deliveries"
        version_dir = deliveries_dir / f"cut-{file.modified()}-{file.size()}"
        if version_dir.exists():
            return deliveries_dir
        df = self.inputs.table("interactions").select(*self.columns)
        if deliveries_dir.names():
            reader = self.inputs.spark.read.schema(df.schema)
            delivered_df = reader.parquet(deliveries_dir.path, recursiveFileLookup=True)
            if not delivered_df.exceptAll(df).isEmpty():
                raise ValueError(
                    f"{file.path} lacks rows that were delivered; use a new out_dir"
                )
            df = materialize(df.exceptAll(delivered_df))
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        row_count = df.count()
        parallelism = self.inputs.spark.sparkContext.defaultParallelism
        num_files = MIN_BATCHES * min(
            row_count // (MIN_BATCHES * _ROWS_PER_SPLIT_FILE) + 1, parallelism
        )
        df.write.option("maxRecordsPerFile", row_count // num_files + 1).parquet(
            staging_dir.path
        )
        # Spark's file source processes files in order of modification time.
        now = int(time.time())
        for index, name in enumerate(staging_dir.names()):
            (staging_dir / name).set_modified((now + index) * 1000)
        deliveries_dir.make_folder()
        staging_dir.rename(version_dir)
        return deliveries_dir
