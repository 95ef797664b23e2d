"""An append-only interactions table, partitioned by view start date.

It is plain Parquet, so batch reports and streaming queries can both read it directly:

    interactions.parquet/event_date=2017-04-01/part-*.parquet
    interactions.parquet/_deliveries/<digest of the name>/rows-<count>/

Each delivery is first staged in full under ``_deliveries``, which readers ignore. Its files are
then moved to their date partitions, and the emptied staging directory remains as a commit marker.
Stored files are immutable, and a retry moves any remaining files. Concurrent writers are not
supported.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from viewtally.functions.dates import start_day
from viewtally.sources.filesystem import Location
from viewtally.sources.inputs import DATE_PARTITION, Inputs
from viewtally.sources.schemas import INTERACTIONS

_PARTITIONED_SCHEMA = StructType(
    [*INTERACTIONS.fields, StructField(DATE_PARTITION, DateType())]
)


def append_delivery(inputs: Inputs, name: str, df: DataFrame) -> None:
    """Append a delivery to the interactions table, using ``name`` as the idempotency key.

    Raises ``ValueError`` if the name was already loaded with a different row count, as it cannot
    be the same delivery.
    """
    table_dir = Location(inputs.spark, inputs.path("interactions"))
    delivery_dir = table_dir / "_deliveries" / hashlib.sha256(name.encode()).hexdigest()
    staging_dir = delivery_dir / f"rows-{df.count()}"
    if not staging_dir.exists():
        if any(entry.startswith("rows-") for entry in delivery_dir.names()):
            raise ValueError(f"the delivery {name} has been loaded with other rows")
        temp_dir = delivery_dir / f"draft-{uuid.uuid4().hex}"
        by_day = df.withColumn(DATE_PARTITION, start_day()).hint(
            "rebalance", DATE_PARTITION
        )
        by_day.write.parquet(temp_dir.path, partitionBy=DATE_PARTITION)
        temp_dir.rename(staging_dir)
    for partition in (
        entry for entry in staging_dir.names() if entry.startswith(DATE_PARTITION)
    ):
        source = staging_dir / partition
        target = table_dir / partition
        target.make_folder()
        for file in source.names():
            (source / file).rename(target / file)


def read_stored_interactions(inputs: Inputs) -> DataFrame:
    """Read the full interactions table, including the ``event_date`` partition column."""
    return inputs.spark.read.schema(_PARTITIONED_SCHEMA).parquet(
        inputs.path("interactions")
    )
