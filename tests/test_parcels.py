"""Test shuffling full rows as packed batches."""

from pyspark.sql import functions as F

from tests.building import append_interactions_file, view, write_inputs
from tests.comparing import assert_same_rows, collect_sorted_rows
from viewtally.plans.erasure import STORED_VIEWS, erase_viewers
from viewtally.sources import parcels
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable
from viewtally.streaming.landing import LANDED_VIEWS, stream_ingest_dedup


def capture_write_shuffles(spec, monkeypatch):
    """Return a list that records the leading key of each shuffle, per write to the given table."""
    shuffles, original_write = [], StoredTable._write

    def spy_write(table, df):
        if table.spec == spec:
            plan = df._jdf.queryExecution().executedPlan().toString()
            keys = [
                fragment.partition("#")[0]
                for fragment in plan.split("Exchange hashpartitioning(")[1:]
            ]
            shuffles.append(keys + ["period"] * spec.compact)
        return original_write(table, df)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return shuffles


def test_deduplicates_new_rows_when_days_are_split_into_buckets(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_LANE", 50)
    df = Inputs(spark, messy_dir).table("interactions")
    existing_df = df.filter(F.hash("user_id") % 2 == 0)
    new_df = parcels.deduplicate_new_rows(
        df.union(df), existing_df, df.columns, "first_event"
    )
    assert_same_rows(new_df.collect(), df.subtract(existing_df).collect())


def test_ingestion_shuffles_views_once_as_packed_batches(
    spark, tmp_path, out_dir, monkeypatch
):
    shuffles = capture_write_shuffles(LANDED_VIEWS, monkeypatch)
    append_interactions_file(tmp_path, [view("u1", "2017-05-01")] * 2)
    append_interactions_file(
        tmp_path, [view("u1", "2017-05-01"), view("u2", "2017-05-01")]
    )
    assert collect_sorted_rows(
        stream_ingest_dedup(spark, write_inputs(tmp_path), out_dir), "views"
    ) == [(2,)]
    assert shuffles == [["address"], ["address"]]


def test_repartition_by_day_preserves_rows(spark, messy_dir):
    df = Inputs(spark, messy_dir).table("interactions")
    assert_same_rows(
        parcels.repartition_by_day(df, "first_event").collect(), df.collect()
    )


def test_erasure_shuffles_views_once_as_packed_batches(
    spark, tmp_path, out_dir, monkeypatch
):
    shuffles = capture_write_shuffles(STORED_VIEWS, monkeypatch)
    rows = [view(user, "2017-05-01", title="A") for user in ("kept", "gone")]
    data_dir = write_inputs(
        tmp_path, interactions=rows, subscribers=[{"user_id": "kept"}]
    )
    assert collect_sorted_rows(erase_viewers(spark, data_dir, out_dir), "viewers") == [
        (1,)
    ]
    assert shuffles == [["address"], []]
