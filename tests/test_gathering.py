"""Row-expanding operations are partitioned across more tasks as input grows, with the same results."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import arrow_udf

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from viewtally.jobs import all_jobs, load_reference_sql
from viewtally.operators.gathering import partial_aggregate
from viewtally.plans import daily, profiles
from viewtally.sources.inputs import Inputs
from viewtally.workspace import materialize


@pytest.fixture
def tasks(spark, messy_dir, monkeypatch):
    """Lower BYTES_PER_TASK so the messy table needs more tasks than cores; return the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 3
    size_bytes = Path(messy_dir, "interactions.parquet").stat().st_size
    monkeypatch.setattr(
        "viewtally.sources.inputs.BYTES_PER_TASK", size_bytes / (num_tasks - 0.5)
    )
    return num_tasks


def checked(spark, data_dir, job_name):
    job = all_jobs()[job_name]
    result_df = job(spark, data_dir)
    assert (
        assert_matches_sql(result_df.select("*"), load_reference_sql(job), data_dir) > 0
    )
    return result_df


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffles(df):
    """Return the keys and partition count of each hash shuffle, starting from the scan."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
    return re.findall(r"Exchange hashpartitioning\((.*)\), ", plan)[::-1]


def test_partial_aggregate_merges_rows_in_fixed_size_batches(spark):
    duplicates_df = spark.range(250_000, numPartitions=1).selectExpr(
        "string(NULL) AS user_id", "1L AS views", "bigint(NULL) AS seconds"
    )
    aggregated_df = partial_aggregate(duplicates_df, ["user_id"], ["views", "seconds"])
    assert collect_sorted_rows(aggregated_df) == [
        (None, views, None) for views in (50_000, 100_000, 100_000)
    ]


def test_partial_aggregate_raises_on_overflow(spark):
    df = make_df(
        spark, "user_id string, seconds bigint", [("u1", 2**62)] * 2
    ).coalesce(1)
    with pytest.raises(PythonException, match="out of bounds"):
        partial_aggregate(df, ["user_id"], ["seconds"]).collect()


def test_daily_tags_are_exploded_after_repartitioning(
    spark, messy_dir, tasks, monkeypatch
):
    shuffles = []

    def spy_materialize(df, split_by):
        shuffles.extend(get_shuffles(df))
        return materialize(df, split_by)

    monkeypatch.setattr("viewtally.plans.daily.materialize", spy_materialize)
    monkeypatch.setattr("viewtally.operators.gathering._LANES_PER_TASK", 100)
    checked(spark, messy_dir, "daily_tag_kpis")
    assert shuffles == [f"day, viewer_lane, {tasks}", "tag, day, tag_value, 8"]


def test_stream_does_not_broadcast_viewer_days(spark, messy_dir, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("viewtally.streaming.kpis.materialize", spy_materialize)
    checked(spark, messy_dir, "stream_weekly_audience")
    plan = "".join(plans)
    assert set(re.findall(r"(\w+Join) .*LeftAnti", plan)) == {"SortMergeJoin"}
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {"HashAggregate"}


def test_device_changes_are_shuffled_once_with_scaled_partition_count(
    spark, messy_dir, tasks
):
    accounts_df = checked(spark, messy_dir, "shared_accounts")
    assert get_shuffles(accounts_df) == [f"user_id, clock_day, {tasks}", "user_id, 8"]


def test_subtotals_are_expanded_with_scaled_partition_count(spark, messy_dir, tasks):
    cube_df = checked(spark, messy_dir, "kpi_cube")
    assert get_shuffles(cube_df) == [
        f"viewer_lane, {tasks}",
        "level, action_type, device, category, 8",
    ]


def test_weekly_tags_are_exploded_after_repartitioning(spark, messy_dir, tasks):
    first_shuffle, *later_shuffles = get_shuffles(
        checked(spark, messy_dir, "weekly_tag_rankings")
    )
    assert first_shuffle == f"week_end, viewer_lane, {tasks}"
    assert not any("user_id" in keys for keys in later_shuffles)


def test_profile_reports_reuse_shared_metrics_within_a_run(
    spark, messy_dir, out_dir, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)
    original_read = Inputs._read

    # The table is small enough that this UDF receives one batch per scan.
    @arrow_udf("boolean")
    def count_scans(start_times: pa.Array) -> pa.Array:
        scan_count.add(1)
        return start_times.is_valid()

    def read_with_scan_count(inputs, table):
        df = original_read(inputs, table)
        return df.filter(count_scans("first_event")) if table == "interactions" else df

    title_key, channel_key = profiles.STAGES
    monkeypatch.setattr(Inputs, "_read", read_with_scan_count)
    monkeypatch.setitem(profiles.STAGES, title_key, [[daily.daily_title_dashboard]])
    monkeypatch.setitem(profiles.STAGES, channel_key, [[daily.daily_channel_dashboard]])
    assert profiles.run_profile_reports(spark, messy_dir, out_dir).count() == 2
    assert 0 < scan_count.value <= 4
