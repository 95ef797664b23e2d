"""Query plan checks for scalability on a large cluster."""

import inspect
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, spark_partition_id, to_date

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from viewtally.jobs import all_jobs, load_reference_sql
from viewtally.operators.rankings import rank_tags
from viewtally.operators.reach import daily_audience
from viewtally.operators.skew import find_hot_keys, salted_lookup_join, split_hot_keys
from viewtally.periods import Period
from viewtally.plans.summaries import audience_summary
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import DATE_PARTITION, Inputs
from viewtally.workspace import materialize, shared_folder

# Analysis jobs materialize nothing, so their result exposes the full query plan.
ITERATIVE_JOBS = ("max_reach_lineup", "title_audience_clusters", "title_flow_rank")
ANALYSIS_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "out_dir" not in inspect.signature(job).parameters and name not in ITERATIVE_JOBS
}

MAX_SCANS = {
    "daily_tag_kpis": 1,
    "weekly_tag_rankings": 1,
    "weekly_title_kpis": 1,
    "title_service_overview": 1,
    "daily_service_kpis": 2,
    "vod_overview": 2,
    "weekly_channel_kpis": 2,
    "title_discovery": 3,
    "viewing_sessions": 3,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_plan_has_no_cross_joins_or_row_based_python_udfs(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(ANALYSIS_JOBS[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_ranking_prunes_columns_and_pushes_down_filter_and_limit(
    spark, messy_dir, plan_of
):
    ranked_df = rank_tags(
        Inputs(spark, messy_dir).views(), ["device"], ["views"], by=["day"]
    )
    plan = plan_of(ranked_df)
    assert re.findall("ReadSchema: .*<(.*)>", plan) == [
        "device:string,first_event:timestamp_ntz"
    ]
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(first_event", plan)
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_date_partitions_are_pruned(spark, messy_dir, tmp_path, plan_of):
    week = Period.week(date(2017, 6, 27))
    df = (
        Inputs(spark, messy_dir)
        .table("interactions")
        .filter(week.contains("first_event"))
    )
    df.withColumn(DATE_PARTITION, to_date("first_event")).write.parquet(
        str(tmp_path / "interactions.parquet"), partitionBy=DATE_PARTITION
    )
    day = Period.day(week.start)
    pruned_df = Inputs(spark, str(tmp_path)).views(day)
    assert re.search(
        f"PartitionFilters: .*{DATE_PARTITION}#\\d+ < {day.end}", plan_of(pruned_df)
    )
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        Inputs(spark, messy_dir).views(day)
    )


def test_multi_day_backfill_uses_single_scan(spark, messy_dir, plan_of):
    plan = plan_of(daily_audience(Inputs(spark, messy_dir).views(), REPORTING_SPAN))
    assert plan.count("ReadSchema") == 1


@pytest.mark.parametrize(("name", "allowed"), MAX_SCANS.items())
def test_main_reports_stay_within_scan_limit(
    spark, messy_dir, monkeypatch, name, allowed
):
    scan_count = spark.sparkContext.accumulator(0)
    original_read = Inputs._read

    # The table fits in a single Arrow batch, so this UDF runs once per scan.
    @arrow_udf("boolean")
    def count_scan(start_times: pa.Array) -> pa.Array:
        scan_count.add(1)
        return start_times.is_valid()

    def read_with_scan_count(inputs, table):
        df = original_read(inputs, table)
        return df.filter(count_scan("first_event")) if table == "interactions" else df

    monkeypatch.setattr(Inputs, "_read", read_with_scan_count)
    all_jobs()[name](spark, messy_dir).collect()
    assert 0 < scan_count.value <= allowed


def test_results_do_not_depend_on_partitioning(spark, sample_dir, set_conf):
    set_conf("spark.sql.shuffle.partitions", "37")
    set_conf("spark.sql.adaptive.enabled", "false")
    assert_matches_sql(
        audience_summary(spark, sample_dir),
        load_reference_sql(audience_summary),
        sample_dir,
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 'venue' WHEN 1 THEN string(id) END AS user_id"
    df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = make_df(
        spark, "user_id string, tier string", [("venue", "T3"), ("absent", "T1")]
    )
    joined_df = salted_lookup_join(df, {"user_id": lookup_df})
    assert collect_sorted_rows(joined_df.groupBy("tier").count()) == [
        ("T3", 20_000),
        (None, 40_000),
    ]
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 60_000 / 5


@pytest.mark.parametrize("tasks", ["4000", "1000000"])
def test_more_shuffle_partitions_lower_hot_key_threshold(spark, set_conf, tasks):
    set_conf("spark.sql.shuffle.partitions", tasks)
    df = spark.range(1_000_000).selectExpr(
        "IF(id % 400 < 100, id % 400, id) AS user_id"
    )
    assert set(range(100)) <= set(find_hot_keys(df, ["user_id"])["user_id"])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_gets_fallback_dir_without_being_modified():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(shared_folder(session)).is_dir()
    assert shared_folder(session) == shared_folder(session)


def test_split_hot_keys_isolates_only_most_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr("viewtally.operators.skew.MAX_SPLIT_KEYS", 1)
    key_expr = "CASE WHEN id < 3000 THEN 'venue' WHEN id < 5000 THEN 'hotel' ELSE string(id) END"
    regular_df, hot_df = split_hot_keys(
        spark.range(6000).selectExpr(f"{key_expr} AS user_id"), "user_id"
    )
    assert (
        regular_df.count(),
        collect_sorted_rows(hot_df.groupBy("user_id").count()),
    ) == (3000, [("venue", 3000)])
