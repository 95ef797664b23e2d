"""Tests for streaming jobs under interruptions, restarts and late-arriving views."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import append_interactions_file, view, write_inputs
from tests.comparing import collect_sorted_rows
from viewtally.streaming import charts, kpis, landing, viewers

# Maps each streaming job to its output table.
RESULT_TABLES = {
    "stream_ingest_dedup": f"out/{landing.LANDED_VIEWS.name}",
    "stream_daily_tag_kpis": "live/by_device",
    "stream_weekly_audience": kpis.WEEKLY_AUDIENCE.name,
    "stream_tier_viewing": kpis.TIER_DAYS.name,
    "stream_hourly_top_titles": charts.HOURLY_CHARTS.name,
    "stream_viewing_sessions": viewers.SESSIONS.name,
    "stream_engaged_audience": viewers.LOYAL_VIEWERS.name,
    "stream_hibernation_alerts": viewers.ALERTS.name,
    "stream_live_to_demand": viewers.CATCH_UPS.name,
}

# Streaming jobs whose state grows with the number of viewers.
PER_VIEWER_JOBS = (
    "stream_daily_tag_kpis",
    "stream_weekly_audience",
    "stream_viewing_sessions",
    "stream_engaged_audience",
    "stream_hibernation_alerts",
    "stream_live_to_demand",
)


@pytest.fixture
def after(spark, tmp_path, out_dir):
    """Return a helper that appends input rows, runs a streaming job and collects its output."""

    def append_and_run(job, *rows, **options):
        append_interactions_file(tmp_path, list(rows))
        return collect_sorted_rows(
            job(spark, write_inputs(tmp_path), out_dir, **options)
        )

    return append_and_run


@pytest.mark.parametrize(
    ("table", "published"), [("live/by_device", False), ("ledger", True)]
)
def test_interruption_around_report_or_ledger_commit_loses_no_data(
    after, stop_at, table, published
):
    stop_at(table, published=published)
    with pytest.raises(StreamingQueryException):
        after(
            kpis.stream_daily_tag_kpis,
            view("u1", "2017-05-01", device="Box", duration=60),
        )
    assert after(kpis.stream_daily_tag_kpis) == [
        (date(2017, 5, 1), "Box", 1, 1, 0, 0, 60)
    ]


def test_ingest_deduplicates_resent_rows_and_keeps_near_duplicates(
    spark, after, out_dir
):
    job = landing.stream_ingest_dedup
    original = view("u1", "2017-05-01", city="X", duration=5)
    assert after(job, original, view("u1", None)) == [(date(2017, 5, 1), 1, 1, 5)]
    duplicate = {**original, "load_date": date(2017, 9, 1)}
    near_duplicate = {**original, "city": None, "content_type": "X"}
    assert after(job, duplicate, near_duplicate) == [(date(2017, 5, 1), 2, 1, 10)]
    assert collect_sorted_rows(
        landing.LANDING_QUARANTINE.at(spark, out_dir).read(), "status"
    ) == [("no_time",)]


def test_late_view_merges_sessions_across_week_boundary(after):
    job = viewers.stream_viewing_sessions
    assert (
        len(after(job, view("u1", "2017-04-30 23:30"), view("u1", "2017-05-01 00:31")))
        == 2
    )
    merged_session = (
        "u1",
        datetime(2017, 4, 30, 23, 30),
        datetime(2017, 5, 1, 0, 31),
        3,
        60,
    )
    assert after(job, view("u1", "2017-05-01 00:00", duration=60)) == [merged_session]


def test_title_reenters_top_n_with_full_view_count(after):
    def update_top_titles(titles):
        rows = [view("u1", "2017-05-01 20:15", title=title) for title in titles]
        return [
            row[2:] for row in after(charts.stream_hourly_top_titles, *rows, limit=1)
        ]

    assert update_top_titles("BBA") == [("B", 2)]
    assert update_top_titles("A") == [("A", 2)]


def test_single_file_source_accepts_added_rows_and_rejects_removed_rows(
    spark, tmp_path, out_dir
):
    def count_views(*start_times):
        data_dir = write_inputs(
            tmp_path, interactions=[view("u1", start) for start in start_times]
        )
        return collect_sorted_rows(
            kpis.stream_tier_viewing(spark, data_dir, out_dir), "started_views"
        )

    assert count_views("2017-05-02") == [(1,)]
    assert count_views("2017-05-01", "2017-05-02", "2017-05-02") == [(1,), (2,)]
    with pytest.raises(ValueError, match="lacks rows"):
        count_views("2017-05-01", "2017-05-02", "2017-05-03")


def test_alert_is_closed_when_viewer_returns_and_retracted_by_late_view(after):
    def update_alerts(start_time):
        job = viewers.stream_hibernation_alerts
        return [
            row[2:]
            for row in after(job, view("u1", start_time), today=date(2017, 5, 12))
        ]

    assert update_alerts("2017-05-01") == [(date(2017, 5, 8), None)]
    assert update_alerts("2017-05-09") == [(date(2017, 5, 8), date(2017, 5, 9))]
    assert update_alerts("2017-05-08") == []


def test_catch_up_matches_live_view_arriving_out_of_order(after):
    def update_matches(start_time, action_type):
        row = view("u1", start_time, title="A", action_type=action_type)
        return [row[3] for row in after(viewers.stream_live_to_demand, row)]

    assert update_matches("2017-05-08 20:00", "vod") == []
    assert update_matches("2017-05-01 20:00", "live") == [datetime(2017, 5, 8, 20)]
    assert update_matches("2017-05-02 09:00", "svod") == [datetime(2017, 5, 2, 9)]
