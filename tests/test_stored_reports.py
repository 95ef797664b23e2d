"""Tests for stored reports under reruns, partial runs, late-arriving views and interruptions."""

from datetime import date, timedelta

import pytest

from tests.building import generate_messy_tables, view, write_inputs
from tests.comparing import query_duckdb, assert_matches_sql, collect_sorted_rows
from viewtally.jobs import load_reference_sql
from viewtally.periods import DaySet, Period, Weeks
from viewtally.plans import (
    daily,
    discovery,
    overviews,
    plots,
    service,
    serving,
    upkeep,
    weekly,
)
from viewtally.plans.profiles import STAGES, run_profile_reports
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.schemas import SchemaError


def test_overlapping_partial_backfills_match_full_backfill(spark, messy_dir, out_dir):
    daily.daily_service_kpis(spark, messy_dir, out_dir, first_day=date(2017, 6, 20))
    earlier_df = daily.daily_service_kpis(
        spark, messy_dir, out_dir, last_day=date(2017, 6, 24)
    )
    assert earlier_df.count() == 85
    stored_df = daily.SERVICE.at(spark, out_dir).read()
    assert_matches_sql(
        stored_df, load_reference_sql(daily.daily_service_kpis), messy_dir
    )


def test_rerun_with_shorter_ranking_removes_stale_entries(spark, tmp_path, out_dir):
    date_range = {"first_day": date(2017, 5, 1), "last_day": date(2017, 5, 1)}
    for titles in ("AB", "C"):
        rows = [view("u1", "2017-05-01", title=title) for title in titles]
        data_dir = write_inputs(tmp_path / titles, interactions=rows)
        stored_df = daily.daily_title_dashboard(spark, data_dir, out_dir, **date_range)
    assert collect_sorted_rows(
        stored_df.filter("section = 'top-programs'"), "label"
    ) == [("C",)]


def test_each_tag_has_a_table_readable_by_day_and_slug(spark, tmp_path, out_dir):
    rows = [
        view("u1", "2017-05-01", device=device, city="X")
        for device in ("Box (4K)", "Box 4K")
    ]
    data_dir = write_inputs(tmp_path, interactions=rows)
    daily.daily_tag_kpis(spark, data_dir, out_dir, tags=["device", "city"])
    slug_lookup = serving.Lookup({"slug": "box-4k"}, days=Period.day(date(2017, 5, 1)))
    assert (
        slug_lookup.count(daily.tag_table("device").at(spark, out_dir)).first().matches
        == 2
    )
    assert daily.tag_table("city").at(spark, out_dir).read().count() == 1
    with pytest.raises(SchemaError, match="duration"):
        daily.daily_tag_kpis(spark, data_dir, out_dir, tags=["duration"])


def test_rerun_updates_title_weeks_but_not_published_channel_weeks(
    spark, tmp_path, out_dir
):
    week_range = {"first_week_end": date(2017, 5, 5), "last_week_end": date(2017, 5, 5)}
    for count in (1, 2):
        data_dir = write_inputs(
            tmp_path / str(count),
            interactions=[view("u1", "2017-05-01", title="A", channel_id="ch1")]
            * count,
            tracked_titles=[{"title": "A", "title_id": "00000a"}],
            tracked_channels=[{"channel_id": "ch1"}],
        )
        titles_df = weekly.weekly_title_kpis(spark, data_dir, out_dir, **week_range)
        channels_df = weekly.weekly_channel_kpis(spark, data_dir, out_dir, **week_range)
    assert collect_sorted_rows(titles_df, "started_views") == [(2,)]
    assert collect_sorted_rows(
        channels_df.filter("section = 'started-views'"), "value"
    ) == [(1.0,)]


def test_missing_channel_weeks_are_backfilled(spark, messy_dir, out_dir):
    week_range = {
        "first_week_end": date(2017, 6, 3),
        "last_week_end": date(2017, 6, 24),
    }
    weekly.weekly_channel_kpis(spark, messy_dir, out_dir, **week_range)
    all_weeks_df = weekly.weekly_channel_kpis(spark, messy_dir, out_dir)
    assert_matches_sql(
        all_weeks_df, load_reference_sql(weekly.weekly_channel_kpis), messy_dir
    )


def test_different_week_boundaries_do_not_double_count_days(spark, messy_dir, out_dir):
    weekly.weekly_title_kpis(
        spark, messy_dir, out_dir, first_week_end=date(2017, 4, 11)
    )
    overview_df = overviews.title_overview(spark, messy_dir, out_dir)
    assert_matches_sql(
        overview_df, load_reference_sql(overviews.title_overview), messy_dir
    )


def test_jobs_sharing_a_table_preserve_other_sections(spark, messy_dir, out_dir):
    service.channel_service_overview(spark, messy_dir, out_dir)
    service.library_overview(spark, messy_dir, out_dir)
    assert service.CHANNEL_SERVICE_OVERVIEW.at(spark, out_dir).read().count() == 16 + 2
    for action_type in ("svod", "tvod", "svod"):
        plots.vod_genre_series(spark, messy_dir, out_dir, action_types=[action_type])
    assert plots.EXTRA_PLOTS.at(spark, out_dir).read().count() == 2


def test_leaderboards_apply_thresholds_and_are_cleared_when_empty(
    spark, messy_dir, out_dir
):
    relaxed_thresholds = {"popular_views": 100, "low_completion": 0.7}
    sql = load_reference_sql(discovery.title_discovery)
    relaxed_sql = sql.replace("5000", "100").replace(
        "completion < 0.3", "completion < 0.7"
    )
    boards_df = discovery.title_discovery(
        spark, messy_dir, out_dir, **relaxed_thresholds
    )
    assert boards_df.filter("board = 'popular-low'").count() > 0
    assert_matches_sql(boards_df, relaxed_sql, messy_dir)

    discovery.title_discovery(spark, messy_dir, out_dir, refresh=False)
    stored_boards = dict(discovery.TITLE_DISCOVERY.at(spark, out_dir).read().collect())
    assert (len(stored_boards), stored_boards["popular-low"]) == (12, [])


def test_lookups_read_only_the_stored_table(spark, messy_dir, empty_dir, out_dir):
    serving.stored_report_lookups(spark, messy_dir, out_dir)
    lookups = {
        "since": serving.Lookup(days=Period(date(2017, 9, 1))),
        "nothing": serving.Lookup({"id": "absent"}),
    }
    result_df = serving.stored_report_lookups(
        spark, empty_dir, out_dir, lookups=lookups, refresh=False
    )
    expected = query_duckdb(
        messy_dir,
        """SELECT 'since', count(DISTINCT (day, inventory_id)) FROM views
        WHERE inventory_id IS NOT NULL AND day >= DATE '2017-09-01'""",
    )
    assert (
        collect_sorted_rows(result_df.select("lookup", "matches").distinct())
        == expected
    )


def test_interrupted_late_view_upsert_loses_no_data(spark, messy_dir, out_dir, stop_at):
    def upsert_deliveries(run_id, delivery_period):
        return upkeep.absorb_deliveries(
            spark, messy_dir, out_dir, delivered=delivery_period, run=run_id
        )

    initial_rows = collect_sorted_rows(
        upsert_deliveries(1, Period(end=date(2017, 7, 1)))
    )
    stop_at(upkeep.CHANNEL_DAYS.name)
    with pytest.raises(InterruptedError):
        upsert_deliveries(2, Period(date(2017, 7, 1)))
    assert (
        collect_sorted_rows(upkeep.CHANNEL_DAYS.at(spark, out_dir).read())
        == initial_rows
    )
    for _ in range(2):
        stored_df = upsert_deliveries(2, Period(date(2017, 7, 1)))
        assert_matches_sql(
            stored_df, load_reference_sql(upkeep.late_views_upsert), messy_dir
        )


def test_publishing_weeks_is_idempotent(spark, messy_dir, out_dir):
    upkeep.weekly_insert_keeps_old(spark, messy_dir, out_dir)
    upkeep.publish_new_weeks(spark, messy_dir, out_dir, run=3)
    assert upkeep.PUBLISHED_WEEKS.at(spark, out_dir).version() == 2


def test_interrupted_backfill_resumes_from_last_commit(
    spark, messy_dir, out_dir, stop_at
):
    def run_backfill():
        return upkeep.backfill_daily_reach(spark, messy_dir, out_dir, days_per_step=76)

    table = upkeep.DAILY_REACH.at(spark, out_dir)
    stop_at(table.spec.name, skip=1)
    with pytest.raises(InterruptedError):
        run_backfill()
    committed_files = set(table.read().inputFiles())

    assert_matches_sql(
        run_backfill(), load_reference_sql(upkeep.backfill_resume), messy_dir
    )
    assert committed_files < set(table.read().inputFiles())
    version = table.version()
    unused_folders = table.unused_folders()
    run_backfill()
    assert (table.version(), table.unused_folders()) == (version, unused_folders)


def test_run_excludes_days_after_anchor_and_incomplete_weeks(
    spark, messy_dir, out_dir, monkeypatch
):
    monkeypatch.setitem(
        STAGES, "channel", [[weekly.weekly_channel_kpis, daily.daily_service_kpis]]
    )
    date_range = {"first_day": date(2017, 6, 26), "anchor": date(2017, 6, 27)}
    run_profile_reports(spark, messy_dir, out_dir, profiles=["channel"], **date_range)
    assert DaySet.of(daily.SERVICE.at(spark, out_dir).read()).days == set(
        date_range.values()
    )
    week_ends = DaySet.of(weekly.CHANNEL_WEEKS.at(spark, out_dir).read(), "week_end")
    assert week_ends == Weeks(date(2017, 4, 1), date(2017, 6, 24)).ends


def test_profile_runs_backfill_missing_weeks_and_include_late_views(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setitem(
        STAGES, "title", [[weekly.weekly_title_kpis], [overviews.title_overview]]
    )

    def compute_lifetime_views(start_times, **options):
        rows = [view("u1", start_time, title="A") for start_time in start_times]
        data_dir = write_inputs(
            tmp_path, interactions=rows, tracked_titles=[{"title": "A"}]
        )
        run_profile_reports(spark, data_dir, out_dir, profiles=["title"], **options)
        return overviews.TITLE_OVERVIEW.at(spark, out_dir).read().first().lifetime_views

    start_times, nightly_options = ["2017-04-02", "2017-08-22", "2017-08-29"], {
        "first_day": date(2017, 8, 20)
    }
    assert compute_lifetime_views(start_times, anchor=date(2017, 4, 3)) == 0
    assert compute_lifetime_views(start_times, **nightly_options) == 3
    start_times += ["2017-05-01", "2017-08-21"]
    assert compute_lifetime_views(start_times, **nightly_options) == 4
    # The week of 29 August is stored, but is incomplete as of this anchor date.
    assert compute_lifetime_views(start_times, anchor=date(2017, 8, 30)) == 4


def test_leaderboards_are_ordered_and_drop_untracked_entries(spark, tmp_path, out_dir):
    # Each key is both a title and a channel with ten views; the value is the number completed.
    completed_counts = {"a": 3, "b": 1, "c": 2, "d": 10, "e": 9}
    rows = [
        view(
            "u1",
            "2017-06-22",
            title=name,
            channel_id=name,
            runtime=60,
            duration=60 * (n < count),
        )
        for name, count in completed_counts.items()
        for n in range(10)
    ]

    def compute_leaderboards(job, tracked_names):
        tracked_tables = {
            "tracked_titles": [{"title": name} for name in tracked_names],
            "tracked_channels": [{"channel_id": name} for name in tracked_names],
        }
        data_dir = write_inputs(tmp_path, interactions=rows, **tracked_tables)
        options = {"anchor": date(2017, 6, 27), "popular_views": 5, "min_finished": 0}
        entries = collect_sorted_rows(
            job(spark, data_dir, out_dir, **options), "board", "position", "label"
        )
        return {
            name: "".join(row[2] for row in entries if row[0] == name)
            for name, *_ in entries
        }

    channels = compute_leaderboards(discovery.channel_discovery, "abcde")
    assert (channels["popular-low"], channels["high-completion"]) == ("bca", "ed")
    titles = compute_leaderboards(discovery.title_discovery, "abcde")
    assert titles["title-completion"] == channels["channel-completion"] == "deacb"
    channels = compute_leaderboards(discovery.channel_discovery, "acd")
    assert (channels["popular-low"], channels["high-completion"]) == ("ca", "d")
    assert overviews.CHANNEL_OVERVIEW.at(spark, out_dir).read().count() == 3
    titles = compute_leaderboards(discovery.title_discovery, "acd")
    assert (titles["most-popular"], titles["popular-low"]) == ("acd", "c")


def test_reports_support_custom_reporting_span(spark, tmp_path):
    shift = timedelta(weeks=140)
    tables = generate_messy_tables(size=500)
    original_dir = write_inputs(tmp_path / "original", **tables)
    tables["interactions"] = [
        {**row, "first_event": row["first_event"] and row["first_event"] + shift}
        for row in tables["interactions"]
    ]
    span = Period(REPORTING_SPAN.start + shift, REPORTING_SPAN.end + shift)
    shifted_df = weekly.weekly_title_kpis(
        spark, write_inputs(tmp_path / "moved", **tables), span=span
    )
    unshifted_df = shifted_df.withColumn(
        "week_end", shifted_df["week_end"] - shift.days
    )
    assert_matches_sql(
        unshifted_df, load_reference_sql(weekly.weekly_title_kpis), original_dir
    )
