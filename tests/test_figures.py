"""Test the operators against hand-calculated metrics for a small set of views."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit

from tests.building import make_df, make_input_df, view, make_views_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from viewtally.operators import filters, rankings
from viewtally.operators.churn import hibernation, segment_churn
from viewtally.operators.clock import time_profile
from viewtally.operators.habits import users_by_completions, users_by_viewtime
from viewtally.operators.kpis import audience_kpis, sum_additive_counts, count_genres
from viewtally.operators.packages import (
    Addon,
    PackageRules,
    classify_packages,
    minutes_per_package,
)
from viewtally.operators.rankings import OverviewFilter, rank_tags
from viewtally.operators.reach import daily_audience
from viewtally.operators.subscribers import (
    conform_subscribers,
    subscriber_growth,
    tier_mix,
)
from viewtally.periods import Period, Weeks
from viewtally.sources.schemas import SchemaError

ANCHOR = date(2017, 3, 14)
FIELDS = ("title", "channel_id", "category", "action_type", "duration", "runtime")
VIEWS = [
    ("u1", "2017-03-03 19:33:00", "Alpha", "ch1", "drama", "live", 3600, 3600),
    ("u4", "2017-03-05 10:00:00", "Beta", "ch2", "kids", "svod", 600, 1200),
    ("u1", "2017-03-08 00:00:00", "Alpha", "ch1", "drama", "live", 3241, 3600),
    ("u1", "2017-03-09 21:59:59", "Alpha", "ch1", "drama", "live", 3240, 3600),
    ("u2", "2017-03-09 22:00:00", "Alpha", "ch2", "drama", "live", 3600, 3600),
    ("u2", "2017-03-12 00:59:59", "Beta", "ch2", "kids", "svod", 1500, 1200),
    ("u2", "2017-03-12 01:00:00", "Beta", "ch2", "kids", "svod", 119, None),
    ("u3", "2017-03-14 12:00:00", "Gamma", None, None, "tvod", 10, 0),
    ("u3", "2017-03-14 23:30:00", None, "ch1", "drama", None, None, 1800),
    ("u1", "2017-03-14 23:45:00", "Alpha", "ch1", "drama", "live", 25200, 3600),
    ("u5", "2017-03-15 00:00:00", "Beta", "ch2", "kids", "svod", 60, 1200),
]
CODES = [
    *(("u1", code) for code in ("TV_T2", "TV_T3", "SPORT_GOLD", "FILM_STD")),
    ("u2", "TV_T2"),
    ("u2", "SPORT_B"),
    ("u4", "FILM_STD"),
]


@pytest.fixture(scope="module")
def views(spark):
    rows = [
        view(user, start, **dict(zip(FIELDS, values))) for user, start, *values in VIEWS
    ]
    return make_views_df(spark, rows)


@pytest.fixture(scope="module")
def week(views):
    return views.filter(Period.week(ANCHOR).contains("first_event"))


@pytest.fixture(scope="module")
def users(spark):
    tiers = {"u1": "T3", "u2": "T2"}
    rows = [
        {
            "user_id": user,
            "first_activity": datetime.fromisoformat(start),
            "basic_package": tiers.get(user, "T1"),
        }
        for user, start, *_ in VIEWS
    ]
    return conform_subscribers(make_input_df(spark, "subscribers", rows))


@pytest.fixture(scope="module")
def codes(spark):
    return make_df(spark, "user_id string, code string", CODES)


def test_audience_kpis(week):
    assert audience_kpis(week).first().asDict() == pytest.approx(
        {
            "started_views": 8,
            "viewers": 3,
            "total_seconds": 36_910,
            "total_minutes": 36_910 / 60,
            "minutes_per_user": 36_910 / 180,
            "user_minutes": 36_910 / 180,
            "views_per_user": 8 / 3,
            "completed_views": 5,
            "views_with_runtime": 7,
            "completions_per_user": 5 / 3,
            "completion_ratio": 5 / 7,
        }
    )
    assert count_genres(week).first().genres == 2


def test_empty_input_returns_zeros(week):
    empty_df = week.filter("false")
    assert set(audience_kpis(empty_df).drop("user_minutes").first()) == {0}
    assert time_profile(empty_df).first().hour_of_day == [0] * 24


def test_null_user_id_is_not_counted_as_viewer(spark):
    rows = [
        view(None, "2017-04-01", duration=600),
        view("u1", "2017-04-01", duration=60),
    ]
    kpis_df = audience_kpis(make_views_df(spark, rows))
    columns = ("started_views", "viewers", "minutes_per_user", "user_minutes")
    assert collect_sorted_rows(kpis_df, *columns) == [(2, 1, 11.0, 1.0)]


def test_preaggregation_preserves_metrics(week):
    aggregated_df = sum_additive_counts(week, ["day", "hour", "user_id", "category"])
    for operator in (
        audience_kpis,
        time_profile,
        users_by_completions,
        users_by_viewtime,
    ):
        assert collect_sorted_rows(operator(aggregated_df)) == collect_sorted_rows(
            operator(week)
        )


def test_time_profile(week):
    profile = time_profile(week).first()
    views_by_hour = {
        hour: count for hour, count in enumerate(profile.hour_of_day) if count
    }
    assert views_by_hour == {0: 2, 1: 1, 12: 1, 21: 1, 22: 1, 23: 2}
    assert profile.day_of_week == [0, 3, 1, 2, 0, 0, 2]


def test_null_action_type_ranks_last_among_ties(week):
    assert collect_sorted_rows(
        rankings.views_by_action(week), "rank", "action_type", "share"
    ) == [
        (1, "live", 0.5),
        (2, "svod", 0.25),
        (3, "tvod", 0.125),
        (4, None, 0.125),
    ]


def test_viewer_bands(week):
    assert collect_sorted_rows(users_by_completions(week)) == [(1, "5", 3)]
    assert collect_sorted_rows(users_by_viewtime(week)) == [
        (1, "1 h", 2),
        (2, "2 h", 1),
    ]


def test_rankings_by_every_metric(week):
    ranked_df = rank_tags(week, ["category"], min_finished=0)
    assert_same_rows(
        collect_sorted_rows(ranked_df, "metric", "rank", "tag_value", "value"),
        [
            ("views", 1, "drama", 5.0),
            ("views", 2, "kids", 2.0),
            ("minutes", 1, "drama", 588.0),
            ("minutes", 2, "kids", 26.0),
            ("completion", 1, "kids", 1.0),
            ("completion", 2, "drama", 0.6),
            ("user_minutes", 1, "drama", 35_281 / 120),
            ("user_minutes", 2, "kids", 1619 / 60),
        ],
    )


def test_completion_ranking_requires_more_than_min_finished_views(week):
    ranked_df = rank_tags(week, ["category"], ["completion"], min_finished=1)
    assert collect_sorted_rows(ranked_df, "tag_value") == [("drama",)]


@pytest.mark.parametrize(
    ("whole", "share"), [("all", 5 / 8), ("tagged", 5 / 7), ("top", 1)]
)
def test_share_uses_selected_denominator(week, whole, share):
    ranked_df = rank_tags(week, ["category"], ["views"], limit=1, share_of=whole)
    assert collect_sorted_rows(ranked_df, "tag_value", "share") == [
        ("drama", pytest.approx(share))
    ]


def test_share_is_computed_for_null_group_key(week):
    ranked_df = rank_tags(week, ["title"], ["views"], by=["channel_id"], share_of="all")
    assert collect_sorted_rows(
        ranked_df.filter("channel_id IS NULL"), "tag_value", "share"
    ) == [("Gamma", 1.0)]


def test_array_tag_counts_once_per_distinct_element(week):
    genres = array("category", "category", lit("any"))
    ranked_df = rank_tags(week, {"genres": genres}, ["views"], share_of="all")
    assert collect_sorted_rows(ranked_df, "rank", "tag_value", "share") == [
        (1, "any", 1.0),
        (2, "drama", 0.625),
        (3, "kids", 0.25),
    ]
    assert (
        filters.in_segment(
            week.withColumn("genres", genres), "genres", ["kids"]
        ).count()
        == 2
    )


def test_unknown_columns_and_metrics_raise_schema_error(week):
    with pytest.raises(SchemaError, match="colour"):
        rank_tags(week, ["colour"])
    with pytest.raises(SchemaError, match="applause"):
        rank_tags(week, ["title"], ["applause"])
    with pytest.raises(SchemaError, match="colour"):
        filters.matching(week, "true", ["title", "colour"])


def test_program_rankings(week):
    late_night_df = rankings.late_night_programs(week)
    assert collect_sorted_rows(
        late_night_df, "rank", "title", "channel_id", "views"
    ) == [
        (1, "Alpha", "ch1", 3),
        (2, "Beta", "ch2", 1),
    ]
    top_by_minutes_df = rankings.top_programs_by_minutes(week, limit=2)
    assert collect_sorted_rows(top_by_minutes_df, "rank", "channel_id", "minutes") == [
        (1, "ch1", 528),
        (2, "ch2", 60),
    ]
    tied_for_third_df = rankings.top_programs_by_views(week, limit=3).filter("rank = 3")
    assert collect_sorted_rows(tied_for_third_df, "title", "channel_id") == [
        ("Alpha", "ch2")
    ]


def test_overview_filter_bounds_are_exclusive(spark):
    rows = [("a", 0.3, 9), ("b", 0.2, 9), ("c", 0.1, 9), ("d", 0.2, 5), ("e", 0.15, 6)]
    overview_df = make_df(
        spark, "title string, completion_ratio double, lifetime_views bigint", rows
    )
    filtered_df = rankings.filter_and_rank_entities(
        overview_df, "title", OverviewFilter(0.1, 0.3, views_above=5)
    )
    assert collect_sorted_rows(filtered_df, "rank", "title") == [(1, "e"), (2, "b")]


def test_single_anchor_churn_matches_daily_churn(views):
    anchor_df = hibernation(views, Period.week(ANCHOR), Period.previous_week(ANCHOR))
    assert collect_sorted_rows(anchor_df) == [(2, 1, 0.5)]
    daily_df = daily_audience(views, Period.day(ANCHOR))
    assert collect_sorted_rows(
        daily_df, "previous_users", "lapsed_users", "hibernation"
    ) == [(2, 1, 0.5)]
    assert collect_sorted_rows(
        daily_df, "daily_active_users", "weekly_active_users"
    ) == [(2, 3)]


def test_segment_churn_with_weeks_spanning_multiple_bitmasks(spark):
    weeks = Weeks(date(2016, 1, 1), date(2018, 12, 31))
    end_dates = sorted(weeks.ends.days)
    device_by_week = {62: "Box", 63: "Box", 124: "Box", 125: "Box", 126: "Phone"}
    rows = [
        view("u1", str(end_dates[week]), device=device)
        for week, device in device_by_week.items()
    ]
    churn_df = segment_churn(make_views_df(spark, rows), ["device"], weeks)
    assert collect_sorted_rows(
        churn_df, "week_end", "segment", "lapsed", "left_service"
    ) == [
        (end_dates[63], "Box", 0, 0),
        (end_dates[64], "Box", 1, 1),
        (end_dates[125], "Box", 0, 0),
        (end_dates[126], "Box", 1, 0),
        (end_dates[127], "Phone", 1, 1),
    ]


def test_subscriber_growth(users):
    assert collect_sorted_rows(subscriber_growth(users, Period.day(ANCHOR))) == [
        (ANCHOR, 2, 4)
    ]


def test_tier_mix_counts_subscribers_only(spark, week, users):
    non_subscriber_df = make_views_df(
        spark, [view("u9", "2017-03-10", action_type="svod")]
    )
    svod_df = filters.in_segment(week.union(non_subscriber_df), "action_type", ["svod"])
    assert collect_sorted_rows(
        tier_mix(svod_df, users), "tier", "audience_share", "others_share"
    ) == [
        ("T1", 0.0, 0.75),
        ("T2", 1.0, 0.0),
        ("T3", 0.0, 0.25),
    ]


def test_packages(week, codes):
    packages_df = classify_packages(codes)
    assert collect_sorted_rows(packages_df, "user_id", "tier", "addon") == [
        ("u1", "T3", "SPORT & FILM"),
        ("u2", "T2", "None"),
        ("u4", "T1", "FILM"),
    ]
    minutes = dict(
        collect_sorted_rows(
            minutes_per_package(week, packages_df), "package", "minutes_per_user"
        )
    )
    by_tier = {"T1": 10 / 60, "T2": 5219 / 60, "T3": 31_681 / 60}
    by_addon = {"None": 5229 / 120, "SPORT": 0, "FILM": 0, "SPORT & FILM": 31_681 / 60}
    assert minutes == pytest.approx(by_tier | by_addon)


def test_package_rules_are_configurable(codes):
    rules = PackageRules(tiers=("BASE", "T2"), addons=(Addon("SPORT"),))
    assert collect_sorted_rows(
        classify_packages(codes, rules), "user_id", "tier", "addon"
    ) == [
        ("u1", "T2", "SPORT"),
        ("u2", "T2", "SPORT"),
        ("u4", "BASE", "None"),
    ]


def test_row_filters(spark, views):
    assert filters.filter_completed_views(views).count() == 6
    assert filters.filter_completed_views(views, share=0.4).count() == 8
    assert filters.filter_not_null(views, ["title", "runtime"]).count() == 9
    assert (
        filters.filter_by_values(views, {"title": "Alpha", "channel_id": "ch2"}).count()
        == 1
    )
    assert filters.matching(views, "duration < 100", ["user_id"]).count() == 2
    assert filters.between(views, "first_event", end=date(2017, 3, 8)).count() == 2
    assert (
        filters.between(views, "first_event", datetime(2017, 3, 14, 23, 45)).count()
        == 2
    )
    cohort_df = make_df(spark, "user_id string", [("u3",), ("u3",), (None,)])
    assert filters.filter_by_users(views, cohort_df).count() == 2
