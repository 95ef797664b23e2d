"""Test jobs with non-default arguments and extreme values."""

from datetime import date, datetime

from tests.building import make_df, number_lines, view, write_inputs
from tests.comparing import collect_sorted_rows
from viewtally.cli import parse_rules
from viewtally.plans import (
    affinity,
    extracts,
    journeys,
    loads,
    subscriptions,
    summaries,
    viewers,
)


def test_jobs_apply_custom_package_rules(spark, tmp_path):
    rules = parse_rules("small,large=_L;KIDS!KIDS_TRIAL")
    data_dir = write_inputs(
        tmp_path,
        interactions=[view(user, "2017-05-01", duration=60) for user in ("u1", "u3")],
        package_lines=number_lines(["u1;TV_L", "u1;KIDS", "u2;KIDS_TRIAL"]),
        subscribers=[
            {"user_id": user, "basic_package": "small"} for user in ("u1", "u2")
        ],
    )
    packages_df = loads.load_package_file(spark, data_dir, rules=rules)
    assert collect_sorted_rows(packages_df) == [
        ("u1", "large", "KIDS", 2),
        ("u2", "small", "None", 1),
    ]
    enriched_df = extracts.views_with_packages(spark, data_dir, rules=rules)
    assert collect_sorted_rows(enriched_df, "tier", "addon") == [
        ("large", "KIDS"),
        ("small", "None"),
    ]
    package_rows = collect_sorted_rows(
        subscriptions.minutes_by_package(spark, data_dir, rules=rules), "package"
    )
    assert package_rows == [("KIDS",), ("None",), ("large",), ("small",)]
    mismatches_df = subscriptions.package_reconciliation(spark, data_dir, rules=rules)
    assert collect_sorted_rows(mismatches_df) == [
        ("u1", "tier_and_addons", "large", "small", ["KIDS"], [])
    ]


def test_lead_in_and_lead_out_with_custom_cohorts(spark, tmp_path):
    rows = [
        view(user, "2017-08-28", title="A", duration=2000) for user in ["u1", "u2"] * 4
    ]
    data_dir = write_inputs(
        tmp_path, interactions=rows, tracked_titles=[{"title": "A"}]
    )
    users_df = make_df(
        spark, "cohort string, user_id string", [("x", "u1"), ("x", "u1"), ("y", "u9")]
    )
    for job in (affinity.audience_lead_in, affinity.audience_lead_out):
        assert collect_sorted_rows(job(spark, data_dir, users=users_df)) == [
            ("A", 2, 1, 0.5)
        ]
    lead_in_out_df = affinity.cohort_lead_in_out(spark, data_dir, cohorts=users_df)
    assert (
        collect_sorted_rows(lead_in_out_df, "cohort", "overlap_share")
        == [("x", 0.5)] * 2 + [("y", 0)] * 2
    )


def test_session_end_is_capped_at_max_date_for_corrupt_durations(spark, tmp_path):
    rows = [view(user, "2017-05-01", duration=2**62) for user in ("u1", "u2", "u2")]
    sessions_df = journeys.viewing_sessions(
        spark, write_inputs(tmp_path, interactions=rows)
    )
    max_end = datetime(9999, 12, 31)
    assert collect_sorted_rows(sessions_df, "session_end", "watched_seconds") == [
        (max_end, 2**62),
        (max_end, 2**63 - 1),
    ]


def test_partial_week_is_averaged_over_days_in_span(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, interactions=[view("u1", "2017-09-03", duration=5 * 3600)]
    )
    bands_df = summaries.viewing_time_bands(spark, data_dir)
    assert collect_sorted_rows(bands_df) == [(date(2017, 9, 8), 1, "2 h", 1)]


def test_device_overlap_spans_hours_and_excludes_adjacent_views(spark, tmp_path):
    rows = [
        view("u1", "2017-09-06 21:30", device="TV", duration=2**62),
        view("u1", "2017-09-06 21:40", device="TV", duration=60),
        view("u1", "2017-09-06 21:59:59.5", device="Phone", duration=3601),
        view("u2", "2017-05-01 20:00", device="TV", duration=60),
        view("u2", "2017-05-01 20:01", device="Phone", duration=60),
    ]
    accounts_df = viewers.shared_accounts(
        spark, write_inputs(tmp_path, interactions=rows)
    )
    assert collect_sorted_rows(accounts_df) == [
        ("u1", 2, datetime(2017, 9, 6, 21, 59, 59, 500_000), 9000, 3601)
    ]
