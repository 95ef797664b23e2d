"""Orchestration of a profile's report jobs in dependency order."""

from __future__ import annotations

import hashlib
import inspect
import json
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtally.jobs import Job
from viewtally.operators.packages import PackageRules
from viewtally.periods import Period
from viewtally.plans import (
    daily,
    discovery,
    on_demand,
    overviews,
    plots,
    service,
    weekly,
)
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN, TITLE_PROFILE, Profile
from viewtally.sources.filesystem import Location
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import require_known
from viewtally.workspace import cached, output_folder, run_concurrently

# Each stage depends on tables from earlier stages. Jobs within a stage write to different tables.
STAGES: dict[str, list[list[Job]]] = {
    TITLE_PROFILE.name: [
        [
            weekly.weekly_title_kpis,
            daily.daily_service_kpis,
            daily.daily_title_dashboard,
            daily.daily_tag_kpis,
        ],
        [overviews.title_overview, service.title_service_overview],
        [discovery.title_discovery],
    ],
    CHANNEL_PROFILE.name: [
        [
            weekly.weekly_channel_kpis,
            daily.daily_channel_dashboard,
            on_demand.vod_overview,
        ],
        [
            overviews.channel_overview,
            service.channel_service_overview,
            plots.vod_genre_series,
        ],
        [
            discovery.channel_discovery,
            service.library_overview,
            plots.supplementary_series,
        ],
    ],
}

_PROFILES = {profile.name: profile for profile in (TITLE_PROFILE, CHANNEL_PROFILE)}
_JOB_MARKER_SCHEMA = (
    "profile string, anchor date, stage int, job string, stored_rows bigint"
)


def run_profile_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    profiles: Sequence[str] = tuple(STAGES),
    anchor: date | None = None,
    first_day: date | None = None,
    rules: PackageRules = PackageRules(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Run all report jobs for the given profiles and return a summary row per job.

    Each job writes a completion marker. If the last run was interrupted, a call with the same
    arguments resumes it, running only the jobs without a marker. Any other call runs all jobs and
    picks up late-arriving views, except in weekly channel rows, which are immutable once published.

    If ``anchor`` is set, reports are computed as of that date, so no incomplete week is published.
    Otherwise, each profile's default anchor is used and the whole span is backfilled. ``first_day``
    limits how far back daily and weekly reports are recomputed. Weekly reports go further back if
    an earlier week is missing, because lifetime totals are aggregated from them.
    """
    require_known("profiles", profiles, STAGES)
    out_dir, names = output_folder(spark, out_dir), sorted(set(profiles))
    inputs = Inputs(
        spark, data_dir, span & Period(end=Period.day(anchor).end) if anchor else span
    )
    expected_markers = {
        _job_marker_filename(name, job)
        for name in names
        for jobs in STAGES[name]
        for job in jobs
    }
    run_args = (str(data_dir), names, anchor, first_day, rules, span)
    run_dir = _resolve_run_folder(
        Location(spark, f"{out_dir}/runs"), run_args, expected_markers
    )
    existing_markers = run_dir.names()

    def run_profile(name: str) -> None:
        anchor_date = anchor or _PROFILES[name].anchor
        # Each job receives only the options declared in its signature.
        options = {
            "anchor": anchor_date,
            "first_day": first_day,
            "last_day": anchor,
            "first_week_end": _first_week_to_refresh(
                inputs, out_dir, _PROFILES[name], first_day
            ),
            "refresh": False,
            "rules": rules,
            "span": inputs.span,
        }

        def run_job(stage: int, job: Job) -> None:
            job_params = inspect.signature(job).parameters
            kwargs = {key: value for key, value in options.items() if key in job_params}
            skip_job = "first_week_end" in kwargs and kwargs["first_week_end"] is None
            row_count = (
                0 if skip_job else job(spark, data_dir, out_dir, **kwargs).count()
            )
            marker = {
                "profile": name,
                "anchor": str(anchor_date),
                "stage": stage,
                "job": job.__name__,
            }
            marker_json = json.dumps({**marker, "stored_rows": row_count})
            run_dir.publish_text(_job_marker_filename(name, job), marker_json)

        for stage, jobs in enumerate(STAGES[name], start=1):
            pending_jobs = [
                job
                for job in jobs
                if _job_marker_filename(name, job) not in existing_markers
            ]
            run_concurrently(
                spark, [partial(run_job, stage, job) for job in pending_jobs]
            )

    shared_dfs = daily.shared_daily_metrics(
        inputs, daily.report_days(inputs.span, first_day, anchor)
    )
    with ExitStack() as stack:
        # Cache shared DataFrames so Spark computes each once and reuses it across jobs.
        for df in (*shared_dfs, discovery.all_time_programs(inputs)):
            stack.enter_context(cached(df))
        run_concurrently(spark, [partial(run_profile, name) for name in names])
    return spark.read.schema(_JOB_MARKER_SCHEMA).json(run_dir.path)


def _resolve_run_folder(
    runs_dir: Location, run_args: tuple, expected_markers: set[str]
) -> Location:
    """Return the last run's folder if it is incomplete and its arguments match, else a new one."""
    digest = hashlib.sha256(repr(run_args).encode()).hexdigest()[:16]
    runs = runs_dir.names()
    if (
        runs
        and runs[-1].endswith(digest)
        and expected_markers - set((runs_dir / runs[-1]).names())
    ):
        return runs_dir / runs[-1]
    run_number = int(runs[-1].partition("-")[0]) + 1 if runs else 1
    return runs_dir / f"{run_number:08d}-{digest}"


def _first_week_to_refresh(
    inputs: Inputs, out_dir: str, profile: Profile, first_day: date | None
) -> date | None:
    """Return the end date of the earliest week that is missing or near ``first_day``, if any."""
    if not profile.has_weeks(inputs.span):
        return None
    weeks = profile.weeks(inputs.span, None, None)
    if first_day is None:
        return weeks.first_end
    if profile is TITLE_PROFILE:
        spec = weekly.TITLE_WEEKS
        tracked_df = inputs.table("tracked_titles")
    else:
        spec = weekly.CHANNEL_WEEKS
        tracked_df = inputs.tracked_channels()
    missing_weeks = weekly.find_missing_weeks(
        spec.at(inputs.spark, out_dir), tracked_df, weeks
    )
    recent_week_ends = {
        end for end in weeks.ends.days if end >= Period.week(first_day).start
    }
    return min(missing_weeks.days | recent_week_ends, default=None)


def _job_marker_filename(profile_name: str, job: Job) -> str:
    return f"{profile_name}-{job.__name__}.json"
