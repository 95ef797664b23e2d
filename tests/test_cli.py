from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from viewtally.cli import build_parser, main
from viewtally.jobs import all_jobs
from viewtally.operators.loyalty import Loyalty
from viewtally.periods import Period
from viewtally.plans.discovery import title_discovery


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr("viewtally.cli.build_session", lambda master: spark)

    def run_command(*args):
        main(args)
        return capsys.readouterr().out

    return run_command


def test_parses_options_into_job_arguments():
    command_line = "title_discovery in --anchor 2017-06-01 --genres a b --no-refresh --span 2017-05-01.."
    options = build_parser().parse_args(command_line.split())
    assert options.job is title_discovery
    assert (options.genres, options.refresh) == (["a", "b"], False)
    assert (options.anchor, options.span) == (
        date(2017, 6, 1),
        Period(date(2017, 5, 1)),
    )
    assert "popular_views" not in options
    options = build_parser().parse_args(
        ["engaged_audience", "in", "--loyalty", "5,600"]
    )
    assert options.loyalty == Loyalty(views=5, seconds=600)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_job_prints_and_saves_output(spark, run, messy_dir, tmp_path):
    assert "unknown" in run(
        "subscribers_by_tier", messy_dir, "--save", str(tmp_path / "tiers")
    )
    saved_df = spark.read.parquet(str(tmp_path / "tiers"))
    assert collect_sorted_rows(saved_df, "tier") == [
        ("T1",),
        ("T2",),
        ("T3",),
        ("unknown",),
    ]


def test_lookup_queries_stored_table(run, messy_dir, out_dir):
    assert (
        run("load_channel_file", messy_dir, "--out-dir", out_dir, "--show", "0") == ""
    )
    lookup_args = ("lookup", f"{out_dir}/channels", "--where", "channel_id = 'ch4'")
    assert "|ch4|X|" in run(*lookup_args).replace(" ", "")
    assert "|1|" in run(*lookup_args, "--count").replace(" ", "")
