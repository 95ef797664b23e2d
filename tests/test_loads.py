from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count

from tests.building import (
    make_arrow_table,
    append_interactions_file,
    make_df,
    number_lines,
    view,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from viewtally.jobs import load_reference_sql
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.plans import loads
from viewtally.sources.archive import ViewArchive
from viewtally.sources.documents import DocumentKeyError
from viewtally.sources.exports import (
    import_exports,
    read_subscriber_export,
    read_view_exports,
)
from viewtally.sources.filesystem import Location
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import VIEW, SchemaError
from viewtally.streaming.kpis import stream_tier_viewing


def test_views_are_filtered_to_reporting_span(spark, tmp_path):
    start_times = [
        "2017-03-31 23:59:59",
        "2017-04-01",
        "2017-09-06 23:59:59",
        "2017-09-07",
        None,
    ]
    rows = [view(f"u{i}", start) for i, start in enumerate(start_times)]
    inputs = Inputs(spark, write_inputs(tmp_path, interactions=rows))
    assert collect_sorted_rows(inputs.views(), "user_id") == [("u1",), ("u2",)]
    assert collect_sorted_rows(inputs.views(include_start=False), "user_id") == [
        ("u2",)
    ]
    out_of_range_df = inputs.views(Period.day(date(2017, 1, 1)))
    assert (out_of_range_df.count(), out_of_range_df.dtypes) == (
        0,
        inputs.views().dtypes,
    )


def test_rejects_unbounded_span(spark, empty_dir):
    with pytest.raises(ValueError, match="span"):
        Inputs(spark, empty_dir, Period(date(2017, 4, 1)))


def test_archive_load_is_lossless_and_idempotent(spark, messy_dir, out_dir):
    for _ in range(2):
        loads.load_monthly_interactions(spark, messy_dir, out_dir)
    archive = ViewArchive(spark, out_dir)
    archived_df = archive.read().union(archive.quarantine.read().drop("status"))
    assert_same_rows(
        archived_df.collect(), Inputs(spark, messy_dir).table("interactions").collect()
    )

    week_df = archive.read(Period.week(date(2017, 7, 2)), ["first_event"])
    months = {path.split("period=")[1][:7] for path in week_df.inputFiles()}
    assert months == {"2017-06", "2017-07"}
    assert {start.date() for (start,) in week_df.collect()} == set(
        Period.week(date(2017, 7, 2))
    )
    out_of_range_df = archive.read(Period.day(date(2017, 1, 1)))
    assert (out_of_range_df.count(), out_of_range_df.dtypes) == (0, archived_df.dtypes)


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.drop_columns("city"),
        lambda table: table.append_column("extra", table["city"]),
        lambda table: table.drop_columns("runtime").append_column(
            "runtime", table["city"]
        ),
    ],
    ids=["missing", "extra", "retyped"],
)
def test_rejects_input_with_schema_mismatch(spark, tmp_path, change):
    table = make_arrow_table("interactions", [view("u1", "2017-04-01")])
    pq.write_table(change(table), tmp_path / "interactions.parquet")
    with pytest.raises(SchemaError):
        loads.load_monthly_interactions(spark, str(tmp_path))


def test_rejected_rows_are_quarantined(spark, tmp_path, out_dir):
    data_dir = write_inputs(
        tmp_path,
        subscribers=[{"basic_package": "T1"}, {"user_id": "u1"}],
        package_lines=number_lines(["u1;TV_T2\r", "", "u1;a;b"]),
        channel_lines=number_lines(["1;One;key;ch1", "# note", "1;One HD;key;ch1 \r"]),
    )

    def read_quarantine(table, *columns):
        return collect_sorted_rows(
            loads.quarantine_table(table).at(spark, out_dir).read(), *columns
        )

    assert loads.load_subscribers(spark, data_dir, out_dir).count() == 1
    assert read_quarantine(loads.USERS, "basic_package") == [("T1",)]
    assert collect_sorted_rows(loads.load_package_file(spark, data_dir, out_dir)) == [
        ("u1", "T2", "None", 1)
    ]
    assert read_quarantine(loads.USER_PACKAGES) == [("",), ("u1;a;b",)]
    assert collect_sorted_rows(loads.load_channel_file(spark, data_dir, out_dir)) == [
        ("ch1", "One HD", 2)
    ]
    assert read_quarantine(loads.CHANNELS) == [(20, "# note")]


def test_loads_billing_file_from_text_path(spark, tmp_path, empty_dir):
    (tmp_path / "billing.txt").write_bytes(b"u1;TV_T3\r\nu1;FILM\n;")
    stored_df = loads.load_package_file(
        spark, empty_dir, text_path=str(tmp_path / "billing.txt")
    )
    assert collect_sorted_rows(stored_df) == [
        ("", "T1", "None", 1),
        ("u1", "T3", "FILM", 2),
    ]


def test_catalog_documents_round_trip_unchanged(spark, messy_dir, out_dir):
    loads.load_catalog_exports(spark, messy_dir, out_dir)
    for table in (loads.ASSETS, loads.GUIDE):
        source_df = Inputs(spark, messy_dir).table(table.name)
        assert_same_rows(table.at(spark, out_dir).read().collect(), source_df.collect())


@pytest.mark.parametrize(
    "lines", ['{"inventory_id": "a"}\n' * 2, '{"title": "No key"}\n']
)
def test_rejects_documents_with_duplicate_or_missing_keys(
    spark, tmp_path, empty_dir, out_dir, lines
):
    (tmp_path / "asset_metadata").write_text(lines)
    (tmp_path / "guide_entries").write_text('{"entry_id": "e1"}\n')
    with pytest.raises(DocumentKeyError):
        loads.load_catalog_exports(spark, empty_dir, out_dir, export_dir=str(tmp_path))
    assert not loads.ASSETS.at(spark, out_dir).exists()


def test_camel_case_view_exports_are_conformed(spark, tmp_path):
    start = datetime(2017, 4, 3, 19, 33)
    paths = [str(tmp_path / month) for month in ("04", "05")]
    base_schema = "userID bigint, inventoryID string, firstEvent timestamp_ntz"
    array_category_df = make_df(
        spark,
        f"{base_schema}, category array<string>",
        [(7, "a", start, ["news", "arts"])],
    )
    array_category_df.write.parquet(paths[0])
    make_df(
        spark, f"actionType string, {base_schema}", [("vod", 8, "b", start)]
    ).write.parquet(paths[1])
    views_df = read_view_exports(spark, paths)
    assert views_df.schema.simpleString() == VIEW.simpleString()
    assert collect_sorted_rows(
        views_df, "user_id", "first_event", "category", "action_type"
    ) == [
        ("7", start, "[news, arts]", None),
        ("8", start, None, "vod"),
    ]


def test_subscriber_export_accepts_array_of_tiers(spark, tmp_path):
    schema = (
        "userID string, basicPackage array<string>, additionalPackages array<string>"
    )
    rows = [("u1", ["T1", "T3"], ["SPORT"]), ("u1", ["T2"], ["FILM"]), ("u2", [], None)]
    make_df(spark, schema, rows).write.parquet(str(tmp_path / "users"))
    users_df = conform_subscribers(
        read_subscriber_export(spark, str(tmp_path / "users"))
    )
    assert collect_sorted_rows(users_df, "user_id", "tier", "addons") == [
        ("u1", "T3", ["FILM", "SPORT"]),
        ("u2", None, []),
    ]


def test_imported_exports_feed_loads_and_streams(spark, tmp_path):
    views_path = str(tmp_path / "views")
    users_path = str(tmp_path / "users")
    rows = [("u1", "a", datetime(2017, 4, day), 60) for day in (3, 4)] + [
        ("u1", "a", None, 60)
    ]
    schema = "userID string, inventoryID string, firstEvent timestamp_ntz, duration int"
    make_df(spark, schema, rows).write.parquet(views_path)
    make_df(spark, "userID string, basicPackage string", [("u1", "T2")]).write.parquet(
        users_path
    )
    data_dir = str(tmp_path / "inputs")
    import_exports(spark, data_dir, view_paths=[views_path], subscriber_path=users_path)
    assert import_exports(spark, data_dir, view_paths=[views_path]).count() == 3

    summary_df = loads.load_monthly_interactions(spark, data_dir)
    assert collect_sorted_rows(summary_df) == [
        ("no_time", "none", 1, 1, 60),
        ("ok", "2017-04", 2, 1, 120),
    ]
    expected_by_tier = [(date(2017, 4, day), "T2", 1, 60) for day in (3, 4)]
    assert collect_sorted_rows(stream_tier_viewing(spark, data_dir)) == expected_by_tier


@pytest.mark.parametrize("job", [loads.load_monthly_interactions, loads.load_delivery])
@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_load_fails_if_any_file_has_invalid_schema(spark, tmp_path, job, fault):
    rows = [view("u1", "2017-05-01")]
    append_interactions_file(tmp_path, rows)
    invalid_table = make_arrow_table("interactions", rows).drop_columns("duration")
    if fault == "mistyped":
        invalid_table = invalid_table.append_column("duration", [["60"]])
    pq.write_table(invalid_table, tmp_path / "interactions.parquet" / "faulty.parquet")
    with pytest.raises(SchemaError):
        job(spark, write_inputs(tmp_path))


def test_deliveries_are_loaded_exactly_once_for_reports_and_streams(
    spark, tmp_path, out_dir, monkeypatch
):
    def write_delivery(name, *start_times):
        return write_inputs(
            tmp_path / name, interactions=[view("u1", start) for start in start_times]
        )

    def run_stream():
        data_dir = write_inputs(Path(out_dir))
        return collect_sorted_rows(
            stream_tier_viewing(spark, data_dir, str(tmp_path / "live")),
            "started_views",
        )

    def fail_on_last_partition(source, target, original_rename=Location.rename):
        if "2017-06-01" in target.path:
            raise InterruptedError("stopped by the test")
        original_rename(source, target)

    initial_files = loads.load_delivery(
        spark, write_delivery("a", "2017-05-01", None), out_dir
    ).inputFiles()
    assert run_stream() == [(1,)]
    second_delivery_dir = write_delivery("b", "2017-05-01", "2017-06-01")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", fail_on_last_partition)
        loads.load_delivery(spark, second_delivery_dir, out_dir)
    for _ in range(2):
        loaded_df = loads.load_delivery(spark, second_delivery_dir, out_dir)
        assert loaded_df.count() == 4 and set(initial_files) < set(
            loaded_df.inputFiles()
        )
    assert run_stream() == [(1,), (2,)]

    for file in Path(out_dir).glob(
        "interactions.parquet/event_date=2017-05-01/*.parquet"
    ):
        file.write_text("Spoilt by the test, so that opening this day would fail.")
    week_df = Inputs(spark, out_dir).views(Period.week(date(2017, 6, 2)))
    assert week_df.select(count("user_id")).first() == (1,)
    with pytest.raises(ValueError, match="other rows"):
        loads.load_delivery(spark, write_delivery("b", "2017-05-01"), out_dir)


def test_loads_channel_file_from_text_path(spark, tmp_path, empty_dir, out_dir):
    path = tmp_path / "channels.txt"
    path.write_bytes(b"1;Old;k;c1\r\nshort\n2;New;k;c1\n")
    stored_df = loads.load_channel_file(spark, empty_dir, out_dir, text_path=str(path))
    assert collect_sorted_rows(stored_df) == [("c1", "New", 2)]
    assert collect_sorted_rows(
        loads.quarantine_table(loads.CHANNELS).at(spark, out_dir).read()
    ) == [(2, "short")]


def test_monthly_partitions_use_concurrent_writers_and_caller_config(
    spark, messy_dir, out_dir, set_conf, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path, partitionBy):
        if partitionBy:
            writer_limits.append(int(writer._spark.conf.get(conf_key)))
        original_write(writer, path, partitionBy=partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    set_conf("spark.sql.parquet.compression.codec", "gzip")
    archive = ViewArchive(spark, out_dir).load(
        Inputs(spark, messy_dir).table("interactions")
    )
    files = archive.read().inputFiles()
    assert min(writer_limits) >= len(files) > 1
    assert all(file.endswith(".gz.parquet") for file in files)
    assert spark.conf.get(conf_key) == "0"


def test_load_preserves_rows_when_partitions_exceed_max_open_files(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr("viewtally.sources.tables.MAX_OPEN_FILES", 2)
    job = loads.load_monthly_interactions
    assert (
        assert_matches_sql(job(spark, messy_dir), load_reference_sql(job), messy_dir)
        > 0
    )
