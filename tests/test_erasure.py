"""Tests for the state of stored tables after user data erasure."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_df, view, write_inputs
from tests.comparing import collect_sorted_rows
from viewtally.plans.erasure import STORED_VIEWS, TITLE_DAYS, erase_viewers

REPORT_ROWS = [(date(2017, 5, 1), "A", 1, 1, 0), (date(2017, 5, 2), "A", 1, 0, 0)]


@pytest.fixture
def data_dir(tmp_path):
    rows = [view("kept", "2017-05-01", title="A"), view(None, "2017-05-02", title="A")]
    rows += [
        view("gone", start, title="A") for start in ("2017-05-02", "2017-05-03", None)
    ]
    return write_inputs(
        tmp_path, interactions=rows, subscribers=[{"user_id": "kept"}, {}]
    )


def read_stored_user_ids(out_dir):
    files = Path(out_dir, STORED_VIEWS.name).rglob("*.parquet")
    return {
        user_id
        for file in files
        for user_id in pq.read_table(file)["user_id"].to_pylist()
    }


def test_erasure_purges_rows_from_all_files_and_is_idempotent(spark, data_dir, out_dir):
    for _ in range(2):
        assert (
            collect_sorted_rows(erase_viewers(spark, data_dir, out_dir)) == REPORT_ROWS
        )
        assert read_stored_user_ids(out_dir) == {"kept", None}
        assert [
            spec.at(spark, out_dir).version() for spec in (STORED_VIEWS, TITLE_DAYS)
        ] == [2, 2]


def test_restart_completes_both_tables_and_logs_stale_directories(
    spark, data_dir, out_dir, stop_at, caplog
):
    views_table = STORED_VIEWS.at(spark, out_dir)
    users_df = make_df(spark, "user_id string", [("gone",)] * 2)
    stop_at(STORED_VIEWS.name, skip=1)
    with pytest.raises(InterruptedError):
        erase_viewers(spark, data_dir, out_dir, users=users_df)
    (unaffected_file,) = [
        file for file in views_table.read().inputFiles() if "2017-05-01" in file
    ]

    assert (
        collect_sorted_rows(erase_viewers(spark, data_dir, out_dir, users=users_df))
        == REPORT_ROWS
    )
    assert collect_sorted_rows(views_table.read(), "user_id") == [("kept",), (None,)]
    assert unaffected_file in views_table.read().inputFiles()
    assert views_table.unused_folders()
    assert all(folder in caplog.text for folder in views_table.unused_folders())
