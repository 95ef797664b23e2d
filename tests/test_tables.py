from datetime import date
from pathlib import Path

import pytest

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from viewtally.periods import DaySet, Period
from viewtally.plans.serving import Lookup
from viewtally.sources.tables import StoredTable, TableSpec

APRIL_1 = date(2017, 4, 1)
APRIL_2 = date(2017, 4, 2)
MAY_1 = date(2017, 5, 1)
STORED_ROWS = [
    (APRIL_1, "a", 1),
    (APRIL_1, None, 1),
    (APRIL_2, "a", 1),
    (MAY_1, "a", 1),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day date, name string, n int", list(values))


@pytest.fixture
def table(spark, out_dir, rows):
    spec = TableSpec("counts", key=["day", "name"], dated_by="day")
    return spec.at(spark, out_dir).upsert(rows(*STORED_ROWS))


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(table, rows):
    may_files = table.read(Period(MAY_1)).inputFiles()
    table.upsert(rows((APRIL_1, None, 2), (APRIL_1, "b", 2)))
    assert collect_sorted_rows(table.read()) == [
        (APRIL_1, "a", 1),
        (APRIL_1, "b", 2),
        (APRIL_1, None, 2),
        *STORED_ROWS[2:],
    ]
    assert table.read(Period(MAY_1)).inputFiles() == may_files


def test_insert_new_keeps_existing_rows_and_is_idempotent(table, rows):
    incoming_df = rows((APRIL_1, None, 2), (MAY_1, "b", 2))
    assert collect_sorted_rows(table.insert_new(incoming_df).read()) == [
        *STORED_ROWS,
        (MAY_1, "b", 2),
    ]
    assert table.insert_new(incoming_df).version() == 2


def test_replace_drops_stale_keys_and_preserves_other_days(table, rows):
    table.replace(DaySet(frozenset({APRIL_1, MAY_1})), rows((APRIL_1, "c", 2)))
    assert collect_sorted_rows(table.read()) == [(APRIL_1, "c", 2), (APRIL_2, "a", 1)]


def test_replayed_batch_is_skipped(table, rows):
    for _ in range(2):
        table.append(rows((MAY_1, "b", 2)), batch=0)
    table.replace(Period(), rows(), batch=0)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (MAY_1, "b", 2)]


def test_interrupted_write_is_not_visible_to_readers(table, rows, stop_at):
    stop_at("counts")
    with pytest.raises(InterruptedError):
        table.upsert(rows((APRIL_1, "a", 2)))
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    assert collect_sorted_rows(table.upsert(rows((APRIL_1, "a", 2))).read()) == [
        (APRIL_1, "a", 2),
        *STORED_ROWS[1:],
    ]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    assert table.overwrite(rows()).read().count() == 0
    assert collect_sorted_rows(snapshot_df) == STORED_ROWS


def test_unused_folders_lists_only_unreferenced_folders(table, rows):
    assert table.unused_folders() == []
    old_april_folder = Path(table.read(Period(end=MAY_1)).inputFiles()[0]).parent
    (unused_folder,) = table.upsert(rows((APRIL_1, "a", 2))).unused_folders()
    assert Path(unused_folder).parts[-2:] == old_april_folder.parts[-2:]


@pytest.mark.parametrize(("grain", "files"), [("day", 2), ("week", 1), ("month", 1)])
def test_read_prunes_partitions_by_period(spark, out_dir, rows, grain, files):
    table = TableSpec("counts", dated_by="day", grain=grain).at(spark, out_dir)
    april_df = table.append(rows(*STORED_ROWS)).read(Period(end=MAY_1))
    assert (april_df.count(), len(april_df.inputFiles())) == (3, files)
    empty_df = table.read(Period(date(2018, 1, 1)))
    assert (empty_df.count(), empty_df.dtypes) == (0, april_df.dtypes)


def test_table_can_be_opened_by_path(spark, table):
    assert StoredTable.open(spark, table.path).read(Period(MAY_1)).count() == 1
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, f"{table.path}-other")


def test_upsert_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="holds"):
        table.upsert(rows(*STORED_ROWS).drop("n"))


def test_lookups_combine_filters(table):
    april = Period(end=MAY_1)
    assert collect_sorted_rows(Lookup(days=april, fields=["name"]).rows(table)) == [
        STORED_ROWS[0],
        STORED_ROWS[2],
    ]
    assert collect_sorted_rows(
        Lookup({"name": None}, days=april, time_column="day").count(table)
    ) == [(1,)]
    assert collect_sorted_rows(Lookup(predicate="n > 1").count(table)) == [(0,)]


def test_patches_write_only_deltas_and_compact_without_rewriting_base(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("viewtally.sources.tables.MAX_FOLDERS", 2)
    patched_table = TableSpec("patched", ["id"]).at(spark, out_dir)
    base_df = spark.range(5000)
    base_df = base_df.selectExpr("id", "hash(id) AS n")
    base_files = set(
        patched_table.patch(base_df.limit(0), base_df, batch=0).read().inputFiles()
    )
    for batch_id in (1, 2, 2, 3):
        updates_df = spark.range(2).selectExpr(
            "id", f"if(id = 0, {batch_id}, hash(id)) AS n"
        )
        patched_table.patch(
            patched_table.matching(spark.range(3), ["id"]), updates_df, batch_id
        )

    stored_df = StoredTable.open(spark, patched_table.path).read()
    assert collect_sorted_rows(stored_df) == [
        (0, 3),
        *collect_sorted_rows(base_df.filter("id NOT IN (0, 2)")),
    ]
    (patch_file,) = set(stored_df.inputFiles()) - base_files
    assert spark.read.parquet(patch_file).count() == 3


def test_streaming_appends_are_compacted_and_keep_duplicates(
    spark, out_dir, rows, monkeypatch
):
    monkeypatch.setattr("viewtally.sources.tables.MAX_FOLDERS", 2)
    ledger = TableSpec("ledger", dated_by="day").at(spark, out_dir)
    for batch_id, day in enumerate([MAY_1, APRIL_1, APRIL_1, APRIL_1]):
        ledger.append(rows((day, "a", 1)), batch_id)
    assert collect_sorted_rows(ledger.read(), "day") == [(APRIL_1,)] * 3 + [(MAY_1,)]
    assert len(ledger.read().inputFiles()) == 2
