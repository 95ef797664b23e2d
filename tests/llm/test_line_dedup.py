import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    sha256,
)
from viewtally.llm.line_dedup import (
    LineDedupConfig,
    drop_shared_lines,
    build_keep_bitmaps,
)
from viewtally.llm.queries import kept_lines

BANNER = "Subscribe to our newsletter for more stories"


def brute_force(rows, rule=LineDedupConfig()):
    """Return each row's id, original lines and the lines retained after deduplication."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: (max if rule.newest_first else min)(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    return [
        (n, lines, [x for x in lines if canonical_ids.get(normalize(x), n) == n])
        for n, lines in doc_lines
    ]


def test_sample_matches_brute_force(spark, large_dir):
    expected = [
        (doc_id, len(lines), len(lines) - len(retained), sha256("\n".join(retained)))
        for doc_id, lines, retained in brute_force(
            read_rows(large_dir, "documents", "doc_id", "text")
        )
    ]
    assert row_multiset(kept_lines(spark, large_dir).collect()) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("rule", "batch_rows"),
    [(LineDedupConfig(), 7), (LineDedupConfig(10, 2, newest_first=False), 10_000)],
)
def test_deduplicates_across_batches_with_boundary_and_edge_cases(
    spark, set_conf, rule, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    line_pool = [generate_text(8, seed) for seed in range(60)]
    padded_banner = f" {BANNER.upper()}\r"
    rows = [
        (n, "\n".join([*rng.choices(line_pool, k=3), padded_banner, ""]))
        for n in range(90)
    ]
    rows += [
        (100 + n, f"{'é' * 39}\n{'é' * 40}\n{'É' * 40 if n else ''}") for n in range(5)
    ]
    rows += [(110, "\n".join(["y" * 50] * 9))] * 6
    rows += [(120, f"{BANNER}\nown\n{BANNER}"), (None, BANNER), (5, f"{BANNER}\nother")]
    rows += edge_case_rows()
    docs = documents(spark, rows, clashing=True)
    result_df = drop_shared_lines(docs, rule)
    assert result_df.columns == docs.columns
    expected = [
        (doc_id, None if text is None else "\n".join(retained))
        for (doc_id, text), (_, _, retained) in zip(rows, brute_force(rows, rule))
    ]
    assert row_multiset(row[:2] for row in result_df.collect()) == row_multiset(
        expected
    )


def test_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, "\n".join(["a", "b", BANNER, BANNER, BANNER, "c", BANNER, "d"])),
        (2, BANNER),
        (3, BANNER),
    ]
    bitmaps = build_keep_bitmaps(
        documents(spark, rows), LineDedupConfig(min_documents=3)
    ).collect()
    assert {row.key.id: row.keep for row in bitmaps} == {1: [2, 3, 1, 1], 2: [0, 1]}


@pytest.mark.parametrize(
    ("bound", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_bitmaps_are_broadcast_only_within_size_limit(
    spark, set_conf, monkeypatch, bound, join
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("viewtally.llm.line_dedup.MAX_BROADCAST_BYTES", bound)
    result_df = drop_shared_lines(documents(spark, enumerate([BANNER] * 5)))
    assert join in get_physical_plan(result_df)
    assert [row.text for row in sorted(result_df.collect())] == ["", "", "", "", BANNER]


def test_handles_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
