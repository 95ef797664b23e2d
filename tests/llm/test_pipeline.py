import corpus_pipeline
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from viewtally.workspace import materialize

BANNER = "Subscribe to our newsletter for more stories"


def split_into_short_lines(tokens):
    """Join words into three-word lines, which are too short for line deduplication."""
    return "\n".join(
        " ".join(tokens[start : start + 3]) for start in range(0, len(tokens), 3)
    )


def test_each_stage_transforms_previous_stage_output(spark, library_encoder):
    clean_rows = [
        (n, f"{generate_text(70, n)}\n{BANNER}", "en", f"site{n % 3}", 0)
        for n in range(60)
    ]
    base_words = words(150, 100)
    duplicate_rows = [
        (100, split_into_short_lines(base_words)),
        (101, split_into_short_lines(base_words)),
        (102, split_into_short_lines(base_words[:-3])),
    ]
    duplicate_rows += [(110 + n, generate_text(70, 110)) for n in range(5)]
    # Synthetic low-quality documents.
    low_quality_rows = [(200, "buy now " * 50), (201, generate_text(60, 201).upper())]
    docs = documents(
        spark,
        [*clean_rows, *duplicate_rows, *low_quality_rows, *edge_case_rows()],
        clashing=True,
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    retained_ids = [*range(60), 100, 114, 9005, None, 9008, 9008]
    duplicate_ids = [101, 102, 9008]
    emptied_ids = [110, 111, 112, 113]
    assert row_multiset(row[:1] for row in filtered) == row_multiset(
        zip(retained_ids + duplicate_ids + emptied_ids)
    )
    assert row_multiset(row[:1] for row in line_deduped) == row_multiset(
        zip(retained_ids + duplicate_ids)
    )
    assert [row.doc_id for row in line_deduped if BANNER in row.text] == [59]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert row_multiset(row[:1] for row in doc_deduped) == row_multiset(
        zip(retained_ids)
    )
    assert mixed and row_multiset(mixed) <= row_multiset(doc_deduped) <= row_multiset(
        line_deduped
    )
    expected = [
        (row.doc_id, *library_encoder.encode_ordinary(row.text)) for row in mixed
    ]
    assert row_multiset(
        (row.doc_id, *row.token_ids) for row in encoded
    ) == row_multiset(expected)
    assert all(row.round_trip for row in encoded)


def test_pipeline_filters_and_tokenizes_sample(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).drop("token_ids").collect()
    assert 250 < len(rows) == len({row.doc_id for row in rows}) < 550
    assert all(row.round_trip and row.n_tokens > 0 for row in rows)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
