import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    read_rows,
)
from viewtally.llm.queries import line_token_counts
from viewtally.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_tokens,
    line_sections,
)


def brute_force(encoder, text, ends, rule):
    """Return (start, end, token count, boundary-crossing token count) for each section.

    ``ends`` holds the exclusive end offset of each section.
    """
    spans = list(zip([0, *ends], ends))
    section_by_char = [
        n for n, (start, end) in enumerate(spans) for _ in range(start, end)
    ]
    char_indices = iter([n for n, c in enumerate(text) for _ in c.encode()])
    token_counts = Counter()
    crossing_counts = Counter()
    for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
        section_ids = [
            section_by_char[n] for n in sorted({next(char_indices) for _ in token})
        ]
        section_by_rule = {
            "first": section_ids[0],
            "last": section_ids[-1],
            "most": max(section_ids, key=section_ids.count),
        }
        token_counts[section_by_rule[rule]] += 1
        crossing_counts[section_by_rule[rule]] += section_ids[0] != section_ids[-1]
    return [
        (*span, token_counts[n], crossing_counts[n]) for n, span in enumerate(spans)
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(spark, vocabulary, library_encoder, rule):
    rng, rows, expected = random.Random(0), [], {}
    for n in range(200):
        text = "".join(
            rng.choices(
                [" information", " the", "é", "😀", "日本", "\n\n", "."], k=n % 25
            )
        )
        ends = [*sorted(rng.choices(range(len(text) + 1), k=n % 9)), len(text)]
        rows.append((n, text, [end - start for start, end in zip([0, *ends], ends)]))
        expected[n] = brute_force(library_encoder, text, ends, rule)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lengths array<int>")
    actual = count_tokens(docs, vocabulary, col("lengths"), rule=rule).collect()
    assert {row.doc_id: row.sections for row in actual} == expected
    assert all(
        row.n_tokens == sum(section.n_tokens for section in row.sections)
        for row in actual
    )


def test_sample_lines_match_brute_force(spark, tables, library_encoder):
    expected = []
    for doc_id, text in read_rows(tables / "sf0.001", "documents", "doc_id", "text"):
        ends = [*(n + 1 for n, c in enumerate(text) if c == "\n"), len(text)]
        lines = brute_force(library_encoder, text, ends, "most")
        total = len(library_encoder.encode_ordinary(text))
        expected += [(doc_id, n, *line, total) for n, line in enumerate(lines)]
    assert row_multiset(
        line_token_counts(spark, str(tables / "sf0.001")).collect()
    ) == row_multiset(expected)


def test_invalid_section_lengths_are_adjusted_to_text(spark, vocabulary):
    cases = [
        (None, [(0, 7)]),
        ([3], [(0, 3), (3, 7)]),
        ([None, -2, 99, 1], [(0, 0), (0, 0), (0, 7), (7, 7)]),
    ]
    rows = [("one two", lengths) for lengths, _ in cases]
    docs = spark.createDataFrame(rows, "text string, lengths array<long>")
    actual = count_tokens(docs, vocabulary, col("lengths")).collect()
    assert [
        (row.lengths, [section[:2] for section in row.sections]) for row in actual
    ] == cases


def test_concatenated_text_tokens_are_attributed_to_fields(spark, vocabulary):
    df = spark.createDataFrame(
        [("The title", None, "body")], "a string, b string, c string"
    )
    for rule, expected in (("most", [3, 0, 1]), ("first", [3, 1, 0])):
        row = count_field_tokens(
            df, vocabulary, list("abc"), separator=" ", rule=rule
        ).first()
        assert [section.n_tokens for section in row.sections] == expected
    with pytest.raises(ValueError):
        count_field_tokens(df, vocabulary, ["a"], rule="nearest")


def test_edge_cases_and_empty_table(spark, vocabulary):
    counts_df = count_tokens(
        documents(spark, edge_case_rows(), clashing=True), vocabulary, line_sections()
    )
    actual = counts_df.select("doc_id", "n_tokens", "sections").collect()
    expected_counts = [
        (n, len(vocabulary.encode([text or ""])[0])) for n, text in edge_case_rows()
    ]
    assert row_multiset(row[:2] for row in actual) == row_multiset(expected_counts)
    assert [row.sections for row in actual if row.doc_id == 9001] == [[(0, 0, 0, 0)]]
    assert_other_columns_unchanged(counts_df, "n_tokens", "sections")
    assert (
        count_tokens(documents(spark, []), vocabulary, line_sections()).collect() == []
    )
