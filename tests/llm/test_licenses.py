import re

import pytest

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    read_rows,
)
from viewtally.llm.license_templates import TEMPLATES, Template
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.queries import license_labels

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
GPL_HEADER = next(t.text for t in TEMPLATES if t.label == "gpl-3" and t.key_phrases)


def brute_force(doc_id, text):
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if phrase.startswith(words[start])
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_sample_matches_brute_force(spark, sample_dir):
    labels_df = license_labels(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(labels_df))
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    actual = labels_df.collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(
        brute_force(*row) for row in texts.items()
    )
    for row in actual:
        assert ("gpl-3" in row.labels) == (
            "GNU General Public License" in texts[row.doc_id]
        )
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)


def test_match_positions_in_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "UNDER\nthe-mit_LICENSE; cc by nc cc by nc. Apache License (version 2)"),
        (2, "under the MİT license, under the mit licenseé, apache license version 20"),
        (3, "mit license under the mit"),
        (4, "by nc"),
        (5, "CC BY-NC " * 20_000),
        *edge_case_rows(),
    ]
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    actual = license_labels(spark, str(tmp_path)).collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(
        brute_force(*row) for row in rows
    )


def test_fuzzy_matching_allows_edits_but_requires_key_phrases(spark):
    rows = [
        (n, f"Intro words. {template.text}") for n, template in enumerate(TEMPLATES)
    ]
    rows += [
        (
            100,
            GPL_HEADER.replace("This program", "Foo").replace(
                "modify it", "change the thing"
            ),
        ),
        (101, GPL_HEADER.replace("General Public", "Imaginary")),
        (102, GPL_HEADER.replace("version 3", "version 2")),
        (103, " ".join(reversed(GPL_HEADER.split()))),
    ]
    scanned_df = scan_licenses(documents(spark, rows, clashing=True))
    matches_by_id = dict(scanned_df.select("doc_id", "licenses").collect())
    for n, template in enumerate(TEMPLATES):
        assert matches_by_id[n] == [(2, n, template.label, 1.0)]
    assert [(match.start, match.label) for match in matches_by_id[100]] == [
        (0, "gpl-3")
    ]
    assert 0.7 < matches_by_id[100][0].score < 1
    assert [match.label for match in matches_by_id[102]] == ["gpl-2"]
    assert matches_by_id[101] == matches_by_id[103] == []
    assert_other_columns_unchanged(scanned_df, "n_words", "licenses")


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    docs = documents(spark, [])
    assert scan_licenses(docs).collect() == []
    for template in (Template("x", "single"), Template("x", "two words", ("absent",))):
        with pytest.raises(ValueError):
            scan_licenses(docs, [template])
