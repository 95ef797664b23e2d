"""Tests for credential scanning. All credentials, accounts and hosts are fake."""

import random
import re

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    read_rows,
    sha256,
)
from viewtally.llm.credentials import scan_credentials
from viewtally.llm.queries import secret_spans

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp4Test" * 3

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def base_spans(text):
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(BASE)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_credential_types_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "toKen", "ſecret", "=", ": ", "'"]
    fragments += ["AKIA", "A1B2C3", "0af" * 4, "😀", " "]
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + edge_case_rows()
    rows += [(-n, "".join(rng.choices(fragments, k=60))) for n in range(1, 600)]
    rows += [
        (-900, "token=" + "a" * 7),
        (-901, "token=" + "a" * 8),
        (-902, "é " * 99_999 + FAKE_ACCESS_KEY),
    ]
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    actual = secret_spans(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text in rows:
        spans_csv = ",".join(base_spans(text))
        expected.append(
            (doc_id, *(spans_csv.count(kind) for kind, *_ in BASE), sha256(spans_csv))
        )
    assert row_multiset(row[:5] for row in actual) == row_multiset(expected)
    for row in actual:
        base_matches = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert sha256(",".join(base_matches)) == row.base_sha256


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        f"see {FAKE_SECRET}": [],
        "user = ann, host = db.example.test": [],
        f"{FAKE_SECRET} and {FAKE_SECRET}": [],
        f"https://example.test/{FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [("access", True), ("random", True)],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": [
            ("access", True),
            ("random", True),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET}": [("access", False)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", False)],
        "user = ann\n[other]\npwd = x9y8": [],
        "DB_USER=ann\nDB_PWD=x9y8\nDB_HOST=db.example.test": [
            ("account", True),
            ("password", True),
            ("host", True),
        ],
        f"token: {FAKE_SECRET} for https://example.test": [
            ("assign", True),
            ("url", True),
        ],
        "sql://ann:x9y8@db.example.test/shop": [("url_login", False)],
        "-----BEGIN TEST PRIVATE KEY-----": [("private_key", False)],
        "": [],
        None: [],
    }
    scanned_df = scan_credentials(documents(spark, enumerate(cases), clashing=True))
    actual = scanned_df.select("text", "findings").collect()
    assert {
        text: [(f.kind, f.linked) for f in findings] for text, findings in actual
    } == cases
    assert_other_columns_unchanged(scanned_df, "findings")


def test_handles_many_findings_and_empty_input(spark):
    (row,) = scan_credentials(
        documents(spark, [(1, "user=ann pwd=x9y8 " * 20_000)])
    ).collect()
    assert len(row.findings) == 40_000
    assert scan_credentials(documents(spark, [])).collect() == []
