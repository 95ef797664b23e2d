"""Credential scanning: detect secrets and their related identifiers and endpoints in documents.

A username, host or random-looking string is weak evidence on its own. Such candidates are reported
only when a match with a complementary role occurs nearby in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.batches import sliced_udf
from viewtally.llm.columns import sanitize_text

# Maps each role to the roles that can corroborate its matches.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

# A scope ends at a blank line, or before a section header or document marker in a config file.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\][ \t\r]*\n|---[ \t\r]*\n)")

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("role", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("linked", pa.bool_()),
        ]
    )
)


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost, non-overlapping matches of a pattern valid in both ``re`` and RE2.

    A match's value is its last capture group, or the full match if there are no groups. Matches
    are dropped if the value is shorter than ``min_chars`` or fails any pattern in ``needs``.
    Matches from a ``weak`` detector require a nearby match with a complementary role.
    """

    kind: str
    role: str
    pattern: str
    min_chars: int = 1
    needs: tuple[str, ...] = ()
    weak: bool = False

    def __post_init__(self) -> None:
        if self.role not in COMPLEMENTARY_ROLES:
            raise ValueError(f"role must be one of {list(COMPLEMENTARY_ROLES)}")

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_chars and all(
                re.search(p, value) for p in self.needs
            ):
                yield match.span()


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_ACCOUNT_PATTERN = "user(?:name)?|login|(?:user|client|app|account|key)_?s?id"

BASE_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_chars=8,
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", r"[0-9a-f]{32,}"),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector("private_key", "secret", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Detector("url_login", "secret", r"://[\w.%+-]{1,64}:[^\s/@]{3,128}@[\w.-]+"),
    Detector(
        "password",
        "secret",
        rf"""(?i)(?:\b|_)(?:password|passwd|pwd|pass|secret|key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        min_chars=4,
        needs=(r"[0-9!#%&*@^]", "[A-Za-z]"),
        weak=True,
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:\b|_)(?:{_ACCOUNT_PATTERN}){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        min_chars=2,
        weak=True,
    ),
    Detector("url", "endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>?]+""", weak=True),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+[.:][\w.:-]*\w)",
        weak=True,
    ),
    Detector(
        "random",
        "secret",
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        needs=("[A-Z]", "[a-z]", "[0-9]"),
        weak=True,
    ),
)


def scan_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    max_distance: int = 200,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``findings`` array to each row, sorted by start offset and then by detector order.

    A finding has a ``kind``, a ``role``, and the ``start`` and exclusive ``end`` of the full match
    in code points. It is ``linked`` if a match with a complementary role occurs before or after it
    in the same scope, within ``max_distance`` code points. A weak candidate is reported only if it
    is linked and does not overlap a match from an earlier detector with the same role.

    Null or empty text has no findings. Rows are scanned independently, without a shuffle, so ids,
    duplicates and other columns do not affect the result.
    """

    def find_credentials(texts: pa.Array) -> pa.Array:
        # Prefilter with RE2, which rules out most (text, detector) pairs at a fraction of the cost.
        hits = np.column_stack(
            [pc.match_substring_regex(texts, d.pattern) for d in detectors]
        )
        findings = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits.any(axis=1)):
            matched_detectors = [
                detector for detector, hit in zip(detectors, hits[row]) if hit
            ]
            findings[row] = _scan_text(
                texts[row].as_py(), matched_detectors, max_distance
            )
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.withColumn(
        "findings",
        sliced_udf(find_credentials, _FINDINGS_TYPE)(sanitize_text(text_col)),
    )


class _Intervals:
    """Match spans for one role, sorted so overlaps can be counted by binary search."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._ends: list[int] = []

    def add(self, spans: Sequence[tuple[int, int]]) -> None:
        self._starts = sorted([*self._starts, *(start for start, _ in spans)])
        self._ends = sorted([*self._ends, *(end for _, end in spans)])

    def overlapping(self, start: int, end: int) -> int:
        return bisect_left(self._starts, end) - bisect_right(self._ends, start)


def _scan_text(
    text: str, detectors: Sequence[Detector], max_distance: int
) -> list[tuple]:
    spans_by_role = {role: _Intervals() for role in COMPLEMENTARY_ROLES}
    candidates = []
    for detector in detectors:
        role_spans = spans_by_role[detector.role]
        spans = [
            s
            for s in detector.spans(text)
            if not (detector.weak and role_spans.overlapping(*s))
        ]
        role_spans.add(spans)
        candidates += [(detector, *span) for span in spans]

    scope_offsets = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]
    findings = []
    for detector, start, end in sorted(candidates, key=lambda candidate: candidate[1]):
        scope_idx = bisect_right(scope_offsets, start)
        window = max(start - max_distance - 1, scope_offsets[scope_idx - 1]), min(
            end + max_distance + 1, scope_offsets[scope_idx]
        )
        is_linked = any(
            spans_by_role[role].overlapping(*window)
            > spans_by_role[role].overlapping(start, end)
            for role in COMPLEMENTARY_ROLES[detector.role]
        )
        if is_linked or not detector.weak:
            findings.append((detector.kind, detector.role, start, end, is_linked))
    return findings
