import itertools
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    row_multiset,
    component_ids,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    words,
)
from viewtally.llm import minhash, tiles
from viewtally.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from viewtally.llm.queries import document_duplicates


def brute_force(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingle_sets.append(
            {b" ".join(tokens[start : start + shingle_size]) for start in starts}
        )

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < 80 * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    pairs = itertools.combinations(range(len(rows)), 2)
    ids = [row[0] for row in rows]
    components = component_ids(
        ids, [(a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])]
    )
    return row_multiset(
        (n, len(shingles), component, n == component)
        for n, shingles, component in zip(ids, shingle_sets, components)
    )


def mutate_text(base_words, num_changes, seed):
    mutated = list(base_words)
    rng = random.Random(seed)
    for index in rng.sample(range(len(mutated)), num_changes):
        mutated[index] = f"new{seed}x{index}"
    return " ".join(mutated)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    actual = document_duplicates(spark, sample_dir).collect()
    assert row_multiset(actual) == brute_force(rows, 4)
    assert sum(not row.kept for row in actual) > 50


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    base_words = words(104, 1)
    chain_words = words(200, 2)
    rows = [
        # Document 1 has 100 shingles. Documents 2 and 3 contain 80 and 79 of them,
        # and overlap less with each other.
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:84])),
        (3, " ".join(base_words[21:])),
        # Adjacent documents are near-duplicates, but the first and last share no shingles.
        *(
            (40 - step, " ".join(chain_words[8 * step : 8 * step + 90]))
            for step in range(14)
        ),
        (50, "Two Words"),
        (51, " two\twords\n"),
        (52, "two words more"),
        (53, "É"),
        (54, "é"),
        (None, " ".join(base_words)),
        *edge_case_rows(),
    ]
    actual = near_duplicates(documents(spark, rows, clashing=True)).collect()
    assert row_multiset(actual) == brute_force(rows, 5)
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[n] for n in (2, 3, 40, 51, 52, 54, 9002)] == [
        1,
        3,
        27,
        50,
        52,
        54,
        9002,
    ]


def test_multi_block_groups_match_brute_force(spark):
    tight_base = words(150, 3)
    loose_base = words(100, 4)
    shared_prefix = generate_text(60, 5)
    texts = [mutate_text(tight_base, 1, seed) for seed in range(150)]
    texts += [mutate_text(loose_base, 1 + seed % 3, seed) for seed in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(4 + seed % 12, seed)}"
        for seed in range(100, 200)
    ]
    texts += [generate_text(30, 6)] * 200
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    result_df = near_duplicates(documents(spark, rows), MinHash(block_rows=16))
    assert row_multiset(result_df.collect()) == brute_force(rows, 5)


def test_templated_pages_use_prefix_filter_and_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_STRAY_BLOCKS", 2)
    monkeypatch.setattr(minhash, "hub_groups", Mock(wraps=minhash.hub_groups))
    template = generate_text(104, 10)
    loose_base = words(100, 11)
    texts = [
        f"{template} {generate_text(8 + seed % 30, seed)}" for seed in range(100, 400)
    ]
    texts += [f"{text} again" for text in texts[::7]]
    texts += [mutate_text(loose_base, 1 + seed % 3, seed) for seed in range(30)]
    rows = [
        *zip(random.Random(1).sample(range(9000), len(texts)), texts),
        *edge_case_rows(),
    ]
    result_df = near_duplicates(documents(spark, rows), MinHash(block_rows=16))
    assert row_multiset(result_df.collect()) == brute_force(rows, 5)
    minhash.hub_groups.assert_called_once()


def test_deduplication_keeps_one_full_row_per_component(spark):
    base_words = words(200, 7)
    rows = [
        (5, mutate_text(base_words, 1, 1), "en", "a", 1),
        (3, " ".join(base_words), "de", "b", 2),
        (3, " ".join(base_words), "de", "b", 2),
        (None, " ".join(base_words), None, None, None),
        (None, generate_text(50, 8), None, "c", 3),
        (None, generate_text(50, 8), None, "c", 3),
        (7, None, "fr", None, 4),
        (8, "", "fr", None, 5),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(row[:5] for row in deduplicated_df.collect()) == row_multiset(
        [rows[1], rows[4], *rows[6:]]
    )


def test_empty_table(spark):
    result_df = near_duplicates(documents(spark, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result_df.collect() == []


def test_signatures_match_near_duplicates_and_reject_dissimilar_texts():
    hasher, base_words = MinHash(), words(404, 9)
    texts = [
        " ".join(part).encode()
        for part in (base_words, base_words[:324], base_words[:124])
    ]
    sketches = hasher.sketch(pa.array(texts)).to_pylist()
    is_similar = hasher.match_signatures([sketch["signature"] for sketch in sketches])
    assert list(is_similar(0, [1, 2])) == [True, False]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        MinHash(percent=0)
