import itertools
import random
from collections import defaultdict

import pytest

from viewtally.llm.prefix_filter import hub_groups


def compute_components(spark, shingle_sets, percent):
    rows = [(node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)]
    df = spark.createDataFrame(rows, "node long, shingles array<long>")
    groups = defaultdict(set)
    for row in hub_groups(df, percent).collect():
        groups[row.node].add(row.group)
    return groups


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_every_similar_pair_shares_a_group(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    groups = compute_components(spark, shingle_sets, percent)
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert similar_pairs and all(groups[a] & groups[b] for a, b in similar_pairs)


def test_shared_template_groups_only_pages_meeting_threshold(spark):
    unique_counts = [10, *(11 + page % 20 for page in range(200))]
    shingle_sets = [
        {*range(100), *range(1000 * page, 1000 * page + size)}
        for page, size in enumerate(unique_counts, 1)
    ]
    # The smallest page reaches 80% Jaccard similarity with pages that have up to 15 unique shingles.
    expected = {node: {0} for node, size in enumerate(unique_counts) if size <= 15}
    near_duplicate_groups = {200: {200}, 201: {200}}
    assert (
        compute_components(spark, [*shingle_sets, shingle_sets[200] | {-1}, set()], 80)
        == expected | near_duplicate_groups
    )


def test_empty_input_returns_no_groups(spark):
    assert compute_components(spark, [], 80) == {}
