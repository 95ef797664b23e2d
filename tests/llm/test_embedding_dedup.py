import itertools
import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    row_multiset,
    component_ids,
    read_rows,
    with_conflicting_columns,
)
from viewtally.llm.embedding_dedup import (
    CosineSearch,
    measure_recall,
    near_duplicate_vectors,
)
from viewtally.llm.multi_index import MultiIndex, normalize_rows
from viewtally.llm.queries import embedding_duplicates

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def table(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def brute_force(rows):
    rows_by_label_and_dim, edges = {}, []
    for row, (_, vector, label) in enumerate(rows):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        if is_valid and label is not None:
            rows_by_label_and_dim.setdefault((label, len(vector)), []).append(row)
    for members in rows_by_label_and_dim.values():
        unit_vectors = np.array(
            [np.divide(rows[row][1], math.hypot(*rows[row][1])) for row in members]
        )
        pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
        edges += [(members[i], members[j]) for i, j in pairs]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    groups = component_ids(ids, edges)
    return [
        (n, degree, group, n == group) for n, degree, group in zip(ids, degrees, groups)
    ]


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    directions = rng.normal(size=vectors.shape)
    directions = normalize_rows(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * directions


def test_sample_matches_brute_force(spark, large_dir):
    rows = read_rows(large_dir, "embeddings", *SCHEMA.names)
    assert row_multiset(
        embedding_duplicates(spark, large_dir).collect()
    ) == row_multiset(brute_force(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors, rng.uniform(0.92, 0.95, 2000), rng)]
    )
    rows = [(n, list(vector * (1 + n % 7)), 0) for n, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(table(spark, rows), CosineSearch(cell_rows=8))
    actual = np.array([row.n_links for row in sorted(result_df.collect())])
    expected = np.array([row[1] for row in brute_force(rows)])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 2000
    recall = measure_recall(table(spark, rows), result_df, queries=len(rows))
    assert recall == actual.sum() / expected.sum()


def test_dense_clusters_blocks_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(1, 8)))
    centroids = np.vstack([centroids, rotate_vectors(centroids, np.array([0.85]), rng)])
    clustered = rotate_vectors(
        centroids.repeat(150, axis=0), rng.uniform(0.95, 1, 300), rng
    )
    rows = [(n, list(vector), n % 2) for n, vector in enumerate(clustered)]
    rows += [
        (300 + n, list(vector), 0) for n, vector in enumerate(rng.normal(size=(200, 8)))
    ]
    rows += [(500 + n, rows[0][1], 0) for n in range(40)]
    valid_vector = [1.0, 2, 3, 4, 5, 6, 7, 8]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *valid_vector[1:]],
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    for n, vector in enumerate(invalid_vectors):
        rows += [(600 + n, vector, 2), (610 + n, vector, 2)]
    rows += [(620, valid_vector, None), (621, valid_vector, None)]
    rows += [(622, valid_vector, 2), (622, valid_vector, 2), (None, valid_vector, 2)]
    rows += [
        (623, [x * 1e300 for x in valid_vector], 2),
        (624, [x * 1e-300 for x in valid_vector], 2),
    ]
    rows += [
        (625, valid_vector, 3),
        (630, [1.0, 2, 3], 2),
        (631, [1.0, 2, 3.1], 2),
        (None, [5.0], 2),
    ]
    search = CosineSearch(recall=1, block_rows=8)
    vectors_df = with_conflicting_columns(
        table(spark, rows).withColumnRenamed("label", "shelf")
    )
    result_df = near_duplicate_vectors(vectors_df, search, label_col="shelf")
    assert row_multiset(result_df.collect()) == row_multiset(brute_force(rows))


def test_handles_input_without_comparable_vectors(spark):
    assert near_duplicate_vectors(table(spark, [])).collect() == []
    result_df = near_duplicate_vectors(table(spark, [(1, None, 0), (2, [3.0], 0)]))
    assert row_multiset(result_df.collect()) == row_multiset(
        [(1, 0, 1, True), (2, 0, 2, True)]
    )
    assert measure_recall(table(spark, []), result_df) == 1


def test_traversal_visits_all_cells_from_nearest_to_farthest():
    sample = normalize_rows(np.random.default_rng(2).normal(size=(300, 9)))
    index = MultiIndex.fit(sample, 5, 0.93, 0.9)
    centroids = np.array(
        [np.concatenate(pair) for pair in itertools.product(*index.codebooks)]
    )
    distances = np.linalg.norm(sample[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.traverse(sample))) == distances.argsort(axis=1)
    ).all()
    assert index.probes < MultiIndex.fit(sample, 5, 0.93, 1).probes


def test_dense_cluster_members_probe_no_grid_cells():
    rng = np.random.default_rng(3)
    random_vectors = normalize_rows(rng.normal(size=(600, 32)))
    dense_cluster = rotate_vectors(
        random_vectors[:1].repeat(300, axis=0), np.full(300, 0.99), rng
    )
    index = MultiIndex.fit(
        rng.permutation(np.vstack([random_vectors, dense_cluster])), 4, 0.93, 0.99
    )
    assert {tuple(cells) for cells in index.itineraries(dense_cluster)} == {
        (index.grid_cells,)
    }
