"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index").

Vectors are split into two subvectors with separate codebooks. Each centroid pair is a grid cell.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

log = logging.getLogger(__name__)

# Number of sampled vectors compared by brute force to find dense clusters and measure recall.
COMPARED_ROWS = 2048

_MIN_DENSE_CLUSTER_ROWS = 8
_LLOYD_STEPS = 8
_BATCH_ROWS = 1024

# Safety margin in radians, so that triangle inequality bounds hold despite rounding errors.
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class MultiIndex:
    """Assigns each vector a primary cell and a set of cells to probe.

    Of its ``probes`` nearest cells, a vector probes only those with a higher id than its primary
    cell, so each pair of vectors is compared at most once.

    ``crowds`` holds the centroids of dense clusters. All vectors within ``angle / 2`` of such a
    centroid match each other, so they need no pairwise comparison. They get a dedicated cell,
    numbered after the grid cells, which is probed by every vector close enough to match a member.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    crowds: np.ndarray
    angle: float
    probes: int = 1

    @property
    def dimensions(self) -> int:
        return self.crowds.shape[1]

    @property
    def grid_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, threshold: float, recall: float
    ) -> MultiIndex:
        """Fit codebooks to shuffled unit vectors and tune the probe count to the target ``recall``.

        The target must be met both on the sample's true pairs and on worst-case pairs: sampled
        vectors and their copies rotated to a cosine similarity of exactly ``threshold``.
        """
        angle = math.acos(threshold)
        dense_centroids = _find_dense_clusters(sample[:COMPARED_ROWS], angle)
        unclustered = sample[
            ~_within_angle(sample, dense_centroids, angle / 2 - _ANGLE_MARGIN).any(
                axis=1
            )
        ]
        sample = unclustered if len(unclustered) else sample
        first_codebook, second_codebook = (
            _k_means(subvectors, centroids) for subvectors in _split_subvectors(sample)
        )
        index = cls((first_codebook, second_codebook), dense_centroids, angle)

        eval_sample = sample[-COMPARED_ROWS:]
        pairs = np.argwhere(np.triu(_within_angle(eval_sample, eval_sample, angle), 1))
        pairs = pairs[:: 1 + len(pairs) // COMPARED_ROWS]
        num_probes = max(
            index._probes_needed(
                eval_sample[pairs[:, 0]], eval_sample[pairs[:, 1]], recall
            ),
            index._probes_needed(
                eval_sample, _rotate_vectors(eval_sample, angle), recall
            ),
        )
        log.info(
            "%d of %d cells give a recall of %g", num_probes, index.grid_cells, recall
        )
        return replace(index, probes=num_probes)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        For each centroid in the first codebook, the frontier tracks the nearest centroid in the
        second codebook that has not been paired with it yet.
        """
        first_distances, second_distances = map(
            _distances, _split_subvectors(vectors), self.codebooks
        )
        second_order = np.argsort(second_distances, axis=1)
        second_sorted = np.column_stack(
            [np.sort(second_distances, axis=1), np.full(len(vectors), np.inf)]
        )
        rows = np.arange(len(vectors))
        depth = np.zeros(first_distances.shape, np.int32)
        frontier = first_distances + second_sorted[:, :1]
        for _ in range(self.grid_cells):
            best = frontier.argmin(axis=1)
            yield best * second_distances.shape[1] + second_order[
                rows, depth[rows, best]
            ]
            depth[rows, best] += 1
            frontier[rows, best] = (
                first_distances[rows, best] + second_sorted[rows, depth[rows, best]]
            )

    def itineraries(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's primary cell followed by the cells it probes."""
        dense_cells = self.grid_cells + np.arange(len(self.crowds))
        for batch in _iter_batches(vectors):
            nearest_cells = np.column_stack(
                list(itertools.islice(self.traverse(batch), self.probes))
            )
            in_cluster = _within_angle(
                batch, self.crowds, self.angle / 2 - _ANGLE_MARGIN
            )
            near_cluster = _within_angle(
                batch, self.crowds, 1.5 * self.angle + _ANGLE_MARGIN
            )
            primary_cells = np.column_stack(
                [nearest_cells[:, 0], np.where(in_cluster, dense_cells, -1)]
            ).max(axis=1)
            for primary_cell, cells in zip(
                primary_cells,
                np.hstack([nearest_cells, np.where(near_cluster, dense_cells, -1)]),
            ):
                yield np.append(primary_cell, cells[cells > primary_cell])

    def _probes_needed(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        primary_cells = next(self.traverse(left)), next(self.traverse(right))
        queries = np.where((primary_cells[0] < primary_cells[1])[:, None], left, right)
        is_retrieved = np.zeros(len(left), bool)
        for num_probes, cells in enumerate(self.traverse(queries), 1):
            is_retrieved |= cells == np.maximum(*primary_cells)
            if is_retrieved.sum() >= recall * len(is_retrieved):
                return num_probes
        return self.grid_cells


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _iter_batches(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + _BATCH_ROWS]
        for start in range(0, len(vectors), _BATCH_ROWS)
    )


def _within_angle(vectors: np.ndarray, others: np.ndarray, angle: float) -> np.ndarray:
    return vectors @ others.T >= math.cos(angle)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        batch_labels = [
            _distances(batch, centroids).argmin(axis=1)
            for batch in _iter_batches(points)
        ]
        labels = np.concatenate(batch_labels)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
    return centroids


def _find_dense_clusters(sample: np.ndarray, angle: float) -> np.ndarray:
    """Return centroids of clusters with at least ``_MIN_DENSE_CLUSTER_ROWS`` sampled vectors."""
    adjacency = _within_angle(sample, sample, angle)
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        members = adjacency[row] & unassigned
        if members.sum() >= _MIN_DENSE_CLUSTER_ROWS:
            centroids.append(sample[members].mean(axis=0))
            unassigned &= ~members
    return normalize_rows(np.reshape(centroids, (-1, sample.shape[1])))


def _rotate_vectors(vectors: np.ndarray, angle: float) -> np.ndarray:
    """Rotate each vector by ``angle`` towards another, to follow a direction the data varies in."""
    targets = np.roll(vectors, 1, axis=0)
    orthogonal = targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return math.cos(angle) * vectors + math.sin(angle) * orthogonal
