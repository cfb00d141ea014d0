"""Task-local routines for embedding deduplication: build and search a shard's robust-pruned neighbour graph.

All vectors have unit length, so the dot product equals cosine similarity.
"""

import numpy as np

from ciranda.llm.arrays import (
    split_by_size,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

_NODES_PER_STEP = 256
_EDGES_PER_STEP = 1 << 18
_VALUES_PER_STEP = 1 << 17


class InvertedMultiIndex:
    """Inverted multi-index (Babenko and Lempitsky), where each cluster is a pair of centroids, one per vector half.

    The centroid count and training sample size grow only with the square root of the number of clusters.
    """

    def __init__(self, sample: np.ndarray, centroids_per_half: int):
        self._centroids = [
            spherical_kmeans(half, centroids_per_half)
            for half in np.array_split(sample, 2, axis=1)
        ]
        self.per_half = centroids_per_half
        self.count = centroids_per_half**2

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of each vector's ``k`` nearest clusters, nearest first."""
        top_k, scores = [], []
        for half, centroids in zip(
            np.array_split(vectors, 2, axis=1), self._centroids, strict=True
        ):
            top_k.append(nearest(half, centroids, min(k, self.per_half)))
            scores.append(
                np.stack(
                    [
                        np.einsum("ij,ij->i", half, centroids[ids])
                        for ids in top_k[-1].T
                    ],
                    axis=1,
                )
            )
        cluster_ids = (
            top_k[0][:, :, None] * self.per_half + top_k[1][:, None]
        ).reshape(len(vectors), -1)
        cluster_scores = (scores[0][:, :, None] + scores[1][:, None]).reshape(
            len(vectors), -1
        )
        return np.take_along_axis(
            cluster_ids, np.lexsort((cluster_ids, -cluster_scores))[:, :k], 1
        )


def spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    """Fit ``num_clusters`` unit-length centroids. An empty cluster keeps its previous centroid."""
    centroids = vectors[
        np.random.default_rng(0).choice(len(vectors), num_clusters, replace=False)
    ]
    for _ in range(num_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def nearest(vectors: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest ``candidates``, nearest first."""
    neighbours = []
    for start in range(0, len(vectors), _NODES_PER_STEP):
        distances = -vectors[start : start + _NODES_PER_STEP] @ candidates.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        neighbours.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(neighbours)


def cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each row pair given by ``left_rows`` and ``right_rows``."""
    scores = np.empty(len(left_rows), left.dtype)
    batch_size = max(_VALUES_PER_STEP // left.shape[1], 1)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return scores


def robust_prune(
    vectors: np.ndarray, max_degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``max_degree`` outgoing edges per vector and return (sources, targets), sorted by source.

    Candidates are a vector's nearest neighbours plus some random long-range ones, and are selected nearest first.
    Each selected neighbour prunes the candidates that are ``alpha`` times closer to it than to the source, since a
    search can reach them through that neighbour.
    """
    num_nodes = len(vectors)
    random_candidates = np.random.default_rng(0).integers(
        num_nodes, size=(num_nodes, max_degree // 2)
    )
    candidates = np.hstack(
        [nearest(vectors, vectors, min(2 * max_degree, num_nodes)), random_candidates]
    )
    selected = np.zeros(candidates.shape, bool)
    for start in range(0, num_nodes, _NODES_PER_STEP):
        sources = np.arange(start, min(start + _NODES_PER_STEP, num_nodes))
        candidate_vectors = vectors[candidates[sources]]
        rows = np.arange(len(sources))
        pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        )
        source_distances = 1 - np.einsum(
            "ijk,ik->ij", candidate_vectors, vectors[sources]
        )
        source_distances[candidates[sources] == sources[:, None]] = np.inf
        for _ in range(max_degree):
            closest = source_distances.argmin(axis=1)
            selected[sources, closest] |= np.isfinite(source_distances[rows, closest])
            source_distances[
                alpha**2 * pairwise_distances[rows, closest] <= source_distances
            ] = np.inf
            source_distances[rows, closest] = np.inf
    return np.nonzero(selected)[0], candidates[selected]


class ShardGraph:
    """Neighbour graph over a shard's vectors. Edges are treated as undirected so that no vector is unreachable."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        num_nodes = len(vectors)
        edges = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        edges = edges[find_run_starts(edges)]
        self._vectors = vectors
        self._targets = edges % num_nodes
        self._degrees = np.bincount(edges // num_nodes, minlength=num_nodes)
        self._offsets = lengths_to_offsets(self._degrees)
        self._medoid = np.argmax(vectors @ vectors.mean(axis=0))

    def range_search(
        self,
        queries: np.ndarray,
        seeds: tuple[np.ndarray, np.ndarray],
        threshold: float,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for (query, vector) index pairs with a cosine similarity of at least ``threshold``.

        Runs a greedy beam search for all queries at once, starting from the medoid and the (query, vector) pairs in
        ``seeds``. Each query expands every vector that enters its top ``beam_width``. Vectors that meet the threshold
        are expanded without using a beam slot, so the search widens as long as it keeps finding matches.
        """
        num_nodes = len(self._vectors)
        visited = np.zeros(len(queries) * num_nodes, bool)
        discovered = np.zeros_like(visited)
        discovered[self._medoid :: num_nodes] = discovered[
            seeds[0] * num_nodes + seeds[1]
        ] = True
        beam = np.empty(0, np.int64)
        beam_scores = np.empty(0, np.float32)
        hits = []
        while len(new_pairs := np.flatnonzero(discovered & ~visited)):
            visited[new_pairs] = True
            scores = cosine_similarities(
                queries, new_pairs // num_nodes, self._vectors, new_pairs % num_nodes
            )
            in_range = scores >= threshold
            hits.append(new_pairs[in_range])

            pool = np.append(beam, new_pairs[~in_range])
            pool_scores = np.append(beam_scores, scores[~in_range])
            order = np.argsort(pool // num_nodes * 4.0 - pool_scores)
            query_starts = find_run_starts(pool[order] // num_nodes)
            top_k = order[
                concat_ranges(
                    query_starts,
                    np.minimum(np.diff(query_starts, append=len(pool)), beam_width),
                )
            ]
            frontier = np.append(hits[-1], pool[top_k[top_k >= len(beam)]])
            beam = pool[top_k]
            beam_scores = pool_scores[top_k]

            for start, end in split_by_size(
                self._degrees[frontier % num_nodes], _EDGES_PER_STEP
            ):
                nodes = frontier[start:end] % num_nodes
                targets = self._targets[
                    concat_ranges(self._offsets[nodes], self._degrees[nodes])
                ]
                discovered[
                    np.repeat(frontier[start:end] - nodes, self._degrees[nodes])
                    + targets
                ] = True
        return np.divmod(np.concatenate(hits), num_nodes)
