"""A vantage-point tree for batched k-nearest-neighbour search over one shard of vectors.

The tree is implicit in the row order. A node is a range of rows: the vantage point, then the
nearer half of the remaining rows, then the farther half. The vantage point's radius is the angle
that separates the halves. Angular distance obeys the triangle inequality and gives the same
ranking as cosine similarity.
"""

import numpy as np

LEAF_SIZE = 128

_COSINE_TOLERANCE = 1e-12
_ANGLE_TOLERANCE = 1e-6


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts ``vectors`` in tree order, and each position's radius."""
    unit_vectors = _Vectors(vectors).directions
    rng = np.random.default_rng(0)
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= LEAF_SIZE:
            continue
        vantage = rng.integers(start, stop)
        order[[start, vantage]] = order[[vantage, start]]
        descendants = order[start + 1 : stop]
        middle = _split_index(start, stop)
        angles = _cosine_to_angle(
            unit_vectors[descendants] @ unit_vectors[order[start]]
        )
        angle_order = np.argsort(angles, kind="stable")
        radii[start] = angles[angle_order[middle - start - 1]]
        order[start + 1 : stop] = descendants[angle_order]
        stack += [(start + 1, middle), (middle, stop)]
    return order, radii


class KnnSearch:
    """Finds each query's ``k`` nearest neighbours in one tree, excluding the query's own id.

    A subtree is pruned when ``relaxation`` times its triangle-inequality lower bound exceeds the
    angular distance to the query's current k-th nearest neighbour.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = ids
        self._rows = _Vectors(vectors)
        self._radii = radii
        self._query_ids = query_ids
        self._queries = _Vectors(queries)
        self._relaxation = relaxation
        self._home = np.zeros(len(queries), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0
        query_indices = np.arange(len(queries))
        self._go_home(query_indices, 0, len(ids))
        self._sweep(query_indices, 0, len(ids))

    def _go_home(self, active: np.ndarray, start: int, stop: int) -> None:
        """Descend to each query's leaf and search it to get an initial pruning bound."""
        if len(active) == 0:
            return
        if stop - start <= LEAF_SIZE:
            self._home[active] = start
            self._offer(active, start, stop)
            return
        is_inside = self._beyond_radius(active, start) < 0
        middle = _split_index(start, stop)
        self._go_home(active[is_inside], start + 1, middle)
        self._go_home(active[~is_inside], middle, stop)

    def _sweep(self, active: np.ndarray, start: int, stop: int) -> None:
        if len(active) == 0:
            return
        if stop - start <= LEAF_SIZE:
            self._offer(active[self._home[active] != start], start, stop)
            return
        self._offer(active, start, start + 1)
        margin = self._beyond_radius(active, start)
        middle = _split_index(start, stop)
        for lower_bound, subtree in (
            (margin, (start + 1, middle)),
            (-margin, (middle, stop)),
        ):
            kth_score = self.scores[active, -1]
            should_visit = (
                lower_bound - _ANGLE_TOLERANCE
            ) * self._relaxation <= _cosine_to_angle(kth_score)
            self._sweep(active[should_visit | np.isinf(kth_score)], *subtree)

    def _beyond_radius(self, active: np.ndarray, vantage: int) -> np.ndarray:
        cosines = self._queries.directions[active] @ self._rows.directions[vantage]
        return _cosine_to_angle(cosines) - self._radii[vantage]

    def _offer(self, active: np.ndarray, start: int, stop: int) -> None:
        rows = self._rows
        queries = self._queries
        ids = self._ids[start:stop]
        self.comparisons += len(active) * len(ids)
        max_scores = (queries.directions[active] @ rows.directions[start:stop].T).max(
            axis=1
        )
        active = active[max_scores >= self.scores[active, -1] - _COSINE_TOLERANCE]
        # Matmul rounding depends on position. Per-pair sums give duplicate vectors equal scores.
        scores = np.einsum("qd,rd->qr", queries.values[active], rows.values[start:stop])
        scores /= np.outer(queries.norms[active], rows.norms[start:stop])
        scores[self._query_ids[active, None] == ids] = -np.inf

        candidate_ids = np.hstack(
            [self.found[active], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.scores.shape[1]]
        self.found[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)


class _Vectors:
    def __init__(self, values: np.ndarray):
        # Scaling by a power of two preserves cosines and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.sqrt(np.einsum("rd,rd->r", self.values, self.values))
        self.directions = self.values / self.norms[:, None]


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
