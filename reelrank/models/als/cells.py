"""Top-k inner product search over one block of item vectors within a task, with cell pruning.

A block is partitioned into shells of similar norm, and each shell into *cells* of similar
direction. Each cell has a bounding cone and a bounding ellipsoid aligned with its principal axes.
Fitted factors rarely form tight clusters, but when they vary along few axes the ellipsoid bounds
their scores more tightly than the cone does. The search uses the lower of the two bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.models.arrays import pack_lists, to_matrix

# In a row with no items, ``hull`` holds the bounding volume of the whole block.
CELLS_SCHEMA = (
    "block int, item_ids array<string>, factors array<float>, hull array<double>"
)

SHELL_NORM_RATIO = 1.25
TWO_MEANS_ITERATIONS = 4
_SCORES_PER_STEP = 250_000
_MAX_CANDIDATES = 4_000_000
# Margin that keeps upper bounds valid despite rounding, relative to the maximum possible score.
_ROUNDING_TOLERANCE = 1e-7
# Allows for the rounding error of an angle computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BoundingVolume:
    """A bounding ellipsoid and cone. ``length`` and ``angle`` are the maximum norm and angle."""

    centre: np.ndarray
    axes: np.ndarray
    length: float
    angle: float

    @classmethod
    def around(cls, vectors: np.ndarray) -> BoundingVolume:
        offsets = vectors - (centre := vectors.mean(axis=0))
        variances, rotation = np.linalg.eigh(offsets.T @ offsets)
        axis_scales = np.sqrt(
            np.abs(variances) + 1e-9 * variances[-1] + np.finfo(float).tiny
        )
        radius = np.linalg.norm(offsets @ rotation / axis_scales, axis=1).max()
        norms = np.linalg.norm(vectors, axis=1)
        angle = (
            _compute_angles(vectors @ centre, norms * np.linalg.norm(centre)).max()
            + _ANGLE_TOLERANCE
        )
        return cls(centre, rotation * axis_scales * radius, norms.max(), angle)

    @classmethod
    def unpacked(cls, packed_volumes: pa.ChunkedArray) -> list[BoundingVolume]:
        def unpack_volume(values: np.ndarray) -> BoundingVolume:
            matrix = values[2:].reshape(-1, math.isqrt(len(values) - 2))
            return cls(matrix[0], matrix[1:], *values[:2])

        return [unpack_volume(packed.values.to_numpy()) for packed in packed_volumes]

    def packed(self) -> np.ndarray:
        return np.concatenate(
            [[self.length, self.angle], self.centre, self.axes.ravel()]
        )

    def bound(
        self, users: np.ndarray, norms: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """Return each user's upper bound on the enclosed vectors' scores, scaled by ``reach``."""
        projected = users @ self.axes
        centre_scores = users @ self.centre
        max_scores = norms * self.length
        ellipsoid_bound = centre_scores + np.sqrt(
            np.einsum("uf,uf->u", projected, projected)
        )
        angle_to_cone = (
            _compute_angles(centre_scores, norms * np.linalg.norm(self.centre))
            - self.angle
        )
        cone_bound = max_scores * np.cos(angle_to_cone.clip(0, np.pi / 2))
        return reach * (
            np.minimum(ellipsoid_bound, cone_bound) + _ROUNDING_TOLERANCE * max_scores
        )


def cut_block(items: pa.Table) -> pa.Table:
    """Partition a block's items into cells and return them as ``CELLS_SCHEMA`` rows.

    Both the size and the number of cells scale with the square root of the block size.
    """
    items = items.sort_by("item_id").combine_chunks()
    vectors = to_matrix(items["factors"], len(items["factors"][0]))
    norms = np.linalg.norm(vectors, axis=1)
    width = math.isqrt(len(items))
    directions = vectors / np.where(norms > 0, norms, 1)[:, None]
    shells = _split_by_norm(norms, width)
    cells = [
        np.sort(cell)
        for shell in shells
        for cell in _split_by_direction(shell, directions, 2 * width)
    ]
    sizes = np.array([0, *map(len, cells)])
    item_indices = np.concatenate(cells)
    return pa.table(
        {
            "block": pa.repeat(items["block"][0], len(sizes)),
            "item_ids": pack_lists(sizes, items["item_id"].chunk(0).take(item_indices)),
            "factors": pack_lists(
                sizes * vectors.shape[1], np.float32(vectors[item_indices]).ravel()
            ),
            "hull": [
                BoundingVolume.around(vectors[indices]).packed()
                for indices in (item_indices, *cells)
            ],
        }
    )


def _split_by_norm(norms: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the indices of shells of similar norm, in descending norm order.

    Every shell except the last has at least as many items as all previous shells combined.
    """
    order = np.argsort(-norms, kind="stable")
    start = 0
    while start < len(order):
        end = max(
            width,
            2 * start,
            np.count_nonzero(norms * SHELL_NORM_RATIO >= norms[order[start]]),
        )
        yield order[start:end]
        start = end


def _split_by_direction(
    indices: np.ndarray, directions: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Bisect with 2-means, initialised on the principal axis, until no cluster exceeds ``width``."""
    if len(indices) <= width:
        yield indices
        return
    offsets = directions[indices] - directions[indices].mean(axis=0)
    margins = offsets @ np.linalg.eigh(offsets.T @ offsets)[1][:, -1]
    for _ in range(TWO_MEANS_ITERATIONS):
        if margins.min() <= 0 < margins.max():
            pos_mean = offsets[margins > 0].mean(axis=0)
            neg_mean = offsets[margins <= 0].mean(axis=0)
            margins = (
                offsets @ (pos_mean - neg_mean)
                - (pos_mean @ pos_mean - neg_mean @ neg_mean) / 2
            )
    min_size = 1 + len(indices) // 16
    split_at = (
        np.count_nonzero(margins <= 0)
        if margins.min() < margins.max()
        else len(indices) // 2
    )
    sorted_indices = indices[np.argsort(margins, kind="stable")]
    for cluster in np.split(
        sorted_indices, [np.clip(split_at, min_size, len(indices) - min_size)]
    ):
        yield from _split_by_direction(cluster, directions, width)


def _compute_angles(dots: np.ndarray, norm_products: np.ndarray) -> np.ndarray:
    """Compute angles from dot products and norm products, returning 0 for zero vectors."""
    return np.arccos(
        np.divide(
            dots, norm_products, np.ones_like(norm_products), where=norm_products > 0
        ).clip(-1, 1)
    )


class ItemBlock:
    """The items of a ``CELLS_SCHEMA`` table, indexed consecutively in cell order."""

    def __init__(self, cells: pa.Table):
        self.hulls = BoundingVolume.unpacked(cells["hull"])
        self.item_ids = pc.list_flatten(cells["item_ids"]).combine_chunks()
        self.id_ranks = pc.rank(self.item_ids).to_numpy()
        self.factors = to_matrix(cells["factors"], len(self.hulls[0].centre))
        self.bounds = np.append(0, np.cumsum(pc.list_value_length(cells["item_ids"])))


class BlockTopKSearch:
    """Finds each user's top ``k`` items in a block, excluding ``seen`` (user, item) index pairs.

    Each user first scores the cell with the highest-scoring centre. The other cells follow in
    descending order of maximum norm, and each is skipped for users whose current k-th best score
    exceeds the cell's upper bound.
    """

    def __init__(
        self,
        block: ItemBlock,
        users: np.ndarray,
        k: np.ndarray,
        reach: np.ndarray,
        seen: np.ndarray,
    ):
        self._block = block
        self._users = users
        self._k = k
        self._seen = seen[:, np.argsort(seen[1])]
        # Each row holds a user's top scores, padded with +inf so its minimum is the k-th best.
        self._top = np.where(np.arange(k.max()) < k[:, None], -np.inf, np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.scored = self._candidates = 0

        norms = np.linalg.norm(users, axis=1)
        volumes = block.hulls
        first_cells = (
            users @ np.array([volume.centre for volume in volumes]).T
        ).argmax(axis=1)
        for cell in np.unique(first_cells):
            self._visit(cell, np.flatnonzero(first_cells == cell))
        for cell in np.argsort([-volume.length for volume in volumes], kind="stable"):
            thresholds = self._top[:, 0]
            max_norm = volumes[cell].length * (1 + _ROUNDING_TOLERANCE)
            rows = np.flatnonzero(
                (reach * norms * max_norm >= thresholds) & (first_cells != cell)
            )
            upper_bounds = volumes[cell].bound(users[rows], norms[rows], reach[rows])
            self._visit(cell, rows[upper_bounds >= thresholds[rows]])

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return user indices, item indices and scores, sorted by user, descending score and id."""
        rows, items, scores = map(np.concatenate, zip(*self._found))
        selected = np.flatnonzero(scores >= self._top[rows, 0])
        selected = selected[
            np.lexsort(
                (
                    self._block.id_ranks[items[selected]],
                    -scores[selected],
                    rows[selected],
                )
            )
        ]
        ranks = np.arange(len(selected)) - np.searchsorted(
            rows[selected], rows[selected]
        )
        selected = selected[ranks < self._k[rows[selected]]]
        return rows[selected], items[selected], scores[selected]

    def _visit(self, cell: int, user_indices: np.ndarray) -> None:
        start, end = self._block.bounds[cell : cell + 2]
        seen_users, seen_items = self._seen[
            :, slice(*np.searchsorted(self._seen[1], [start, end]))
        ]
        batch_size = max(1, _SCORES_PER_STEP // (end - start))
        for batch_start in range(0, len(user_indices), batch_size):
            rows = user_indices[batch_start : batch_start + batch_size]
            scores = self._users[rows] @ self._block.factors[start:end].T
            positions = np.searchsorted(rows, seen_users).clip(max=len(rows) - 1)
            in_batch = rows[positions] == seen_users
            scores[positions[in_batch], seen_items[in_batch] - start] = -np.inf
            self.scored += scores.size
            has_candidates = scores.max(axis=1) >= self._top[rows, 0]
            self._take(rows[has_candidates], scores[has_candidates], start)

    def _take(self, rows: np.ndarray, scores: np.ndarray, start: int) -> None:
        width, max_k = scores.shape[1], self._top.shape[1]
        self._top[rows] = np.partition(np.hstack([scores, self._top[rows]]), width)[
            :, width:
        ]
        thresholds = np.maximum(self._top[rows, :1], np.finfo(float).min)
        is_candidate = scores >= thresholds
        if np.count_nonzero(is_candidate) > max_k * len(rows):
            # A cell is sorted by item id, so only the first max_k tied items can be in the top k.
            is_candidate &= (scores > thresholds) | (
                np.cumsum(scores == thresholds, axis=1) <= max_k
            )
        positions, columns = np.divmod(np.flatnonzero(is_candidate), width)
        self._found.append(
            (rows[positions], start + columns, scores[positions, columns])
        )
        self._candidates += len(positions)
        if self._candidates > _MAX_CANDIDATES:
            self._found, self._candidates = [self.lists()], 0
