"""Permutation index for one shard of vectors, built and searched within a single task.

Each vector is represented by its nearest pivots in order of distance, and added to the posting list
of each of those pivots (Amato and Savino, 2008). A query reads the posting lists of its own pivots,
ranks the vectors by Spearman's footrule distance, and scores the top candidates exactly.

Pivots are sampled from the shard and centred on its mean direction, so they can distinguish its
vectors even when those are tightly clustered.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from reelrank.llm.batches import lengths_to_bounds, concat_ranges, run_bounds

# Margin, in standard errors, added to a cosine estimated from a footrule distance.
OPTIMISM_FACTOR = 2.0


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors. A vector is represented by its ``prefix`` nearest pivots."""

    directions: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        chunks = np.array_split(vectors, 1 + len(vectors) // 1024)
        return np.concatenate([self._nearest(chunk) for chunk in chunks])

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        neg_cosines = normalize_vectors(vectors) @ -self.directions.T
        top_pivots = np.argpartition(neg_cosines, self.prefix - 1, axis=1)[
            :, : self.prefix
        ]
        order = np.argsort(np.take_along_axis(neg_cosines, top_pivots, 1), axis=1)
        return np.take_along_axis(top_pivots, order, 1).astype(np.uint16)


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, with their inverted index. ``anchors`` are the rows sampled as pivots.

    The ``postings`` (row indices) of pivot ``p`` start at ``bounds[p]``. Each has a ``closeness``:
    the prefix length minus the pivot's rank in that row's permutation. ``copy`` holds the number of
    earlier duplicates of each row.
    """

    ids: np.ndarray
    vectors: np.ndarray
    copy: np.ndarray
    anchors: np.ndarray
    directions: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray
    closeness: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, num_pivots: int, prefix: int
    ) -> "Shard":
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        centred = normalize_vectors(vectors) - normalize_vectors(vectors).mean(axis=0)
        anchors = np.random.default_rng(0).permutation(len(ids))[:num_pivots]
        pivots = Pivots(normalize_vectors(centred[anchors]), min(prefix, len(anchors)))
        permutations = pivots.nearest(centred).ravel()
        postings, ranks = np.divmod(
            np.argsort(permutations, kind="stable"), pivots.prefix
        )
        bounds = lengths_to_bounds(np.bincount(permutations, minlength=len(anchors)))
        closeness = (pivots.prefix - ranks).astype(np.uint8)
        index = bounds, postings.astype(np.int32), closeness
        return cls(
            ids,
            vectors,
            _number_duplicates(vectors),
            anchors,
            pivots.directions,
            *index,
        )

    @classmethod
    def unpacked(cls, serialized: bytes) -> "Shard":
        stream = io.BytesIO(serialized)
        return cls(*(np.load(stream) for _ in fields(cls)))

    def packed(self) -> bytes:
        stream = io.BytesIO()
        for field in fields(self):
            np.save(stream, getattr(self, field.name))
        return stream.getvalue()

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance from a pivot permutation.

        A pivot missing from a prefix is ranked just after it. The result equals the distance between
        two disjoint prefixes minus twice the smaller closeness of each shared pivot, so only the
        posting lists of the pivots in ``permutation`` are read.
        """
        prefix = len(permutation)
        lengths = self.bounds[1:][permutation] - self.bounds[permutation]
        entries = concat_ranges(self.bounds[permutation], lengths)
        query_closeness = np.repeat(np.arange(prefix, 0, -1, dtype=np.uint8), lengths)
        min_closeness = np.minimum(query_closeness, self.closeness[entries])
        overlap = np.bincount(self.postings[entries], min_closeness, len(self.ids))
        return prefix * (prefix + 1) - 2 * overlap

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ids, scores and depths of the top ``k`` results for each query.

        Only the most promising fraction ``share`` of the rows is scored exactly. A result's *depth*
        is the minimum ``share`` needed to find it.
        """
        num_rows = len(self.ids)
        unit_vectors = normalize_vectors(self.vectors)
        norms = np.einsum("rd,rd->r", self.vectors, unit_vectors)
        anchors = unit_vectors[self.anchors]
        num_scored = min(num_rows, max(4 * k, math.ceil(share * num_rows)))
        # Duplicates beyond the first k + 1 lose every tie and would only displace other candidates.
        excess_duplicates = np.flatnonzero(self.copy > k)
        permutations = Pivots(self.directions, len(self.postings) // num_rows).nearest(
            queries
        )
        for query_id, query, unit_query, permutation in zip(
            query_ids, queries, normalize_vectors(queries), permutations
        ):
            neg_estimates = -norms * self._cosines(
                self.footrule(permutation), anchors @ unit_query
            )
            neg_estimates[excess_duplicates] = np.inf
            rows = np.flatnonzero(
                neg_estimates
                <= np.partition(neg_estimates, num_scored - 1)[num_scored - 1]
            )
            rows = rows[np.argsort(neg_estimates[rows], kind="stable")[:num_scored]]
            scores = np.einsum("rd,d->r", self.vectors[rows], query)
            top = np.lexsort((rows, -scores))[: k + 1]
            top = top[self.ids[rows[top]] != query_id][:k]
            yield self.ids[rows[top]], scores[top], (top + 1) / num_rows * (
                top >= 4 * k
            )

    def _cosines(self, distances: np.ndarray, anchor_cosines: np.ndarray) -> np.ndarray:
        """Estimate an optimistic cosine for each distance by linear regression on the anchors.

        Vectors of equal norm are therefore ranked by footrule distance alone, while one with a
        larger norm can rank as high from a greater distance.
        """
        centred = distances - distances[self.anchors].mean()
        anchor_distances = centred[self.anchors]
        mean_cosine = anchor_cosines.mean()
        slope = min(
            anchor_distances
            @ anchor_cosines
            / max(anchor_distances @ anchor_distances, 1),
            -1e-12,
        )
        return (
            mean_cosine
            + slope * centred
            + OPTIMISM_FACTOR * np.std(anchor_cosines - slope * anchor_distances)
        )


def _number_duplicates(vectors: np.ndarray) -> np.ndarray:
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    ranks = np.empty(len(vectors), np.int32)
    ranks[np.argsort(group_ids, kind="stable")] = concat_ranges(
        0, np.diff(run_bounds(np.sort(group_ids)))
    )
    return ranks


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(vectors.dtype).tiny
    )
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-30)).astype(
        np.float32
    )
