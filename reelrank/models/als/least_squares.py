"""Linear algebra kernels that ALS tasks run on a single shard.

A user or item has *partners*: the entities on the other side of its interactions. Given positive
weights ``w`` for ``n`` partners with vectors ``v``, its factors ``x`` solve the normal equation::

    (G + λnI + Σ w·v·vᵀ) x = Σ (1 + w)·v

where ``G`` is the Gram matrix of *all* possible partners (Hu, Koren and Volinsky, "Collaborative
Filtering for Implicit Feedback Datasets", 2008). Scaling λ by ``n`` matches MLlib.

All three sums can be partially aggregated on different executors. A sum of outer products is
shuffled as a matrix square *root*: at most ``rank`` vectors whose outer products have the same sum.
Roots are merged by concatenation. Rows with a null ``id`` hold the root of a partial sum of ``G``.

A root does not reduce shuffle size for an item with few users per shard. Such an item is assigned
a *solver*: a task that stores its interactions and receives each user's vector once, regardless of
how many of the solver's items that user interacted with.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.models.arrays import (
    compress_array,
    decompressed,
    encode,
    batch_equal_size_groups,
    pack_lists,
    to_float_lists,
    to_matrix,
    unpack_lists,
)

LAYOUT_SCHEMA = (
    "shard int, user_id string, number int, summed int, solvers array<int>, "
    "item_id string, solver int, columns array<int>, weights array<double>"
)
TERMS_SCHEMA = (
    "id string, source int, partners bigint, confidence double, squares double, "
    "target array<float>, factors array<float>"
)
# Partial terms, plus packets of user ``vectors`` for a ``solver``. ``place`` is a packet's end offset.
MESSAGES_SCHEMA = f"{TERMS_SCHEMA}, solver int, place int, vectors binary"
SOLUTION_SCHEMA = "id string, shards array<int>, fit_loss double, penalty double, factors array<float>"

NO_SOLVER = -1

_PAIRS_PER_BATCH = 2048
_PAIRS_PER_TURN = 1_000_000
_VECTORS_PER_PACKET = 2048


def lay_out(pairs: pa.Table) -> pa.Table:
    """Build a shard's sparse layout, with one row per user and one row per item.

    A user's ``columns`` index the shard's items in id order. The first ``summed`` of them have no
    solver, and ``solvers`` lists the solvers of the rest. An item's ``columns`` are the offsets of
    its users among the vectors this shard sends to its solver.
    """
    (user_idx, user_ids), (item_idx, item_ids) = encode(pairs["user_id"]), encode(
        pairs["item_id"]
    )
    weights = pairs["weight"].to_numpy()
    solver = pairs["solver"].to_numpy()
    routed_rows = np.flatnonzero(solver != NO_SOLVER)
    routed_rows = routed_rows[
        np.lexsort((user_idx[routed_rows], item_idx[routed_rows]))
    ]
    base_keys = solver[routed_rows].astype(np.int64) * len(user_ids)
    route_keys, route_idx = np.unique(
        base_keys + user_idx[routed_rows], return_inverse=True
    )
    route_solver, route_user = np.divmod(route_keys, len(user_ids))

    order = np.lexsort((item_idx, solver != NO_SOLVER, user_idx))
    lengths = np.bincount(user_idx)
    count_per_user = partial(np.bincount, minlength=len(user_ids))
    users = {
        "shard": pairs["shard"][: len(user_ids)],
        "user_id": user_ids,
        "number": np.arange(len(user_ids), dtype=np.int32),
        "summed": count_per_user(user_idx[solver == NO_SOLVER]).astype(np.int32),
        "solvers": pack_lists(
            count_per_user(route_user),
            route_solver[np.argsort(route_user)].astype(np.int32),
        ),
        "columns": pack_lists(lengths, item_idx[order]),
        "weights": pack_lists(lengths, weights[order]),
    }
    user_counts = np.bincount(item_idx[routed_rows], minlength=len(item_ids))
    items = {
        "shard": pairs["shard"][: len(item_ids)],
        "item_id": item_ids,
        "solver": solver[np.unique(item_idx, return_index=True)[1]],
        "columns": pack_lists(
            user_counts,
            (route_idx - np.searchsorted(route_keys, base_keys)).astype(np.int32),
        ),
        "weights": pack_lists(user_counts, weights[routed_rows]),
    }
    return _concat_tables(users, items)


def solve_users(users: pa.Table, items: pa.Table, rank: int, ridge: float) -> pa.Table:
    """Return ``user_id, factors`` for a shard's users, given their items' ``SOLUTION_SCHEMA`` rows."""
    factors = _user_factors(users, items, rank, ridge)
    return pa.table({"user_id": users["user_id"], "factors": to_float_lists(factors)})


def item_terms(users: pa.Table, items: pa.Table, rank: int, ridge: float) -> pa.Table:
    """Solve a shard's users and return the inputs of the item update as ``MESSAGES_SCHEMA`` rows."""
    users, shard = users.sort_by("number"), users["shard"][0].as_py()
    # Round to the shuffled precision so that packets, terms and the Gram matrix stay consistent.
    factors = (
        _user_factors(users, items, rank, ridge).astype(np.float32).astype(np.float64)
    )
    user_idx, item_idx, weights = _pairs(users)
    is_summed = (
        np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx)
        < users["summed"].to_numpy()[user_idx]
    )
    item_ids = items["id"].drop_null().sort()
    terms = _compute_partial_terms(
        shard,
        item_ids,
        item_idx[is_summed],
        user_idx[is_summed],
        weights[is_summed],
        factors,
    )
    terms = terms.filter(
        pc.is_in(terms["id"], item_ids.take(np.unique(item_idx[is_summed])))
    )
    return _concat_tables(
        terms,
        _build_vector_packets(shard, users["solvers"], factors),
        _build_gram_row(_sum_outer_products(factors)),
    )


def pair_terms(pairs: pa.Table, partners: pa.Table, rank: int) -> pa.Table:
    """Compute partial normal equation terms from ``id, partner, weight`` rows and partner factors."""
    partners, _ = _split_rows_and_gram(partners, rank)
    entity_idx, ids = encode(pairs["id"])
    partner_idx = pc.index_in(pairs["partner"], partners["id"]).to_numpy()
    weights = pairs["weight"].to_numpy()
    factors = to_matrix(partners["factors"], rank)
    return _compute_partial_terms(
        pairs["shard"][0].as_py(), ids, entity_idx, partner_idx, weights, factors
    )


def combine_terms(terms: pa.Table, rank: int) -> pa.Table:
    """Aggregate ``TERMS_SCHEMA`` rows by id and source, keeping each root to at most ``rank`` vectors."""
    group_idx, _ = encode(terms["id"])
    group_keys = group_idx.astype(np.int64) << 32 | terms["source"].to_numpy()
    _, first_rows, group_idx = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    sums, roots, root_group_idx = _aggregate_terms(terms, group_idx, rank)
    parts = []
    for batch, rows in batch_equal_size_groups(
        root_group_idx, len(first_rows), _PAIRS_PER_BATCH
    ):
        root = (
            _compute_cholesky(_sum_outer_products(roots[rows]))
            if rows.shape[1] > rank
            else roots[rows]
        )
        partner_counts, confidence, squared_norms, rhs = (
            total[batch] for total in sums
        )
        parts.append(
            {
                "id": terms["id"].take(first_rows[batch]),
                "source": terms["source"].take(first_rows[batch]),
                "partners": partner_counts.astype(np.int64),
                "confidence": confidence,
                "squares": squared_norms,
                "target": to_float_lists(rhs),
                "factors": to_float_lists(root.reshape(len(batch), -1)),
            }
        )
    return _concat_tables(*parts)


def solve_terms(terms: pa.Table, rank: int, ridge: float) -> pa.Table:
    """Aggregate ``TERMS_SCHEMA`` rows by id and solve the resulting normal equations.

    ``shards`` lists where each id's factors are needed. The objective is computed as a by-product:
    each id gets its share of ``fit_loss`` and the ``penalty`` for both sides of its interactions.
    """
    terms, gram = _split_rows_and_gram(terms, rank)
    entity_idx, ids = encode(terms["id"])
    (partner_counts, confidence, squared_norms, rhs), roots, root_entity_idx = (
        _aggregate_terms(terms, entity_idx, rank)
    )
    factors = np.zeros_like(rhs)
    for batch, rows in batch_equal_size_groups(
        root_entity_idx, len(ids), _PAIRS_PER_BATCH
    ):
        if rows.size:
            regularized_gram = gram + ridge * partner_counts[
                batch, None, None
            ] * np.eye(rank)
            lhs = regularized_gram + _sum_outer_products(roots[rows])
            factors[batch] = np.linalg.solve(lhs, rhs[batch, :, None])[:, :, 0]
    sums = partner_counts, confidence, squared_norms, rhs
    return _build_solution_table(
        ids, _collect_source_shards(terms, entity_idx), sums, factors, ridge
    )


def solve_items(
    item_rows: pa.Table,
    messages: pa.Table,
    rank: int,
    ridge: float,
    with_terms: bool = True,
) -> pa.Table:
    """Solve the items whose interactions are in ``item_rows``, in chunks of bounded size.

    When several tasks read the same messages, only the one with ``with_terms`` set also solves the
    items that arrive as partial terms.
    """
    terms = messages.drop_columns("vectors").filter(messages["vectors"].is_null())
    assigned_terms = terms if with_terms else terms.filter(terms["id"].is_null())
    solutions = [solve_terms(assigned_terms, rank, ridge)]
    if item_rows:
        (_, gram), (item_idx, _) = _split_rows_and_gram(terms, rank), encode(
            item_rows["id"]
        )
        pair_counts = np.bincount(
            item_idx, pc.list_value_length(item_rows["columns"]).to_numpy()
        )
        chunk_ids = (np.cumsum(pair_counts) // _PAIRS_PER_TURN)[item_idx]
        unpacked = _unpack_vector_packets(messages, rank)
        for chunk_id in np.unique(chunk_ids):
            solutions.append(
                _solve_items_from_viewers(
                    item_rows.filter(chunk_ids == chunk_id), *unpacked, gram, ridge
                )
            )
    return _concat_tables(*solutions)


def gram_root(batches: Iterator[pa.RecordBatch], rank: int) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's ``factors``, either vectors or roots, to a single Gram matrix root."""
    partial_grams = (
        _sum_outer_products(to_matrix(batch["factors"], rank)) for batch in batches
    )
    yield pa.record_batch(_build_gram_row(sum(partial_grams, np.zeros((rank, rank)))))


def _solve_items_from_viewers(
    item_rows: pa.Table,
    users: np.ndarray,
    shard_offsets: np.ndarray,
    gram: np.ndarray,
    ridge: float,
) -> pa.Table:
    """Solve items from all their interactions and the output of ``_unpack_vector_packets``."""
    (item_idx, ids), rank = encode(item_rows["id"]), len(gram)
    lengths, local_offsets = unpack_lists(item_rows["columns"])
    user_idx = (
        np.repeat(shard_offsets[item_rows["source"].to_numpy()], lengths)
        + local_offsets
    )
    pairs = (
        np.repeat(item_idx, lengths),
        user_idx,
        unpack_lists(item_rows["weights"])[1],
    )

    partner_counts, confidence, squared_norms = np.zeros((3, len(ids)))
    rhs, factors = np.zeros((2, len(ids), rank))
    for batch, vectors, weights in _batch_by_partner_count(len(ids), *pairs, users):
        if num_partners := weights.shape[1]:
            vectors = vectors.astype(np.float64)
            root, batch_rhs = _build_normal_equation(vectors, weights)
            lhs = gram + ridge * num_partners * np.eye(rank) + _sum_outer_products(root)
            factors[batch], rhs[batch] = (
                np.linalg.solve(lhs, batch_rhs)[:, :, 0],
                batch_rhs[:, :, 0],
            )
            partner_counts[batch], confidence[batch] = (
                num_partners,
                num_partners + weights.sum(axis=(1, 2)),
            )
            squared_norms[batch] = np.einsum("opf,opf->o", vectors, vectors)
    sums = partner_counts, confidence, squared_norms, rhs
    return _build_solution_table(
        ids, _collect_source_shards(item_rows, item_idx), sums, factors, ridge
    )


def _build_vector_packets(
    shard: int, solvers: pa.ChunkedArray, factors: np.ndarray
) -> dict:
    """Pack each user's vector once for each of their ``solvers``, preserving user order."""
    lengths, solver = unpack_lists(solvers)
    order = np.argsort(solver, kind="stable")
    user_idx = np.repeat(np.arange(len(lengths)), lengths)[order]
    solver = solver[order]
    offsets = np.arange(len(user_idx)) - np.searchsorted(solver, solver)
    starts = np.flatnonzero(offsets % _VECTORS_PER_PACKET == 0)
    vectors = [
        compress_array(np.float32(factors[packet_users]))
        for packet_users in np.split(user_idx, starts)[1:]
    ]
    return {
        "source": np.full(len(starts), shard, np.int32),
        "solver": solver[starts],
        "place": (offsets[starts] + np.diff(starts, append=len(user_idx))).astype(
            np.int32
        ),
        "vectors": pa.array(vectors, pa.binary()),
    }


def _unpack_vector_packets(
    messages: pa.Table, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors of all packets, ordered by source shard, and each shard's start offset."""
    packet_rows = np.flatnonzero(messages["vectors"].is_valid().to_numpy())
    source, end_offsets = (
        messages[name].take(packet_rows).to_numpy() for name in ("source", "place")
    )
    shard_sizes = np.zeros(source.max() + 1, np.int32)
    np.maximum.at(shard_sizes, source, end_offsets)
    shard_offsets = np.cumsum(shard_sizes, dtype=np.int32) - shard_sizes
    vectors = np.empty((shard_sizes.sum(), rank), np.float32)
    for row, end in zip(packet_rows, shard_offsets[source] + end_offsets):
        packet = decompressed(messages["vectors"][row].as_py()).reshape(-1, rank)
        vectors[end - len(packet) : end] = packet
    return vectors, shard_offsets


def _collect_source_shards(rows: pa.Table, entity_idx: np.ndarray) -> pa.ListArray:
    return pack_lists(
        np.bincount(entity_idx), rows["source"].to_numpy()[np.argsort(entity_idx)]
    )


def _build_solution_table(
    ids: pa.Array, shards: pa.ListArray, sums: tuple, factors: np.ndarray, ridge: float
) -> pa.Table:
    partner_counts, confidence, squared_norms, rhs = sums
    entity_penalty = ridge * partner_counts * np.square(factors).sum(axis=1)
    solution = {
        "id": ids,
        "shards": shards,
        "fit_loss": confidence - (rhs * factors).sum(axis=1) - entity_penalty,
        "penalty": entity_penalty + ridge * squared_norms,
        "factors": to_float_lists(factors),
    }
    return _concat_tables(solution, _build_gram_row(_sum_outer_products(factors)))


def _aggregate_terms(
    terms: pa.Table, group_idx: np.ndarray, rank: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Sum ``partners, confidence, squares, target`` by group.

    Returns those sums, all root vectors, and the group index of each root vector.
    """
    scalar_columns = ("partners", "confidence", "squares")
    sums = [np.bincount(group_idx, terms[name].to_numpy()) for name in scalar_columns]
    rhs = np.zeros((len(sums[0]), rank))
    np.add.at(rhs, group_idx, to_matrix(terms["target"], rank))
    root_group_idx = np.repeat(
        group_idx, pc.list_value_length(terms["factors"]).to_numpy() // rank
    )
    return [*sums, rhs], to_matrix(terms["factors"], rank), root_group_idx


def _user_factors(
    users: pa.Table, items: pa.Table, rank: int, ridge: float
) -> np.ndarray:
    """Solve for user factors in a basis where ``G + λnI`` is the identity.

    Users with equal ``n`` share that matrix. Most users have fewer items than factors, so the
    Woodbury identity reduces their equations to a smaller system.
    """
    items, gram = _split_rows_and_gram(items, rank)
    eigenvalues, basis = np.linalg.eigh(gram)
    item_factors = to_matrix(items.sort_by("id")["factors"], rank) @ basis
    factors = np.empty((len(users), rank))
    for batch, vectors, weights in _batch_by_partner_count(
        len(users), *_pairs(users), item_factors
    ):
        num_partners = weights.shape[1]
        scale = (eigenvalues + ridge * max(num_partners, 1)) ** -0.5
        root, rhs = _build_normal_equation(vectors * scale, weights)
        if num_partners < rank:
            dual = np.linalg.solve(
                np.eye(num_partners) + _sum_outer_products(root.mT), root @ rhs
            )
            solution = rhs - root.mT @ dual
        else:
            solution = np.linalg.solve(np.eye(rank) + _sum_outer_products(root), rhs)
        factors[batch] = solution[:, :, 0] * scale
    return factors @ basis.T


def _pairs(users: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, columns = unpack_lists(users["columns"])
    return (
        np.repeat(np.arange(len(users)), lengths),
        columns,
        unpack_lists(users["weights"])[1],
    )


def _batch_by_partner_count(
    num_entities: int,
    entity_idx: np.ndarray,
    partner_idx: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield entity indices, partner vectors and weights, batched by positive-weight partner count."""
    entity_idx, partner_idx, weights = (
        column[weights > 0] for column in (entity_idx, partner_idx, weights)
    )
    for batch, pair_idx in batch_equal_size_groups(
        entity_idx, num_entities, _PAIRS_PER_BATCH
    ):
        yield batch, factors.take(partner_idx[pair_idx], axis=0), weights[
            pair_idx, None
        ]


def _build_normal_equation(
    vectors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors whose outer products sum to ``Σ w·v·vᵀ``, and the right-hand side."""
    return np.sqrt(weights) * vectors, vectors.mT @ (1 + weights)


def _compute_partial_terms(
    shard: int, ids: pa.Array, *pairs_and_factors: np.ndarray
) -> pa.Table:
    """Compute one ``TERMS_SCHEMA`` row per id, of bounded size regardless of its partner count."""
    parts = []
    for batch, vectors, weights in _batch_by_partner_count(
        len(ids), *pairs_and_factors
    ):
        root, rhs = _build_normal_equation(vectors, weights)
        num_entities, num_partners, rank = root.shape
        root = (
            _compute_cholesky(_sum_outer_products(root))
            if num_partners > rank
            else root
        )
        parts.append(
            {
                "id": ids.take(batch),
                "source": np.full(num_entities, shard, np.int32),
                "partners": np.full(num_entities, num_partners),
                "confidence": num_partners + weights.sum(axis=(1, 2)),
                "squares": np.einsum("opf,opf->o", vectors, vectors),
                "target": to_float_lists(rhs[:, :, 0]),
                "factors": to_float_lists(root.reshape(num_entities, -1)),
            }
        )
    return _concat_tables(*parts)


def _sum_outer_products(vectors: np.ndarray) -> np.ndarray:
    return vectors.mT @ vectors


def _compute_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor. Jitter far below float32 precision handles singular input."""
    jitter = 1e-13 * (1 + np.linalg.trace(gram))[..., None, None]
    return np.linalg.cholesky(gram + jitter * np.eye(gram.shape[-1]), upper=True)


def _build_gram_row(gram: np.ndarray) -> dict:
    return {"factors": to_float_lists(_compute_cholesky(gram).reshape(1, -1))}


def _split_rows_and_gram(rows: pa.Table, rank: int) -> tuple[pa.Table, np.ndarray]:
    """Return the rows with a non-null id, and the Gram matrix rebuilt from the null-id rows."""
    roots = to_matrix(rows["factors"].filter(rows["id"].is_null()), rank)
    return rows.filter(rows["id"].is_valid()), _sum_outer_products(roots)


def _concat_tables(*parts: dict | pa.Table) -> pa.Table:
    return pa.concat_tables(
        map(pa.table, parts), promote_options="default"
    ).combine_chunks()
