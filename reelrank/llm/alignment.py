"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Each tokenization is a list of token end offsets in bytes. The shorter list's offsets are located in
the longer list by galloping search. Shared offsets split the tokens into *groups* that cover the
same bytes, and the difference between adjacent ranks gives the range of tokens that a token
overlaps. Each overlapping pair is a *link*. Links can be used to transfer labels, losses or logits
from one vocabulary to the other.

An alignment is stored as a ``path`` with one byte per link, in text order, indicating which side's
token ends at that link. A group ends where both tokens end.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, explode, struct, zeroifnull

from reelrank.llm.batches import (
    lengths_to_bounds,
    select_id_and_text,
    map_batches,
    concat_ranges,
    runs,
    segment_sums,
    slice_text_batches,
)
from reelrank.llm.byte_tokenizers import ByteTokenizer, SpacePrefixedTexts, split_bytes
from reelrank.llm.galloping import galloping_search
from reelrank.llm.tables import unwrap_with_columns
from reelrank.llm.words import concat_bytes
from reelrank.models.arrays import pack_lists
from reelrank.scratch import materialize

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PACKED = ("a_ids", "b_ids", "path")
ALIGNMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", *COUNTS), pa.int64()),
        **dict.fromkeys(PACKED, pa.binary()),
    }
)
ALIGNMENT_WITH_GROUPS_SCHEMA = ALIGNMENT_SCHEMA.append(pa.field("groups", pa.string()))
LINKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "group", "a_index", "b_index", "a_id", "b_id"), "int64")
)
PAIR_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "links": pa.int64()})
LINKS_PER_SLICE = 1 << 20
# Approximate number of id pair counts a task buffers before aggregating and emitting them.
PAIRS_PER_TASK = 1 << 21
MAX_BROADCAST_PAIRS = 1 << 21


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, spell: bool = False
) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, n_links, a_ids, b_ids, path`` for every row.

    ``a_path`` and ``b_path`` are tokenizer files accepted by ``ByteTokenizer.from_file``. Both
    tokenizers encode the full text, prefixed with a space and without truncation. Ids are packed as
    uint16, or uint32 if the vocabulary requires it; ``explode_token_links`` unpacks them. ``spell``
    adds a ``groups`` column with the ids formatted as a string: ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or if either tokenization does not reproduce its
    exact bytes. Rows are aligned independently and without a shuffle, so null ids, duplicate rows
    and other columns have no effect. Empty input produces no rows.
    """
    tokenizers = ByteTokenizer.from_file(a_path), ByteTokenizer.from_file(b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        formatter = _GroupFormatter()
        for rows in (
            rows
            for batch in slice_text_batches(batches)
            for rows in _align_batch(batch, tokenizers)
        ):
            yield [*rows.columns, formatter(rows)] if spell else rows.columns

    return map_batches(
        select_id_and_text(docs),
        align,
        ALIGNMENT_WITH_GROUPS_SCHEMA if spell else ALIGNMENT_SCHEMA,
    )


def explode_token_links(aligned: DataFrame) -> DataFrame:
    """Return one row per link: ``doc_id, group, a_index, b_index, a_id, b_id``.

    Group and token indices are 0-based within each text.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in _slice_by_link_count(batches):
            links = _LinkBatch(rows)
            row_indices = np.repeat(np.arange(len(rows)), np.diff(links.bounds))
            positions = [
                links.ended_before(end_flag) for end_flag in (BOTH_END, A_ENDS, B_ENDS)
            ]
            doc_positions = (
                position - position[links.bounds[row_indices]] for position in positions
            )
            ids = links.a_ids[positions[1]], links.b_ids[positions[2]]
            yield rows["doc_id"].take(row_indices), *doc_positions, *ids

    return map_batches(aligned.select(*ALIGNMENT_SCHEMA.names), unpack, LINKS_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``a_id, b_id, links, is_best`` for every linked pair of token ids.

    ``is_best`` marks the pair with the most links for each B id, including ties. Counts are
    pre-aggregated within each task, so frequent pairs do not skew the shuffle. The number of pairs
    per B id is bounded by A's vocabulary size.
    """
    partial_counts = map_batches(
        aligned.select(*COUNTS, *PACKED), _count_pairs, PAIR_COUNTS_SCHEMA
    )
    pairs = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = pairs.selectExpr(
        "pair >> 32 AS a_id", f"pair & {(1 << 32) - 1} AS b_id", "links"
    )
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return materialize(pairs.withColumn("is_best", col("links") == max_links))


def compute_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Drop the packed columns and add how frequent each row's links are according to ``counts``.

    ``count_sum`` is the sum of the counts of a row's links, and ``n_best`` is how many of them are
    a best pair. Pairs missing from ``counts`` contribute nothing, and rows without tokens get zeros.

    Pairs with more than ``1 / max_broadcast_pairs`` of all links are broadcast and looked up
    map-side; there can be at most ``max_broadcast_pairs`` of them. The remaining pairs contain no
    hot keys and are joined.
    """
    counts = counts.selectExpr("a_id << 32 | b_id AS pair", "links", "is_best")
    total_links = counts.agg(zeroifnull(F.sum("links"))).first()[0]
    is_frequent = col("links") > total_links // max_broadcast_pairs
    frequent_counts = counts.filter(is_frequent).toArrow().sort_by("pair")
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_counts.columns]
    )

    def look_up_support(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in _slice_by_link_count(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            yield _compute_batch_support(_LinkBatch(rows), *broadcast_counts.value)

    support_udf = arrow_udf(
        look_up_support, "n_best bigint, count_sum bigint, rare array<bigint>"
    )
    row_struct = struct(
        *map(col, (f"`{name}`" for name in aligned.drop(*PACKED).columns))
    )
    frequent_support = aligned.select(
        row_struct.alias("row"), support_udf(struct(*COUNTS, *PACKED)).alias("support")
    )
    frequent_support = materialize(
        frequent_support.selectExpr(
            "row", "support.*", "monotonically_increasing_id() AS n"
        )
    )
    rare_support = (
        frequent_support.select("n", explode("rare").alias("pair"))
        .join(counts.filter(~is_frequent).hint("merge"), "pair")
        .groupBy("n")
        .agg(count_if("is_best").alias("rare_best"), F.sum("links").alias("rare_sum"))
    )
    return unwrap_with_columns(
        frequent_support.join(rare_support.hint("merge"), "n", "left"),
        n_best=col("n_best") + zeroifnull("rare_best"),
        count_sum=col("count_sum") + zeroifnull("rare_sum"),
    )


def _align_batch(
    batch: pa.RecordBatch, tokenizers: Sequence[ByteTokenizer]
) -> Iterator[pa.RecordBatch]:
    """Yield two ``ALIGNMENT_SCHEMA`` batches: the rows where A has fewer tokens, then the rest."""
    texts = SpacePrefixedTexts(batch["text"])
    (a_ids, a_lossless), (b_ids, b_lossless) = (
        tokenizer.encode(texts) for tokenizer in tokenizers
    )
    is_valid = (
        a_lossless & b_lossless & (pc.binary_length(batch["text"]).to_numpy() > 0)
    )
    n_a, n_b = (ids.value_lengths().to_numpy() * is_valid for ids in (a_ids, b_ids))
    for mask, a_is_shorter in ((n_a < n_b, True), (n_a >= n_b, False)):
        a_tokens, b_tokens = (
            ids.values.to_numpy()[
                concat_ranges(ids.offsets.to_numpy()[:-1][mask], sizes[mask])
            ]
            for ids, sizes in ((a_ids, n_a), (b_ids, n_b))
        )
        a_ends = tokenizers[0].byte_ends(a_tokens)
        b_ends = tokenizers[1].byte_ends(b_tokens)
        a_bounds = lengths_to_bounds(n_a[mask])
        b_bounds = lengths_to_bounds(n_b[mask])
        if a_is_shorter:
            path, bounds = _path(a_ends, a_bounds, b_ends, A_ENDS)
        else:
            path, bounds = _path(b_ends, b_bounds, a_ends, B_ENDS)
        counts = (
            n_a[mask],
            n_b[mask],
            segment_sums(path == BOTH_END, bounds),
            np.diff(bounds),
        )
        values_and_offsets = zip(
            (a_tokens, b_tokens, path), (a_bounds, b_bounds, bounds)
        )
        packed = (
            split_bytes(values, offsets * values.itemsize)
            for values, offsets in values_and_offsets
        )
        yield pa.record_batch(
            [batch["doc_id"].filter(mask), *counts, *packed], schema=ALIGNMENT_SCHEMA
        )


def _path(
    short_ends: np.ndarray,
    short_bounds: np.ndarray,
    long_ends: np.ndarray,
    short_flag: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the alignment path for concatenated texts, and the bounds of each text's links."""
    last_overlap = galloping_search(short_ends, long_ends)
    is_shared_end = long_ends[last_overlap] == short_ends
    first_overlap = np.append(0, last_overlap + is_shared_end)[:-1]
    link_offsets = lengths_to_bounds(last_overlap - first_overlap + 1)
    path = np.full(link_offsets[-1], BOTH_END - short_flag, np.uint8)
    path[link_offsets[1:] - 1] = np.where(
        is_shared_end, np.uint8(BOTH_END), np.uint8(short_flag)
    )
    return path, link_offsets[short_bounds]


class _LinkBatch:
    """Concatenated links of a batch of aligned rows. Row ``i``'s links start at ``bounds[i]``."""

    def __init__(self, rows: pa.RecordBatch):
        path, self.bounds = concat_bytes(rows["path"])
        self.path = np.frombuffer(path, np.uint8)
        self.a_ids, self.b_ids = (self._ids(rows, side) for side in "ab")

    def ended_before(self, end_flag: int) -> np.ndarray:
        """Count the A tokens, B tokens or groups (per ``end_flag``) that end before each link."""
        return lengths_to_bounds(self.path & end_flag == end_flag)[:-1]

    def pairs(self) -> np.ndarray:
        """Pack each link's A and B ids into a single int64."""
        a_ids = self.a_ids[self.ended_before(A_ENDS)].astype(np.int64)
        return a_ids << 32 | self.b_ids[self.ended_before(B_ENDS)]

    def by_group(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's A ids followed by its B ids, and a parallel array of end flags.

        A group's last A and B ids are flagged ``A_ENDS`` and ``B_ENDS``; all other flags are 0.
        """
        a_last_indices, b_last_indices = (
            np.flatnonzero(self.path.compress(self.path & end_flag) == BOTH_END)
            for end_flag in (A_ENDS, B_ENDS)
        )
        sizes = np.diff(
            np.column_stack([a_last_indices, b_last_indices]), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        ids = np.empty(len(is_a), np.int32)
        flags = np.zeros(len(is_a), np.uint8)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = self.a_ids, self.b_ids
        group_last_indices = a_last_indices + b_last_indices + 1
        flags[group_last_indices - sizes[:, 1]], flags[group_last_indices] = (
            A_ENDS,
            B_ENDS,
        )
        return ids, flags

    @staticmethod
    def _ids(rows: pa.RecordBatch, side: str) -> np.ndarray:
        data = concat_bytes(rows[f"{side}_ids"])[0]
        num_tokens = rows[f"n_{side}"].to_numpy().sum()
        return np.frombuffer(
            data, np.uint16 if len(data) == 2 * num_tokens else np.uint32
        )


class _GroupFormatter:
    """Formats groups as strings using a lookup table of every id and delimiter combination."""

    def __init__(self):
        self._table = pa.array([], pa.large_binary())

    def __call__(self, rows: pa.RecordBatch) -> pa.Array:
        (ids, flags), delimiters = _LinkBatch(rows).by_group(), ",|;"
        if len(delimiters) * (max_id := int(ids.max(initial=0))) >= len(self._table):
            entries = (
                f"{n}{delimiter}"
                for n in range(1 << max_id.bit_length())
                for delimiter in delimiters
            )
            self._table = pa.array(entries, pa.large_binary())
        data, offsets = concat_bytes(self._table.take(len(delimiters) * ids + flags))
        bounds = lengths_to_bounds(rows["n_a"].to_numpy() + rows["n_b"].to_numpy())
        return pc.ascii_rtrim(split_bytes(data, offsets[bounds]).cast(pa.string()), ";")


def _slice_by_link_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in runs(batch["n_links"].to_numpy(), LINKS_PER_SLICE):
            yield batch[start:end]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> tuple:
        pairs, link_counts = pa.concat_arrays(partial_counts).flatten()
        encoded = pairs.dictionary_encode()
        return encoded.dictionary, np.bincount(encoded.indices, link_counts).astype(
            np.int64
        )

    partial_counts = []
    for rows in _slice_by_link_count(batches):
        partial_counts.append(pc.value_counts(_LinkBatch(rows).pairs()))
        if sum(map(len, partial_counts)) > PAIRS_PER_TASK:
            yield merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield merge_counts(partial_counts)


def _compute_batch_support(
    links: _LinkBatch,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.StructArray:
    """Return each row's support totals over ``frequent_pairs``, and the pairs of its other links."""
    pairs = links.pairs()
    encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    positions = np.searchsorted(frequent_pairs, distinct_pairs)
    is_frequent = positions < np.searchsorted(
        frequent_pairs, distinct_pairs, side="right"
    )
    sums = []
    for values in (is_best, counts):
        pair_values = np.zeros(len(distinct_pairs), values.dtype)
        pair_values[is_frequent] = values[positions[is_frequent]]
        sums.append(segment_sums(pair_values[codes], links.bounds))
    rare_indices = np.flatnonzero(~is_frequent[codes])
    rare_pairs = pack_lists(
        np.diff(np.searchsorted(rare_indices, links.bounds)), pairs[rare_indices]
    )
    return pa.StructArray.from_arrays(
        [*sums, rare_pairs], ["n_best", "count_sum", "rare"]
    )
