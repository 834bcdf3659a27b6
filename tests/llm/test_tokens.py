"""Tests for per-section token counts and sequence packing, with ``tokenizers`` as the reference."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from reelrank.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from reelrank.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    field_sections,
    paragraph_sections,
)
from reelrank.llm.tokenizing import IdEncoder, OffsetEncoder, tokenizer_file
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

WORD_FILE, BYTE_FILE, RANK_FILE = map(
    tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken")
)
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORD_FILE, BYTE_FILE)}
ENCODERS = {path: IdEncoder(path) for path in TOKENIZERS}
FRAGMENTS = ["'s", "'LL", "the", "<|endoftext|>"]
FRAGMENTS += "aZÉßÿÞµİΣ9'.,!#$&(/?<| \n\x1c\x85\xa0\u0301🎬"


def encode_text(text: str | None, path: str = WORD_FILE):
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for path, encoder in ENCODERS.items():
        ids, bounds = encoder(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, bounds[1:-1])]
        assert actual == [encode_text(text, path).ids for text in texts]


def test_very_long_whitespace_run_is_fully_encoded():
    encoder = OffsetEncoder(RANK_FILE)
    text = "a" + " \n\n" * 20_000 + " b é🎬"
    assert list(zip(*encoder(text))) == encode_text(text, BYTE_FILE).offsets
    assert encoder("a" + " " * 1_500_000 + "b")[1][-1] == 1_500_002


def brute_force_counts(
    doc_id: int | None, sections: list[str], rule: str
) -> list[tuple]:
    tokens = encode_text("".join(sections), BYTE_FILE).offsets
    section_by_char = [
        section_id for section_id, section in enumerate(sections) for _ in section
    ]
    counts = [0.0 if rule == "proportional" else 0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in tokens:
        section_ids = section_by_char[start:end]
        for section_id in set(section_ids):
            crossing_counts[section_id] += len(set(section_ids)) > 1
            if rule == "proportional":
                counts[section_id] += section_ids.count(section_id) / len(section_ids)
        if rule != "proportional":
            counts[
                (
                    section_ids[0]
                    if rule == "first"
                    else max(section_ids, key=section_ids.count)
                )
            ] += 1
    bounds = list(accumulate(map(len, sections), initial=0))
    rows = enumerate(zip(bounds, bounds[1:], counts, crossing_counts))
    return [(doc_id, section_id, *stats, len(tokens)) for section_id, stats in rows]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_fields_follow_attribution_rule(spark, rule):
    rows = [
        (1, "the inter", "nation", "al news"),
        (2, "t", None, "he 🎬"),
        (3, "a", "n", ""),
    ]
    rows.append((4, None, None, None))
    df = create_small_df(
        spark, rows, "doc_id bigint, start string, name string, sections string"
    )
    sections = field_sections("start", "name", "sections", separator="")
    expected = [
        count_row
        for doc_id, a, b, c in rows
        for count_row in brute_force_counts(
            doc_id, [a or "", "", b or "", "", c or ""], rule
        )
    ]
    assert sum(row[5] for row in expected) == 7
    assert_same_rows(count_tokens(df, sections, RANK_FILE, rule).drop("name"), expected)


def test_paragraph_counts_match_brute_force_for_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "Title \n\n\nBody\n")]
    expected = []
    for doc_id, text in rows:
        *lines, last_line = (text or "").split("\n")
        paragraphs = [f"{line}\n" for line in lines] + [last_line] * bool(
            last_line or not lines
        )
        expected += brute_force_counts(doc_id, paragraphs, "majority")
    counts_df = count_tokens(documents(spark, rows), paragraph_sections(), RANK_FILE)
    assert_same_rows(counts_df.drop("name"), expected)
    assert count_tokens(documents(spark, []), paragraph_sections(), RANK_FILE).isEmpty()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 7, 3, 4, 5], 10) == (
        [0, 1, 1, 0, 2],
        [0, 0, 7, 6, 0],
        [10, 10, 5],
    )


def check_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert each sequence is contiguous from offset 0 and within capacity; return the lengths."""
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_sorted_rows(placements_df)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packing_includes_all_documents_and_splits_only_oversized_ones(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 2047), (2, "a " * 2048)]
    rows += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(3, 200)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(text).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(piece_ids), piece_ids.tobytes()))
    packed_df = pack_pieces(split_into_pieces(documents(spark, rows), WORD_FILE))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = check_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_underfull_bins_are_tree_merged_regardless_of_partitioning(spark):
    rng = random.Random(0)
    config = PackingConfig(capacity=1000, shard_items=24, fan_in=4)
    rows = [
        (doc_id, 0, rng.choice([2, 2, 3, 5, 9]), "kept", -1) for doc_id in range(380)
    ]
    pieces_df = create_small_df(
        spark, rows, "doc_id int, piece int, length int, item string, offset int"
    )
    packed_df = pack_pieces(pieces_df, config)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "item",
        "sequence_id",
        "offset",
    ]
    assert len(check_sequence_lengths(packed_df, 1000)) == 2
    assert_same_rows(pack_pieces(pieces_df.repartition(5), config), packed_df)


def test_every_underfull_bin_can_be_filled_from_other_shards(spark):
    id_shard_pairs = (
        spark.range(24).selectExpr("id", "pmod(xxhash64(id, 0), 3) AS shard").collect()
    )
    # Every bin in shard 0 has 4 tokens free; the other two shards each have one 4-token piece.
    short_piece_ids = {
        min(row.id for row in id_shard_pairs if row.shard == shard) for shard in (1, 2)
    }
    rows = [
        (n, 0, 4 if n in short_piece_ids else 10 if shard else 6)
        for n, shard in id_shard_pairs
    ]
    pieces_df = create_small_df(spark, rows, "doc_id bigint, piece int, length int")
    packed_df = pack_pieces(
        pieces_df, PackingConfig(capacity=10, shard_items=8, fan_in=8)
    )
    assert min(check_sequence_lengths(packed_df, 10)) == 6


def test_packs_all_null_id_pieces_too_large_to_share_a_bin(spark):
    pieces_df = spark.range(200).selectExpr(
        "bigint(NULL) doc_id", "0 piece", "6 length"
    )
    packed_df = pack_pieces(
        pieces_df, PackingConfig(capacity=10, shard_items=40, fan_in=8)
    )
    assert check_sequence_lengths(packed_df, 10) == [6] * 200


def test_packing_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []), WORD_FILE)).isEmpty()
    pieces_df = spark.range(1).select(col("id").alias("doc_id"), lit(0).alias("piece"))
    with pytest.raises(PySparkException, match="1 to 2048 tokens"):
        pack_pieces(pieces_df.withColumn("length", col("doc_id") + 2049))
