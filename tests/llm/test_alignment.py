"""Test token alignment against a byte-by-byte reference that encodes each text in full."""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import alignment
from reelrank.llm.byte_tokenizers import ByteTokenizer, SpacePrefixedTexts
from reelrank.llm.galloping import galloping_search
from reelrank.llm.queries import (
    ALIGNED_TOKENIZERS,
    read_corpus_table,
    tokenizer_alignment,
)
from reelrank.llm.tokenizing import tokenizer_file
from reelrank.scratch import materialize
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

# Fuzz inputs are built from fragments that the two tokenizers treat specially.
FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 　à€漢🎬",
    *(
        "  ",
        " ",
        " ",
        "'s",
        "it",
        "Word",
        "42",
        "?!",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=1 + seed % 25))
    for seed in range(1500)
]
ROWS = [
    *((doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text != LONG_TEXT),
    (-9, "a literal ▁ is read back as a space"),
    (-10, generate_text(5, 30_000)),
    *enumerate(FUZZ_TEXTS[:300]),
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = map(tokenizer_file, ALIGNED_TOKENIZERS)
    tokenizer = Tokenizer.from_file(a_path)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def brute_links(text: str | None) -> list[tuple]:
    """Return ``(group, a_index, b_index, a_id, b_id)`` for each token pair that shares a byte."""
    if not text:
        return []
    tokenizer, sp_processor = libraries()
    a_encoding = tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = sp_processor.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in sp_processor.id_to_piece(b_ids)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a_encoding.tokens, b_bytes)
    )
    links, a_ids = [(-1, -1, -1)], a_encoding.ids
    for i, j in dict.fromkeys(zip(*byte_to_token, strict=True)):
        group, last_i, last_j, *_ = links[-1]
        links.append((group + (i != last_i and j != last_j), i, j, a_ids[i], b_ids[j]))
    return links[1:]


def brute_force_summaries(rows: list[tuple]) -> list[tuple]:
    """Return ``doc_id``, the four counts, ``n_best``, ``count_sum`` and the serialized groups."""
    pair_counts = Counter(link[3:] for _, text in rows for link in brute_links(text))
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = []
    for doc_id, text in rows:
        links, groups = brute_links(text), defaultdict(lambda: ({}, {}))
        for group, i, j, a_id, b_id in links:
            groups[group][0][i], groups[group][1][j] = str(a_id), str(b_id)
        serialized = ";".join(
            "|".join(",".join(ids.values()) for ids in pair) for pair in groups.values()
        )
        distinct_counts = [len({link[field] for link in links}) for field in (1, 2, 0)]
        n_best = sum(pair_counts[link[3:]] == max_counts[link[4]] for link in links)
        count_sum = sum(pair_counts[link[3:]] for link in links)
        summaries.append(
            (doc_id, *distinct_counts, len(links), n_best, count_sum, serialized)
        )
    return summaries


def run_alignment(spark, rows):
    tokenizer_paths = map(tokenizer_file, ALIGNED_TOKENIZERS)
    return materialize(
        alignment.align_tokens(documents(spark, rows), *tokenizer_paths, spell=True)
    )


@pytest.fixture(scope="module")
def aligned(spark):
    return run_alignment(spark, ROWS)


@given(st.sets(st.integers(0, 3000), max_size=400), st.integers(1, 40))
def test_galloping_search_matches_binary_search(probes, step):
    probes = np.array(sorted(probes), np.int64)
    targets = np.arange(0, 3000 + step, step)
    assert (
        galloping_search(probes, targets).tolist()
        == np.searchsorted(targets, probes).tolist()
    )


@pytest.mark.parametrize("name", ALIGNED_TOKENIZERS)
def test_per_word_encoding_matches_full_text_encoding(name):
    word_tokenizer, text_tokenizer = (
        ByteTokenizer.from_file(tokenizer_file(name)) for _ in range(2)
    )
    assert word_tokenizer.words_apart
    text_tokenizer.words_apart, texts = False, SpacePrefixedTexts(pa.array(FUZZ_TEXTS))
    (ids, is_lossless), (expected_ids, _) = word_tokenizer.encode(
        texts
    ), text_tokenizer.encode(texts)
    assert ids.to_pylist() == expected_ids.to_pylist() and is_lossless.all()


def test_links_match_overlapping_token_pairs(aligned):
    expected = [(doc_id, *link) for doc_id, text in ROWS for link in brute_links(text)]
    actual = zip(*alignment.explode_token_links(aligned).toArrow().to_pydict().values())
    assert Counter(actual) == Counter(expected)
    assert (
        aligned.filter("n_a < n_b").count() > 10 < aligned.filter("n_a > n_b").count()
    )
    unaligned_df = aligned.filter("n_links = 0").select("doc_id", "n_a", "n_b")
    assert_same_rows(unaligned_df, [(doc_id, 0, 0) for doc_id in (-1, -2, -9, None)])


@pytest.mark.parametrize("most_shipped", [1, 3000, 10**9])
def test_link_support_is_independent_of_broadcast_limit(aligned, most_shipped):
    renamed_df = aligned.withColumnRenamed("groups", "row")
    support_df = alignment.compute_link_support(
        renamed_df, alignment.count_links(aligned), most_shipped
    )
    columns = ["doc_id", *alignment.COUNTS, "n_best", "count_sum", "row"]
    assert_same_rows(support_df.select(*columns), brute_force_summaries(ROWS))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, rows):
    aligned_df = run_alignment(spark, rows)
    support_df = alignment.compute_link_support(
        aligned_df, alignment.count_links(aligned_df)
    )
    assert_same_rows(support_df, [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows])
    assert alignment.explode_token_links(aligned_df).count() == 0


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    a_path, b_path = map(tokenizer_file, ALIGNED_TOKENIZERS)
    tokenizer_config = json.loads(Path(a_path).read_text())
    tokenizer_config["model"]["vocab"]["Ġthe"] = 70_000
    (tmp_path / "wide.json").write_text(json.dumps(tokenizer_config))
    docs = documents(spark, [(1, "the")])
    aligned_df = alignment.align_tokens(
        docs, b_path, f"{tmp_path}/wide.json", spell=True
    )
    (piece_id,) = libraries()[1].encode("the")
    assert collect_sorted_rows(aligned_df.select("groups")) == [(f"{piece_id}|70000",)]


def test_tokenizer_alignment_query_matches_brute_force(spark, data_dir):
    docs = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        tokenizer_alignment(spark, data_dir),
        [
            (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
            for *fields, groups in brute_force_summaries(docs)
        ],
    )
