"""Tests for secret scanning. All credentials are synthetic, most from a seeded generator."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.automata import fit_bigram_automaton, infer_format
from reelrank.llm.secret_scan import (
    SecretScanner,
    fit_scanner,
    extract_training_examples,
)
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
FRAGMENTS = [
    "Token",
    "api_KEY",
    "ſecret",
    "to\u212aen",
    "=",
    ": ",
    '"',
    "é",
    " ",
    "\n",
    "AKIA",
]
FRAGMENTS += ["ABC123", "0123456789abcdef", "x.y-z"]


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def key(seed: int) -> str:
    return f"demo_{random_string(seed, 24)}"


def generate_long_word(seed: int) -> str:
    return "".join(word for word in words(seed, 12) if word.isascii())[:22]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=400)
def test_rules_find_leftmost_regex_matches(text):
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    (findings,) = SecretScanner()._scan(pa.array([text]))
    assert [finding[:3] for finding in findings] == sorted(
        expected, key=lambda span: span[1]
    )


def test_state_merging_preserves_prefix_and_generalises_suffix():
    automaton = infer_format(key(seed).encode() for seed in range(300))
    unseen_key = key(1000).encode()
    assert len(automaton.successors) == len("demo_") + 1
    assert np.exp(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)
    assert automaton.log_likelihood(unseen_key) == pytest.approx(
        -24 * math.log(62) - 4, abs=3
    )
    assert (
        automaton.log_likelihood(unseen_key[::-1])
        < automaton.log_likelihood(unseen_key) - 20
    )


def test_minority_format_keeps_separate_automaton_branch():
    examples = [key(seed) for seed in range(200)] + [
        f"pin-{random_string(n, 12, '01')}" for n in range(60)
    ]
    automaton = infer_format(map(str.encode, examples))
    background_model = fit_bigram_automaton([])
    for token in (b"pin-010011010111", key(1000).encode()):
        assert (
            automaton.log_likelihood(token)
            > background_model.log_likelihood(token) + 20
        )


def test_formats_learned_from_assignments_detect_standalone_credentials(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {generate_long_word(n)} api_key: '{key(n)}'")
        for n in range(40)
    ]
    rows += [
        (n, f"password={generate_long_word(n)} {generate_long_word(-n)}")
        for n in range(40, 60)
    ]
    standalone_text = f"é 4000123412341234 {generate_long_word(999)}, then {key(1000)}."
    docs_df = documents(spark, [*rows, (1000, standalone_text), *EDGE_CASE_ROWS])
    scanner = fit_scanner(extract_training_examples(docs_df))
    findings = collect_sorted_rows(docs_df.select("doc_id", scanner.findings()))
    assert len(findings) == len(rows) + 1 + len(EDGE_CASE_ROWS)
    kinds_by_doc = {
        doc_id: [span[0] for span in spans] for doc_id, spans in findings if spans
    }
    assert kinds_by_doc == {
        1000: ["inferred"],
        **{doc_id: ["assign"] for doc_id, _ in rows},
    }
    ((_, start, end, _, log_odds),) = dict(findings)[1000]
    assert standalone_text[start:end] == key(1000) and log_odds > 20


def test_detects_standalone_credential_as_short_as_training_examples(spark):
    # These credentials are synthetic.
    rows = [
        (n, f"{generate_text(n, 30)} token=demo_{random_string(n, 7)}")
        for n in range(60)
    ]
    docs_df = documents(
        spark,
        [*rows, (1000, f"{generate_text(1000, 30)} demo_{random_string(1000, 7)}.")],
    )
    redacted_df = (
        fit_scanner(extract_training_examples(docs_df))
        .redact(docs_df)
        .filter("doc_id = 1000")
    )
    assert redacted_df.first().text == f"{generate_text(1000, 30)} [REDACTED]."


@pytest.mark.parametrize("length", [300, 1000])
def test_learns_very_long_credential_format_and_redacts_standalone_match(spark, length):
    rows = [
        (n, f"{generate_text(n, 30)} token=eyJ{random_string(n, length)}")
        for n in range(60)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (1000, f"{generate_text(1000, 30)} eyJ{random_string(1000, length)} end"),
        ],
    )
    examples_df = extract_training_examples(docs_df)
    assert examples_df.filter("length(value) < 16").isEmpty()
    redacted_df = (
        fit_scanner(examples_df, most_bytes=40 * length)
        .redact(docs_df)
        .filter("doc_id = 1000")
    )
    assert redacted_df.first().text == f"{generate_text(1000, 30)} [REDACTED] end"


def test_background_model_and_thresholds_use_all_non_secret_tokens(spark):
    # These credentials are synthetic.
    tokens = [
        random_string(seed, 20, string.ascii_letters).encode() for seed in range(2500)
    ]
    rows = [
        (n, f"token={random_string(-n, 20, string.ascii_letters[:40])}9")
        for n in range(1, 30)
    ]
    docs_df = documents(spark, [*rows, *((0, token.decode()) for token in tokens)])
    scanner = fit_scanner(extract_training_examples(docs_df))
    background_model = fit_bigram_automaton(tokens)
    assert np.allclose(
        scanner.ordinary.log_probabilities, background_model.log_probabilities
    )
    learned_format = scanner.formats["assign"]
    log_odds = [
        learned_format.automaton.log_likelihood(token)
        - background_model.log_likelihood(token)
        for token in tokens
    ]
    assert learned_format.threshold == pytest.approx(10 + max(0, *log_odds))


def test_learns_formats_from_provided_examples_and_skips_kinds_with_too_few(spark):
    examples = [("demo", key(seed)) for seed in range(20)] + [
        ("rare", "x" * 20),
        ("demo", None),
    ]
    scanner = fit_scanner(create_small_df(spark, examples, "kind string, value string"))
    assert (list(scanner.formats), scanner.skipped) == (["demo"], ("rare",))


def test_redaction_masks_each_value_once_and_preserves_other_data(spark):
    digest = random_string(0, 40, "0123456789abcdef")
    access_key = "AKIA" + "X" * 16
    rows = [(1, f'é token = "{digest}" {access_key}, secret=short'), *EDGE_CASE_ROWS]
    expected = [(1, 'é token = "[REDACTED]" [REDACTED], secret=short'), *EDGE_CASE_ROWS]
    assert_same_rows(
        SecretScanner().redact(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_corpus_yields_no_learned_formats(spark):
    assert not fit_scanner(extract_training_examples(documents(spark, []))).formats
