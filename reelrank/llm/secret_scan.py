"""Detect credentials using regex rules and formats inferred from labelled examples.

The rules require a keyword or a known pattern. Inferred formats also detect standalone credentials:
every token at least as long as a labelled one is scored by its log-odds under each format against
a background model of prose or repetitive filler.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    least,
    lit,
    octet_length,
    rtrim,
)

from reelrank.llm.automata import (
    Automaton,
    fit_bigram_automaton,
    infer_format,
    bigram_automaton_from_counts,
    pair_counts,
    repetition_log_likelihood,
)
from reelrank.llm.batches import (
    lengths_to_bounds,
    map_batches,
    map_text_column,
    slice_text_batches,
    text_or_empty,
)
from reelrank.llm.words import TokenizedTexts, build_translation_table
from reelrank.scratch import materialize, materialize_measured

# Maps each kind to its regex and the minimum length of the value in the last capture group.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
INFERRED_KIND = "inferred"
TOKEN_CHARACTERS = (string.ascii_letters + string.digits + "+/_.-").encode()
TOKEN_RULE = build_translation_table(
    set(range(256)) - set(TOKEN_CHARACTERS), fold_case=False
)
# Tokens of at least this length are scored even if every labelled value is longer.
LONG_TOKEN_LENGTH = 16
FEWEST_EXAMPLES = 8
MOST_EXAMPLES = 2000
MOST_EXAMPLE_BYTES = 500_000
MAX_KINDS = 100
# Approximate number of background tokens each task caches to avoid emitting duplicates.
TOKEN_CACHE_SIZE = 500_000
FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "log_odds": pa.float64(),
    }
)
EXAMPLES_SCHEMA = pa.schema({"kind": pa.string(), "value": pa.string()})
PAIR_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "count": pa.int64()})
ODDS_SCHEMA = pa.schema({"kind": pa.string(), "odds": pa.float64()})


class Token(NamedTuple):
    """A rule match or a token matching a learned format. ``value`` is a suffix of the span."""

    row: int
    kind: str
    start: int
    end: int
    value: bytes


@dataclass(frozen=True)
class SecretFormat:
    """A format matching tokens whose log-odds against the background model reach ``threshold``."""

    automaton: Automaton
    threshold: float


@dataclass(frozen=True)
class SecretScanner:
    """Scan text with the regex rules and learned formats.

    The formats only score tokens of at least ``shortest`` characters.
    """

    formats: dict[str, SecretFormat] = field(default_factory=dict)
    ordinary: Automaton = field(default_factory=lambda: fit_bigram_automaton([]))
    shortest: int = LONG_TOKEN_LENGTH
    skipped: tuple[str, ...] = ()

    def findings(self, column: str = "text") -> Column:
        """Return an array of ``kind, start, end, value_start, log_odds`` structs for each text.

        Findings cover the full text and are ordered by start offset, then by rule. Each rule yields
        its leftmost non-overlapping matches, excluding those whose value is too short. Tokens that
        match a learned format are added with kind ``inferred`` unless they overlap a rule match.
        ``log_odds`` is the value's maximum score across formats, or null if there are no formats.
        Null and empty texts have no findings. Ids, duplicate rows and other columns have no effect.
        """
        return_type = pa.list_(FINDING_TYPE)
        return map_text_column(
            lambda texts: pa.array(self._scan(texts), return_type), return_type, column
        )

    def redact(self, docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
        """Replace each detected value with ``marker``, preserving all rows, columns and nulls."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [
                _redact(text.as_py(), findings, marker) if findings else None
                for text, findings in zip(texts, self._scan(texts))
            ]
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            "text", coalesce(map_text_column(redact_batch, pa.string()), "text")
        )

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        findings = [[] for _ in range(len(texts))]
        matches = list(_find_rule_matches(texts))
        for row, kind, start, end, value in [*matches, *self._inferred(texts, matches)]:
            max_log_odds = max(self._odds(value), default=None)
            findings[row].append((kind, start, end, end - len(value), max_log_odds))
        return [
            sorted(row_findings, key=lambda finding: finding[1])
            for row_findings in findings
        ]

    def _inferred(self, texts: pa.Array, matches: list[Token]) -> Iterator[Token]:
        rows, starts, values = _candidates(texts, matches, self.shortest)
        encoded = values.dictionary_encode()
        matches_format = np.array(
            [self._fits(value) for value in encoded.dictionary.to_pylist()], bool
        )
        for index in np.flatnonzero(
            matches_format[encoded.indices.to_numpy()]
        ).tolist():
            start, value = int(starts[index]), values[index].as_py()
            yield Token(
                int(rows[index]), INFERRED_KIND, start, start + len(value), value
            )

    def _fits(self, value: bytes) -> bool:
        scored_formats = zip(self._odds(value), self.formats.values())
        return any(log_odds >= fmt.threshold for log_odds, fmt in scored_formats)

    def _odds(self, value: bytes) -> list[float]:
        baseline = max(
            self.ordinary.log_likelihood(value), repetition_log_likelihood(value)
        )
        return [
            fmt.automaton.log_likelihood(value) - baseline
            for fmt in self.formats.values()
        ]


def fit_scanner(
    examples: DataFrame,
    max_examples: int = MOST_EXAMPLES,
    margin: float = 10.0,
    min_examples: int = FEWEST_EXAMPLES,
    most_bytes: int = MOST_EXAMPLE_BYTES,
) -> SecretScanner:
    """Infer one format per kind from ``kind, value`` rows. A null kind marks a background token.

    Each format is trained on a sample of its kind's distinct values, regardless of length, limited
    to ``max_examples`` values and ``most_bytes`` in total. Kinds with fewer than ``min_examples``
    values, or none within the byte limit, are listed in the scanner's ``skipped``. An empty input
    produces a rules-only scanner.

    The minimum scored token length is that of the shortest labelled value, capped at 16 characters.
    The background model uses every distinct alphabetic or numeric token of at least that length;
    other tokens are excluded because they might be unlabelled credentials. Each format's threshold
    is ``margin`` above both zero and the highest background log-odds, so labelled passwords that
    are dictionary words cannot cause false positives on prose.
    """
    trimmed_value = rtrim("value", lit(".=")).alias("value")
    valid_examples = materialize(
        examples.select("kind", trimmed_value).filter("value != ''").distinct()
    )
    value_bytes = octet_length("value")

    def sample_values(kind: str) -> list[bytes]:
        sort_keys = [crc32("value"), "value"]
        kind_examples = valid_examples.filter(
            (col("kind") == kind) & (value_bytes <= most_bytes)
        )
        cumulative_bytes = F.sum(value_bytes).over(
            Window.partitionBy("kind").orderBy(*sort_keys)
        )
        sampled = (
            kind_examples.orderBy(*sort_keys)
            .limit(max_examples)
            .withColumn("bytes", cumulative_bytes)
        )
        return [
            row.value.encode()
            for row in sampled.filter(col("bytes") <= most_bytes).collect()
        ]

    kind_stats = (
        valid_examples.dropna()
        .groupBy("kind")
        .agg(F.count("*"), F.min(value_bytes))
        .take(MAX_KINDS + 1)
    )
    if len(kind_stats) > MAX_KINDS:
        raise ValueError(f"A scanner takes at most {MAX_KINDS} kinds of credential")
    automata = {}
    skipped = ()
    min_length = LONG_TOKEN_LENGTH
    for kind, count, kind_min_length in sorted(kind_stats):
        if count >= min_examples and (sample := sample_values(kind)):
            automata[kind], min_length = infer_format(sample), min(
                min_length, kind_min_length
            )
        else:
            skipped += (kind,)
    if not automata:
        return SecretScanner(skipped=skipped)
    background_tokens = valid_examples.filter(
        isnull("kind") & (value_bytes >= min_length)
    )
    background_model = _fit_background_model(background_tokens)
    max_log_odds = _max_log_odds(background_tokens, automata, background_model)
    formats = {
        kind: SecretFormat(automata[kind], margin + max_log_odds.get(kind, 0.0))
        for kind in automata
    }
    return SecretScanner(formats, background_model, min_length, skipped)


def extract_training_examples(docs: DataFrame) -> DataFrame:
    """Extract examples for ``fit_scanner`` from a corpus, using rule matches as labels.

    Labelled values are extracted first because they determine the minimum background token length.
    Most of the vocabulary is shorter, so it is filtered out within each task.
    """
    texts = docs.select(text_or_empty().alias("text"))
    labelled, metrics = materialize_measured(
        map_batches(texts, _extract_labelled_values, EXAMPLES_SCHEMA),
        shortest=least(F.min(octet_length("value")), lit(LONG_TOKEN_LENGTH)),
    )
    return labelled.union(
        map_batches(
            texts, partial(_extract_background_tokens, **metrics), EXAMPLES_SCHEMA
        )
    )


def _fit_background_model(tokens: DataFrame) -> Automaton:
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = sum(
            map(pair_counts, map(_get_plain_values, batches)), pair_counts([])
        ).ravel()
        yield np.flatnonzero(counts), counts[counts > 0]

    counts = pair_counts([])
    for pair, total in (
        map_batches(tokens, count_bigrams, PAIR_COUNTS_SCHEMA)
        .groupBy("pair")
        .sum("count")
        .collect()
    ):
        counts.flat[pair] = total
    return bigram_automaton_from_counts(counts)


def _max_log_odds(
    tokens: DataFrame, automata: dict[str, Automaton], background_model: Automaton
) -> dict[str, float]:
    """Return each format's maximum log-odds over alphabetic or numeric ``tokens``, floored at 0."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for values in map(_get_plain_values, batches):
            models = background_model, *automata.values()
            scores = np.array(
                [list(map(model.log_likelihood, values)) for model in models]
            )
            yield list(automata), (scores[1:] - scores[0]).max(axis=1, initial=0.0)

    return dict(
        map_batches(tokens, score_batches, ODDS_SCHEMA)
        .groupBy("kind")
        .max("odds")
        .collect()
    )


def _get_plain_values(batch: pa.RecordBatch) -> list[bytes]:
    return list(
        filter(_is_alpha_or_digits, batch["value"].cast(pa.binary()).to_pylist())
    )


def _extract_labelled_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        unique_matches = {
            (token.kind, token.value.rstrip(b".="))
            for token in _find_rule_matches(batch["text"])
        }
        if examples := [
            (kind, value.decode()) for kind, value in unique_matches if value
        ]:
            yield zip(*examples)


def _extract_background_tokens(
    batches: Iterator[pa.RecordBatch], shortest: int
) -> Iterator[tuple]:
    seen = set()
    for batch in slice_text_batches(batches):
        *_, values = _candidates(
            batch["text"], list(_find_rule_matches(batch["text"])), shortest
        )
        new_tokens = set(values.unique().to_numpy(zero_copy_only=False)) - seen
        background_tokens = [
            token.decode() for token in new_tokens if _is_alpha_or_digits(token)
        ]
        yield [None] * len(background_tokens), background_tokens
        if len(seen) > TOKEN_CACHE_SIZE:
            seen.clear()
        seen |= new_tokens


def _is_alpha_or_digits(token: bytes) -> bool:
    return token.isalpha() or token.isdigit()


def _find_rule_matches(texts: pa.Array) -> Iterator[Token]:
    """Yield the matches of every rule, in rule order."""
    for kind, (pattern, min_length) in RULES.items():
        # Prefilter with Arrow's regex matcher, which is much faster but does not return offsets.
        has_match = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(value := match[match.lastindex]) >= min_length:
                    yield Token(row, kind, *match.span(), value.encode())


def _candidates(
    texts: pa.Array, matches: list[Token], shortest: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row, start and value of each sufficiently long token that overlaps no match."""
    words = TokenizedTexts(texts, TOKEN_RULE)
    token_indices = np.flatnonzero(words.ends - words.starts >= shortest)
    rows, starts, _ = words.spans(token_indices, token_indices + 1)
    values = pc.ascii_rtrim(
        words.spelled().take(token_indices).view(pa.string()), "."
    ).view(pa.binary())
    lengths = pc.binary_length(values).to_numpy()

    # A text has no more characters than bytes, so character offsets stay within its byte range.
    is_matched = np.zeros(len(words.raw), bool)
    for match in matches:
        is_matched[words.byte_bounds[match.row] :][match.start : match.end] = True
    prefix_sums = lengths_to_bounds(is_matched)
    offsets = words.byte_bounds[rows] + starts
    is_candidate = (lengths >= shortest) & (
        prefix_sums[offsets] == prefix_sums[offsets + lengths]
    )
    return rows[is_candidate], starts[is_candidate], values.filter(is_candidate)


def _redact(text: str, findings: list[tuple], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start, _ in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
