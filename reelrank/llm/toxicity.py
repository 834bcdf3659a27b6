"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on de-obfuscated text."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.batches import (
    map_batches,
    map_text_column,
    run_bounds,
    slice_text_batches,
)
from reelrank.llm.labelled import MAX_EXAMPLES, sample_labelled_texts
from reelrank.llm.words import TokenizedTexts
from reelrank.scratch import materialize, materialize_measured

# Common English insults and their default weights, which fitting on labels can override.
INSULTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 1.0,
    "cretin": 1.0,
    "dumbass": 1.0,
    "idiot": 1.0,
    "imbecile": 1.0,
    "kill yourself": 2.0,
    "loser": 0.6,
    "moron": 1.0,
    "scum": 0.8,
    "shut up": 0.5,
    "stupid": 0.7,
}
# Allowlist of harmless phrases containing a word that is often an insult.
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)
# Maps each Latin letter to its Cyrillic, Greek and digit lookalikes.
# The digit 1 can stand for i or l, so both letters normalise to i.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "һнНΗ",
    "i": "іІιΙӏlL1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Symbols used as letters in leetspeak.
SYMBOL_SUBSTITUTIONS = str.maketrans({"@": "a", "$": "s", "!": "i"})
SYMBOL_RUN_PATTERN = re.compile("[@$!]+")
BLANK, DROPPED, UNSEEN = ord(" "), 0, 0xFFFFFFFF

MAX_LEXICON_BYTES = 16 << 20
# An entry ending in this wildcard is a stem, and matches every word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 10)
# Each word is modelled as neutral or toxic, with a toxic prior of one in a thousand. The lift is
# the ratio of a toxic word's frequency in toxic documents to its frequency in clean ones.
TOXIC_WORD_PRIOR, TOXIC_WORD_LIFT = 1e-3, 40.0
MATCHES_TYPE = pa.struct({"weight": pa.float64(), "n_words": pa.int64()})
COUNT_COLUMNS = ("clean", "toxic", "spare_clean", "spare_toxic")
TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), **dict.fromkeys(COUNT_COLUMNS, pa.int64())}
)


class TextNormalizer:
    """Normalises text to lowercase words separated by single spaces, with homoglyphs folded."""

    def __init__(self):
        self._table = np.full(0x110000, UNSEEN, np.uint32)
        for letter, homoglyphs in HOMOGLYPHS.items():
            self._table[[ord(homoglyph) for homoglyph in homoglyphs]] = ord(letter)

    def __call__(self, texts: list[str]) -> list[str]:
        """Return the normalised texts, with a space before and after every word."""
        decomposed = [
            unicodedata.normalize("NFKD", text).replace("\n", " ") for text in texts
        ]
        joined = SYMBOL_RUN_PATTERN.sub(self._unsigned, f" {' \n '.join(decomposed)} ")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        folded = self._table[code_points]
        if len(unseen := np.unique(code_points[folded == UNSEEN])):
            self._table[unseen] = [self._fold(chr(code)) for code in unseen]
            folded = self._table[code_points]
        folded = folded[folded != DROPPED]
        is_space = folded == BLANK
        folded = folded[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        return folded.tobytes().decode("utf-32-le").split("\n")[: len(texts)]

    def entries(self, entries: list[str]) -> list[str]:
        """Normalise lexicon entries, preserving stem wildcards."""
        pairs = zip(self(entries), entries)
        return [
            folded.strip() + STEM_WILDCARD * entry.endswith(STEM_WILDCARD)
            for folded, entry in pairs
        ]

    @classmethod
    def _unsigned(cls, match: re.Match) -> str:
        """Replace symbols with letters if the word continues, or ends in a vowel and ``$$``."""
        text, end = match.string, match.end()
        word_continues = cls._fold(text[end]) != BLANK and "!!" not in match[0]
        ends_in_ss = match[0].endswith("$$") and text[end - 3].lower() in "aeiou@430"
        return (
            match[0].translate(SYMBOL_SUBSTITUTIONS)
            if word_continues or ends_in_ss
            else match[0]
        )

    @staticmethod
    def _fold(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Cf" or 0x300 <= ord(character) < 0x370:
            return DROPPED
        return (
            ord(character.lower()[0])
            if category[0] in "LMN" or character == "\n"
            else BLANK
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of words, stems and phrases, with an allowlist and a calibration curve.

    A text's log-odds are the dot product of ``curve`` and ``(1, log weight, log length)``, so its
    matched weight is divided by a power of its length. By default, two insults in 200 words score
    about 0.5.
    """

    lexicon: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    curve: tuple[float, float, float] = (8.0, 4.0, -2.0)

    def matches(self, column: str = "text") -> Column:
        """Return a ``weight, n_words`` struct for the full text.

        Matches inside an exception phrase are ignored. Of the remaining matches that start at the
        same word, only the highest weight counts.
        """
        return map_text_column(_LexiconMatcher(self).matches, MATCHES_TYPE, column)

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words.

        Rows are scored independently, so ids, duplicates and other columns have no effect. Empty
        input returns no rows.
        """
        return map_text_column(_LexiconMatcher(self).scores, pa.float64(), column)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = MAX_EXAMPLES,
    most_bytes: int = MAX_LEXICON_BYTES,
) -> ToxicityModel:
    """Refit ``base_model`` on the ``toxic`` labels of at most ``max_examples`` documents.

    Words and stems that are sufficiently likely to be toxic are added to the lexicon, weighted by
    posterior probability and purity. The lexicon is serialised with the tasks, so exceeding
    ``most_bytes`` raises an error. The calibration curve is fitted on a 25% holdout set, using a
    lexicon learned from the remaining examples. Examples are deduplicated. Without labels, the
    model is unchanged.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples).distinct()
    is_holdout = pmod(xxhash64("text"), lit(4)) == 0
    examples = materialize(examples.withColumn("spare", is_holdout))
    sums = {name: F.sum(name) for name in COUNT_COLUMNS}
    agg_exprs = [total.alias(name) for name, total in sums.items()]
    words = (
        map_batches(examples, _count_terms, TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(*agg_exprs)
    )
    words, totals = materialize_measured(words, **sums)
    stems = words.withColumn("letters", explode(lit(list(STEM_LENGTHS))))
    stem = concat(left("term", "letters"), lit(STEM_WILDCARD)).alias("term")
    stems = stems.filter("letters <= length(term)").groupBy(stem).agg(*agg_exprs)
    terms = words.union(materialize(stems.filter("toxic + spare_toxic > 0")))
    seed_lexicon = dict(
        zip(
            TextNormalizer().entries([*base_model.lexicon]), base_model.lexicon.values()
        )
    )

    def fit_on_splits(*prefixes: str) -> ToxicityModel:
        clean_cols, toxic_cols = (
            [prefix + name for prefix in prefixes] for name in ("clean", "toxic")
        )
        learned_lexicon = _learn_terms(
            terms, totals, clean_cols, toxic_cols, seed_lexicon, most_bytes
        )
        return replace(base_model, lexicon=seed_lexicon | learned_lexicon)

    holdout = examples.filter("spare").select(
        "label", fit_on_splits("").matches().alias("found")
    )
    holdout = (
        holdout.groupBy("found.weight", "found.n_words", "label").count().toArrow()
    )
    weights, lengths, is_toxic, counts = (
        column.to_numpy() for column in holdout.columns
    )
    curve = _fit_calibration_curve(
        np.array(base_model.curve),
        _calibration_features(weights, lengths),
        is_toxic,
        counts,
    )
    return replace(fit_on_splits("", "spare_"), curve=tuple(curve.round(6).tolist()))


class _LexiconMatcher:
    """Matches lexicon entries with an Aho-Corasick automaton built lazily on the executor."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.fold = None
        self.automaton = None

    def matches(self, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            self._measure(texts), fields=list(MATCHES_TYPE)
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        weights, lengths = self._measure(texts)
        scores = _sigmoid(_calibration_features(weights, lengths) @ self.model.curve)
        return pa.array(np.where(lengths > 0, scores.round(12), 0.0))

    def _measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.automaton is None:
            self._build()
        normalised = self.fold(texts.to_pylist())
        weights = [
            self._weight(text) if len(self.automaton) else 0.0 for text in normalised
        ]
        return np.array(weights, float), np.array(
            [text.count(" ") - 1 for text in normalised]
        )

    def _build(self) -> None:
        self.fold, self.automaton = TextNormalizer(), ahocorasick.Automaton()
        entries = {**self.model.lexicon, **dict.fromkeys(self.model.exceptions)}
        for entry, weight in zip(self.fold.entries([*entries]), entries.values()):
            if (pattern := f" {entry} ".removesuffix(f"{STEM_WILDCARD} ")).strip():
                self.automaton.add_word(pattern, (len(pattern), weight))
        self.automaton.make_automaton()

    def _weight(self, text: str) -> float:
        matches = [
            (end - length, -end, weight is not None, weight)
            for end, (length, weight) in self.automaton.iter(text)
        ]
        max_weight_by_start, exception_end = {}, -1
        for start, negated_end, is_lexicon_entry, weight in sorted(matches):
            if not is_lexicon_entry:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return sum(max_weight_by_start.values())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each word's document frequency per ``COUNT_COLUMNS`` category, for each batch slice."""
    normalizer = TextNormalizer()
    num_categories = len(COUNT_COLUMNS)
    for batch in slice_text_batches(batches, 6 << 20):
        words = TokenizedTexts(pa.array(normalizer(batch["text"].to_pylist())))
        word_ids, vocabulary = words.numbered()
        occurrences = np.sort(
            np.repeat(np.arange(len(batch)), words.counts) << 32 | word_ids
        )
        doc_indices, word_ids = np.divmod(
            occurrences[run_bounds(occurrences)[:-1]], 1 << 32
        )
        category = batch["label"].to_numpy() + 2 * batch["spare"].to_numpy(
            zero_copy_only=False
        )
        counts = np.bincount(
            word_ids * num_categories + category[doc_indices],
            minlength=num_categories * len(vocabulary),
        )
        yield vocabulary.cast(pa.string()), *counts.reshape(-1, num_categories).T


def _learn_terms(
    terms: DataFrame,
    totals: dict,
    clean_cols: list[str],
    toxic_cols: list[str],
    seed_lexicon: dict,
    most_bytes: int,
) -> dict[str, float]:
    """Weight likely toxic terms and ``seed_lexicon`` terms by Bayes' rule on the count columns.

    A term is down-weighted if it appears in more clean documents than expected for a toxic term.
    """
    clean_total, toxic_total = (
        sum(totals[name] or 0 for name in names) for names in (clean_cols, toxic_cols)
    )
    if not clean_total or not toxic_total:
        return {}
    toxic_share = toxic_total / (clean_total + toxic_total)
    clean_log_ratio = -np.log(1 - toxic_share + toxic_share * TOXIC_WORD_LIFT)
    toxic_log_ratio = clean_log_ratio + np.log(TOXIC_WORD_LIFT)
    clean_count = sum(map(col, clean_cols))
    toxic_count = sum(map(col, toxic_cols))
    log_likelihood_ratio = clean_count * clean_log_ratio + toxic_count * toxic_log_ratio
    expected_toxic_count = (
        (clean_count + toxic_count) * toxic_share * np.exp(toxic_log_ratio)
    )
    purity = least(try_divide(toxic_count, expected_toxic_count), lit(1.0)).alias(
        "purity"
    )
    is_seed = col("term").isin(*seed_lexicon)
    log_odds = log_likelihood_ratio + when(is_seed, 2.0).otherwise(
        np.log(TOXIC_WORD_PRIOR)
    )
    selected_terms, metrics = materialize_measured(
        terms.filter(is_seed | (log_odds > -3)).select(
            "term", log_odds.alias("odds"), purity
        ),
        size=zeroifnull(F.sum(octet_length("term"))),
    )
    if metrics["size"] > most_bytes:
        raise ValueError(
            f"The lexicon has {metrics['size']} bytes; allow more, or label less"
        )
    return {
        term: round(float(_sigmoid(term_log_odds)) * term_purity**2, 4)
        * max(seed_lexicon.get(term, 1.0), 1.0)
        for term, term_log_odds, term_purity in sorted(selected_terms.collect())
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibration_features(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the feature matrix, smoothed to avoid log(0) and inflated scores for short texts."""
    return np.column_stack(
        [np.ones(len(weights)), np.log(weights + 0.25), np.log(lengths + 50)]
    )


def _fit_calibration_curve(
    prior: np.ndarray, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, L2-regularised towards ``prior``."""
    coefs, l2_weights = prior, np.array([0.05, 1.0, 1.0])

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        penalty = l2_weights @ (candidate - prior) ** 2 / 2
        return counts @ (np.logaddexp(0, log_odds) - labels * log_odds) + penalty

    for _ in range(30):
        scores = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (scores - labels)) + l2_weights * (
            coefs - prior
        )
        hessian = (features.T * (counts * scores * (1 - scores))) @ features + np.diag(
            l2_weights
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 4**damping for damping in range(5)), key=loss)
    return coefs
