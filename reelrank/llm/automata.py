"""Probabilistic automata over the bytes of tokens, and their inference from examples."""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

END = 256
NUM_SYMBOLS = END + 1
NUM_BIGRAM_STATES = 128
# Characters in a class share probability mass, which smooths estimates from sparse data.
CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables, indexed by state and symbol. The start state is 0."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, token: bytes) -> float:
        state, total = 0, 0.0
        for symbol in token:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][END]


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_format(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Infer an automaton from examples using ALERGIA (Carrasco and Oncina, 1994).

    Prefix tree states are visited most frequent first. Each is merged into the best statistically
    compatible red (finalised) state, or promoted to red if there is none.
    """
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[END] += 1

    red_states = {root: 0}
    while frontier := [
        (child.counts.total(), parent, symbol)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        _, parent, symbol = max(frontier, key=lambda edge: edge[0])
        child = parent.children[symbol]
        if candidates := [
            state
            for state in red_states
            if _are_states_compatible(state, child, significance)
        ]:
            parent.children[symbol] = max(
                candidates, key=lambda target: _merge_log_likelihood(target, child)
            )
            _fold(parent.children[symbol], child)
        else:
            red_states[child] = len(red_states)

    counts = np.zeros((len(red_states), NUM_SYMBOLS))
    for state, state_id in red_states.items():
        counts[state_id, list(state.counts)] = list(state.counts.values())
    successors = np.full(counts.shape, counts.sum(axis=1).argmax())
    for state, state_id in red_states.items():
        successors[state_id, list(state.children)] = [
            red_states[target] for target in state.children.values()
        ]
    return _build_smoothed_automaton(counts, _compute_class_prior(counts), successors)


def fit_bigram_automaton(examples: Iterable[bytes]) -> Automaton:
    """Fit a bigram model of ordinary tokens, whose state is the last ASCII character read."""
    return bigram_automaton_from_counts(pair_counts(examples))


def pair_counts(examples: Iterable[bytes]) -> np.ndarray:
    """Count how often each symbol follows each character. Counts are additive across examples."""
    symbols = np.array(
        [symbol for example in examples for symbol in (*example, END)], np.int64
    )
    # ``END`` transitions back to state 0, where the next example starts.
    bigram_ids = np.roll(symbols, 1) % NUM_BIGRAM_STATES * NUM_SYMBOLS + symbols
    return np.bincount(bigram_ids, minlength=NUM_BIGRAM_STATES * NUM_SYMBOLS).reshape(
        NUM_BIGRAM_STATES, NUM_SYMBOLS
    )


def bigram_automaton_from_counts(counts: np.ndarray) -> Automaton:
    """Build the same model as ``fit_bigram_automaton`` from precomputed ``pair_counts``."""
    successors = np.tile(
        np.arange(NUM_SYMBOLS) % NUM_BIGRAM_STATES, (NUM_BIGRAM_STATES, 1)
    )
    return _build_smoothed_automaton(
        counts, _compute_class_prior(np.eye(NUM_BIGRAM_STATES, NUM_SYMBOLS)), successors
    )


def repetition_log_likelihood(token: bytes, concentration: float = 4.0) -> float:
    """Return the log-likelihood under a model of filler text that favours repeated characters.

    A seen character is weighted by its count so far, and an unseen one by ``concentration``.
    """
    log_numerator = sum(
        math.log(concentration / 64) + math.lgamma(count)
        for count in Counter(token).values()
    )
    return (
        log_numerator
        + math.lgamma(concentration)
        - math.lgamma(concentration + len(token))
    )


def _are_states_compatible(left: _State, right: _State, significance: float) -> bool:
    """Apply Hoeffding's test to every symbol of both states and their matching descendants."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        left_visits = left.counts.total()
        right_visits = right.counts.total()
        bound = scale * (left_visits**-0.5 + right_visits**-0.5)
        if scale * right_visits**-0.5 >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_visits
                    - right.counts[symbol] / right_visits
                )
                > bound
            ):
                return False
            if symbol in left.children and symbol in right.children:
                stack.append((left.children[symbol], right.children[symbol]))
    return True


def _merge_log_likelihood(target: _State, source: _State) -> float:
    visits = target.counts.total() + 1
    return sum(
        count * math.log((target.counts[symbol] + 1 / 64) / visits)
        for symbol, count in source.counts.items()
    )


def _fold(target: _State, source: _State) -> None:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _compute_class_prior(counts: np.ndarray) -> np.ndarray:
    """Convert each row to a strictly positive distribution, uniform within character classes."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for char_class in CHARACTER_CLASSES:
        members = list(char_class.encode())
        probs[:, members] = probs[:, members].mean(axis=1, keepdims=True) + 0.1 / len(
            members
        )
    probs[:, END] += 0.05
    probs += 0.05 / NUM_SYMBOLS
    return probs / probs.sum(axis=1, keepdims=True)


def _build_smoothed_automaton(
    counts: np.ndarray, prior: np.ndarray, successors: np.ndarray
) -> Automaton:
    """Apply Witten-Bell smoothing, weighting the prior by each state's distinct symbol count."""
    prior_weight = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
    probs = (counts + prior_weight * prior) / (
        counts.sum(axis=1, keepdims=True) + prior_weight
    )
    return Automaton(np.log(probs).tolist(), successors.tolist())
