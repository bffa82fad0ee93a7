"""A linear-chain conditional random field that tags each word as clean or toxic.

The score of a tag sequence is the sum of the emission scores of its toxic words, plus
``transition`` for each adjacent toxic pair. With two tags, that single weight can express any
transition matrix. An emission score sums the hashed feature weights of the word, its prefixes and
suffix, and the adjacent words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow.compute as pc

from ordermill.llm.words import Words, hash_strings, mix_hashes

FEATURE_BITS = 21
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTH = 4
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Marginals:
    """Probabilities that each word is toxic, and that both it and the previous word are toxic."""

    toxic: np.ndarray
    toxic_pair: np.ndarray


@dataclass(frozen=True)
class Tagger:
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def untrained(cls) -> Tagger:
        """Return a tagger that labels every word as clean."""
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), -_MAX_LOG_ODDS, 0.0)

    def marginals(self, words: Words) -> Marginals:
        emissions = (
            _compute_emissions(words, _get_feature_indices(words), self.weights)
            + self.bias
        )
        return forward_backward(words, emissions, self.transition)


def extract_spelling_features(words: Words) -> list[np.ndarray]:
    """Return feature hashes for each vocabulary entry, in order: whole word, prefixes, suffix."""
    vocabulary = words.vocabulary
    prefixes = [
        pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _PREFIX_LENGTHS
    ]
    suffix = pc.utf8_slice_codeunits(vocabulary, -_SUFFIX_LENGTH)
    return [hash_strings(strings) for strings in (vocabulary, *prefixes, suffix)]


def fit_tagger(
    words: Words, tags: np.ndarray, l2_penalty: float = 0.3, num_iterations: int = 40
) -> Tagger:
    """Maximise the L2-penalised likelihood of boolean ``tags`` by resilient propagation (Rprop)."""
    if not tags.any():
        return Tagger.untrained()
    active_features, feature_indices = np.unique(
        _get_feature_indices(words), return_inverse=True
    )
    num_toxic_pairs = np.sum(tags & np.roll(tags, 1) & _has_predecessor(words))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, transition) = parameters[:-2], parameters[-2:]
        marginals = forward_backward(
            words,
            _compute_emissions(words, feature_indices, weights) + bias,
            transition,
        )
        residuals = marginals.toxic - tags
        weights_grad = (
            _sum_per_feature(words, feature_indices, residuals, len(active_features))
            + l2_penalty * weights
        )
        transition_grad = (
            marginals.toxic_pair.sum() - num_toxic_pairs + l2_penalty * transition
        )
        return np.concatenate([weights_grad, [residuals.sum(), transition_grad]])

    parameters = np.zeros(len(active_features) + 2)
    parameters[-2] = np.log(tags.mean())
    step_size = np.full_like(parameters, 0.2)
    prev_sign = np.zeros_like(parameters)
    for _ in range(num_iterations):
        grad_sign = np.sign(compute_gradient(parameters))
        sign_product = grad_sign * prev_sign
        step_size = np.minimum(
            step_size * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters -= step_size * prev_sign

    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = parameters[:-2]
    return Tagger(weights, *map(float, parameters[-2:]))


def forward_backward(
    words: Words, emissions: np.ndarray, transition: float
) -> Marginals:
    """Compute exact marginals for all texts at once.

    The texts are treated as a single chain with zero transition weight at text boundaries.
    """
    emission_factors = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factors = np.where(_has_predecessor(words), np.exp(transition), 1.0)
    forward = _compute_forward_odds(emission_factors, transition_factors)
    backward = _compute_forward_odds(
        emission_factors[::-1], np.roll(transition_factors, -1)[::-1]
    )[::-1]
    odds = forward * backward / emission_factors
    prev_forward = np.roll(forward, 1)
    pair_weight = transition_factors * prev_forward * backward
    return Marginals(
        toxic=odds / (1 + odds),
        toxic_pair=_has_predecessor(words)
        * pair_weight
        / (1 + prev_forward + backward + pair_weight),
    )


def _compute_forward_odds(
    emission_factors: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Compute the odds that each word is toxic, given the words up to and including it.

    The chain is split into blocks and processed in two passes, each vectorised across blocks. The
    first computes each block's transfer matrix, which propagates the odds to the next block. The
    second computes the per-word odds from each block's initial odds.
    """
    block_size = isqrt(len(emission_factors)) // 4 + 1

    def split_into_blocks(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([values, np.ones(-len(values) % block_size)])
        return padded.reshape(-1, block_size).T.copy()

    emission_blocks = split_into_blocks(emission_factors)
    transition_blocks = split_into_blocks(transition_factors)
    clean = np.array([[1.0], [0.0]])
    toxic = np.array([[0.0], [1.0]])
    for emission, transition in zip(emission_blocks, transition_blocks):
        clean, toxic = clean + toxic, emission * (clean + transition * toxic)
        scale = 1 / (clean[0] + toxic[0])
        clean, toxic = clean * scale, toxic * scale

    initial_odds = [0.0]
    for stay_clean, to_clean, to_toxic, stay_toxic in np.vstack(
        [clean, toxic]
    ).T.tolist():
        initial_odds.append(
            (to_toxic + initial_odds[-1] * stay_toxic)
            / (stay_clean + initial_odds[-1] * to_clean)
        )

    odds = np.array(initial_odds[:-1])
    result = np.empty_like(emission_blocks)
    for step, (emission, transition) in enumerate(
        zip(emission_blocks, transition_blocks)
    ):
        result[step] = odds = emission * (1 + transition * odds) / (1 + odds)
    return result.T.ravel()[: len(emission_factors)]


def _has_predecessor(words: Words) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0


def _get_feature_indices(words: Words) -> np.ndarray:
    """Return weight indices by feature template and vocabulary entry.

    The last two templates contribute to the next and previous word, respectively.
    """
    spelling_hashes = extract_spelling_features(words)
    hashes = np.stack([*spelling_hashes, spelling_hashes[0], spelling_hashes[0]])
    templates = np.arange(len(hashes), dtype=np.uint64)[:, None]
    return (mix_hashes(hashes + templates) >> np.uint64(64 - FEATURE_BITS)).astype(
        np.intp
    )


def _compute_emissions(
    words: Words, feature_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    *spelling_weights, next_weights, prev_weights = weights[feature_indices].astype(
        float
    )
    same_text = _has_predecessor(words)[1:]
    emissions = sum(spelling_weights)[words.codes]
    emissions[1:] += next_weights[words.codes[:-1]] * same_text
    emissions[:-1] += prev_weights[words.codes[1:]] * same_text
    return emissions


def _sum_per_feature(
    words: Words, feature_indices: np.ndarray, values: np.ndarray, num_features: int
) -> np.ndarray:
    """Sum per-word ``values`` by feature. This is the transpose of ``_compute_emissions``."""
    codes = words.codes
    vocab_size = feature_indices.shape[1]
    same_text = _has_predecessor(words)[1:]
    word_sums = np.bincount(codes, values, vocab_size)
    next_sums = np.bincount(codes[:-1], values[1:] * same_text, vocab_size)
    prev_sums = np.bincount(codes[1:], values[:-1] * same_text, vocab_size)
    template_sums = [*[word_sums] * (len(feature_indices) - 2), next_sums, prev_sums]
    return np.bincount(
        feature_indices.ravel(), np.concatenate(template_sums), num_features
    )
