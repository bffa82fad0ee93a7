"""Derive word-level training labels from annotated spans, or infer them from document labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ordermill.llm.toxicity.crf import extract_spelling_features
from ordermill.llm.words import Words, mix_hashes

_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_MIN_RATE_RATIO = 12.0
_REPEATED_WORDS = 4


def label_words(words: Words, is_toxic: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of toxic words. A text's annotated ``spans`` replace its inferred labels."""
    tags = _find_toxic_words(words, is_toxic) & is_toxic[words.owners]
    starts, ends = words.character_spans(*[np.arange(len(tags))] * 2)
    for text_index in np.flatnonzero(spans.is_valid()):
        word_slice = slice(*words.offsets[text_index : text_index + 2])
        tags[word_slice] = False
        for span in filter(None, spans[text_index].as_py()):
            tags[word_slice] |= (ends[word_slice] > (span["start"] or 0)) & (
                starts[word_slice] < (span["end"] or 0)
            )
    return tags


def is_original(words: Words) -> np.ndarray:
    """Return a mask of texts in which at least half of the n-grams appear in no earlier text.

    Without this near-duplicate check, every rare word in a heavily duplicated toxic text would be
    labelled toxic.
    """
    word_hashes = ngram_hashes = words.hashes()
    for shift in range(1, _REPEATED_WORDS):
        ngram_hashes = mix_hashes(ngram_hashes) + np.roll(word_hashes, -shift)
    _, first_indices, inverse = np.unique(
        ngram_hashes, return_index=True, return_inverse=True
    )
    return (
        2 * words.sum_per_text(words.owners[first_indices][inverse] == words.owners)
        >= words.counts
    )


def _find_toxic_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Flag words whose spelling or stem is strongly and significantly associated with toxic texts.

    Each distinct word counts once per text, so a stem accumulates counts from all of its forms.
    """
    vocab_size = len(words.vocabulary)
    text_indices, word_ids = np.divmod(
        np.unique(words.owners * vocab_size + words.codes), max(vocab_size, 1)
    )
    doc_freq, toxic_doc_freq = (
        np.bincount(ids, minlength=vocab_size)
        for ids in (word_ids, word_ids[is_toxic[text_indices]])
    )
    base_rate = toxic_doc_freq.sum() / max(len(word_ids), 1)
    toxic_mask = np.zeros(vocab_size, bool)
    for hashes in extract_spelling_features(words) if 0 < base_rate < 1 else ():
        _, feature_indices = np.unique(hashes, return_inverse=True)
        total_freq = np.bincount(feature_indices, doc_freq)
        toxic_freq = np.bincount(feature_indices, toxic_doc_freq)
        clean_freq = total_freq - toxic_freq
        llr = _log_likelihood_ratio_term(
            toxic_freq, total_freq * base_rate
        ) + _log_likelihood_ratio_term(clean_freq, total_freq * (1 - base_rate))
        is_overrepresented = toxic_freq / base_rate >= _MIN_RATE_RATIO * clean_freq / (
            1 - base_rate
        )
        toxic_mask |= (is_overrepresented & (llr >= _MIN_LOG_LIKELIHOOD_RATIO))[
            feature_indices
        ]
    return toxic_mask[words.codes]


def _log_likelihood_ratio_term(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1) / expected)
