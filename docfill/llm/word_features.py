"""Word and character n-gram features for a text classifier, and vocabulary selection.

Each word is represented by the word itself and one byte n-gram for each length from 3 to 8,
including boundary markers. For each length, the most predictive in-vocabulary n-gram is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from docfill.llm.ragged import RaggedArray, ragged_arange, lengths_to_offsets
from docfill.llm.words import Words, split_words

NGRAM_LENGTHS = range(3, 9)

_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_FREQUENT_WORDS = 256
_EM_ITERATIONS = 24

# Keys are counted one partition at a time to keep the hash tables small.
_KEY_PARTITIONS = 11

# Pseudo-count of negative examples added to every feature, which down-weights rare features.
_SMOOTHING = 2.0
_MIN_PROBABILITY = 1e-3


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into runs of alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    content = RaggedArray.from_bytes(texts)
    normalized_bytes = content.values.tobytes().translate(_NON_ALNUM_TO_SPACE.lower())
    cleaned = RaggedArray(np.frombuffer(normalized_bytes, np.uint8), content.offsets)
    return split_words(cleaned.to_bytes().cast(pa.binary()).view(pa.string()))


def feature_keys(words: pa.Array) -> Iterator[RaggedArray]:
    """Yield the keys for each feature type: word hashes first, then n-grams of each length.

    One n-gram starts at every byte of a word. Its key is 0 if it would run past the end of the word.
    """
    lowercased = pc.utf8_lower(words).cast(pa.string())
    delimited = RaggedArray.from_bytes(
        pc.binary_join_element_wise("<", lowercased, ">", "")
    )
    yield RaggedArray(_hash_words(delimited), np.arange(len(words) + 1))

    padded = np.concatenate([delimited.values, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(delimited.values), "<u8", padded, strides=(1,))
    for length in NGRAM_LENGTHS:
        ngrams = byte_windows << 8 * (8 - length)
        for bytes_left in range(1, length):
            ngrams[np.maximum(delimited.offsets[1:] - bytes_left, 0)] = 0
        yield RaggedArray(ngrams, delimited.offsets)


def _hash_words(words: RaggedArray) -> np.ndarray:
    terms = (ragged_arange(words.lengths).values << 8 | words.values).view(np.uint64)
    terms *= _HASH_MULTIPLIER
    terms ^= terms >> 29
    terms *= _HASH_MULTIPLIER
    return RaggedArray(terms, words.offsets).sums(np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """Known ``keys`` per feature type, least predictive first. Ids run from 1 across all types.

    ``evidence`` holds, by id, the probability that the feature alone causes a positive label.
    """

    keys: list[pd.Index]
    evidence: np.ndarray

    def inputs(self, words: pa.Array) -> np.ndarray:
        """Return one row per word: its word id, then its n-gram ids. 0 means out of vocabulary."""
        ids = np.zeros((len(words), len(self.keys)), np.int32)
        id_offsets = 1 + lengths_to_offsets([len(type_keys) for type_keys in self.keys])
        for feature_type, keys in enumerate(feature_keys(words) if len(words) else ()):
            best = np.maximum.reduceat(
                self.keys[feature_type].get_indexer(keys.values), keys.offsets[:-1]
            )
            ids[:, feature_type] = np.where(
                best >= 0, id_offsets[feature_type] + best, 0
            )
        return ids


def build_vocabulary(
    words: pa.Array, texts: RaggedArray, labels: np.ndarray
) -> Vocabulary:
    """Select the features that predict the labels, plus the most frequent words for context.

    ``texts`` holds indices into ``words``. Labels apply to whole texts but are caused by only a few
    words, so a network with access to every feature would overfit by memorizing the texts.
    """
    texts = RaggedArray.from_lists([np.unique(text) for text in texts])
    positives = texts.take(np.flatnonzero(labels == 1))
    doc_freq, pos_doc_freq = (
        np.bincount(docs.values, minlength=len(words)) for docs in (texts, positives)
    )
    min_precision = (1 + pos_doc_freq.sum() / max(doc_freq.sum(), 1)) / 2
    frequent_words = words.take(np.argsort(-doc_freq, kind="stable")[:_FREQUENT_WORDS])
    frequent_keys = next(feature_keys(frequent_words)).values

    candidates = []
    word_features = []
    occurrences = []
    for keys in feature_keys(words):
        word_ids, key_ids, selected = _select_discriminative_keys(
            keys, doc_freq, pos_doc_freq, min_precision
        )
        if not candidates:
            selected = np.concatenate([selected, np.setdiff1d(frequent_keys, selected)])
        word_features.append(np.stack([word_ids, sum(map(len, candidates)) + key_ids]))
        candidates.append(selected)
        occurrences.append(np.bincount(key_ids, doc_freq[word_ids], len(selected)))

    probs = _fit_noisy_or(
        positives, np.hstack(word_features), np.concatenate(occurrences), len(words)
    )
    keys, evidence = [], [np.zeros(1)]
    probs_by_type = RaggedArray(
        probs, lengths_to_offsets([len(type_keys) for type_keys in candidates])
    )
    for type_keys, type_probs in zip(candidates, probs_by_type, strict=True):
        indices = np.flatnonzero(
            (type_probs >= _MIN_PROBABILITY) | np.isin(type_keys, frequent_keys)
        )
        indices = indices[np.argsort(type_probs[indices], kind="stable")]
        keys.append(pd.Index(type_keys[indices]))
        evidence.append(type_probs[indices])
    return Vocabulary(keys, np.concatenate(evidence))


def _select_discriminative_keys(
    keys: RaggedArray,
    doc_freq: np.ndarray,
    pos_doc_freq: np.ndarray,
    min_precision: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the keys that occur repeatedly, and mostly in positive texts.

    Return the word index and key index of each occurrence, followed by the selected keys.
    """
    matches = []
    partition_ids = (keys.values % _KEY_PARTITIONS).astype(np.uint8)
    for partition in range(_KEY_PARTITIONS):
        positions = np.flatnonzero((partition_ids == partition) & (keys.values != 0))
        word_ids = np.searchsorted(keys.offsets, positions, side="right") - 1
        key_ids, _ = pd.factorize(keys.values[positions])
        counts, pos_counts = (
            np.bincount(key_ids, freq[word_ids]) for freq in (doc_freq, pos_doc_freq)
        )
        is_discriminative = (pos_counts >= 2) & (pos_counts >= counts * min_precision)
        matches.append(np.stack([word_ids, positions])[:, is_discriminative[key_ids]])
    word_ids, positions = np.hstack(matches)
    return word_ids, *pd.factorize(keys.values[positions])


def _fit_noisy_or(
    positives: RaggedArray,
    word_features: np.ndarray,
    occurrences: np.ndarray,
    word_count: int,
) -> np.ndarray:
    """Estimate each feature's noisy-OR probability, treating occurrences as independent trials.

    Expectation maximization distributes responsibility for each positive text among its features.
    Features that merely co-occur with the true causes receive less with each iteration.
    """
    text_ids, text_word_ids, (word_ids, feature_ids) = (
        positives.owners(),
        positives.values,
        word_features,
    )
    probs = np.full(len(occurrences), 0.01)
    for _ in range(_EM_ITERATIONS):
        word_hazards = np.bincount(word_ids, -np.log1p(-probs)[feature_ids], word_count)
        text_probs = -np.expm1(
            -np.bincount(text_ids, word_hazards[text_word_ids]) - _MIN_PROBABILITY
        )
        word_weights = np.bincount(text_word_ids, 1 / text_probs[text_ids], word_count)
        probs *= np.bincount(feature_ids, word_weights[word_ids], len(probs)) / (
            occurrences + _SMOOTHING
        )
    return probs
