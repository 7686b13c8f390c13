"""Vectorized word splitting for batches of texts, with results cached per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docfill.llm.ragged import RaggedArray, lengths_to_offsets

_CACHE_BYTES = 64 << 20

# Limits how many uncached words are converted to Python objects at once.
_WORDS_PER_BATCH = 16_384


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has ``items[offsets[i]:offsets[i + 1]]``."""

    items: pa.Array
    offsets: np.ndarray

    def per_text(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.items)

    def where(self, mask: np.ndarray) -> Words:
        return Words(self.items.filter(mask), lengths_to_offsets(mask)[self.offsets])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.items.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = Words(parts.values, parts.offsets.to_numpy())
    return words.where(pc.binary_length(words.items).to_numpy() > 0)


def lower_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then split with :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_before(texts: RaggedArray, word_start_mask: np.ndarray) -> Words:
    """Split ``texts`` before each byte flagged in ``word_start_mask``, preserving all bytes."""
    is_boundary = np.append(word_start_mask, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        RaggedArray(texts.values, boundaries).to_bytes(),
        np.searchsorted(boundaries, texts.offsets),
    )


def as_strings(words: pa.Array) -> list[str]:
    """Decode ``words`` as UTF-8, substituting replacement characters for invalid bytes."""
    raw = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [word.decode(errors="replace") for word in raw]


def find_indices(vocabulary: pa.Array, queries: pa.Array) -> np.ndarray:
    """Return the index of each query in the larger ``vocabulary`` array, or -1 if absent.

    Neither array may contain duplicates.
    """
    query_indices = (
        pc.index_in(vocabulary, value_set=queries.cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(query_indices >= 0)
    indices = np.full(len(queries), -1)
    indices[query_indices[hits]] = hits
    return indices


class WordCache:
    """A cache of the integer list that ``compute`` returns for each word, cleared when full."""

    def __init__(
        self, compute: Callable[[list[str]], RaggedArray], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def per_text(self, words: Words) -> RaggedArray:
        """Return the concatenated integer lists of each text's words, computing cache misses."""
        if self._words.nbytes + self._lists.values.nbytes > self._max_bytes:
            self._forget()
        distinct_words, word_indices = words.distinct()
        cache_indices = find_indices(self._words, distinct_words)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses).cast(self._words.type)
            computed = [
                self._compute(
                    as_strings(uncached_words[start : start + _WORDS_PER_BATCH])
                )
                for start in range(0, len(uncached_words), _WORDS_PER_BATCH)
            ]
            self._lists = RaggedArray.concatenate([self._lists, *computed])
            self._words = pa.concat_arrays([self._words, uncached_words])
        return self._lists.take(cache_indices).take(word_indices).joined(words.offsets)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._lists = RaggedArray.from_lists([])
