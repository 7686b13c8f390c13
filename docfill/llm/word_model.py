"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10

from docfill.llm.key_tables import KeyValueTable, Sums, count_keys, sum_values
from docfill.llm.ragged import RaggedArray
from docfill.llm.words import Words, lower_words

MAX_BROADCAST_WORDS = 1 << 18


class UnigramModel:
    """Counts all tokens in ``training``: lowercased words, plus one end-of-text token per text.

    At most ``head_size`` vocabulary entries are broadcast. This limit does not affect the scores.
    """

    def __init__(
        self, training: DataFrame, head_size: int = MAX_BROADCAST_WORDS
    ) -> None:
        counts = count_keys(training, _tokenize, "string")
        token_count, self.vocabulary_size = counts.agg(
            F.sum("count"), count("*")
        ).first()
        self.token_count = token_count or 0
        log_counts = counts.withColumn("value", log10(col("count") + 1))
        self.values = KeyValueTable(_tokenize, log_counts, head_size, self._results)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability)."""
        return sum_values(docs, self.values)

    def _results(self, sums: Sums) -> dict[str, Column]:
        log_denominator = math.log10(self.token_count + self.vocabulary_size + 1)
        return {
            "n_tokens": sums.n_keys,
            "n_known": sums.n_valued,
            "base_score": sums.total - sums.n_keys * log_denominator,
        }


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercased words, appending an empty string as the end-of-text token."""
    words = lower_words(texts)
    content = RaggedArray.from_bytes(words.items)
    ends = words.offsets[1:]
    terminated = RaggedArray(
        content.values, np.insert(content.offsets, ends, content.offsets[ends])
    )
    tokens = terminated.to_bytes().cast(pa.binary()).view(pa.string())
    return Words(tokens, words.offsets + np.arange(len(words.offsets)))
