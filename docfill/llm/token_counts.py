"""Count tokens under a unigram vocabulary without materializing the tokens.

Counts match the ``tokenizers`` library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer:
each space starts a word, which is segmented into the pieces with the highest total score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from docfill.llm.corpus import read_table, tokenizer_path
from docfill.llm.ragged import RaggedArray
from docfill.llm.tasks import apply_text_udf
from docfill.llm.words import WordCache, split_before

PIECE_VOCABULARY = "piece_bpe_32k.model"

# The space marker used in pieces, and the unknown-character penalty relative to the lowest score.
SPACE_SIGN = "▁"
_UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Token counter using a Viterbi search that tracks only the best score and its token count.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as a single token.
    """

    def __init__(
        self, pieces: Sequence[tuple[str, float]], byte_fallback: bool = False
    ) -> None:
        self.pieces = dict(pieces)
        self.byte_fallback = byte_fallback
        self._unknown_score = min(self.pieces.values()) - _UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceCounter:
        """Load the normal (non-special) pieces and their scores from any SentencePiece model."""
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = [(model.id_to_piece(i), model.get_score(i)) for i in normal_ids]
        return cls(pieces, byte_fallback=any(map(model.is_byte, ids)))

    def count(self, texts: pa.Array) -> pa.Array:
        text_bytes = RaggedArray.from_bytes(texts)
        words = split_before(text_bytes, text_bytes.values == ord(" "))
        return pa.array(self._cache.per_text(words).sums(np.int64))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._count_words)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.pieces if len(piece) == 1)

    def _count_words(self, words: list[str]) -> RaggedArray:
        """Count the tokens in each word. A literal ``SPACE_SIGN`` starts a word, like a space."""
        split_words = (
            word.replace(SPACE_SIGN, " ").removeprefix(" ").split(" ") for word in words
        )
        return RaggedArray.from_lists(
            [[self._viterbi(SPACE_SIGN + p) for p in parts] for parts in split_words]
        )

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation of ``word``.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces the current best. Ties therefore go to the longest final piece, and scores are
        summed in the same order as in ``tokenizers``.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unk_piece = (1, self._unknown_score, True)
            unk_matches = [
                (i, unk_piece)
                for i, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unk_matches], key=lambda match: match[0])

        # One entry per prefix of the word: (best score, token count, ends with an unknown).
        best = [(0.0, 0, False)]
        last_end = -1
        for end, (length, score, is_unk) in matches:
            total_score, num_tokens, prev_is_unk = best[end + 1 - length]
            total_score += score
            if not is_unk:
                num_tokens += 1
            elif self.byte_fallback:
                num_tokens += len(word[end].encode())
            elif not prev_is_unk:
                num_tokens += 1
            if end > last_end:
                best.append((total_score, num_tokens, is_unk))
                last_end = end
            elif total_score > best[-1][0]:
                best[-1] = (total_score, num_tokens, is_unk)
        return best[-1][1]


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_tokens``, the token count of the untruncated ``text`` (0 if null or empty).

    Rows are processed independently, so there is no shuffle, duplicates are preserved, and an
    empty input returns no rows. Ties between segmentations go to the longest final piece. Other
    columns are preserved, and an existing ``n_tokens`` column is overwritten.
    """
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(docs.sparkSession, counter, PieceCounter.count, "bigint"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of each document, for budgeting a training run."""
    counter = PieceCounter.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, counter).select("doc_id", "n_tokens")
