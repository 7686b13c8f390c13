"""Byte-level language model scoring using context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions, each identified by the byte's earlier bits.
Every decision has a context tree that branches on the preceding bytes, most recent first. Each node
uses the Krichevsky-Trofimov (KT) estimator, and its weighted probability is the mean of that
estimate and the product of its children's weighted probabilities:

    Pw(node) = (Pe(zeros, ones) + product of Pw(child)) / 2

The root is therefore a mixture of all prunings of the tree, weighted by how well each compresses
the training data. Scoring predicts every bit from that mixture without updating the model.

The model is stored as one n-gram table per context length. Training derives each table from the
next longer one, and scoring mixes their estimates from shortest to longest. Both steps only need to
co-locate the children of a single context, which is at most 65,536 n-grams for any corpus.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    xxhash64,
)

from docfill.llm.corpus import in_fold, read_table
from docfill.llm.key_tables import KeyValueTable, Sums, count_keys, sum_values
from docfill.llm.ragged import RaggedArray
from docfill.llm.word_model import UnigramModel
from docfill.llm.words import Words, lower_words
from docfill.workspace import materialize

DEPTH = 5
MAX_BROADCAST_NGRAMS = 1 << 20
HELD_OUT_FOLD, FOLDS = 2, 7

# A byte and its context must fit in a positive 64-bit key.
_MAX_DEPTH = 6
_GRAMS_PER_BATCH = 1 << 14
_END_OF_TEXT = "\n"

_WEIGHTED_SCHEMA = "key bigint, count bigint, log_children array<double>"
_MIXED_SCHEMA = (
    "key bigint, uses bigint, given array<double>, weight_left array<double>"
)


class _NgramLevel(NamedTuple):
    """The n-grams of one length, processed in batches that never split a parent context."""

    grams: DataFrame
    batch_count: int

    @classmethod
    def of(cls, grams: DataFrame) -> _NgramLevel:
        return cls(grams, grams.count() // _GRAMS_PER_BATCH + 1)

    def shorter(self) -> _NgramLevel:
        weighted_df = self._batches(self.grams, 16).applyInArrow(
            _propagate_weights, _WEIGHTED_SCHEMA
        )
        return _NgramLevel.of(materialize(weighted_df, "context-level"))

    def mix(self, keys: DataFrame, above: DataFrame) -> DataFrame:
        """Add this level's estimates for ``keys`` to the shorter-context mixture in ``above``.

        Each key's ``uses`` count is passed through unchanged.
        """
        query_df = keys.withColumn("count", lit(0))
        grams = self.grams.unionByName(query_df, allowMissingColumns=True)
        return (
            self._batches(grams, 16)
            .cogroup(self._batches(above, 8))
            .applyInArrow(_mix_probabilities, _MIXED_SCHEMA)
        )

    def _batches(self, rows: DataFrame, parent_shift: int) -> GroupedData:
        parent = shiftright("key", parent_shift)
        batch = pmod(xxhash64(parent), self.batch_count)
        return rows.withColumn("batch", batch).groupBy("batch")


class ContextTreeModel:
    """A CTW language model trained on the full text of every row in ``training``.

    Text is normalized by lowercasing ASCII letters, joining words with single spaces and appending
    a newline terminator, so null or blank text reduces to the terminator. Duplicate rows are each
    counted. With no training data, every byte costs eight bits.

    Args:
        depth: maximum context length, from 0 to 6 bytes.
        head_size: maximum number of n-grams to broadcast. Does not affect the scores.
    """

    def __init__(
        self,
        training: DataFrame,
        depth: int = DEPTH,
        head_size: int = MAX_BROADCAST_NGRAMS,
    ):
        if not 0 <= depth <= _MAX_DEPTH:
            raise ValueError(f"depth must be from 0 to {_MAX_DEPTH}")
        self.depth, self._head_size = depth, head_size
        self._grams_of = partial(_extract_ngrams, depth=depth)
        self._levels = [_NgramLevel.of(count_keys(training, self._grams_of, "bigint"))]
        for _ in range(depth):
            self._levels.insert(0, self._levels[0].shorter())

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

        Every row gets a finite score regardless of its id or length, and empty input gives empty
        output. Other columns are preserved unless they share a name with an output column.
        """
        return sum_values(docs, self.code_lengths(docs))

    def code_lengths(
        self, docs: DataFrame, and_training: bool = False
    ) -> KeyValueTable:
        """Return the code length in bits of each byte in ``docs``, given its context.

        N-grams unseen in training are included. Set ``and_training`` to also cover the training
        texts without rescanning them.
        """
        counts = count_keys(docs, self._grams_of, "bigint")
        *inner_levels, leaf_level = self._levels
        if and_training:
            counts = counts.unionByName(leaf_level.grams)
        *truncated_keys, full_keys = self._of_each_length(counts)

        mixture_df = docs.sparkSession.range(256, numPartitions=1).select(
            col("id").alias("key"),
            lit([0.0] * 8).alias("given"),
            lit([1.0] * 8).alias("weight_left"),
        )
        # Materialize each level, or Spark would re-plan the whole chain after every shuffle.
        for level, keys in zip(inner_levels, truncated_keys, strict=True):
            mixture_df = materialize(
                level.mix(keys, mixture_df).drop("uses"), "mixed-level"
            )
        bits = -sum(log2(col("given")[decision]) for decision in range(8))
        table = (
            leaf_level.mix(full_keys, mixture_df)
            .select("key", "uses", bits)
            .toDF("key", "count", "value")
        )
        table = materialize(table, "code-lengths")
        return KeyValueTable(self._grams_of, table, self._head_size, _results)

    def _of_each_length(self, counts: DataFrame) -> list[DataFrame]:
        """Return one DataFrame of truncated keys and their ``uses`` per context length, from 0."""
        lengths = range(self.depth + 1)
        truncated_keys = array(
            *(_truncate_context(self.depth - length) for length in lengths)
        )
        keys = (
            counts.select(posexplode(truncated_keys).alias("length", "key"), "count")
            .groupBy("length", "key")
            .agg(F.sum("count").alias("uses"))
        )
        keys = materialize(keys, "asked-grams")
        return [
            keys.filter(col("length") == length).drop("length") for length in lengths
        ]


def _results(bits: Sums) -> dict[str, Column]:
    return {
        "score": -bits.total * math.log10(2),
        "n_bytes": bits.n_keys,
        "bits_per_byte": bits.total / bits.n_keys,
    }


def _extract_ngrams(texts: pa.Array, depth: int) -> Words:
    """Pack each byte and its context into one integer key.

    The nearest context byte is the most significant, and the predicted byte the least significant.
    """
    normalized = pc.binary_join(lower_words(texts).per_text(), " ")
    content = RaggedArray.from_bytes(
        pc.binary_join_element_wise(_END_OF_TEXT * depth, normalized, _END_OF_TEXT, "")
    )
    count = len(content.values)
    padded = np.pad(content.values, (0, 8))
    grams = np.ndarray(count, "<i8", padded, strides=(1,)) & (256**depth - 1)
    grams <<= 8
    grams |= padded[depth : depth + count]
    in_text = np.ones(count, bool)
    in_text[content.offsets[1:, None] - 1 - np.arange(depth)] = False
    offsets = content.offsets - depth * np.arange(len(content.offsets))
    return Words(pa.array(grams[in_text]), offsets)


def _truncate_context(byte_count: int) -> Column:
    """Drop the oldest ``byte_count`` context bytes from ``key``."""
    context = shiftright("key", 8 * (byte_count + 1))
    return shiftleft(context, 8) + col("key") % 256


class _ContextNodes:
    """Tree nodes for a batch of complete contexts. ``paths`` holds node ids by decision and n-gram.

    Summing ``log_children`` over the n-grams that pass through a node gives the log of the product
    of its children's probabilities. The longest n-grams have no ``log_children``, and n-grams with
    a count of 0 are queries rather than training data.
    """

    def __init__(self, grams: pa.Table) -> None:
        self.grams = grams = grams.sort_by("key")
        self.keys = grams["key"].to_numpy()
        self.counts = grams["count"].to_numpy()
        self.parent_keys = self.keys >> 16 << 8 | self.keys & 255
        prefixes = self.keys >> np.arange(7, -1, -1)[:, None]
        self.first_through = np.diff(prefixes >> 1, prepend=-1) != 0
        self.paths = np.cumsum(self.first_through).reshape(8, -1) - 1
        self._outcomes = 2 * self.paths + (prefixes & 1)
        node_count = np.count_nonzero(self.first_through)
        self._seen = np.bincount(
            self._outcomes.ravel(), np.tile(self.counts, 8), 2 * node_count
        )
        self._log_children = None
        if "log_children" in grams.column_names:
            training_paths = self.paths[:, self.counts > 0]
            child_log_probs = _to_decision_matrix(grams["log_children"])
            self._log_children = np.bincount(
                training_paths.ravel(), child_log_probs.ravel(), node_count
            )

    def estimates(self, rows: np.ndarray) -> np.ndarray:
        """Return the KT probability of each bit of the n-grams indexed by ``rows``."""
        outcomes = self._outcomes[:, rows]
        return (self._seen[outcomes] + 0.5) / (
            self._seen[outcomes] + self._seen[outcomes ^ 1] + 1
        )

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the mixture weight of its KT estimate."""
        log_kt = _kt_log_probability(self._seen[::2], self._seen[1::2])
        if self._log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self._log_children)
        return log_total - math.log(2), np.exp(log_kt - log_total)


def _propagate_weights(grams: pa.Table) -> pa.Table:
    """Aggregate n-grams into the parent level, whose context is one byte shorter.

    Each node's weighted probability is propagated once, via the first n-gram passing through it.
    """
    nodes = _ContextNodes(grams)
    keys, parent_indices = np.unique(nodes.parent_keys, return_inverse=True)
    child_log_probs = nodes.weigh()[0][nodes.paths] * nodes.first_through
    return pa.table(
        {
            "key": keys,
            "count": np.bincount(parent_indices, nodes.counts).astype(np.int64),
            "log_children": _to_ngram_lists(
                np.stack([np.bincount(parent_indices, row) for row in child_log_probs])
            ),
        }
    )


def _mix_probabilities(grams: pa.Table, above: pa.Table) -> pa.Table:
    """Return the accumulated probability and remaining weight for each bit of the query n-grams."""
    nodes = _ContextNodes(grams)
    above = above.sort_by("key")
    query_indices = np.flatnonzero(nodes.counts == 0)
    above = above.take(
        np.searchsorted(above["key"].to_numpy(), nodes.parent_keys[query_indices])
    )
    accumulated_probs = _to_decision_matrix(above["given"])
    remaining_weight = _to_decision_matrix(above["weight_left"])
    weight = remaining_weight * nodes.weigh()[1][nodes.paths[:, query_indices]]
    return pa.table(
        {
            "key": nodes.keys[query_indices],
            "uses": nodes.grams["uses"].take(query_indices),
            "given": _to_ngram_lists(
                accumulated_probs + weight * nodes.estimates(query_indices)
            ),
            "weight_left": _to_ngram_lists(remaining_weight - weight),
        }
    )


def _to_decision_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, 8).T


def _to_ngram_lists(values: np.ndarray) -> pa.Array:
    return RaggedArray(values.T.ravel(), np.arange(0, values.size + 1, 8)).to_lists()


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    arguments = np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    unique_arguments, inverse = np.unique(arguments, return_inverse=True)
    log_gammas = np.array([math.lgamma(value) for value in unique_arguments.tolist()])
    lgamma_zeros, lgamma_ones, lgamma_total = log_gammas[inverse].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - 2 * math.lgamma(0.5)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with CTW and a unigram baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(HELD_OUT_FOLD, FOLDS).alias("held_out"), "text"
    )
    training = docs.filter(~col("held_out"))
    held_out = docs.filter("held_out")
    unigram_model = UnigramModel(training)
    code_lengths = ContextTreeModel(training).code_lengths(held_out, and_training=True)
    return sum_values(docs, unigram_model.values, code_lengths).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
