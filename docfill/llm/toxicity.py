"""Toxicity scoring with a recurrent network trained on labelled documents.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings. Texts are split into overlapping windows, so every word is pooled exactly once with
context on both sides. The network in ``recurrent`` scores each window, and the top three determine
the text's score. A toxic passage therefore counts the same regardless of position or text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from docfill.llm import recurrent
from docfill.llm.corpus import in_fold, read_table, text_bytes, text_or_empty
from docfill.llm.ragged import RaggedArray, ragged_arange, lengths_to_offsets
from docfill.llm.recurrent import Weights, sigmoid
from docfill.llm.tasks import apply_text_udf, text_slices
from docfill.llm.word_features import (
    Vocabulary,
    build_vocabulary,
    extract_normalized_words,
)
from docfill.workspace import materialize

THRESHOLD = 0.5
HELD_OUT_FOLD, FOLDS = 0, 5

# Each window pools over STRIDE words, with MARGIN words of context on either side.
STRIDE, MARGIN = 32, 4

_EMBEDDING, _HIDDEN = 4, 8
_TOP_K_WINDOWS = 3
_WINDOWS_PER_BATCH = 512
_TRAINING_BATCH_SIZE = 16
_LEARNING_RATE, _EMBEDDING_RATE = 0.03, 0.002
_BASELINE_LOGIT = -4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Single-process training settings: at most ``rows`` full texts and ``size`` bytes per label."""

    rows: int = 4_000
    size: int = 12 << 20
    steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Model size is bounded by the training sample size."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, config: TrainingConfig
    ) -> ToxicityModel:
        """Train on 0/1 labels. If either class is missing, the model predicts a constant score."""
        words, word_ids = _dictionary_encode_words(texts)
        vocabulary = build_vocabulary(words, word_ids, labels)
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((len(vocabulary.evidence), _EMBEDDING), np.float32)
        embeddings[:, 0] = np.sqrt(vocabulary.evidence)
        weights = recurrent.initial_weights(2 * _EMBEDDING, _HIDDEN, rng)
        weights["text_bias"] = np.full(1, _BASELINE_LOGIT, np.float32)
        model = cls(vocabulary, embeddings, weights)

        by_label = [
            np.flatnonzero((labels == label) & (word_ids.lengths > 0))
            for label in (0, 1)
        ]
        if not all(map(len, by_label)):
            weights["output_bias"][:] = -np.inf
            weights["text_bias"] *= -1 if len(by_label[1]) else 1
            return model
        features = vocabulary.inputs(words)
        weight_opt = recurrent.Adam(weights)
        embedding_opt = recurrent.Adam({"embeddings": embeddings})
        for step in range(config.steps):
            batch = np.concatenate(
                [rng.choice(rows, _TRAINING_BATCH_SIZE // 2) for rows in by_label]
            )
            d_weights, d_embeddings = model.gradients(
                features, word_ids.take(batch), labels[batch]
            )
            lr_scale = min(1.0, 2 * (1 - step / config.steps))
            weight_opt.step(d_weights, lr_scale * _LEARNING_RATE)
            embedding_opt.step({"embeddings": d_embeddings}, lr_scale * _EMBEDDING_RATE)
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        words, word_ids = _dictionary_encode_words(texts)
        return pa.array(self.scores_of_words(self.vocabulary.inputs(words), word_ids))

    def scores_of_words(self, features: np.ndarray, texts: RaggedArray) -> np.ndarray:
        """Score ``texts`` whose words are encoded as row indices into ``features``."""
        windows = _Windows(texts)
        top_windows, logits = self._deciding(self._embed(features), windows)
        return self._text_scores(windows.owners[top_windows], logits, len(texts))

    def gradients(
        self, features: np.ndarray, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return gradients of the mean cross-entropy with respect to the weights and embeddings."""
        unique_ids, local_ids = np.unique(texts.values, return_inverse=True)
        windows = _Windows(RaggedArray(local_ids, texts.offsets))
        vectors = self._embed(features[unique_ids])
        top_windows, _ = self._deciding(vectors, windows)
        word_ids, pool_mask = windows.contents(top_windows)
        logits, backward = recurrent.window_logits(
            self.weights, vectors[word_ids].mT, pool_mask, training=True
        )
        text_ids = windows.owners[top_windows]
        errors = (self._text_scores(text_ids, logits, len(texts)) - labels) / len(texts)
        d_weights, d_inputs = backward(
            (errors[text_ids] * sigmoid(logits)).astype(logits.dtype)
        )
        d_weights["text_bias"] = errors.sum(keepdims=True)

        feature_ids = features[unique_ids[word_ids[word_ids >= 0]]]
        d_vectors = d_inputs.mT[word_ids >= 0]
        positions, feature_types = np.nonzero(feature_ids)
        d_features = d_vectors.reshape(-1, 2, _EMBEDDING)[
            positions, np.minimum(feature_types, 1)
        ]
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(d_embeddings, feature_ids[positions, feature_types], d_features)
        return d_weights, d_embeddings

    def _embed(self, features: np.ndarray) -> np.ndarray:
        """Return one vector per word, plus a trailing zero vector for padding."""
        vectors = np.zeros((len(features) + 1, 2 * _EMBEDDING), self.embeddings.dtype)
        known_rows = np.flatnonzero(features.any(axis=1))
        embedded = self.embeddings[features[known_rows]]
        vectors[known_rows] = np.concatenate(
            [embedded[:, 0], embedded[:, 1:].sum(axis=1)], axis=1
        )
        return vectors

    def _deciding(
        self, vectors: np.ndarray, windows: _Windows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return the indices and logits of the top k for each text."""
        window_ids = np.arange(len(windows.owners))
        logits = np.zeros(len(window_ids), vectors.dtype)
        for start in range(0, len(window_ids), _WINDOWS_PER_BATCH):
            batch = window_ids[start : start + _WINDOWS_PER_BATCH]
            word_ids, pool_mask = windows.contents(batch)
            inputs = np.ascontiguousarray(vectors.take(word_ids, axis=0).mT)
            logits[batch], _ = recurrent.window_logits(self.weights, inputs, pool_mask)
        top_windows = np.lexsort((-logits, windows.owners))[
            windows.places < _TOP_K_WINDOWS
        ]
        return top_windows, logits[top_windows]

    def _text_scores(
        self, text_ids: np.ndarray, logits: np.ndarray, text_count: int
    ) -> np.ndarray:
        evidence = np.bincount(text_ids, np.logaddexp(0, logits), text_count)
        return sigmoid(evidence + self.weights["text_bias"].astype(np.float64))


class _Windows:
    """Sliding windows, each with a text index (``owners``) and an index in that text (``places``)."""

    def __init__(self, texts: RaggedArray) -> None:
        self._texts = texts
        window_indices = ragged_arange(-(-texts.lengths // STRIDE))
        self.owners = window_indices.owners()
        self.places = window_indices.values

    def contents(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids (-1 for padding) and the pooling mask, both shaped (steps, windows)."""
        text_ids = self.owners[window_ids]
        steps = np.arange(-MARGIN, STRIDE + MARGIN)[:, None]
        starts = self._texts.offsets[text_ids]
        ends = self._texts.offsets[text_ids + 1]
        positions = starts + STRIDE * self.places[window_ids] + steps
        in_bounds = (positions >= starts) & (positions < ends)
        word_ids = np.where(
            in_bounds, self._texts.values.take(positions, mode="clip"), -1
        )
        return word_ids, in_bounds & (steps >= 0) & (steps < STRIDE)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct words in ``texts``, and each text as indices into that dictionary."""
    chunks = [extract_normalized_words(texts[span]) for span in text_slices(texts)] or [
        extract_normalized_words(texts)
    ]
    words = (
        pa.chunked_array([chunk.items for chunk in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    )
    return words.dictionary, RaggedArray(words.indices.to_numpy(), offsets)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels, including null, are ignored. Texts are deduplicated and labelled by majority
    vote, with ties resolving to 1. Sampling is based on the text hash, so the model does not
    depend on row order or partitioning.
    """
    sample_key = xxhash64(lit(config.seed), text_or_empty()).alias("draw")
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    votes = valid_labels.groupBy("doc_id").agg(
        avg(col("toxic").cast("int")).alias("vote")
    )
    candidates = (
        docs.select("doc_id", sample_key, text_bytes().alias("size"))
        .distinct()
        .join(votes, "doc_id")
        .groupBy("draw", "size")
        .agg((avg("vote") >= 0.5).cast("int").alias("label"))
        .filter(col("size") <= config.size)
    )
    candidates = materialize(candidates, "labelled-texts")
    class_samples = []
    for label in (0, 1):
        class_rows = (
            candidates.filter(col("label") == label).orderBy("draw").limit(config.rows)
        )
        class_rows = class_rows.toArrow()
        class_samples.append(
            class_rows.filter(np.cumsum(class_rows["size"].to_numpy()) <= config.size)
        )

    sampled_keys = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), candidates.schema
    )
    sample = (
        docs.select(sample_key, text_or_empty().alias("text"))
        .join(broadcast(sampled_keys), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed solely from the full ``text``.

    Texts that are null or have no words get the model's lowest score. Rows are scored independently,
    so there is no shuffle, duplicates are preserved, and empty input gives empty output. An existing
    ``score`` column is overwritten and all other columns are unchanged.
    """
    return docs.withColumn(
        "score",
        apply_text_udf(docs.sparkSession, model, ToxicityModel.scores, "double"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    score = apply_text_udf(docs.sparkSession, model, ToxicityModel.scores, "double")
    return docs.filter(score < threshold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(HELD_OUT_FOLD, FOLDS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, FOLDS).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
