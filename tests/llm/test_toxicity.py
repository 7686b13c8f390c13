import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from docfill.llm import recurrent
from docfill.llm.ragged import RaggedArray
from docfill.llm.toxicity import (
    STRIDE,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_labelled_corpus,
    random_text,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_as_dict, make_df, get_executed_plan


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    documents, labels = make_labelled_corpus(400)
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, documents))
    return train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = {**recurrent.initial_weights(8, 3, rng), "text_bias": np.zeros(1)}
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    embeddings = np.vstack([np.zeros(4), rng.normal(size=(5, 4))])
    network = ToxicityModel(None, embeddings, weights)
    inputs = rng.integers(6, size=(9, 7))
    labels = np.array([1, 0])
    texts = RaggedArray.from_lists(
        [rng.integers(9, size=length) for length in (5, 5 * STRIDE)]
    )

    def perturbed_loss(values, delta):
        values += delta
        scores = network.scores_of_words(inputs, texts)
        values -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    d_weights, d_embeddings = network.gradients(inputs, texts, labels)
    pairs = [(weights[name], d_weights[name]) for name in weights]
    for values, gradient in [*pairs, (embeddings[1:], d_embeddings[1:])]:
        step = 1e-6 * rng.normal(size=values.shape)
        central_diff = (
            perturbed_loss(values, step) - perturbed_loss(values, -step)
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    documents, labels = make_labelled_corpus(600)
    # If these incorrect labels leaked into training, the marker would make held-out texts score as toxic.
    marked_docs = [
        (n, text + " marker" * is_held_out(n), source) for n, text, source in documents
    ]
    corrupted_labels = [(n, 1 if is_held_out(n) else label) for n, label in labels]
    result = toxicity_scores(
        spark, write_corpus(tmp_path, marked_docs, corrupted_labels)
    )
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    predictions = collect_as_dict(result.filter("held_out"), "doc_id", "predicted")
    assert len(predictions) > 100
    assert (
        np.mean([prediction == labels[n][1] for n, prediction in predictions.items()])
        >= 0.97
    )


def test_toxicity_query_scores_every_row(spark, corpus):
    result = toxicity_scores(spark, corpus).collect()
    ids = stored_rows(corpus, "documents", "doc_id")
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, is_held_out(n)) for (n,) in ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_detects_toxic_passage_anywhere_in_long_text(model):
    words = random_text(random.Random(1), 30_000).split()
    positions = [0, STRIDE - 1, 15_000, len(words)]
    texts = [
        " ".join([*words[:n], "NITWIT, grawxunseen", *words[n:]]) for n in positions
    ]
    *toxic_scores, clean_score = model.scores(
        pa.array([*texts, " ".join(words)])
    ).to_pylist()
    assert min(toxic_scores) > 0.5 > clean_score


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = ["bada nitwit", "", "kilo mesa", "...", "dolt"]
    unbatched_scores = [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, rel=1e-4
    )
    assert unbatched_scores[1] == unbatched_scores[3] == min(unbatched_scores)


def test_preserves_clean_rows(spark, model):
    clean_rows = [(1, "bada kilo", None), (1, "bada kilo", None), (None, None, None)]
    docs, expected = (
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
        for rows in ([*clean_rows, (2, "bada nitwit dolt", "a")], clean_rows)
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(expected)
    assert_conflicting_columns_preserved(
        score_toxicity(docs, model), replaced=["score"]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda texts, labels, _: (texts, [*labels])
    )
    rows = [(n, f"{n:03d}" * (1 + 9 * (n % 2)), None) for n in range(200)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows * 2)
    labels = [(n, n % 2) for n in range(200)]
    samples = [
        train_toxicity(
            df, make_df(spark, LABELS_SCHEMA, labels), TrainingConfig(rows=20, size=100)
        )
        for df in (docs, docs.repartition(7))
    ]
    assert samples[0] == samples[1] and to_multiset(samples[0][1]) == {0: 20, 1: 3}
