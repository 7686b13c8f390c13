import random

import corpus_pipeline
from docfill.llm.corpus import read_table
from docfill.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_labelled_corpus,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset


def collect_doc_ids(docs):
    return to_multiset(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    documents, labels = make_labelled_corpus(400)
    documents = [(n + 1_000, *rest) for n, *rest in documents]
    labels = [(n + 1_000, label) for n, label in labels]
    long_text = random_text(random.Random(5), 3_000)
    duplicates = [
        (2_000, long_text, "source1"),
        (2_001, long_text, None),
        (2_002, long_text + " more", "source2"),
    ]
    data_dir = write_corpus(
        tmp_path, [*documents, *duplicates, *EDGE_CASE_DOCUMENTS], labels
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    columns = docs.columns
    ids_by_stage = [collect_doc_ids(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append(collect_doc_ids(docs))

    input_ids, filtered_ids, deduped_ids, mixed_ids, encoded_ids = ids_by_stage
    assert set(input_ids - filtered_ids) == {n for n, toxic in labels if toxic}
    assert filtered_ids - deduped_ids == to_multiset(
        [2_001, 2_002, -2, -1, None, 11, 50]
    )
    # One very long document dominates the corpus size, so the other sources hit the upsampling cap.
    assert set(mixed_ids) <= set(deduped_ids) and mixed_ids[2**62] <= 1
    assert {mixed_ids[n] for n, toxic in labels if not toxic} == {3}
    assert encoded_ids == mixed_ids
    assert all(len(row.ids) == 4 * row.n_tokens for row in docs.collect())


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "ids" in result.columns and not result.collect()
