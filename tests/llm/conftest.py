import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, EDGE_CASE_EMBEDDINGS, write_corpus
from tests.support import sample_data_dir


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Return a corpus directory with the smallest sample, edge-case rows or empty tables."""
    if request.param == "sample":
        return sample_data_dir("sf0.001")
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return write_corpus(data_dir)
    labels = [(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (50, 0), (None, 1), (999, 1)]
    return write_corpus(data_dir, EDGE_CASE_DOCUMENTS, labels, EDGE_CASE_EMBEDDINGS)
