import duckdb
import numpy as np
import pyarrow as pa
import pytest

from docfill.llm import pivot_search
from docfill.llm.adaptive_scan import (
    AdaptiveScanIndex,
    approximate_neighbours,
    column_blocks,
    prune_candidate_pairs,
)
from docfill.llm.pivot_search import PivotIndex, exact_top_products
from docfill.llm.vector_cells import contenders, select_report_queries, normalize_rows
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_EMBEDDINGS,
    make_clustered_vectors,
    embedding_rows,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    make_df,
    get_executed_plan,
    sample_data_dir,
)


def cosine_similarities(vectors, query):
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])


def dot_products(vectors, query):
    quantized = np.floor(256 * vectors).astype(np.int64)
    return quantized @ quantized[query]


def brute_force_top_k(rows, score_fn, k=5):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    for query, query_id in enumerate(ids):
        if query_id % 50 == 0:
            scored = zip(score_fn(vectors, query).tolist(), ids, strict=True)
            ranked = sorted(
                (-score, vec_id) for score, vec_id in scored if vec_id != query_id
            )
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
                yield query_id, rank, vec_id, -neg_score


def assert_high_recall(result, rows):
    actual = sorted(map(tuple, result.collect()))
    expected = list(brute_force_top_k(rows, cosine_similarities))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = {
        (row[0], row[2]): row[3]
        for row in brute_force_top_k(rows, cosine_similarities, k=len(rows))
    }
    assert all(
        row[3] == pytest.approx(exact_scores[row[0], row[2]], abs=1e-14)
        for row in actual
    )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def with_dense_cluster(vectors):
    vectors[::3] = vectors[0]
    return vectors


def test_both_searches_against_brute_force_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    rows = stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert_high_recall(approximate_neighbours(spark, data_dir), rows)
    assert to_multiset(exact_top_products(spark, data_dir)) == to_multiset(
        brute_force_top_k(rows, dot_products)
    )


def test_inner_product_search_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.sql(pivot_search.TOP_PRODUCTS_SQL).to_arrow_table()
    assert_same_table(exact_top_products(spark, data_dir).toArrow(), expected)


def test_clustered_vectors_need_few_probes_and_skewed_cell_is_tiled(spark):
    rows = embedding_rows(
        with_dense_cluster(make_clustered_vectors(1_500, 40, spread=0.2))
    )
    df = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = AdaptiveScanIndex(df, sample_rows=600)
    assert index.probes_for(5) <= 6
    result = index.search(select_report_queries(df), tile_rows=8)
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
    assert_high_recall(result, rows)


def test_excess_duplicate_vectors_are_pruned_before_shuffle(spark):
    rows = [(vec_id, [1.0, float(vec_id > 97)], vec_id // 90) for vec_id in range(100)]
    candidates_df = contenders(
        make_df(spark, "vec_id bigint, vector array<double>, cell int", rows), k=2
    )
    assert sorted(row.vec_id for row in candidates_df.collect()) == [
        0,
        1,
        2,
        90,
        91,
        92,
        98,
        99,
    ]
    assert "row_number(), 3, Partial" in get_executed_plan(candidates_df)


def test_duplicate_vector_matches_lowest_id_duplicates_excluding_self(spark):
    rows = embedding_rows(
        with_dense_cluster(make_clustered_vectors(600, 8, spread=0.5))
    )
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    result = (
        AdaptiveScanIndex(df).search(df.filter("vec_id IN (3, 597)"), k=2).drop("score")
    )
    assert to_multiset(result) == to_multiset(
        [(3, 1, 0), (3, 2, 6), (597, 1, 0), (597, 2, 3)]
    )


def test_candidate_failing_partial_distance_check_is_pruned_early():
    query = [np.zeros((1, 16), np.float32)] * 4
    front_loaded = [np.full((1, 16), delta, np.float32) for delta in (0.2, 0, 0, 0)]
    uniform = [np.full((1, 16), 0.1, np.float32)] * 4
    assert len(prune_candidate_pairs(query, front_loaded, np.array([0.7]))[0]) == 0
    assert len(prune_candidate_pairs(query, uniform, np.array([0.7]))[0]) == 1


def test_pruning_after_rotation_retains_nearly_all_pairs_within_threshold():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(600, 64)) * np.geomspace(1, 0.1, 64))
    blocks = column_blocks(vectors, np.linalg.qr(rng.normal(size=(64, 64))).Q)
    in_range = 2 - 2 * vectors @ vectors.T <= 1.2
    assert (
        in_range[prune_candidate_pairs(blocks, blocks, np.full(600, 1.2))].sum()
        > 0.99 * in_range.sum()
    )


def test_cosine_search_handles_edge_cases(spark, tmp_path):
    result = approximate_neighbours(
        spark, write_corpus(tmp_path, embeddings=EDGE_CASE_EMBEDDINGS)
    )
    score = 2 / 5**0.5
    assert to_multiset(result) == to_multiset(
        [(0, 1, 1, score), (0, 2, 2, score), (0, 3, 3, score), (0, 4, 4, -1.0)]
    )


def test_inner_product_search_handles_edge_cases(spark, tmp_path):
    result = exact_top_products(
        spark, write_corpus(tmp_path, embeddings=EDGE_CASE_EMBEDDINGS)
    )
    first_query_matches = [(1, 2**17), (2, 2**17), (3, 2**17), (50, 0), (4, -(2**16))]
    expected = [(0, rank, *match) for rank, match in enumerate(first_query_matches, 1)]
    assert to_multiset(result) == to_multiset(
        expected + [(50, vec_id + 1, vec_id, 0) for vec_id in range(5)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [0.0])]])
@pytest.mark.parametrize("query", [approximate_neighbours, exact_top_products])
def test_returns_empty_result_without_rows_candidates_or_queries(
    spark, tmp_path, query, rows
):
    result = query(spark, write_corpus(tmp_path, embeddings=rows))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and not result.collect()
    )


@pytest.mark.parametrize(
    "vectors",
    [
        with_dense_cluster(make_clustered_vectors(900, 6, spread=0.1)),
        np.round(make_clustered_vectors(900, 2, spread=1)) / 256,
        make_clustered_vectors(400, 5, spread=1)
        * np.geomspace(0.01, 10**6, 400)[:, None],
    ],
    ids=["hot", "tied", "huge"],
)
def test_pivot_search_matches_brute_force(spark, vectors):
    rows = embedding_rows(vectors)
    df = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    result = PivotIndex(df, sample_rows=200).search(
        select_report_queries(df), k=7, tile_rows=150
    )
    assert to_multiset(result) == to_multiset(
        brute_force_top_k(rows, dot_products, k=7)
    )


def test_expansion_stops_at_annuli_outside_search_radius(monkeypatch):
    angles = np.linspace(0, np.pi, 20 * pivot_search.ANNULUS_ROWS)
    vectors = np.trunc(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    members = pa.table(
        {
            "vec_id": range(len(vectors)),
            "vector": list(vectors),
            "distance": 2 * np.sin(angles / 2),
        }
    )
    queries = pa.table({"vec_id": [700], "vector": [vectors[700]], "bar": [-(2**63)]})
    scanned_blocks = []
    original_inner_products = pivot_search.inner_products
    monkeypatch.setattr(
        pivot_search,
        "inner_products",
        lambda a, b: scanned_blocks.append(b) or original_inner_products(a, b),
    )
    result = pivot_search.expand_annuli(
        members, queries, np.array([1.0, 0, 0]), 10**6, k=2
    )
    assert (
        sorted(result["vec_id"].to_pylist()) == [699, 701] and len(scanned_blocks) == 1
    )
