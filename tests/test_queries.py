"""Compare each query that has reference SQL with DuckDB on sample, edge-case and empty tables."""

import inspect
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

import docfill
from docfill.crosscheck import load_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_table,
    get_executed_plan,
    run_sql,
    sample_data_dir,
    write_tables,
)

UNSCALABLE_PLAN_PATTERNS = {
    "pairs up all rows": r"CartesianProduct|NestedLoopJoin",
    "calls Python per row": r"EvalPython",
    "gathers a whole group": r"collect_list|collect_set",
    "sends unreduced rows to one task": r"Exchange SinglePartition.*\n(?!.*partial_)",
}


def find_queries_with_sql():
    queries = {}
    for module_info in pkgutil.walk_packages(docfill.__path__, "docfill."):
        module = import_module(module_info.name)
        folder = Path(module.__file__).parent
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = "data_dir" in inspect.signature(function).parameters
            if is_query and (folder / f"{name}.sql").exists():
                queries[f"{folder.name}/{name}"] = function
    return queries


QUERIES = find_queries_with_sql()


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory):
    return {
        "sample": sample_data_dir("sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    The edge-case tables use a separate session configured to treat them as large tables.
    """
    large_table_session = spark.newSession()
    for key, value in LARGE_TABLE_SETTINGS.items():
        large_table_session.conf.set(key, value)

    def run_query(name, dataset):
        result_df = QUERIES[name](
            large_table_session if dataset == "awkward" else spark, data_dirs[dataset]
        )
        return get_executed_plan(result_df), result_df.toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, data_dirs, name, tables):
    plan, result = runs[name, tables].result()
    assert_same_table(result, run_sql(data_dirs[tables], load_sql(name)))
    assert (
        result.num_rows or tables != "awkward"
    ), "the awkward tables must exercise every query"
    assert not [
        description
        for description, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def test_every_sql_file_belongs_to_a_query():
    root = Path(docfill.__file__).parent
    sql_names = {f"{path.parent.name}/{path.stem}" for path in root.glob("*/*.sql")}
    assert {name for name in sql_names if not name.startswith("crosscheck/")} == set(
        QUERIES
    )
