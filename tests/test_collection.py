import shutil

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from docfill.files import ConcurrentWriteError
from docfill.schemas import INT, TEXT, schema_of
from docfill.sinks.collection import Collection, as_changes, ensure_collection
from tests.support import LARGE_TABLE_SETTINGS, collect_as_dict, make_df, settings

SCHEMA = schema_of(doc_id=TEXT, n=INT)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "numbers")


@pytest.fixture
def documents(spark):
    return lambda **values_by_id: make_df(
        spark, "doc_id STRING, n INT", values_by_id.items()
    )


def content(collection, version=None):
    return collect_as_dict(collection.read(version), "doc_id", "n")


def test_ensure_collection_preserves_existing_documents(spark, path, documents):
    collection = ensure_collection(spark, path, SCHEMA)
    assert content(collection) == {}
    collection.merge(documents(a=1))
    assert content(ensure_collection(spark, path, SCHEMA)) == {"a": 1}


def test_writes_apply_in_order_and_earlier_versions_stay_readable(
    spark, path, documents
):
    collection = ensure_collection(spark, path, SCHEMA)
    collection.merge(documents(a=1, b=1, c=1))
    collection.upsert(documents(a=2, d=2))
    collection.delete(documents(b=0, d=0, unknown=0))
    collection.upsert(documents(b=None))
    assert content(collection) == {"a": 2, "b": None, "c": 1}
    assert content(collection, version=3) == {"a": 2, "b": 1, "c": 1, "d": 2}
    filtered_df = collection.read(ids=documents(a=0, c=0, d=0).select("doc_id"))
    assert collect_as_dict(filtered_df, "doc_id", "n") == {"a": 2, "c": 1}


@pytest.mark.parametrize("write", ["merge", "upsert"])
def test_failed_write_raises_and_leaves_collection_unchanged(
    spark, path, documents, write
):
    collection = ensure_collection(spark, path, SCHEMA)
    collection.merge(documents(a=1))
    failing_col = (
        when(col("id") < 3, 0).otherwise(raise_error("made-up failure")).alias("n")
    )
    failing_df = spark.range(4).select(
        col("id").cast("string").alias("doc_id"), failing_col
    )
    with pytest.raises(Exception, match="made-up failure"):
        getattr(collection, write)(failing_df)
    assert content(Collection.open(spark, path)) == {"a": 1}


def test_stale_writer_can_upsert_but_not_rewrite(spark, path, documents):
    writer = ensure_collection(spark, path, SCHEMA)
    stale_writer = Collection.open(spark, path)
    writer.upsert(documents(a=1))
    writer.upsert(documents(b=1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.merge(documents(c=2))
    stale_writer.upsert(documents(b=2))
    assert content(stale_writer) == {"a": 1, "b": 2}


def test_newest_by_resolves_out_of_order_changes_across_compaction(
    spark, path, documents
):
    collection = Collection(spark, path, SCHEMA, newest_by=["n"], check_every=2)
    collection.create_if_absent().upsert(documents(a=5, b=1, c=1))
    collection.apply(
        as_changes(documents(a=3), removed=documents(b=4)), progress={"mark": 7}
    )
    assert len(collection.folders()) == 1
    collection.upsert(documents(a=4, b=2, c=2))
    assert content(collection) == {"a": 5, "c": 2}
    assert Collection.open(spark, path).progress == {"mark": 7}


def test_small_deltas_do_not_trigger_full_compaction(spark, path, documents):
    collection = Collection(spark, path, SCHEMA, check_every=1).create_if_absent()
    collection.merge(documents(**{f"d{n}": n for n in range(2_000)}))
    collection.upsert(documents(a=1))
    assert len(collection.folders()) == 2


def test_minor_compaction_merges_deltas_and_preserves_deletes(spark, path, documents):
    collection = Collection(spark, path, SCHEMA, check_every=3).create_if_absent()
    base_values = {f"d{n}": n for n in range(5_000)}
    collection.merge(documents(**base_values))
    (base_dir,) = collection.folders()
    collection.delete(documents(d0=base_values.pop("d0")))
    for value in range(3):
        collection.upsert(documents(a=value))
    assert collection.folders()[0] == base_dir and len(collection.folders()) == 3
    assert content(collection) == {**base_values, "a": 2}


def test_compaction_preserves_concurrent_upserts_but_conflicts_with_rewrite(
    spark, path, documents
):
    writer = ensure_collection(spark, path, SCHEMA)
    writer.upsert(documents(a=1, b=1))
    compactor = Collection.open(spark, path)
    stale_compactor = Collection.open(spark, path)
    writer.upsert(documents(a=2))
    compactor.compact()
    assert content(compactor) == {"a": 2, "b": 1}
    with pytest.raises(ConcurrentWriteError):
        stale_compactor.compact()


def test_update_is_recomputed_after_concurrent_write(spark, path, documents):
    collection = ensure_collection(spark, path, SCHEMA)
    versions_seen = []

    def double_values():
        versions_seen.append(collection.version)
        if len(versions_seen) == 1:
            Collection.open(spark, path).upsert(documents(a=2))
        return as_changes(collection.read().withColumn("n", col("n") * 2))

    collection.update(double_values)
    assert versions_seen == [1, 2] and content(collection) == {"a": 4}


@pytest.mark.parametrize("wanted", [[7, 9_000], range(3_000, 3_200)])
def test_read_by_ids_skips_files_outside_key_range(spark, path, documents, wanted):
    collection = ensure_collection(spark, path, SCHEMA)
    collection.upsert(
        documents(**{f"{n:05d}": n for n in range(10_000)}).repartition(8)
    )
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        collection.compact()
        filtered_df = collection.read(ids=documents(**{f"{n:05d}": 0 for n in wanted}))
        assert sorted(row.n for row in filtered_df.collect()) == list(wanted)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(wanted) <= scan.metrics().apply("numOutputRows").value() < 4_000


def test_seed_table_is_not_modified(spark, path, tmp_path, documents):
    seed_path = str(tmp_path / "table")
    documents(a=1, b=1).write.parquet(seed_path)
    collection = ensure_collection(spark, path, SCHEMA, start_from=seed_path)
    collection.merge(documents(a=2))
    assert content(collection) == {"a": 2, "b": 1}
    assert collect_as_dict(spark.read.parquet(seed_path), "doc_id", "n") == {
        "a": 1,
        "b": 1,
    }


def test_copied_collection_reads_its_own_files(spark, path, tmp_path, documents):
    ensure_collection(spark, path, SCHEMA).upsert(documents(a=1))
    copy = Collection.open(spark, shutil.copytree(path, str(tmp_path / "copy")))
    assert content(copy) == {"a": 1}
    assert all(folder.startswith(copy.path) for folder in copy.folders())


def test_rejects_missing_collection_and_schema_or_layout_mismatch(
    spark, path, documents
):
    with pytest.raises(FileNotFoundError):
        Collection.open(spark, path)
    collection = ensure_collection(spark, path, SCHEMA)
    with pytest.raises(TypeError, match="column n of type int"):
        collection.rewrite(documents(a=1).withColumn("n", lit("text")))
    with pytest.raises(ValueError, match="laid out differently"):
        ensure_collection(spark, path, SCHEMA, newest_by=["n"])
