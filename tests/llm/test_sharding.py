import random

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from docfill.llm.sharding import (
    ADDRESS_BITS,
    address,
    assign_shards,
    hash_prefix_shards,
    write_shards,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_as_dict, make_df, get_executed_plan


def reference_shard_split(rows, max_bytes, shard=1, depth=0):
    """Assign (address, size in bytes) pairs to shards using extendible hashing."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({addr for addr, _ in rows}) == 1:
        return [(addr, shard, depth, total_bytes) for addr, _ in rows]
    buckets = [[], []]
    for row in rows:
        buckets[row[0] >> (ADDRESS_BITS - depth - 1) & 1].append(row)
    return [
        assignment
        for bit, bucket in enumerate(buckets)
        for assignment in reference_shard_split(
            bucket, max_bytes, 2 * shard + bit, depth + 1
        )
    ]


def make_documents(count):
    rng = random.Random(6)
    return [(doc_id, "é" * rng.randint(0, 100), None) for doc_id in range(count)]


def test_splits_only_oversized_buckets_until_within_limit_or_unsplittable(spark):
    same_id_rows = [(7, f"text {i} of one id", None) for i in range(400)]
    oversized_rows = [(-1, "x" * 5_000, None), *[(-2, "repeated", None)] * 300]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*make_documents(600), *same_id_rows, *oversized_rows, (None, None, None)],
    )
    sharded_df = assign_shards(docs, max_bytes=2_000)
    rows = docs.select(address(), coalesce(octet_length("text"), lit(0))).collect()
    actual = sharded_df.select(
        address(), "shard", "depth", "shard_bytes", "doc_id"
    ).collect()
    duplicates = [row for row in actual if row.doc_id == -2]
    expected = to_multiset(
        row for row in reference_shard_split(rows, 2_000) if row[0] != duplicates[0][0]
    )
    assert to_multiset(row[:4] for row in actual if row.doc_id != -2) == expected
    assert len(duplicates) == 300
    assert all(
        row.shard_bytes == count * len("repeated")
        for row, count in to_multiset(duplicates).items()
    )
    assert {row.doc_id for row in actual if row.shard_bytes > 2_000} == {-1}
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_heavily_duplicated_row_is_written_within_shard_size_limit(
    spark, tmp_path, as_if_huge
):
    rows = [
        *make_documents(200),
        *[(None, "the same row, again and again", None)] * 100,
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    written_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=1_000)
    shards = (
        written_df.groupBy("shard", "shard_bytes")
        .agg(F.sum(octet_length("text")))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 1_000
        for _, reported_bytes, actual_bytes in shards
    )
    assert to_multiset(written_df.select("doc_id", "text", "source")) == to_multiset(
        rows
    )


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark, as_if_huge):
    before, after = (
        collect_as_dict(
            assign_shards(make_df(spark, DOCUMENTS_SCHEMA, make_documents(n)), 3_000),
            "doc_id",
            "shard",
        )
        for n in (400, 500)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_bucket_at_exact_size_limit_is_not_split(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "ab", None), (2, "cd", None)])
    assert collect_as_dict(assign_shards(docs, max_bytes=4), "doc_id", "shard") == {
        1: 1,
        2: 1,
    }


def test_partitions_output_by_shard_and_preserves_other_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_documents(100))
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=2_000)
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {
        f"shard={shard}"
        for shard in collect_as_dict(written_df, "doc_id", "shard").values()
    }
    assert len(partition_dirs) > 4
    assert to_multiset(written_df.select("doc_id", "text", "source")) == to_multiset(
        make_documents(100)
    )
    assert_conflicting_columns_preserved(written_df, replaced=["shard", "depth"])


def test_hash_prefix_shards_returns_every_input_row(spark, corpus):
    rows = stored_rows(corpus, "documents", "doc_id", "text")
    sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    assert to_multiset(
        hash_prefix_shards(spark, corpus).select("doc_id", "n_bytes")
    ) == to_multiset(sizes)
