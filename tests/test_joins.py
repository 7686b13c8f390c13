import pytest
from pyspark.sql.functions import col, collate, upper, when

from docfill.operators.joins import lookup_join, prefilter
from docfill.operators.skew import find_hot_keys
from tests.support import to_multiset, make_df, largest_task_share, get_executed_plan

FACTS = [
    (n, ["hot", None, "hot", "wide", f"k{n % 40}", "alone"][n % 6]) for n in range(240)
]
LOOKUP = [
    ("hot", 1),
    ("hot", 2),
    (None, 3),
    ("k4", 4),
    *(("wide", n) for n in range(10, 30)),
]


def nested_loop_join(how, null_safe):
    for row_id, key in FACTS:
        can_match = null_safe or key is not None
        matches = [
            value for lookup_key, value in LOOKUP if can_match and lookup_key == key
        ]
        if how in ("inner", "left"):
            yield from (
                (row_id, key, value) for value in matches or [None] * (how == "left")
            )
        elif bool(matches) == (how == "semi"):
            yield row_id, key


@pytest.fixture
def facts(spark):
    return make_df(spark, "id BIGINT, key STRING", FACTS)


@pytest.fixture
def lookup(spark):
    return make_df(spark, "key STRING, value INT", LOOKUP)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_nested_loop_join(
    as_if_huge, facts, lookup, how, null_safe
):
    options = {"how": how, "null_safe": null_safe, "fans_out": how == "inner"}
    joined_df = lookup_join(facts, lookup, ["key"], **options)
    assert "_fact_salt" in get_executed_plan(joined_df)
    assert ("_lookup_salt" in get_executed_plan(joined_df)) == (how == "inner")
    assert to_multiset(joined_df) == to_multiset(nested_loop_join(how, null_safe))


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = get_executed_plan(lookup_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_hot_key_is_distributed_across_tasks(spark, as_if_huge):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    facts_df = spark.range(20_000).withColumn("key", key)
    lookup_df = facts_df.groupBy("key").count()
    assert largest_task_share(facts_df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(lookup_join(facts_df, lookup_df, ["key"])) < 0.25


def test_prefilter_only_filters_large_table_by_small_table(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        prefilter(large_df, small_df, ["id"])
    )
    assert prefilter(large_df, large_df, ["id"]) is large_df
    assert prefilter(small_df, small_df, ["id"]) is small_df


def test_uniformly_distributed_keys_are_not_hot(spark, as_if_huge):
    assert not find_hot_keys(
        spark.range(5_000).withColumn("key", col("id") % 100), ["key"]
    )


def test_lookup_join_respects_key_collation(as_if_huge, facts, lookup):
    case_insensitive_df = facts.withColumn("key", collate(upper("key"), "UTF8_LCASE"))
    joined_df = lookup_join(
        case_insensitive_df,
        lookup.withColumn("key", collate("key", "UTF8_LCASE")),
        ["key"],
    )
    assert joined_df.count() == len(list(nested_loop_join("inner", null_safe=False)))


def test_mismatched_join_key_types_are_rejected(facts, lookup):
    with pytest.raises(TypeError, match="different types"):
        lookup_join(facts, lookup.withColumnRenamed("value", "id"), ["id"])


def test_number_of_hot_keys_is_not_capped(spark, as_if_huge, monkeypatch):
    df = spark.range(2_500 * 10).select((col("id") % 2_500).alias("key"))
    monkeypatch.setattr("docfill.operators.skew.shuffle_partitions", lambda _: 5_000)
    assert len(find_hot_keys(df, ["key"]).pieces_by_hash) == 2_500
