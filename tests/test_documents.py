from docfill.operators.documents import (
    fill_missing_ids,
    merge_feeds,
    project_fields,
    to_write_requests,
    to_json_documents,
    upsert_by_id,
    with_constants,
)
from docfill.schemas import INVOICES, SCHEMAS, WALLET_LOOKUP
from tests.support import MILLIS, to_multiset, collect_as_dict, make_cost, make_df

NOTES = "doc_id STRING, note STRING"


def test_projection_casts_mapped_fields_and_leaves_unmapped_fields_null(spark):
    df = make_df(spark, "id BIGINT", [(7,)])
    documents = project_fields(df, {"doc_id": "id"}, SCHEMAS[WALLET_LOOKUP])
    assert to_multiset(with_constants(documents, {"wallet_no": "W"})) == to_multiset(
        [("7", None, "W")]
    )


def test_generates_ids_only_for_null_or_empty_keys(spark):
    df = make_df(spark, "id BIGINT, key STRING", [(1, None), (-2, ""), (3, " ")])
    ids = collect_as_dict(fill_missing_ids(df, "key", "fees", "id"), "id", "doc_id")
    assert ids == {1: "auto:fees:1", -2: "auto:fees:-2", 3: " "}


def test_write_request_has_sorted_camel_case_keys_and_omits_nulls(spark):
    documents = make_df(spark, INVOICES, [make_cost("T5", amount=-5, user=None)])
    body = (
        f'{{"costCount":-5,"costType":1,"form":"pay_record","payTime":{MILLIS},'
        '"status":0,"tradeNo":"T5","version":"1"}'
    )
    assert to_multiset(to_write_requests(documents, INVOICES)) == to_multiset(
        [(INVOICES, "T5", body)]
    )


def test_json_uses_minimal_escaping(spark):
    df = make_df(
        spark, NOTES, [("odd", '"\\/\n\t支😀\x7f'), ("empty", ""), ("null", None)]
    )
    assert collect_as_dict(to_json_documents(df, ["note"]), "doc_id", "body") == {
        "odd": '{"note":"\\"\\\\/\\n\\t支😀\x7f"}',
        "empty": '{"note":""}',
        "null": "{}",
    }


def test_upsert_replaces_entire_document_with_latest_update(spark):
    target_df = make_df(spark, NOTES, [("a", "old"), ("A", "kept")])
    updates_df = make_df(
        spark, f"{NOTES}, n INT", [("a", None, 2), ("a", "first", 1), ("b", "new", 1)]
    )
    merged_df = upsert_by_id(target_df, updates_df, ["n"])
    assert to_multiset(merged_df) == to_multiset(
        [("a", None), ("A", "kept"), ("b", "new")]
    )


def test_later_feed_takes_precedence_on_duplicate_id(spark):
    first_df = make_df(spark, NOTES, [("a", "1"), ("b", "1")])
    second_df = make_df(spark, NOTES, [("a", "2")])
    assert collect_as_dict(merge_feeds([first_df, second_df]), "doc_id", "note") == {
        "a": "2",
        "b": "1",
    }
    assert collect_as_dict(merge_feeds([second_df, first_df]), "doc_id", "note") == {
        "a": "1",
        "b": "1",
    }
