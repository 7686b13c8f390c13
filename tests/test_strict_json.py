"""Compare the strict JSON parser with Python's json module. Malformed bodies are synthetic."""

import json
import random
from collections import defaultdict

from docfill.operators.strict_json import explode_json_keys, read_json_fields
from docfill.schemas import INT, TEXT
from tests.awkward_tables import EDGE_CASE_BODIES
from tests.support import mutate_texts, make_df

TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
JSON_BODIES = [
    *filter(None, EDGE_CASE_BODIES),
    '{"status":-12,"walletNo":"W\\\\","a":[1.5e3,false,{"b":"}"}],"c":null}',
    '{"status":1e999,"walletNo":"\\ud83d\\ude00\\/"}',
    '{"status":1},{"end":"end"}]}',
    '{"status":1}],"items":[{"status":2}',
    '{"end":"end","broken":"x","items":[]}',
    "\ufeff{}",
]


def parse_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    status = parsed.get("status")
    wallet = parsed.get("walletNo")
    status_is_int32 = type(status) is int and -(2**31) <= status < 2**31
    return (
        sorted(
            (key, TYPE_NAMES.get(type(value), "number"))
            for key, value in parsed.items()
        ),
        status if status_is_int32 else None,
        wallet.encode(errors="replace").decode() if isinstance(wallet, str) else None,
        not (status_is_int32 or status is None) or not isinstance(wallet, str | None),
    )


def parse_with_spark(spark, bodies):
    bodies_df = make_df(spark, "body STRING", zip(bodies))
    keys_by_body = defaultdict(list)
    for body, *key_and_type in explode_json_keys(bodies_df, "body").collect():
        keys_by_body[body].append(tuple(key_and_type))
    rows = read_json_fields(
        bodies_df, "body", {"status": INT, "walletNo": TEXT}
    ).collect()
    assert keys_by_body.keys() <= {row.body for row in rows if row.is_object}
    return {
        body: (sorted(keys_by_body[body]), *fields, is_mistyped) if is_object else None
        for body, is_object, fields, is_mistyped in rows
    }


def test_parsing_matches_python_for_valid_and_malformed_bodies(spark):
    bodies = {
        *JSON_BODIES,
        *mutate_texts(
            JSON_BODIES, '{}[]",:\\ \n\t\x00019.e-utn', random.Random(3), 20_000
        ),
    }
    expected = {body: parse_with_python(body) for body in bodies}
    assert sum(result is not None for result in expected.values()) > 1000
    assert parse_with_spark(spark, bodies) == expected


def test_large_bodies_are_parsed_without_truncation(spark):
    wallet = '"\\\n' * 100_000
    full_body = json.dumps({"walletNo": wallet, "n": 10**2000, "status": 2})
    results = parse_with_spark(spark, [full_body, full_body[:400_000]])
    assert results[full_body][1:] == (2, wallet, False)
    assert results[full_body[:400_000]] is None
