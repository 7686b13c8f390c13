"""Test amount and time conversions against Python references. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from docfill.functions.amounts import exact_sum
from docfill.functions.times import floor_div, local_date, start_of_hour
from docfill.operators.convert import columns_to_text, to_epoch_millis, to_strict_long
from tests.awkward_tables import AMOUNTS, HIGHEST, LOWEST, TIMES
from tests.support import (
    MILLIS,
    TIME,
    to_multiset,
    collect_as_dict,
    mutate_texts,
    make_df,
    settings,
)


def python_amount(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if LOWEST <= int(text) <= HIGHEST else None


def python_millis(text):
    if not text or text.startswith("0000-00-00"):
        return 0
    match = re.match(r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)", text, re.ASCII)
    if not match or len(match[1]) != 4 or max(map(len, match.groups()[1:])) > 2:
        return None
    try:
        timestamp = datetime(
            *map(int, match.groups()), tzinfo=timezone(timedelta(hours=8))
        )
    except ValueError:
        return None
    return (timestamp - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_match_python(spark, ansi):
    texts = {
        *AMOUNTS,
        *mutate_texts(
            filter(None, AMOUNTS), "0123456789+- .e\n", random.Random(1), 1500
        ),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result = to_strict_long(
            make_df(spark, "text STRING", zip(texts)), "text", into="value"
        )
        assert collect_as_dict(result, "text", "value") == {
            text: python_amount(text) for text in texts
        }


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_times_match_python(spark, session_zone):
    texts = {
        *TIMES,
        *mutate_texts(filter(None, TIMES), "0123456789-: .T٣", random.Random(2), 4000),
    }
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        df = make_df(spark, "text STRING", zip(texts))
        result = to_epoch_millis(df, "text", "+08:00", into="value")
        assert collect_as_dict(result, "text", "value") == {
            text: python_millis(text) for text in texts
        }


@pytest.mark.parametrize(
    ("zone", "hours_from_utc"), [("+08:00", 8), ("-03:30", -3.5), ("Asia/Shanghai", 9)]
)
def test_time_zone_accepts_offset_or_region_with_dst(spark, zone, hours_from_utc):
    df = make_df(spark, "time STRING", [("1988-07-01 12:00:00",)])
    utc_seconds = datetime(1988, 7, 1, 12, tzinfo=timezone.utc).timestamp()
    expected = (utc_seconds - hours_from_utc * 3600) * 1000
    assert to_epoch_millis(df, "time", zone).first().time == expected


def test_typed_source_columns_convert_like_strings(spark):
    schema = "whole BIGINT, fraction DECIMAL(9, 2), time TIMESTAMP_NTZ"
    df = make_df(
        spark, schema, [(7, Decimal("12.50"), datetime.fromisoformat(f"{TIME}.987"))]
    )
    df = to_strict_long(to_strict_long(df, "whole"), "fraction")
    df = to_epoch_millis(df, "time", "+08:00")
    assert df.first().asDict() == {"whole": 7, "fraction": None, "time": MILLIS}


def test_columns_to_text_preserves_nulls(spark):
    df = make_df(spark, "a BIGINT, b INT", [(HIGHEST, 1), (None, 2)])
    assert to_multiset(columns_to_text(df, ["a"])) == to_multiset(
        [(str(HIGHEST), 1), (None, 2)]
    )


def test_exact_sum_handles_intermediate_overflow(spark):
    groups = {
        "cancels": [HIGHEST, HIGHEST, LOWEST],
        "too large": [HIGHEST, 1],
        "nothing": [None],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    grouped = make_df(spark, "name STRING, amount BIGINT", rows).groupBy("name")
    totals = collect_as_dict(
        grouped.agg(exact_sum(col("amount")).alias("total")), "name", "total"
    )
    assert totals == {"cancels": HIGHEST - 1, "too large": None, "nothing": 0}


def test_floor_div_matches_python(spark):
    numbers = [LOWEST, -1001, -1000, -1, 0, 999, 1000, HIGHEST]
    df = make_df(spark, "n BIGINT", zip(numbers)).withColumn(
        "q", floor_div(col("n"), 1000)
    )
    assert collect_as_dict(df, "n", "q") == {
        number: number // 1000 for number in numbers
    }


def test_local_date_supports_years_1_to_9999(spark):
    expected_dates = {
        -62135625600001: None,
        -62135625600000: date.min,
        0: None,
        57_599_999: date(1970, 1, 1),
        57_600_000: date(1970, 1, 2),
        253402271999999: date.max,
        253402272000000: None,
    }
    df = make_df(spark, "millis BIGINT", zip(expected_dates))
    result = df.withColumn("day", local_date(col("millis"), "+08:00"))
    assert collect_as_dict(result, "millis", "day") == expected_dates


def test_start_of_hour_preserves_hour_in_session_zone_dst_gap(spark):
    df = make_df(spark, "time TIMESTAMP_NTZ", [(datetime(2024, 3, 10, 2, 30),)])
    assert df.select(start_of_hour(col("time"))).first()[0] == datetime(2024, 3, 10, 2)
