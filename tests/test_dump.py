"""Tests for CSV dumps. The edge-case values and corrupt records are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from docfill.plans.landing import get_corrupt_dump_records, land_ledger_dump
from docfill.schemas import LEDGER, SCHEMAS
from docfill.sources.dump import read_dump, write_dump
from tests.awkward_tables import EDGE_CASE_TEXTS, generate_edge_case_tables
from tests.support import to_multiset, collect_as_dict, make_df, make_posting, settings

HEADER = ",".join(SCHEMAS[LEDGER].names)


def test_short_strings_round_trip_across_file_splits(spark, tmp_path):
    characters = '",\\ \n\r\0Nn0#\ufeff'
    short_texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    texts = [*EDGE_CASE_TEXTS, *short_texts]
    rows = list(zip(texts, range(len(texts)), reversed(texts), strict=True))
    source_df = make_df(spark, "a STRING, id INT, b STRING", rows)
    write_dump(source_df, str(tmp_path / "dump"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        restored_df = read_dump(spark, str(tmp_path / "dump"), source_df.schema)
        assert restored_df.rdd.getNumPartitions() > len(restored_df.inputFiles())
        assert to_multiset(restored_df.select(*source_df.columns)) == to_multiset(rows)


def test_landing_is_idempotent(spark, tmp_path, store):
    rows = generate_edge_case_tables()[LEDGER]
    write_dump(make_df(spark, LEDGER, rows), str(tmp_path / "dump"))
    land_ledger_dump(str(tmp_path / "dump"), store)
    landed = land_ledger_dump(str(tmp_path / "dump"), store)
    assert to_multiset(landed.read().drop("booked_month")) == to_multiset(rows)
    assert get_corrupt_dump_records(store).read().isEmpty()
    partitions = {
        folder.name for folder in Path(landed.folders()[-1]).glob("booked_month=*")
    }
    assert {
        "booked_month=2023-12",
        "booked_month=0001-01",
        "booked_month=unknown",
    } <= partitions


def test_landing_deduplicates_and_writes_one_file_per_month(spark, tmp_path, store):
    rows = [make_posting(n, "P", time=f"2023-{n % 4 + 1}-1 0:0:0") for n in range(200)]
    source_df = make_df(spark, LEDGER, [*rows, *rows[:5]]).repartition(16)
    write_dump(source_df, str(tmp_path / "dump"))
    landed_df = land_ledger_dump(str(tmp_path / "dump"), store).read()
    assert to_multiset(landed_df.drop("booked_month")) == to_multiset(rows)
    assert len(landed_df.inputFiles()) == 4


def test_corrupt_records_are_reported_even_if_landing_fails(
    tmp_path, store, monkeypatch
):
    monkeypatch.setattr("docfill.plans.landing.month_label", lambda _: lit(0))
    (tmp_path / "ledger.csv").write_text(f"{HEADER}\n2,P,W,5")
    with pytest.raises(TypeError, match="booked_month"):
        land_ledger_dump(str(tmp_path / "ledger.csv"), store)
    assert collect_as_dict(
        get_corrupt_dump_records(store).read(), "record", "count"
    ) == {"2,P,W,5": 1}


def test_corrupt_records_are_reported(tmp_path, store):
    valid_record = "1,P,W,5,2023-01-01 00:00:00,2,1,x,\\N"
    corrupt_records = [
        "2,P,W,5",
        valid_record + ",extra",
        valid_record.replace(",2,1,", ",two,1,"),
        "2,P,W,5",
    ]
    (tmp_path / "ledger.csv").write_text(
        "\n".join([HEADER, valid_record, *corrupt_records, "\\N" + valid_record[1:]])
    )
    landed = land_ledger_dump(str(tmp_path / "ledger.csv"), store)
    assert collect_as_dict(landed.read(), "id", "booked_month") == {1: "2023-01"}
    reported = collect_as_dict(
        get_corrupt_dump_records(store).read(), "record", "count"
    )
    assert sum(reported.values()) == 5 and set(corrupt_records) < set(reported)


def test_dump_with_mismatched_header_is_rejected(tmp_path, store):
    (tmp_path / "ledger.csv").write_text(
        HEADER.replace("pay_no,wallet_no", "wallet_no,pay_no")
    )
    with pytest.raises(Exception, match="header"):
        land_ledger_dump(str(tmp_path / "ledger.csv"), store)
