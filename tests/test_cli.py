"""Tests for the CLI and its settings file. Hosts and credentials are dummy values."""

import json

import pytest

from docfill import cli
from docfill.schemas import WALLET_LOOKUP
from docfill.settings import Settings, SettingsError
from docfill.sinks.collection import ORIGIN_COLUMNS
from tests.support import to_multiset, make_df


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(**values):
        values["store"] = tmp_path / "store"
        lines = [f"{key} = {value}" for key, value in values.items()]
        (tmp_path / "job.properties").write_text("\n".join(["# a comment", *lines]))
        return str(tmp_path / "job.properties")

    return write_settings


def test_unknown_job_writes_nothing(spark, settings_file, tmp_path):
    assert cli.main(["run", settings_file(table="other", source="nowhere")]) == 0
    assert not (tmp_path / "store").exists()


def test_failed_run_returns_nonzero_exit_code(spark, settings_file, tmp_path):
    assert (
        cli.main(
            ["run", settings_file(table="pay_record", source=tmp_path / "nowhere")]
        )
        == 1
    )
    assert cli.main(["run", str(tmp_path / "no-such-file")]) == 1


def test_query_command_writes_to_output_dir(spark, make_tables, tmp_path):
    tables = make_tables(user_account=[(1, "W1")])
    output_dir = str(tmp_path / "out")
    command = [
        "query",
        "audits.wallets.wallet_lookup_drift",
        tables.folder,
        "--output",
        output_dir,
    ]
    assert cli.main(command) == 0
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [("1", "missing", "W1", None)]
    )


def test_compact_command_compacts_collection(spark, store):
    for wallet in ("old", "new"):
        store.collection(WALLET_LOOKUP).upsert(
            make_df(spark, WALLET_LOOKUP, [("1", "1", wallet)])
        )
    assert cli.main(["compact", store.path(WALLET_LOOKUP)]) == 0
    (data_dir,) = store.collection(WALLET_LOOKUP).folders()
    assert to_multiset(
        spark.read.parquet(data_dir).drop(*ORIGIN_COLUMNS)
    ) == to_multiset([("1", "1", "new")])


def test_settings_configure_database_and_cluster_without_exposing_passwords(
    spark, settings_file
):
    url = "jdbc:mysql://db.invalid/wallet?zeroDateTimeBehavior=convertToNull&x=%2B"
    # Dummy passwords for testing only.
    secrets = {
        "jdbc.password": "made=up#1",
        "search.user": "me",
        "search.password": "made=up#2",
    }
    hosts = {"search.hosts": "one.invalid:9200, https://two.invalid"}
    path = settings_file(table="pay_record", source=url, **secrets, **hosts)
    settings = Settings.read(spark, path)
    database = settings.source()
    cluster = settings.search_cluster()
    assert (database.url, database.options) == (url, {"password": "made=up#1"})
    assert cluster.client.hosts == ["http://one.invalid:9200", "https://two.invalid"]
    assert "made=up" not in repr((settings, database, cluster))


def test_settings_reject_misspelled_key(spark, settings_file):
    with pytest.raises(
        SettingsError, match=r"missing keys \['table'\], unknown keys \['tabel'\]"
    ):
        Settings.read(spark, settings_file(tabel="pay_record", source="somewhere"))
