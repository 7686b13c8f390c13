import pytest

from docfill.session import build_session
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from tests.support import LARGE_TABLE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a daylight saving time zone, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "docfill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds a TableFolder from rows keyed by table name."""
    return lambda **rows: TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("in"), **rows)
    )


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield
