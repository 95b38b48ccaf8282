import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_SCALE_CONF
from varve import scratch
from varve.scratch import create_scratch_database
from varve.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "varve-tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def leftovers(monkeypatch):
    """Return a function that lists the scratch paths staged or materialized by the test that still exist."""
    created_dirs = set()
    original_owned = scratch._owned
    monkeypatch.setattr(
        scratch,
        "_owned",
        lambda result, folder: created_dirs.add(folder)
        or original_owned(result, folder),
    )
    return lambda: {
        path
        for folder in created_dirs
        if (path := Path(urlparse(folder).path)).exists()
    }


def scale_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(tiny_dir, output_dir)
    return output_dir
