"""Shared fixtures: the Spark session, query plan checks and test archives."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from newsloom.operators.joins import BROADCAST_LIMIT_SETTING
from newsloom.session import build_session
from tests.support import odd_archive
from tests.support.frames import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with an unusual time zone and locale, to catch results that depend on either.

    Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.debug.maxToStringFields": "100",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def plans(monkeypatch):
    """Capture the physical plan of each DataFrame a test checkpoints, writes or collects as Arrow.

    Fails the test if a plan has a Cartesian product, nested loop join or row-at-a-time Python UDF.
    """
    captured_plans = []

    def patch_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            result = action(self, *args, **kwargs)
            captured_plans.append(get_df(self)._jdf.queryExecution().executedPlan())
            assert not re.search(
                "CartesianProduct|NestedLoop|BatchEvalPython",
                captured_plans[-1].toString(),
            )
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("checkpoint", "toArrow"):
        patch_action(DataFrame, method_name, lambda df: df)
    for method_name in ("save", "parquet", "text"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    return captured_plans


def get_sample_dir(name):
    """Return the path of a sample archive under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """An archive of 1,600 documents."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """An archive of 16,000 documents, for model quality tests that need more data."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small synthetic archive of edge-case rows."""
    return odd_archive.write(tmp_path_factory.mktemp("odd"), odd_archive.make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """An archive that is empty except for saved models."""
    tables = odd_archive.make_tables()
    model_only_tables = {
        **dict.fromkeys(tables, []),
        "cluster_models": tables["cluster_models"][:1],
    }
    return odd_archive.write(tmp_path_factory.mktemp("empty"), model_only_tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test on both the sample archive and the edge-case archive."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def little_fits(spark):
    """Force the large-data code paths by lowering the broadcast limit to a few hot keys."""
    limits = {
        BROADCAST_LIMIT_SETTING: "700",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["much_fits", "little_fits"])
def any_limits(request):
    """Run a test with both the default broadcast limits and the low limits of `little_fits`."""
    if request.param == "little_fits":
        request.getfixturevalue("little_fits")
    return request.param
