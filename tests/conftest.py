"""Shared fixtures for the Spark session and source tables."""

import pytest

from ledgermart.jobs import JOBS
from ledgermart.loading.runs import fact_full_build
from ledgermart.operators.sizing import (
    ALWAYS_BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
)
from ledgermart.session import build_session
from tests.comparison import data_folder
from tests.made_up import edge_case_tables, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    overridden_keys = set()

    def set_conf(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Treat every input as large and set the hot key threshold to 12 rows, but allow broadcasts."""
    configure({SMALL_INPUT_BYTES: -1, HOT_KEY_ROWS: 12})


@pytest.fixture
def as_if_huge(as_if_large, configure):
    """Apply ``as_if_large`` and also disable size-based broadcasts."""
    configure({ALWAYS_BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run the test once with default settings and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def generated():
    """Return the path of the smallest generated dataset."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a folder of edge-case tables with nulls, ties, duplicates and hot keys."""
    return write_sources(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def odd_fact(spark, odd):
    """Return the stored fact table built from the edge-case tables."""
    return fact_full_build(spark, odd)


@pytest.fixture
def job(spark, tmp_path_factory):
    """Return a function that runs a named job on the given tables, leaving all others empty."""

    def run_job(name, **tables):
        return JOBS[name](
            spark, write_sources(tmp_path_factory.mktemp("case"), **tables)
        )

    return run_job
