"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from newsieve.session import build_session
from tests import awkward_rows, by_hand
from tests.support import read_rows, write_tables

MODEL_TABLES = ("word_pieces", "token_vectors", "layer_weights", "term_weights")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # File creation and code compilation dominate tiny jobs, so reduce the overhead of both.
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Allow two attempts per task so that tests can exercise retries.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def make_data(tmp_path_factory, tiny):
    """Return a factory that writes rows to a data directory, using the sample models by default."""

    def make_data_dir(**tables):
        data_dir = tmp_path_factory.mktemp("data")
        write_tables(data_dir, **tables)
        for table in set(MODEL_TABLES) - set(tables):
            (data_dir / f"{table}.parquet").symlink_to(
                Path(tiny).resolve() / f"{table}.parquet"
            )
        return str(data_dir)

    return make_data_dir


@pytest.fixture(scope="session")
def awkward(make_data):
    return make_data(**awkward_rows.tables())


@pytest.fixture(scope="session")
def empty(make_data):
    return make_data(**dict.fromkeys([*awkward_rows.tables(), "class_exports"], ()))


@pytest.fixture(scope="session")
def other_held_out(make_data, tiny):
    """Return the tiny sample with synthetic text for every article outside the train split."""
    train_keys = {
        article[:2]
        for article in by_hand.load_articles(tiny)
        if article.split == "train"
    }
    tables = {
        table: [
            row if (label, row[0]) in train_keys else (row[0], "new", "words " * 500)
            for row in read_rows(tiny, table)
        ]
        for label, table in enumerate(("fake_articles", "genuine_articles"))
    }
    return make_data(**tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
