import os
from pathlib import Path

import pytest

from pairpick.operators import parcels
from pairpick.session import build_session
from tests import brute_force
from tests.support import make_feed_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to catch time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_rows() -> list[tuple]:
    return brute_force.generate_ratings()


@pytest.fixture(scope="session")
def shop(spark, shop_rows):
    return make_feed_df(spark, shop_rows)


@pytest.fixture
def parcelled(monkeypatch) -> list[list[str]]:
    """Force even small DataFrames through ``in_parcels`` and record the columns of each."""
    recorded_columns = []
    original_in_parcels = parcels.in_parcels

    def in_parcels_spy(rows, combine=None):
        recorded_columns.append(rows.drop("group").columns)
        return original_in_parcels(rows, combine)

    monkeypatch.setattr(parcels, "MIN_ROWS", 1)
    monkeypatch.setattr(parcels, "in_parcels", in_parcels_spy)
    return recorded_columns
