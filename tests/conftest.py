import os
from pathlib import Path

import pytest

from postingmill.session import build_session
from tests import by_hand, made_up
from tests.helpers import LARGE_DATA_SETTINGS, sorted_rows, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # A time zone with daylight saving time exposes any expression that depends on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def any_size(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        filled_tables = {
            name: by_hand.fill_required_columns(name, rows)
            for name, rows in tables.items()
        }
        return sorted_rows(
            query(
                spark,
                made_up.write_tables(tmp_path / "data", filled_tables),
                **options or {}
            )
        )

    return run_query
