"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from glyphmeans.session import WIDE_ROW_SETTINGS, build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task so that tests can inject task failures.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def untuned_spark(spark):
    """Yield the session without the wide-row settings, to mimic a user-provided session."""
    for name in WIDE_ROW_SETTINGS:
        spark.conf.unset(name)
    yield spark
    for name, value in WIDE_ROW_SETTINGS.items():
        spark.conf.set(name, value)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    centres = made_up.make_edge_case_tables()["given_centres"]
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), given_centres=centres)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    """Write ten well-separated classes, plus a few invalid rows that must be filtered out."""
    rows = [(i, i % 10, made_up.make_separable_image(i), None) for i in range(700)]
    train = [row for row in rows if row[0] % 7 != 6]
    test = rows[6::7]
    train += [
        (-1 - i, i % 2, vector, None)
        for i, vector in enumerate(made_up.INVALID_VECTORS)
    ]
    test.append((-1, None, made_up.make_image(), None))
    folder = tmp_path_factory.mktemp("planted")
    return made_up.write_tables(folder, digits_train=train, digits_test=test)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    """Parametrize over realistic data large enough for quality bounds to hold, and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
