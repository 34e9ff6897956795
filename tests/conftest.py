import pytest

from tests.support.session import create_local_session, get_sample_data_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_data():
    """Path to the sample tables at the smallest scale factor, which also has the highest share of invalid rows."""
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Path to sample tables with enough time series to evaluate model accuracy."""
    return get_sample_data_path("sf0.01")
