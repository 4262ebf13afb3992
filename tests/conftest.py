import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from offercast.operators.skew import HOT_KEY_ROWS_CONF
from offercast.sources.clustering import BUCKET_ROWS_KEY
from tests.odd_book import write_edge_case_dataset
from tests.support import data_folder, settings, start_session

hypothesis_settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the small sample dataset."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_book(sample, tmp_path_factory):
    """Return the path to a copy of the sample dataset with edge-case rows added."""
    return write_edge_case_dataset(sample, tmp_path_factory.mktemp("odd_book"))


@pytest.fixture
def at_scale(spark):
    """Force large-table query plans: no auto-broadcast, several buckets, a low hot-key threshold."""
    overrides = {
        HOT_KEY_ROWS_CONF: 4,
        BUCKET_ROWS_KEY: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request):
    if request.param == "hot keys":
        request.getfixturevalue("at_scale")
