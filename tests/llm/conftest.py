import pytest

from shelftrace.session import default_settings
from tests.llm.support import FORCE_SHUFFLE_SETTINGS


@pytest.fixture
def spread(spark):
    """Yield the SparkSession configured to use multiple partitions for every join and shuffle."""
    with default_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield spark
