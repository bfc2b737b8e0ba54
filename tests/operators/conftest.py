import pytest

from tests.helpers import LARGE_TABLE_CONF, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Apply the large-table config to check operator correctness across many partitions."""
    with settings(spark, LARGE_TABLE_CONF):
        yield
