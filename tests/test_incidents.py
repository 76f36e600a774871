import pytest

from oracle import assert_matches
from syncsmith.plans.incidents import FAILURE_INCIDENTS_SQL, failure_incidents


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_failure_incidents(spark, data_dir, size):
    assert_matches(failure_incidents(spark, f"{data_dir}/{size}"), FAILURE_INCIDENTS_SQL, f"{data_dir}/{size}")
