import pytest
from oracle import assert_matches

from syncsmith.plans import freshness


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (freshness.source_freshness, freshness.SOURCE_FRESHNESS_SQL),
    (freshness.task_run_gaps, freshness.TASK_RUN_GAPS_SQL),
])
def test_matches_sql(spark, data_dir, folder, job, sql):
    assert_matches(job(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}")
