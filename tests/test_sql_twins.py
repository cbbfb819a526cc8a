"""Each job with a reference SQL query must match its column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tellerline.catalog import discover_jobs, load_reference_queries
from tellerline.session import overridden
from tests.comparing import assert_matches_sql
from tests.conftest import LOW_LIMIT_SETTINGS, selected_parameters

JOBS = discover_jobs()
TWINS = load_reference_queries()
SETTINGS_BY_DATASET = {"sample_bank": {}, "awkward_bank": LOW_LIMIT_SETTINGS}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as small jobs are mostly idle."""
    source_dir = request.getfixturevalue(request.param)
    job_names = dict.fromkeys(params["name"] for params in selected_parameters(request))

    def compare(name):
        assert_matches_sql(JOBS[name](spark, source_dir), TWINS[name], source_dir)

    with overridden(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", TWINS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
