"""Check that every plan with a reference SQL query matches it exactly, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hubbub.plans.catalog import PLANS
from tests.comparison import assert_matches_sql, get_reference_sql

EXACT_PLANS = [name for name in PLANS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"sample": data_root / "sf0.01", "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected plans concurrently and yield their futures, since on small data each mostly waits for Spark."""

    def run_plan(name: str, data: str):
        return PLANS[name](spark, str(folders[data])).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0
    assert_matches_sql(result, folders[data], get_reference_sql(name))
