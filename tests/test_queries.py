"""Compare each exact query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starkiln.analyses import ANALYSES
from tests.stated_results import CASES, QUERIES_WITH_SQL, make_case_checker


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, data_dir, tmp_path_factory):
    """Yield a future for each selected comparison, keyed by test case.

    The comparisons run concurrently because jobs this small spend most of their time waiting.
    """
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    ]
    check_case = make_case_checker(
        spark, spread_spark, data_dir, tmp_path_factory.mktemp("inputs")
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_equals_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_only_approximate_and_ml_analyses_lack_reference_sql():
    assert set(ANALYSES) - set(QUERIES_WITH_SQL) == {
        "approx_sales_trend",
        "approx_source_profile",
        "approx_spend_percentiles",
        "customer_clusters",
        "repeat_purchase_scores",
    }
