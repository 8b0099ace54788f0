"""Compare every query that has reference SQL against DuckDB: column names, types and all rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwheel.registry import load_expected_sql, discover_queries
from cartwheel.scratch import scratch_scope
from tests.support import assert_matches_sql

QUERIES_WITH_EXPECTED_SQL = {
    name: query for name, query in discover_queries().items() if load_expected_sql(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"shop_data": data_root / "sf0.001", "odd_rows": odd_dir}

    def compare(name: str, dataset: str) -> None:
        with scratch_scope():
            result_df = QUERIES_WITH_EXPECTED_SQL[name](
                spark.newSession(), str(data_dirs[dataset])
            )
            assert_matches_sql(result_df, data_dirs[dataset], load_expected_sql(name))

    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["shop_data", "odd_rows"])
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_result_matches_expected_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
