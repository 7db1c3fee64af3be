"""Compare each job with its independent reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from shelfledger.cli import discover_jobs
from shelfledger.expected_results import statements
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_table, write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements()]

# These jobs read files rather than input tables; `test_real_files.py` and `test_paging.py` check their output.
FILE_JOBS = {"land_inbox_files", "import_invoice_pages"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, spread, test_data, tmp_path_factory):
    """Yield the input directory and a future for each selected job. Jobs run concurrently to save time."""
    if request.param == "sample":
        session, data_dir = spark, str(test_data / "sf0.01")
    elif request.param == "awkward":
        session, data_dir = spread, write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )
    else:
        session, data_dir = spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    selected_jobs = {
        test.callspec.params.get("job")
        for test in request.session.items
        if hasattr(test, "callspec")
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }
        yield data_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.001]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b "], "value": [1.0, 2.0]},
        {"key": ["a", "b", "b"], "value": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_same_table_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"key": ["b", "a"], "value": [2.0, 1.0]}), pa.table(other)
        )
