"""Check that every job matches its brute-force reference SQL, regardless of execution plan."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from basketweave.catalog import discover_jobs, load_reference_sql
from tests.support.tables import run_duckdb_query, assert_same_rows

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if load_reference_sql(job))

# Each job's output schema. Downstream users rely on the column names, order and types.
COLUMNS_FILE = Path(__file__).parent / "support" / "result_columns.txt"
COLUMNS = dict(line.split(": ") for line in COLUMNS_FILE.read_text().splitlines())


def run_selected_jobs(request, session, data_dir):
    """Run the selected tests' jobs concurrently, since query planning dominates runtime on small tables."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_shop(request, cramped, shop_dir):
    yield from run_selected_jobs(request, cramped, shop_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    yield from run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(name, on_sample, sample_dir):
    assert_same_rows(
        on_sample[name].result(),
        run_duckdb_query(sample_dir, load_reference_sql(JOBS[name])),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skew_handling(name, on_shop, shop_dir):
    expected = run_duckdb_query(shop_dir, load_reference_sql(JOBS[name]))
    assert expected.num_rows, "the invented shop gives this job nothing to find"
    assert_same_rows(on_shop[name].result(), expected)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_returns_expected_schema_and_rows_on_empty_tables(name, on_nothing, empty_dir):
    actual = on_nothing[name].result()
    schema = from_arrow_schema(actual.schema, prefer_timestamp_ntz=True)
    assert schema.simpleString() == StructType.fromDDL(COLUMNS[name]).simpleString()
    if name in JOBS_WITH_SQL:
        assert_same_rows(
            actual, run_duckdb_query(empty_dir, load_reference_sql(JOBS[name]))
        )
    else:
        assert actual.num_rows == 0
