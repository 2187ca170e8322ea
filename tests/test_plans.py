"""Compare each built-in query with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillstream.plans.index import QUERIES, statement

pytestmark = pytest.mark.filterwarnings("ignore::tillstream.jobs.outcome.ChecksFailed")

# The reference SQL omits these columns because they depend on wall-clock time, file sizes, message text or sketches.
NONDETERMINISTIC_COLUMNS = {
    "compact_facts": ("files_after",),
    "compact_rollups": ("files_before", "files_after"),
    "daily_maintenance": (
        "file_count",
        "bytes_on_disk",
        "max_partition_files",
        "file_status",
    ),
    "daily_quality_gate": ("expected", "detail"),
    "ingest_csv_inbox": ("kafka_partition", "kafka_offset"),
    "publish_export_to_topic": ("raw_value",),
    "quarantine_rejects": ("quarantined_at",),
    "stream_clean_load": ("ingested_at",),
    "stream_kpi_cards": ("users", "sessions"),
}


@pytest.fixture(scope="module", params=["shop", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield futures for the selected queries. Small queries are mostly idle, so several run concurrently."""
    items = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name=name: QUERIES[name](spark, folder).toArrow())
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(results: dict[str, Future], folder, name):
    result = results[name].result()
    excluded_columns = NONDETERMINISTIC_COLUMNS.get(name, ())
    assert not any(result[column].null_count for column in excluded_columns)
    if statement(name):
        assert_matches_sql(
            result.drop_columns(list(excluded_columns)), statement(name), folder
        )
