"""Compare every query with its reference SQL on typical, edge-case and empty datasets.

The edge-case dataset uses the plans for large inputs. Queries without reference SQL are only smoke tested.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pulseloom.cli import QUERY_MODULES, public_functions
from pulseloom.queries.definitions import has_definition
from pulseloom.sources.schemas import SCHEMAS
from tests import awkward_study
from tests.builders import append_input_tables
from tests.comparison import assert_same_rows, run_reference_query

QUERIES = public_functions(*QUERY_MODULES)

# Expected sort column and direction for ordered reports. Nulls sort last.
SORT_ORDERS = {
    "daily_query_usage": ("query_date", "descending"),
    "effort_leaderboard": ("lifetime_meps", "descending"),
    "exercise_hrv_breakdown": ("avg_rmssd", "descending"),
    "expensive_queries": ("gb_billed", "descending"),
    "fastest_recoverers": ("avg_recovery", "ascending"),
    "frequent_expensive_queries": ("tb_billed", "descending"),
    "high_reactors": ("max_stress_index", "descending"),
    "latest_measurements": ("measurement_timestamp", "descending"),
    "query_audit": ("gb_billed", "descending"),
    "segment_distribution": ("users", "descending"),
    "session_effort": ("total_meps", "descending"),
    "storage_costs": ("size_gb", "descending"),
    "stress_profile_summary": ("avg_stress", "descending"),
    "table_sizes": ("table_name", "ascending"),
    "top_sessions": ("performance_score", "descending"),
    "top_stress_moments": ("stress_index", "descending"),
    "weekly_query_usage": ("week_start", "descending"),
}


@pytest.fixture(scope="module")
def settings(spark, wide_spark, study_dir, tmp_path_factory):
    return {
        "ordinary": (spark, study_dir),
        "awkward": (
            wide_spark,
            append_input_tables(
                tmp_path_factory.mktemp("awkward"), **awkward_study.build_tables()
            ),
        ),
        "empty": (
            spark,
            append_input_tables(
                tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
            ),
        ),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected queries concurrently, since a single query on data this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(data, name):
        return QUERIES[name](*settings[data]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(settings, results, data, name):
    actual = results[data, name].result()
    if data == "ordinary":
        assert actual.num_rows > 0
    if name in SORT_ORDERS:
        assert actual.equals(actual.sort_by([SORT_ORDERS[name]]))
    if has_definition(name):
        _, data_dir = settings[data]
        assert_same_rows(actual, run_reference_query(data_dir, name))
