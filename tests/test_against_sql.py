"""Check that every job with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carbonpanel.cli import find_jobs
from carbonpanel.crosscheck import duckdb_sql
from tests.awkward import write_edge_case_tables
from tests.support import add_rows, assert_same_rows, expected_rows, sample_data

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if duckdb_sql(job))
JOBS_REQUIRING_ROWS = ("combine_all_years", "outer_join_null_keys")
JOBS_WITH_LARGE_DATA_PATHS = (
    "combine_all_years",
    "combine_inner",
    "diff_reuploads",
    "emission_efficiency_frontier",
    "emission_inequality",
    "emissions_by_income_decile",
    "export_sorted_panel",
    "extract_emissions_first",
    "fit_emission_income_curve",
    "incomplete_indicator_pages",
    "indicator_correlations",
    "indicator_revision_history",
    "plan_emission_refetch",
    "reload_skipping_empty_files",
    "repair_emission_sums",
    "retry_outcomes",
    "similar_countries",
    "stream_reuploaded_files",
)


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_data("sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": add_rows(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs) -> dict:
    """Return a future per selected (job, dataset) pair. Small jobs are latency-bound, so they run concurrently."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )

    def run_job(name, tables):
        return JOBS[name](spark, data_dirs[tables]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(outcomes, data_dirs, name, tables):
    if tables == "empty" and name in JOBS_REQUIRING_ROWS:
        with pytest.raises(ValueError, match="neither"):
            outcomes[name, tables].result()
    else:
        assert_same_rows(
            outcomes[name, tables].result(),
            expected_rows(duckdb_sql(JOBS[name]), data_dirs[tables]),
        )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_job_without_sql_handles_edge_cases_and_empty_input(outcomes, name, tables):
    assert (outcomes[name, tables].result().num_rows == 0) == (tables == "empty")


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_DATA_PATHS)
def test_large_and_skewed_table_code_paths_match_reference_sql(
    spark, data_dirs, as_if_large, name
):
    data_dir = data_dirs["awkward"]
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        expected_rows(duckdb_sql(JOBS[name]), data_dir),
    )
