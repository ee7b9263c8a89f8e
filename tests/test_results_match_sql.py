"""Tests that compare query and job results with their DuckDB reference SQL."""

import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from civiclake import plans
from civiclake.catalog import JOBS
from tests.scrambled import write_fuzzed_sources
from tests.support import Landing, assert_matches_sql

STATEMENTS = {
    name.lower(): statement
    for package in pkgutil.iter_modules(plans.__path__)
    if package.ispkg
    for name, statement in vars(
        import_module(f"civiclake.plans.{package.name}.duckdb_sql")
    ).items()
    if name.lower() in JOBS
}


def test_all_jobs_expressible_in_sql_have_reference_sql():
    assert set(JOBS) - set(STATEMENTS) == {
        "approx_latency_percentiles",
        "approx_participants",
        "card_repoint",
        "dashboard_provisioning",
        "spam_account_model",
        "unpack_responses",
    }


@pytest.fixture(scope="module")
def source_dirs(samples, tmp_path_factory) -> dict[str, str]:
    """Return the sample, fuzzed and empty source directories. The empty one has only the metadata a dump requires."""
    fuzzed_dir = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_sources(samples / "sf0.01", fuzzed_dir, seed=2)
    empty_landing = Landing(tmp_path_factory.mktemp("empty"))
    empty_landing.add_objects("sheet_tables", [["Mobilite"]], parent="eco")
    empty_landing.declare_columns("eco", "Mobilite", {"Transport": "RefList:Modes"})
    sample_dirs = {
        sample: str(samples / sample)
        for sample in ("sf0.01", "odd")
        if (samples / sample).exists()
    }
    return sample_dirs | {"scrambled": str(fuzzed_dir), "empty": empty_landing.path}


@pytest.fixture(scope="module")
def comparisons(request, spark, source_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle on data this small."""

    def compare(name: str, sample: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, source_dirs[sample]),
            STATEMENTS[name],
            source_dirs[sample],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["sample"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "scrambled", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(comparisons, source_dirs, name, sample):
    if sample not in source_dirs:
        pytest.skip("there is no sample with extra nulls and repeats")
    comparisons[name, sample].result()
