"""Validate the built-in reports against their reference SQL queries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall import reports
from footfall.plans import get_report_sql
from tests.support import assert_tables_equal, run_sql

ALL_REPORTS = [getattr(reports, name) for name in reports.__all__]
EXACT_REPORTS = [report for report in ALL_REPORTS if get_report_sql(report) is not None]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected reports concurrently, since each leaves most cores idle on small feeds."""
    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_report(report, feeds):
        data_dir = request.getfixturevalue(feeds)
        return pool.submit(lambda: report(spark, data_dir).toArrow())

    yield {(case["report"], case["feeds"]): submit_report(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", EXACT_REPORTS)
@pytest.mark.parametrize("feeds", ["awkward_dir", "sample_dir"])
def test_report_matches_reference_sql(request, results, report, feeds):
    expected = run_sql(get_report_sql(report), request.getfixturevalue(feeds))
    assert expected.num_rows > 0
    assert_tables_equal(results[report, feeds].result(), expected)


@pytest.mark.parametrize("report", ALL_REPORTS)
@pytest.mark.parametrize("feeds", ["empty_dir"])
def test_report_handles_empty_feeds(empty_dir, results, report, feeds):
    result = results[report, feeds].result()
    if report in EXACT_REPORTS:
        assert_tables_equal(result, run_sql(get_report_sql(report), empty_dir))
    else:
        assert result.num_rows == 0
