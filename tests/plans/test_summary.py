import pytest

from footfall.plans.summary import reports, view
from footfall.plans.summary.analysis import (
    analyze_log,
    build_main_reports,
    union_reports,
)
from footfall.sources.tables import archived_requests
from tests.support import (
    line,
    get_physical_plan,
    make_request,
    make_requests_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        make_request(0, "/b", 200, size=5_000_000_000),
        make_request(3600, "/a", 99, size=-5),
        make_request(None, "", 404, size=None, ip="192.0.2.01"),
        make_request(0, "/A", 599, size=0),
        make_request(0, "/b", 600, size=1),
    ]
    return make_requests_df(spark, rows)


def test_scalar_metrics(requests):
    assert collect_sorted_rows(reports.total_requests(requests)) == [(5,)]
    assert collect_sorted_rows(reports.unique_hosts(requests)) == [(2,)]
    assert collect_sorted_rows(reports.error_count(requests)) == [(2,)]
    assert collect_sorted_rows(reports.total_bytes(requests)) == [(4_999_999_996, 1)]


def test_empty_url_is_counted_only_in_not_found_report(requests):
    assert collect_sorted_rows(reports.url_counts(requests)) == [
        ("/A", 1),
        ("/a", 1),
        ("/b", 2),
    ]
    assert collect_sorted_rows(reports.not_found_counts(requests)) == [("", 1)]


def test_requests_by_hour_uses_given_time_zone(requests):
    assert collect_sorted_rows(reports.requests_by_hour(requests)) == [
        (None, 1),
        (0, 3),
        (1, 1),
    ]
    assert collect_sorted_rows(reports.requests_by_hour(requests, "Asia/Tokyo")) == [
        (None, 1),
        (9, 3),
        (10, 1),
    ]


def test_dataframe_and_sql_apis_break_ties_by_smallest_key(spark, requests):
    view.register_view(requests, "tied")
    expected_statuses = [(99, 1, 1), (200, 1, 2)]
    expected_urls = [("/A", 1, 2), ("/b", 2, 1)]
    assert collect_sorted_rows(reports.top_statuses(requests, k=2)) == expected_statuses
    assert (
        collect_sorted_rows(view.top_statuses_sql(spark, "tied", k=2))
        == expected_statuses
    )
    assert collect_sorted_rows(reports.top_urls(requests, k=2)) == expected_urls
    assert collect_sorted_rows(view.top_urls_sql(spark, "tied", k=2)) == expected_urls


def test_analyze_log_prints_all_reports_and_materializes_results(
    spark, tmp_path, capsys
):
    log_path = tmp_path / "access.log"
    log_path.write_text(
        "\n".join([line(0, "/a"), line(None, "/gone", 404), "not a log line"])
    )
    result_df = analyze_log(spark, str(log_path), further=True)
    log_path.write_text("")

    assert collect_sorted_rows(result_df) == [
        ("error_count", "", 1),
        ("requests_by_hour", None, 1),
        ("requests_by_hour", "0", 1),
        ("status_class_counts", "2xx", 1),
        ("status_class_counts", "4xx", 1),
        ("status_counts", "200", 1),
        ("status_counts", "404", 1),
        ("top_hosts", "192.0.2.1", 2),
        ("top_not_found", "/gone", 1),
        ("top_statuses", "200", 1),
        ("top_statuses", "404", 1),
        ("top_urls", "/a", 1),
        ("top_urls", "/gone", 1),
        ("total_bytes", "", 20),
        ("total_requests", "", 2),
        ("unique_hosts", "", 1),
    ]
    assert collect_sorted_rows(spark.table(view.VIEW), "url") == [("/a",), ("/gone",)]
    stdout = capsys.readouterr().out
    for text in (
        "size: long",
        "HTTP/1.1",
        "top_urls (SQL)",
        *(row[0] for row in collect_sorted_rows(result_df)),
    ):
        assert text in stdout


def test_main_reports_scan_requests_four_times(spark, sample_dir):
    requests_df = archived_requests(spark, sample_dir)
    view.register_view(requests_df)
    sql_reports = {
        "statuses": view.top_statuses_sql(spark),
        "urls": view.top_urls_sql(spark),
    }
    reports_df = union_reports(build_main_reports(requests_df) | sql_reports)
    reports_df.collect()
    assert get_physical_plan(reports_df).split("Initial Plan")[0].count("FileScan") == 4


@pytest.mark.parametrize(
    ("sizes", "total"),
    [
        ([2**63 - 1, 10, -20], 2**63 - 11),
        ([-(2**63), -1, 2], 1 - 2**63),
        ([2**63 - 1, 1], 2**63 - 1),
    ],
)
def test_total_bytes_handles_bigint_overflow(spark, sizes, total):
    requests_df = make_requests_df(
        spark, [make_request(size=size) for size in sizes]
    ).coalesce(1)
    assert collect_sorted_rows(reports.total_bytes(requests_df)) == [(total, 0)]
