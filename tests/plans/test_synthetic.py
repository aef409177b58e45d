import re
from collections import Counter
from datetime import timedelta
from ipaddress import IPv4Address
from itertools import accumulate, pairwise
from math import sqrt

import pytest

from footfall.operators.parsing import parse_logs
from footfall.plans.synthetic import queries
from footfall.plans.synthetic.requests import synthesize_requests
from footfall.plans.synthetic.timeline import (
    DEFAULT_START,
    assign_event_times,
    synthetic_log,
    write_synthetic_log,
)
from tests.support import fetch_rows, collect_sorted_rows, run_sql, read_output_lines


@pytest.fixture(scope="module")
def drawn(spark):
    return synthesize_requests(spark, 100_000).collect()


def assert_percentages(values, expected: dict) -> None:
    """Assert that each value's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    assert counts.keys() == expected.keys()
    for value, percent in expected.items():
        n, probability = counts.total(), percent / 100
        assert abs(counts[value] - n * probability) <= 5 * sqrt(
            n * probability * (1 - probability)
        ), value


def test_methods_protocols_and_statuses_match_expected_distributions(drawn):
    methods = {"GET": 75, "POST": 15, "PUT": 3, "DELETE": 2, "HEAD": 5}
    protocols = {"HTTP/1.1": 85, "HTTP/1.0": 10, "HTTP/2.0": 5}
    statuses = {200: 70, 301: 5, 304: 10, 404: 7, 500: 2, 403: 3, 401: 1, 201: 2}
    assert_percentages((row.method for row in drawn), methods)
    assert_percentages((row.protocol for row in drawn), protocols)
    assert_percentages((row.status for row in drawn), statuses)
    assert_percentages(
        ((row.method, row.status) for row in drawn),
        {(m, s): methods[m] * statuses[s] / 100 for m in methods for s in statuses},
    )


def test_urls_match_expected_distribution_and_id_ranges(drawn):
    percentages = {
        "/": 16,
        "/index.html": 8,
        "/login": 4,
        "/products/N": 12,
        "/images/logo.png": 6.4,
        "/favicon.ico": 5.6,
        "/api/users/N": 6.8,
        "/api/users": 1.2,
    }
    routes = [re.sub(r"\d+$", "N", row.url) for row in drawn]
    assert_percentages(
        (route if route in percentages else None for route in routes),
        percentages | {None: 40},
    )

    for prefix, max_id in (("/products/", 1000), ("/api/users/", 500)):
        ids = [
            int(row.url.removeprefix(prefix))
            for row in drawn
            if row.url.startswith(prefix)
        ]
        assert (min(ids), max(ids)) == (1, max_id)
    user_api_requests = (row for row in drawn if row.url.startswith("/api/users"))
    assert all(
        (row.url == "/api/users") == (row.method == "POST") for row in user_api_requests
    )


def test_referrers_match_expected_distribution(drawn):
    common_page_pattern = r"http://[^/]+/(index\.html|login|products|images/logo\.png|favicon\.ico|api/users)"
    categories = (
        (row.referrer == "-", bool(re.fullmatch(common_page_pattern, row.referrer)))
        for row in drawn
    )
    assert_percentages(
        categories, {(True, False): 50, (False, True): 25, (False, False): 25}
    )


def test_sizes_depend_on_status_first_and_method_second(drawn):
    def get_size_range(statuses, is_head: bool) -> tuple[int, int]:
        sizes = [
            r.size
            for r in drawn
            if r.status in statuses and (r.method == "HEAD") == is_head
        ]
        return min(sizes), max(sizes)

    assert (
        get_size_range([304], is_head=False)
        == get_size_range([200, 201, 304], is_head=True)
        == (0, 0)
    )
    assert get_size_range([401, 403, 404, 500], is_head=False) == (50, 500)
    assert get_size_range([401, 403, 404, 500], is_head=True)[0] >= 50
    assert get_size_range([301], is_head=False) == (0, 200)
    min_size, max_size = get_size_range([200, 201], is_head=False)
    assert 500 <= min_size < 510 and 14_990 < max_size <= 15_000


def test_hosts_are_mostly_unique_ipv4_addresses(drawn):
    assert len({IPv4Address(row.ip) for row in drawn}) > 0.999 * len(drawn)


@pytest.mark.usefixtures("as_if_large")
def test_event_times_are_cumulative_sum_of_gaps(spark, awkward_dir):
    line_ids, gaps_ms, timestamps, timestamp_strs = zip(
        *collect_sorted_rows(queries.assign_event_times(spark, awkward_dir))
    )
    distinct_ids = fetch_rows(
        run_sql("SELECT DISTINCT line_id FROM access_log ORDER BY 1", awkward_dir)
    )
    assert list(zip(line_ids)) == distinct_ids
    assert 10 <= min(gaps_ms) and max(gaps_ms) <= 1500
    assert sum(gaps_ms) / len(gaps_ms) == pytest.approx(
        755, abs=2200 / sqrt(len(gaps_ms))
    )
    expected = [
        DEFAULT_START + timedelta(seconds=elapsed_ms // 1000)
        for elapsed_ms in accumulate(gaps_ms)
    ]
    assert list(timestamps) == expected
    assert list(timestamp_strs) == [
        f"{timestamp:%d/%b/%Y:%H:%M:%S %z}" for timestamp in expected
    ]


@pytest.mark.parametrize("n", [1, 9, 5003])
def test_synthetic_log_round_trips_through_parser(spark, n):
    parsed_df = parse_logs(synthetic_log(spark, n, seed=3), keep=["id"])
    expected_df = assign_event_times(
        synthesize_requests(spark, n, seed=3), "id", seed=3
    )
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(
        expected_df, *parsed_df.columns
    )
    timestamps = [
        timestamp for _, timestamp in collect_sorted_rows(parsed_df, "id", "timestamp")
    ]
    assert len(timestamps) == n
    assert all(
        0 <= (later - earlier).total_seconds() <= 2
        for earlier, later in pairwise(timestamps)
    )


def test_write_synthetic_log_preserves_time_order_and_overwrites_output(
    spark, tmp_path
):
    output_dir = tmp_path / "new" / "logs"
    write_synthetic_log(spark, 700, str(output_dir), seed=1)
    lines_df = write_synthetic_log(spark, 500, str(output_dir))
    assert read_output_lines(output_dir) == [
        raw_log for _, raw_log in collect_sorted_rows(lines_df)
    ]


def test_load_test_data_has_one_row_per_log_line(spark, sample_dir):
    [(n,)] = fetch_rows(run_sql("SELECT count(*) FROM access_log", sample_dir))
    for query in (queries.synthesize_requests, queries.synthetic_log):
        assert collect_sorted_rows(query(spark, sample_dir), "id") == list(
            zip(range(n))
        )


def test_localized_log_timestamps_match_utc_across_dst_transition(spark):
    start = DEFAULT_START.replace(month=3, day=29, minute=58)
    paris_df, utc_df = (
        parse_logs(synthetic_log(spark, 400, start, zone=zone), keep=["id"])
        for zone in ("Europe/Paris", "UTC")
    )
    assert collect_sorted_rows(paris_df.drop("timestamp_str")) == collect_sorted_rows(
        utc_df.drop("timestamp_str")
    )
    hours_and_offsets = {
        (text[12:14], text[-5:])
        for (text,) in collect_sorted_rows(paris_df, "timestamp_str")
    }
    assert hours_and_offsets == {("01", "+0100"), ("03", "+0200")}
