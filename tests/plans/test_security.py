"""Tests for attack detection. All attack traffic is synthetic."""

from footfall.plans.security import abuse, logins, scanners
from tests.support import (
    timestamp_at,
    make_request,
    make_requests_df,
    collect_sorted_rows,
)


def test_brute_force_success_requires_login_within_five_minutes_of_last_failure(spark):
    def make_login_attempts(
        ip: str, failure_count: int, success_time: int
    ) -> list[dict]:
        attempts = [(300 * i, 401) for i in range(failure_count)] + [
            (success_time, 302)
        ]
        return [
            make_request(time, "/login?x", status, ip=ip, method="POST")
            for time, status in attempts
        ]

    rows = (
        make_login_attempts("in", 10, 3000)
        + make_login_attempts("out", 10, 3001)
        + make_login_attempts("few", 9, 0)
    )
    assert collect_sorted_rows(
        logins.login_brute_force(make_requests_df(spark, rows))
    ) == [
        ("in", timestamp_at(0), timestamp_at(2700), 10, True),
        ("out", timestamp_at(0), timestamp_at(2700), 10, False),
    ]


def test_host_rate_sliding_window_spans_hour_boundary(spark):
    requests_df = make_requests_df(
        spark, [make_request(second) for second in (-31, -30, 29, 29, 30, None)]
    )
    assert collect_sorted_rows(abuse.host_rate_peaks(requests_df, limit=2)) == [
        ("192.0.2.1", 5, 3, timestamp_at(29), 3)
    ]


def test_signatures_match_double_but_not_triple_encoded_urls(spark):
    urls = [
        "/%252e%252e%252f",
        "/%25252e%25252e/",
        "/?q=UNION%2bSelect%00",
        "/%3CSCRIPT%",
        "/é",
    ]
    requests_df = make_requests_df(spark, [make_request(0, url) for url in urls])
    assert collect_sorted_rows(
        abuse.suspicious_requests(requests_df), "signature", "requests", "example_url"
    ) == [
        ("null_byte", 1, urls[2]),
        ("script", 1, urls[3]),
        ("sql", 1, urls[2]),
        ("traversal", 1, urls[0]),
    ]


def test_scanners_are_grouped_only_by_rare_missing_paths(spark):
    hosts_by_path = {
        "/x": "ab",
        "/y": "bc",
        "/z": "de",
        "/alone": "f",
        "/common": "adf",
        "/works": "af",
    }
    rows = [
        make_request(0, path, 404, ip=ip)
        for path, hosts in hosts_by_path.items()
        for ip in hosts
    ]
    requests_df = make_requests_df(spark, [*rows, make_request(0, "/works?now")])
    assert collect_sorted_rows(scanners.scanner_groups(requests_df, max_hosts=2)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 2, 1),
        ("e", "d", 2, 1),
    ]
