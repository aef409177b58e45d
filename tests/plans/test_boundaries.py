"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from footfall.catalog import discover_queries
from footfall.functions.times import DAY, HOUR
from tests.awkward import write_tables
from tests.support import (
    timestamp_at,
    line,
    format_log_line,
    make_request,
    collect_sorted_rows,
)

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
NEXT_MONDAY = date(2026, 3, 9)
WEEK = 7 * DAY
QUERIES = discover_queries()


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that writes the given requests to both the log and archive tables."""

    def run_query(
        name: str, requests: list[dict] = (), **tables: list[tuple]
    ) -> list[tuple]:
        default_tables = {
            "access_log": [
                (n, "web", timestamp_at(0), format_log_line(row))
                for n, row in enumerate(requests)
            ],
            "request_archive": [tuple(row.values()) for row in requests],
        }
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(tmp_path, default_tables | tables))
        )

    return run_query


def test_sql_reports_break_ties_numerically_and_by_code_point(report):
    urls = {999: "", 99: "/a", 100: "/B", 200: "", 404: "", 500: ""}
    rows = [make_request(0, url, status) for status, url in urls.items()] + [
        make_request(0, "", 500)
    ]
    assert report("sql_view_reports", rows) == [
        ("top_statuses", "100", 1, 3),
        ("top_statuses", "200", 1, 4),
        ("top_statuses", "404", 1, 5),
        ("top_statuses", "500", 2, 1),
        ("top_statuses", "99", 1, 2),
        ("top_urls", "/B", 1, 1),
        ("top_urls", "/a", 1, 2),
    ]


def test_line_is_late_only_when_delay_exceeds_one_hour(report):
    lines = [
        (1, "a", timestamp_at(HOUR), line(0)),
        (2, "a", timestamp_at(HOUR + 0.5), line(0)),
        (3, "a", timestamp_at(0), line(1, size="x")),
        (4, "a", timestamp_at(0), line(None)),
        (5, None, timestamp_at(0), None),
        (1, None, timestamp_at(DAY), line(0)),
    ]
    assert report("log_quality_by_server", access_log=lines) == [
        (None, MONDAY, 1, 0, 1, 0, 0, 0, 0),
        (None, TUESDAY, 1, 1, 0, 0, 0, 1, 0),
        ("a", MONDAY, 4, 0, 0, 1, 1, 1, 1),
    ]


def test_delivery_delays_use_nearest_rank_percentiles_and_include_null_server(report):
    lines = [(n, "a", timestamp_at(n), line(0)) for n in range(1, 21)]
    lines += [
        (21, None, timestamp_at(0), line(3)),
        (22, None, timestamp_at(0), line(None)),
    ]
    assert report("delivery_delays", access_log=lines) == [
        (None, 1, -3, -3, -3, True),
        ("a", 20, 10, 19, 20, False),
    ]


def test_logging_gaps_exceed_30_minutes_and_ignore_clock_skewed_lines(report):
    lines = [
        (n, "a", timestamp_at(0), line(second))
        for n, second in enumerate((0, 1800, 3601, WEEK + 1))
    ]
    lines.append((9, None, timestamp_at(0), line(2000)))
    assert report("logging_gaps", access_log=lines) == [
        ("a", timestamp_at(1800), timestamp_at(3601), 1801)
    ]


def test_traffic_cube_distinguishes_null_day_from_subtotal(report):
    cube = report(
        "traffic_cube", [make_request(None, size=None), make_request(0, status=99)]
    )
    assert len(cube) == 14
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, None, None, None, 1, 1, 0),
        (3, MONDAY, None, None, 1, 1, 10),
        (6, None, None, "0xx", 1, 1, 10),
        (6, None, None, "2xx", 1, 1, 0),
        (7, None, None, None, 2, 1, 10),
    ]


def test_local_week_profile_skips_dst_gap_hour(report):
    dst_start = 27 * DAY + HOUR
    profile = report(
        "local_week_profile",
        [make_request(s) for s in (-HOUR, dst_start - 1, dst_start, None)],
    )
    assert len(profile) == 168
    assert [row for row in profile if row[2]] == [
        (1, 0, 1, 1),
        (7, 1, 1, 1),
        (7, 3, 1, 1),
    ]


def test_trending_paths_require_previous_calendar_week(report):
    rows = [make_request(WEEK - 1, url) for url in ("/gone", "/level")]
    rows += [make_request(WEEK, url) for url in ("/level?x", "/b", "/a", "")] + [
        make_request(3 * WEEK, "/c")
    ]
    assert report("trending_paths", rows) == [
        (NEXT_MONDAY, "down", 1, "/gone", 0, 1, -1),
        (NEXT_MONDAY, "up", 1, "/a", 1, 0, 1),
        (NEXT_MONDAY, "up", 2, "/b", 1, 0, 1),
    ]


def test_request_counts_toward_every_ancestor_directory(report):
    rows = [make_request(0, url) for url in ("/a/b?x=/y/", "/a/", "//a", "a/b/")]
    assert report("path_tree_traffic", rows) == [
        ("/", 1, 3, 3, 1, 30),
        ("//", 2, 1, 1, 1, 10),
        ("/a/", 2, 2, 2, 1, 20),
    ]


def test_query_parameters_split_on_first_equals_sign(report):
    rows = [make_request(0, url) for url in ("/?a=2&a=1=x&=z&&b", "/?b=&A=?", "/a=3")]
    assert report("query_parameter_usage", rows) == [
        ("A", 1, 1, 1, "?"),
        ("a", 1, 2, 2, "1=x"),
        ("b", 2, 2, 1, ""),
    ]


def test_negative_and_null_sizes_rank_last(report):
    sizes = {"b": 10, "a": 10, "unknown": None, "negative": -10}
    assert report(
        "host_bandwidth_ranking", [make_request(ip=ip, size=sizes[ip]) for ip in sizes]
    ) == [
        ("a", 10, 1, 10, 1.0),
        ("b", 10, 2, 20, 2.0),
        ("negative", -10, 4, 10, 1.0),
        ("unknown", 0, 3, 20, 2.0),
    ]


def test_host_retention_counts_hosts_returning_after_inactive_week(report):
    visits = [("a", 0), ("a", 2 * WEEK), ("b", WEEK - 1), ("c", WEEK), ("d", None)]
    assert report(
        "host_retention", [make_request(second, ip=ip) for ip, second in visits]
    ) == [
        (MONDAY, 0, 2, 1.0),
        (MONDAY, 2, 1, 0.5),
        (NEXT_MONDAY, 0, 1, 1.0),
    ]


def test_referrer_is_internal_only_on_exact_host_match(report):
    referrers = [
        "-",
        "",
        "http://",
        "/a",
        "ftp://WWW.Shop.Example:21",
        "http://shop.example#x",
    ]
    assert report(
        "referrer_sources", [make_request(referrer=referrer) for referrer in referrers]
    ) == [
        ("direct", "", 2, 1, 20),
        ("external", "shop.example", 1, 1, 10),
        ("internal", "www.shop.example", 1, 1, 10),
        ("unknown", "", 2, 1, 20),
    ]


def test_ip_matches_narrowest_range_with_inclusive_bounds(report):
    ranges = [
        (1, 0, 255, "wide"),
        (3, 5, 9, "second"),
        (2, 5, 9, "narrow"),
        (4, 10, 4, "reversed"),
    ]
    hosts = ["0.0.0.4", "0.0.0.5", "0.0.0.009", "0.0.0.10", "0.0.1.0", "0.0.0.256"]
    assert report(
        "network_traffic", [make_request(ip=ip) for ip in hosts], ip_ranges=ranges
    ) == [(provider, 2, 2, 0, 20) for provider in (None, "narrow", "wide")]


def test_user_agent_rule_is_selected_by_lowest_priority_then_lowest_id(report):
    rules = [
        (1, 2, "a.", "Dot", False),
        (3, 1, "BOT", "Late", True),
        (2, 1, "bo", "Bot", True),
    ]
    rows = [make_request(user_agent=agent) for agent in ("A.bot", "A.", "ab")]
    assert report("user_agent_families", rows, agent_rules=rules) == [
        ("Bot", True, 1, 1, 1, 10),
        ("Dot", False, 1, 1, 1, 10),
        ("Unknown", False, 1, 1, 1, 10),
    ]


def test_site_map_coverage_deduplicates_pages_and_includes_unrequested_pages(report):
    tables = {
        "site_pages": [("/a", "z"), ("/a", None), ("/a", "b"), ("/unseen", None)],
        "agent_rules": [(1, 1, "bot", "Bot", True)],
    }
    rows = [make_request(second, "/a?x", 404, user_agent="bot") for second in (5, None)]
    assert report(
        "site_map_coverage",
        [*rows, make_request(9, "/a"), make_request(0, "/A")],
        **tables,
    ) == [
        ("/a", "b", 2, 1, timestamp_at(5)),
        ("/unseen", None, 0, 0, None),
    ]


def test_endpoint_health_treats_numeric_and_16_char_hex_segments_as_ids(report):
    statuses = {
        "/7/": 499,
        f"/{'aB-0' * 4}/?x": 500,
        "/007/": 600,
        f"/{'a' * 15}": 399,
        "?x": 404,
    }
    rows = [make_request(0, url, status) for url, status in statuses.items()]
    assert report("endpoint_health", rows) == [
        ("GET", f"/{'a' * 15}", 1, 0, 0, 0.0, 10),
        ("GET", "/{id}/", 3, 1, 1, 2 / 3, 30),
    ]


def test_broken_links_ignore_scheme_port_and_query_string(report):
    referrers = {
        5: "http://WWW.shop.example:80?x=/y",
        None: "https://www.shop.example/#f",
        9: "-",
    }
    rows = [
        make_request(second, "/a?q", 404, referrer=referrer)
        for second, referrer in referrers.items()
    ]
    rows += [
        make_request(None, "", status, referrer="http://b/p/") for status in (404, 410)
    ]
    assert report("broken_links", rows) == [
        ("b", "/p/", "", False, 1, 1, None),
        ("www.shop.example", "/", "/a", True, 2, 1, timestamp_at(5)),
    ]


def test_error_budget_uses_rolling_four_week_window(report):
    rows = [
        make_request(0, status=500),
        make_request(27 * DAY, status=499),
        make_request(28 * DAY, status=600),
    ]
    assert report("error_budget", rows) == [
        (MONDAY, 1, 1, 0.0, 100.0),
        (date(2026, 3, 29), 1, 0, 1.0, 50.0),
        (date(2026, 3, 30), 1, 0, 1.0, 0.0),
    ]


def test_scanner_requires_ten_missing_paths_and_404s_on_half_of_requests(report):
    rows = []
    for ip, num_paths, num_successes in (
        ("scanner", 10, 10),
        ("too few", 9, 0),
        ("diluted", 10, 11),
    ):
        rows += [
            make_request(n, f"/{n % num_paths}?{n}", 404, ip=ip) for n in range(10)
        ]
        rows += [make_request(99, ip=ip)] * num_successes
    assert report("scanner_hosts", rows) == [
        ("scanner", MONDAY, 20, 10, 10, timestamp_at(0), timestamp_at(9))
    ]


def test_hotlinks_include_only_images_served_to_external_referrers(report):
    statuses = {
        "/b.PNG?x": 399,
        "/a.webp": 200,
        "/c.gif": 400,
        "/d.jpg/": 200,
        "/?e.jpg": 200,
    }
    rows = [
        make_request(0, url, status, referrer="http://Blog:80")
        for url, status in statuses.items()
    ]
    rows.append(make_request(0, "/a.webp", referrer="https://www.shop.example/"))
    assert report("hotlinked_images", rows) == [("blog", 2, 2, 20, "/a.webp")]
