import re
from collections import Counter, defaultdict
from datetime import date
from math import sqrt
from urllib.parse import unquote_plus

import pytest

from footfall.functions.times import DAY
from footfall.plans.traffic import audience, load, popularity, queries, responses
from footfall.sources.tables import logged_requests
from tests.support import (
    timestamp_at,
    fetch_rows,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_search_terms_match_python_url_decoding(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    searches_sql = (
        "SELECT ip, url[9:] FROM request_archive WHERE starts_with(url, '/search?')"
    )
    hosts_by_term = defaultdict(list)
    for ip, query_string in fetch_rows(run_sql(searches_sql, data_dir)):
        encoded_term = next(
            (param[2:] for param in query_string.split("&") if param.startswith("q=")),
            "",
        )
        words = unquote_plus(encoded_term).encode().lower().decode().split(" ")
        if any(words) and "%" not in re.sub("%[0-9A-Fa-f]{2}", "", encoded_term):
            hosts_by_term[" ".join(filter(None, words))].append(ip)
    expected = sorted(
        (term, len(ips), len(set(ips))) for term, ips in hosts_by_term.items()
    )
    assert (
        expected
        and collect_sorted_rows(queries.site_search_terms(spark, data_dir)) == expected
    )


def test_sample_keeps_all_requests_for_ten_percent_of_hosts(spark, sample_dir):
    population = Counter(logged_requests(spark, sample_dir).collect())
    sample = Counter(queries.sample_hosts(spark, sample_dir).collect())
    all_hosts, sampled_hosts = (
        {row.ip for row in rows} for rows in (population, sample)
    )
    assert len(sampled_hosts) == pytest.approx(
        0.1 * len(all_hosts), abs=1.5 * sqrt(len(all_hosts))
    )
    assert sample == Counter(
        {row: n for row, n in population.items() if row.ip in sampled_hosts}
    )


def test_sampling_depends_only_on_host_and_seed(spark):
    def get_sampled_hosts(start: int, end: int, seed: int = 0) -> set[str]:
        hosts_df = spark.range(start, end).selectExpr("concat('host-', id) AS ip")
        return {row.ip for row in audience.sample_hosts(hosts_df, seed=seed).collect()}

    assert (
        get_sampled_hosts(0, 300) | get_sampled_hosts(300, 1000)
        == get_sampled_hosts(0, 1000)
        != get_sampled_hosts(0, 1000, seed=1)
    )


def test_active_hosts_use_seven_day_rolling_window(spark):
    visits = [("a", 0), ("b", 6), ("b", 7), ("c", 7)]
    requests_df = make_requests_df(
        spark, [make_request(day * DAY, ip=ip) for ip, day in visits]
    )
    assert collect_sorted_rows(
        load.daily_traffic(requests_df), "day", "hosts_7d", "weekly_change"
    ) == [
        (date(2026, 3, 2), 1, None),
        (date(2026, 3, 8), 2, None),
        (date(2026, 3, 9), 2, 1),
    ]


def test_peak_minute_window_spans_day_boundary(spark):
    requests_df = make_requests_df(
        spark, [make_request(second) for second in (-60, -59, -59, 0)]
    )
    assert collect_sorted_rows(load.peak_load(requests_df)) == [
        (date(2026, 3, 1), 2, 3, timestamp_at(-59), 0, 30),
        (date(2026, 3, 2), 1, 3, timestamp_at(0), 0, 10),
    ]


def test_previous_rank_can_be_outside_top_k(spark):
    urls_by_day = {0: ["/a", "/a", "/b", "/c"], 1: ["/c"], 3: ["/c"]}
    rows = [
        make_request(day * DAY, url)
        for day, urls in urls_by_day.items()
        for url in urls
    ]
    ranked_df = popularity.daily_top_urls(make_requests_df(spark, rows), k=1)
    assert [row[2:] for row in collect_sorted_rows(ranked_df)] == [
        ("/a", 2, None),
        ("/c", 1, 3),
        ("/c", 1, None),
    ]


def test_304_savings_use_latest_full_response_size_regardless_of_age(spark):
    rows = [
        make_request(-1, "/a.CSS", 304, size=0),
        make_request(0, "/a.CSS", size=100),
        make_request(0, "/a.CSS", size=300),
        make_request(0, "/a.CSS", 304, size=0),
        make_request(DAY, "/a.CSS", size=None),
        make_request(9 * DAY, "/a.CSS", 304, size=0),
        make_request(9 * DAY, "/a.CSS?v=2", 304, size=0),
        make_request(None, "/a.CSS", 304, size=0),
    ]
    savings_df = responses.cache_savings(make_requests_df(spark, rows))
    assert collect_sorted_rows(savings_df) == [("css", 8, 5, 400, 600)]


def test_size_percentiles_are_not_interpolated(spark):
    requests_df = make_requests_df(
        spark, [make_request(size=size) for size in (None, -4, 10, 10, 1000)]
    )
    assert collect_sorted_rows(responses.response_size_percentiles(requests_df)) == [
        (200, 4, -4, 10, 1000, 1000, 1000, 254.0)
    ]
