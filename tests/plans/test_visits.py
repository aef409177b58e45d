import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.plans.visits import navigation, sessions, walks
from footfall.plans.visits.attribution import checkout_attribution
from footfall.session import settings
from tests.support import (
    get_physical_plan,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def site_pages(spark):
    return table(spark, "site_pages", [(f"/{name}", None) for name in "aabcdefg"])


def test_non_page_requests_prevent_session_timeout(spark, site_pages):
    image_requests = [
        make_request(second, "/image.png") for second in (1800, 3600, 5400)
    ]
    rows = [
        make_request(0, "/a"),
        *image_requests,
        make_request(7200, "/b"),
        make_request(9001, "/c"),
    ]
    requests_df = make_requests_df(spark, rows)
    assert collect_sorted_rows(
        navigation.page_transitions(requests_df, site_pages)
    ) == [("/a", "/b", 1, 1.0)]
    assert collect_sorted_rows(
        navigation.entry_exit_pages(requests_df, site_pages)
    ) == [
        ("/a", 1, 1, 0, 0, 7200.0),
        ("/b", 1, 0, 1, 0, None),
        ("/c", 1, 1, 1, 1, None),
    ]


def test_navigation_path_counts_once_per_visit_and_ignores_reloads(spark, site_pages):
    rows = [
        make_request(1000 * step, f"/{page}") for step, page in enumerate("aabbbbaba")
    ]
    paths_df = navigation.top_navigation_paths(
        make_requests_df(spark, rows), site_pages
    )
    assert collect_sorted_rows(paths_df) == [
        (1, "/a", "/b", "/a", 1),
        (2, "/b", "/a", "/b", 1),
    ]


def test_page_cooccurrence_is_limited_to_five_steps(spark, site_pages):
    pages_by_host = {"one": "abcdefg", "two": "gfedcba", "three": "a"}
    rows = [
        make_request(n, f"/{page}", ip=ip)
        for ip in pages_by_host
        for n, page in enumerate(pages_by_host[ip])
    ]
    cooccurrence_df = navigation.pages_viewed_together(
        make_requests_df(spark, rows), site_pages, k=9
    )
    assert collect_sorted_rows(
        cooccurrence_df.filter("path = '/a'"), "other_path", "together", "share"
    ) == [(f"/{page}", 2, 2 / 3) for page in "bcdef"]


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    events_by_host = {
        "complete": [
            (0, "/cart"),
            (1, "/products/1"),
            (1801, "/cart"),
            (3601, "/checkout"),
        ],
        "same second": [(0, "/products/1"), (0, "/cart"), (1, "/checkout")],
        "out of order": [(0, "/products/1"), (1, "/checkout"), (2, "/cart")],
        "elsewhere": [(0, "/")],
    }
    rows = [
        make_request(second, url, ip=ip)
        for ip in events_by_host
        for second, url in events_by_host[ip]
    ]
    funnel_df = sessions.visit_funnel(make_requests_df(spark, rows))
    assert collect_sorted_rows(funnel_df) == [(date(2026, 3, 2), 4, 3, 2, 1)]


def test_checkout_is_attributed_to_last_external_referrer_within_seven_days(spark):
    referrals_by_ip = {
        "same day": [(-DAY, "older"), (5, "newer"), (6, "own"), (11, "afterwards")],
        "a week ago": [(10 - 7 * DAY, "older")],
        "too long ago": [(9 - 7 * DAY, "older")],
    }
    rows = [make_request(10, "/checkout", ip=ip) for ip in referrals_by_ip] * 2
    for ip, referrals in referrals_by_ip.items():
        rows += [
            make_request(second, ip=ip, referrer=f"http://{host}/")
            for second, host in referrals
        ]
    attribution_df = checkout_attribution(
        make_requests_df(spark, rows), site_host="own"
    )
    assert collect_sorted_rows(attribution_df) == [
        (None, 1, 1),
        ("newer", 1, 1),
        ("older", 1, 1),
    ]


def test_same_day_checkouts_are_attributed_independently(spark):
    rows = [make_request(0, referrer="http://a/"), make_request(60, "/checkout")]
    rows += [
        make_request(50_400, referrer="http://b/"),
        make_request(50_460, "/checkout"),
    ]
    attribution_df = checkout_attribution(
        make_requests_df(spark, rows), site_host="own"
    )
    assert collect_sorted_rows(attribution_df) == [("a", 1, 1), ("b", 1, 1)]


def test_hot_key_within_one_half_hour_is_split_across_tasks(spark, monkeypatch):
    pages_df = table(spark, "site_pages", [(f"/{n}", None) for n in range(300)])
    rows = [make_request(n % 2, f"/{n}", ip="flood") for n in range(300)]
    rows += [make_request(n, f"/{n % 7}", ip=f"host {n % 50}") for n in range(600)]
    requests_df = make_requests_df(spark, rows)
    block_sizes = []
    original_with_neighbours = walks.with_neighbours
    expected = collect_sorted_rows(
        navigation.top_navigation_paths(requests_df, pages_df, k=1000)
    )

    def record_block_sizes(views_df, *args):
        block_sizes.extend(
            count for _, count in views_df.groupBy("block").count().collect()
        )
        return original_with_neighbours(views_df, *args)

    monkeypatch.setattr(walks, "REQUESTS_PER_TASK", 100)
    monkeypatch.setattr(walks, "with_neighbours", record_block_sizes)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_rows(
                navigation.top_navigation_paths(requests_df, pages_df, k=1000)
            )
            == expected
        )
    assert block_sizes and max(block_sizes) < 60


def test_unskewed_page_views_are_ordered_with_one_shuffle(spark, site_pages):
    requests_df = make_requests_df(spark, [make_request(0, "/a")])
    views_df = walks.walks(
        requests_df, site_pages, {"next": ("path", 1)}, merge_reloads=True
    )
    assert len(re.findall(r"- Exchange ", get_physical_plan(views_df))) == 1


@pytest.mark.parametrize("hosts", [100_000, 1])
def test_partition_size_stays_bounded_for_large_logs(
    spark, site_pages, monkeypatch, hosts
):
    row_count = 400 * max(spark.sparkContext.defaultParallelism, 8)
    rows = [
        make_request(n, f"/{'abc'[n % 3]}", ip=f"host {n % hosts}")
        for n in range(row_count)
    ]
    monkeypatch.setattr(walks, "REQUESTS_PER_TASK", 100)
    monkeypatch.setattr(walks, "REQUESTS_PER_PARTITION", 100, raising=False)
    views_df = walks.walks(
        make_requests_df(spark, rows), site_pages, {"next": ("path", 1)}
    )
    partition_stats = collect_sorted_rows(
        views_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("next"))
    )
    _, view_counts, next_page_counts = zip(*partition_stats)
    assert (sum(view_counts), sum(next_page_counts)) == (
        row_count,
        row_count - min(hosts, row_count),
    )
    assert max(view_counts) < 200
