from footfall.plans.links.clicks import build_click_graph
from footfall.plans.links.redirects import infer_redirects
from tests.support import (
    timestamp_at,
    line,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    table,
)


def test_click_graph_only_links_distinct_known_site_pages(spark):
    referrers = [
        "http://SITE:80?x",
        "https://site/",
        "http://site/a",
        "http://site/x",
        "ftp://b/",
    ]
    rows = [
        make_request(None, "/a?from=menu", referrer=referrer) for referrer in referrers
    ]
    pages_df = table(spark, "site_pages", [("/", None), ("/a", "one"), ("/a", "two")])
    assert collect_sorted_rows(
        build_click_graph(make_requests_df(spark, rows), pages_df, "site")
    ) == [("/", "/a", 2)]


def test_redirect_target_is_most_common_next_path_within_two_seconds(spark):
    next_requests = [
        ("/new", 2),
        ("/new", 0),
        ("/a", 1),
        ("/b", 3),
        ("/b", 3),
        ("/old?again", 1),
    ]
    raw_logs = []
    for visitor, (url, delay) in enumerate(next_requests):
        raw_logs += [
            line(0, "/old", 301, ip=f"h{visitor}"),
            line(delay, url, ip=f"h{visitor}"),
        ]
    rows = [
        (line_id, "web", timestamp_at(9), raw_log)
        for line_id, raw_log in enumerate(raw_logs)
    ]
    duplicate_rows = [
        (line_id, "web", timestamp_at(10 + n), raw_logs[line_id])
        for line_id in (4, 5)
        for n in range(3)
    ]
    redirects_df = infer_redirects(table(spark, "access_log", rows + duplicate_rows))
    assert collect_sorted_rows(redirects_df) == [("/old", "/new")]
