"""What each job shows between batches. The login attempts are made up for the tests."""

from itertools import chain
from pathlib import Path

import pytest

from footfall.functions.times import DAY, HOUR
from footfall.operators.parsing import parse_logs
from footfall.plans.summary import reports
from footfall.session import settings
from footfall.streaming.carts import AbandonedCarts
from footfall.streaming.ingest import LogIngest
from footfall.streaming.logins import LoginAlerts
from footfall.streaming.periods import TimeRanges
from footfall.streaming.report import RunningAggregate, RunningReport
from footfall.streaming.totals import HostCounts, NewNotFound
from footfall.streaming.visits import Visits
from footfall.streaming.windows import ErrorAlerts, HourlyTopUrls, WindowTraffic
from tests.support import (
    timestamp_at,
    make_df,
    line,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    count_rows_read,
    make_raw_log_df,
)


def test_running_report_updates_after_each_batch(spark, feed):
    job = RunningReport(spark, feed.folder)

    def get_totals() -> list[int]:
        return [
            value
            for _, value in collect_sorted_rows(
                job.read().filter("key = ''"), "report", "value"
            )
        ]

    assert get_totals() == [0, 0, 0]
    feed.run(job, [line(ip="a"), line(None, status=404, ip="b"), None])
    assert get_totals() == [1, 2, 2]
    feed.run(job, [line(ip="a"), line(ip="c")])
    assert get_totals() == [1, 4, 3]


@pytest.mark.parametrize("report", [reports.requests_by_hour, reports.total_bytes])
def test_running_aggregate_matches_batch_report(spark, feed, report):
    batches = [line(0), line(HOUR), "not a log line"], [
        line(None),
        line(DAY, size="unreadable"),
    ]
    for batch in batches:
        job = RunningAggregate(spark, feed.folder, report)
        feed.run(job, batch)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        report(parse_logs(make_raw_log_df(spark, chain(*batches))))
    )


@pytest.mark.parametrize(
    ("chosen", "files"), [(None, "*.changelog"), ("HDFSBacked", "*.delta")]
)
def test_state_store_defaults_to_rocksdb_unless_configured(spark, feed, chosen, files):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    package = "org.apache.spark.sql.execution.streaming.state"
    provider = chosen and f"{package}.{chosen}StateStoreProvider"
    with settings(spark, {config_key: provider} if chosen else {}):
        for second in (50, 5):
            feed.run(HostCounts(spark, feed.folder), [line(second)])
        assert spark.conf.get(config_key, None) == provider
    assert collect_sorted_rows(HostCounts(spark, feed.folder).read()) == [
        ("192.0.2.1", 2, 20, timestamp_at(50))
    ]
    assert list(Path(feed.folder).rglob(files))


def test_ingest_deduplicates_redelivered_valid_and_quarantined_lines(spark, feed):
    job = LogIngest(spark, feed.folder)
    first_batch = [(1, line(0, "/a")), (2, line(0, "/a")), (3, None), (4, "")]
    for day, batch in (
        (0, first_batch),
        (400, [*first_batch, (1, line(0, "/b")), (3, "")]),
    ):
        feed.drop_rows(
            (line_id, "web", timestamp_at(day * DAY), text)
            for line_id, text in batch * 2
        )
        job.catch_up(feed.lines)
    assert collect_sorted_rows(job.read(), "line_id", "url") == [
        (1, "/a"),
        (1, "/b"),
        (2, "/a"),
    ]
    reasons = collect_sorted_rows(job.quarantine(), "line_id", "reason")
    assert reasons == [(3, "blank"), (3, "missing"), (4, "blank")]


def test_ingest_scans_batch_only_for_id_ranges_rows_and_index(spark, feed):
    job = LogIngest(spark, feed.folder)
    log_lines = [line(second) for second in range(1000)]
    feed.run(job, [line(), None])
    assert (
        count_rows_read(spark, lambda: feed.run(job, log_lines)) // len(log_lines) == 3
    )
    assert (job.read().count(), job.quarantine().count()) == (len(log_lines) + 1, 1)


def test_windows_close_without_dropping_on_time_requests(spark, feed):
    job = WindowTraffic(spark, feed.folder)
    feed.run(
        job, [line(299), line(300, "/fast-clock"), line(None, "/undated")], received=-1
    )
    feed.run(job, [line(-HOUR - 1), line(-HOUR - 2, "/late")], received=-1)
    assert collect_sorted_rows(job.closed()) == []
    feed.run(job, [line(DAY)], received=DAY)

    windows = collect_sorted_rows(job.read(), "window_start", "requests")
    assert windows == [
        (timestamp_at(-HOUR - 300), 1),
        (timestamp_at(0), 1),
        (timestamp_at(DAY), 1),
    ]
    assert collect_sorted_rows(job.closed(), "window_start", "requests") == windows[:2]
    assert collect_sorted_rows(job.set_aside(), "url") == [
        ("/fast-clock",),
        ("/late",),
        ("/undated",),
    ]

    # A file that arrives out of order is still counted.
    feed.run(job, [line(1)], received=2)
    assert collect_sorted_rows(job.closed(), "requests") == [(1,), (2,)]


def test_abandoned_cart_is_reported_after_one_hour_and_retracted_by_late_checkout(
    spark, feed
):
    def make_post_line(second: int, url: str, ip: str) -> str:
        return line(second, url, 302, method="POST", ip=ip)

    job = AbandonedCarts(spark, feed.folder)
    cart_lines = [
        make_post_line(0, "/cart?item=1", ip)
        for ip in ("left", "paid", "slow", "went-on")
    ]
    feed.run(
        job, [*cart_lines, make_post_line(0, "/checkout", "paid")], received=HOUR - 1
    )
    assert collect_sorted_rows(job.read()) == []
    feed.run(job, [None], received=HOUR)
    assert collect_sorted_rows(job.read(), "ip") == [("left",), ("slow",), ("went-on",)]
    late_checkouts = [
        make_post_line(HOUR, "/checkout", "slow"),
        make_post_line(HOUR + 1, "/checkout", "left"),
    ]
    feed.run(
        job, [*late_checkouts, make_post_line(1, "/cart", "went-on")], received=DAY
    )
    assert collect_sorted_rows(job.read(), "ip", "added_at") == [
        ("left", timestamp_at(0)),
        ("went-on", timestamp_at(1)),
    ]


def test_late_data_retracts_and_retriggers_error_alert(spark, feed):
    job = ErrorAlerts(spark, feed.folder)
    feed.run(job, [line(0, status=500)] * 3 + [line(600)] * 9)
    alerts = collect_sorted_rows(job.read(), "window_start", "error_rate")
    assert alerts == [
        (timestamp_at(-600), 1.0),
        (timestamp_at(-300), 1.0),
        (timestamp_at(0), 0.25),
    ]
    feed.run(job, [line(300)], received=DAY)
    assert collect_sorted_rows(job.read(), "window_start", "error_rate") == [
        (timestamp_at(-600), 1.0),
        (timestamp_at(-300), 0.75),
    ]
    feed.run(job, [line(899, status=503)], received=2 * DAY)
    assert collect_sorted_rows(job.read())[-1] == (
        "web",
        timestamp_at(0),
        14,
        4,
        4 / 14,
    )


def test_late_data_can_promote_url_into_top_k(spark, feed):
    job = HourlyTopUrls(spark, feed.folder, k=1)
    feed.run(job, [line(0, "/a")] * 3 + [line(0, "/b")] * 2 + [line(HOUR, "/c")])
    feed.run(job, [line(0, "/b")] * 2, received=DAY)
    assert collect_sorted_rows(job.read()) == [
        (timestamp_at(0), 1, "/b", 4),
        (timestamp_at(HOUR), 1, "/c", 1),
    ]


def test_late_request_merges_two_visits(spark, feed):
    job = Visits(spark, feed.folder)
    feed.run(job, [line(0), line(3600), line(5401)])
    assert job.read().count() == 3
    feed.run(job, [line(1800), line(None)], received=30 * DAY)
    visits = collect_sorted_rows(job.read(), "visit_start", "visit_end", "requests")
    assert visits == [
        (timestamp_at(0), timestamp_at(3600), 3),
        (timestamp_at(5401), timestamp_at(5401), 1),
    ]


def test_login_failure_arriving_after_success_triggers_alert(spark, feed):
    def make_login_line(second: int, status: int) -> str:
        return line(second, "/login?next=/", status, method="POST")

    job = LoginAlerts(spark, feed.folder)
    feed.run(
        job,
        [make_login_line(second, 401) for second in (-501, -1, 0, 0, 100)]
        + [make_login_line(100, 302)],
    )
    assert collect_sorted_rows(job.read()) == []
    feed.run(job, [make_login_line(-500, 403)], received=DAY)
    assert collect_sorted_rows(job.read()) == [("192.0.2.1", timestamp_at(100), 5)]


def test_new_404_path_is_reported_once(spark, feed):
    archive_df = make_requests_df(
        spark, [make_request(0, "/worked"), make_request(0, "/known?x", 404)]
    )
    job = NewNotFound(spark, feed.folder, archive_df)
    feed.run(job, [line(0, "/worked", 404), line(0, "/known", 404)])
    assert collect_sorted_rows(job.announcements(), "path") == [("/worked",)]
    feed.run(job, [line(None, "/worked?x", 404), line(0, "/new", 404)], received=9)
    assert collect_sorted_rows(job.announcements(), "path") == [("/new",), ("/worked",)]
    assert collect_sorted_rows(job.read()) == [
        ("/new", 1, timestamp_at(9), False),
        ("/worked", 2, timestamp_at(0), True),
    ]


def test_time_ranges_cover_batch_without_spanning_gaps_to_outliers(spark):
    def make_timestamps_df(days):
        return make_df(
            spark, "time timestamp", ((timestamp_at(day * DAY),) for day in days)
        )

    days = [-4000, *range(0, 80, 2), 9000]
    is_covered = TimeRanges.of(make_timestamps_df(days), "time", "time").touch(
        "time", "time"
    )
    assert make_timestamps_df(days).filter(is_covered).count() == len(days)
    assert make_timestamps_df([-3999, -1, 79, 8999]).filter(is_covered).isEmpty()
