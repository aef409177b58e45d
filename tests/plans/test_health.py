from functools import partial

from footfall.functions.times import DAY, HOUR
from footfall.plans.health import incidents, pages
from footfall.plans.health.history import PathStatusHistory
from footfall.storage.store import AppendTable
from tests.support import (
    timestamp_at,
    get_physical_plan,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    count_rows_read,
)


def test_outage_spans_midnight_and_ends_at_empty_time_bucket(spark):
    failures = [
        make_request(start, status=503, ip=ip)
        for start in (-900, 0, 1800)
        for ip in "aab"
    ]
    below_threshold = [make_request(2700, status=500)] * 2
    outages_df = incidents.detect_outages(
        make_requests_df(spark, [*failures, *below_threshold, make_request(899)])
    )
    assert collect_sorted_rows(outages_df) == [
        (timestamp_at(-900), timestamp_at(900), 7, 6, 2),
        (timestamp_at(1800), timestamp_at(2700), 3, 3, 2),
    ]


def test_traffic_spike_is_anomaly_and_does_not_shift_baseline(spark):
    counts = (10, 11, 9, 60, 10)
    rows = [
        make_request(day * DAY + HOUR) for day, n in enumerate(counts) for _ in range(n)
    ]
    hourly_df = incidents.traffic_anomalies(make_requests_df(spark, rows))
    assert hourly_df.count() == 5 * 24
    assert collect_sorted_rows(hourly_df.filter("anomaly")) == [
        (timestamp_at(3 * DAY + HOUR), 60, 10.0, 1.0, 50.0, True)
    ]


def test_recovery_requires_retry_between_one_second_and_ten_minutes_after_failure(
    spark,
):
    retry_delays = {
        "/same-second": 0,
        "/next-second": 1,
        "/just-in-time": 600,
        "/too-late": 601,
    }
    rows = [make_request(-1, url, 500) for url in retry_delays]
    rows += [make_request(delay - 1, url) for url, delay in retry_delays.items()]
    recoveries_df = incidents.find_request_recoveries(make_requests_df(spark, rows))
    assert dict(
        collect_sorted_rows(recoveries_df, "url", "wait_seconds")
    ) == retry_delays | {
        "/same-second": None,
        "/too-late": None,
    }


def test_broken_paths_count_only_404s_after_last_success(spark):
    histories = {
        "/broken": [(-1, 404), (0, 200), (0, 404), (1, 404), (1, 404), (DAY, 404)],
        "/mended": [(0, 200), (1, 404), (2, 404), (3, 404), (DAY, 304)],
        "/never-there": [(1, 404), (2, 404), (3, 404)],
    }
    rows = [
        make_request(second, url, status)
        for url in histories
        for second, status in histories[url]
    ]
    broken_df = pages.find_newly_broken_paths(make_requests_df(spark, rows))
    assert collect_sorted_rows(broken_df) == [
        ("/broken", 1, timestamp_at(0), timestamp_at(1), 3)
    ]


def test_successes_are_semi_joined_to_failures_before_shuffle(spark):
    requests_df = make_requests_df(
        spark, [make_request(0, status=500), make_request(1)]
    )
    plan = get_physical_plan(incidents.find_request_recoveries(requests_df))
    assert "LeftSemi" in plan and "- Exchange" not in plan.split("LeftSemi")[1]


def test_late_arriving_lines_split_extend_and_merge_status_periods(spark, tmp_path):
    initial_events = {
        "/split": [(0, 200), (5, 304), (DAY, 200)],
        "/joined": [(0, 200), (5, 404), (DAY, 200)],
        "/extended": [(5, 301), (6, 301)],
    }
    late_events = {
        "/split": [(7, 301), (7, 404)],
        "/joined": [(5, 200)],
        "/extended": [(0, 301), (9, 404)],
    }
    history = PathStatusHistory(spark, str(tmp_path))
    for batch_id, events_by_path in (
        (0, initial_events),
        (1, late_events),
        (1, late_events),
    ):
        rows = [
            make_request(second, url, status)
            for url in events_by_path
            for second, status in events_by_path[url]
        ]
        history.merge(make_requests_df(spark, rows), batch_id)
    assert collect_sorted_rows(history.read()) == [
        ("/extended", timestamp_at(0), timestamp_at(9), "moved", timestamp_at(6)),
        ("/extended", timestamp_at(9), None, "missing", timestamp_at(9)),
        ("/joined", timestamp_at(0), None, "live", timestamp_at(DAY)),
        ("/split", timestamp_at(0), timestamp_at(7), "live", timestamp_at(5)),
        ("/split", timestamp_at(7), timestamp_at(DAY), "missing", timestamp_at(7)),
        ("/split", timestamp_at(DAY), None, "live", timestamp_at(DAY)),
    ]


def test_initial_history_merge_scans_rows_once(spark, tmp_path):
    rows = [make_request(second, f"/{second % 3}") for second in range(2000)]
    history = PathStatusHistory(spark, str(tmp_path))
    assert count_rows_read(
        spark, partial(history.merge, make_requests_df(spark, rows), 0)
    ) == len(rows)
    assert history.read().count() == 3


def test_same_second_status_precedence_holds_with_invalid_rows_empty_batches_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "FAN_IN", 2)
    invalid_rows = [
        make_request(None),
        make_request(1, None),
        make_request(1, "?q"),
        make_request(1, status=None),
    ]
    batches = (
        [],
        [
            make_request(0),
            make_request(5, status=404),
            make_request(7),
            make_request(7),
            make_request(DAY),
            *invalid_rows,
        ],
        [make_request(5), make_request(7, status=301)],
        [make_request(9, status=404)],
    )
    history = PathStatusHistory(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        history.merge(make_requests_df(spark, rows), batch_id)
    assert collect_sorted_rows(history.read()) == [
        ("/", timestamp_at(0), timestamp_at(9), "live", timestamp_at(7)),
        ("/", timestamp_at(9), timestamp_at(DAY), "missing", timestamp_at(9)),
        ("/", timestamp_at(DAY), None, "live", timestamp_at(DAY)),
    ]
