"""Test sessionization and sliding windows against pure-Python reference implementations."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.times import HOUR
from footfall.operators.sessions import sessionize_buckets, sessionize
from footfall.operators.sliding import with_sliding_aggregates
from tests.support import timestamp_at, make_df, collect_sorted_rows

GAP = 10
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def reference_sessions(intervals: list[tuple[int, int, int]]) -> list[tuple]:
    sessions = []
    for key, start, end in sorted(intervals):
        if sessions and sessions[-1][0] == key and start - sessions[-1][2] <= GAP:
            _, first, last, count = sessions.pop()
            sessions.append((key, first, max(last, end), count + 1))
        else:
            sessions.append((key, start, end, 1))
    return [
        (key, timestamp_at(first), timestamp_at(last), count)
        for key, first, last, count in sessions
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(-150, 150), st.sampled_from((0, 0, 0, 3, 45))
        ),
        min_size=40,
    )
)
def test_sessionize_merges_events_and_intervals_within_gap(spark, events):
    intervals = [(key, start, start + duration) for key, start, duration in events]
    rows = [
        (0, None, None),
        *(
            (key, timestamp_at(start), timestamp_at(end))
            for key, start, end in intervals
        ),
    ]
    df = make_df(spark, "key int, first timestamp, last timestamp", rows)
    sessions_df = sessionize(
        df, ["key"], GAP, [F.count("*").alias("rows")], "first", "last"
    )
    assert collect_sorted_rows(sessions_df) == reference_sessions(intervals)


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    df = make_df(
        spark,
        "key int, timestamp timestamp",
        [(0, timestamp_at(second)) for second in (0, 10, 21)],
    )
    assert collect_sorted_rows(sessionize(df, ["key"], GAP)) == [
        (0, timestamp_at(0), timestamp_at(10)),
        (0, timestamp_at(21), timestamp_at(21)),
    ]


def test_hot_key_is_preaggregated_to_one_row_per_time_bucket(spark):
    df = spark.range(100_000).selectExpr(
        "0 AS key", "timestamp_seconds(id % 50) AS timestamp"
    )
    assert sessionize_buckets(df, ["key"], GAP).count() == 50 // GAP


@pytest.mark.parametrize(("first", "last"), [(-59, 0), (1, 600), (-HOUR, HOUR)])
def test_sliding_windows_span_block_boundaries(spark, first, last):
    seconds = list(accumulate([1, 58, 1, 59, 60, 600, 601, 2] * 80, initial=-5 * HOUR))
    expected = [
        (
            key,
            timestamp_at(second),
            sum(first <= other - second <= last for other in seconds[key::2]),
        )
        for key in (0, 1)
        for second in seconds[key::2]
    ]
    df = make_df(spark, "key int, timestamp timestamp", (row[:2] for row in expected))
    assert (
        collect_sorted_rows(
            with_sliding_aggregates(df, ["key"], first, last, {"near": F.count("*")})
        )
        == expected
    )
