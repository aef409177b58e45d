"""Check that sketch estimates are within their error bounds of exact results computed in Python."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest

from footfall.definitions import load_sql_definition
from footfall.plans.sketches import audiences, distributions, queries
from tests.support import (
    fetch_rows,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_grouped_values(
    source: str, group_keys: str, value_expr: str, predicate: str, data_dir: str
) -> dict[tuple, list]:
    statement = f"SELECT {group_keys}, list({value_expr}) FROM ({load_sql_definition(source)}) WHERE {predicate}"
    return {
        row[:-1]: row[-1]
        for row in fetch_rows(run_sql(f"{statement} GROUP BY ALL", data_dir))
    }


def hosts_by_day(data_dir: str) -> dict:
    daily_hosts = collect_grouped_values(
        "archived_requests", "timestamp::DATE", "ip", "timestamp IS NOT NULL", data_dir
    )
    return {day: hosts for (day,), hosts in sorted(daily_hosts.items())}


def test_unique_hosts(spark, data_dir):
    daily_hosts = hosts_by_day(data_dir)
    hosts_by_period = defaultdict(list)
    for day, hosts in daily_hosts.items():
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", min(daily_hosts)),
        ):
            hosts_by_period[period] += hosts

    rows = collect_sorted_rows(queries.approx_unique_hosts(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(ips)) for key, ips in hosts_by_period.items()
    )
    for grain, start, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(hosts_by_period[grain, start])), rel=0.05, abs=2
        )


def test_audience_overlap(spark, data_dir):
    daily_hosts = {day: set(ips) for day, ips in hosts_by_day(data_dir).items()}
    rows = collect_sorted_rows(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(daily_hosts, 2))
    for day_a, day_b, union_size, intersection_size in rows:
        exact = len(daily_hosts[day_a] | daily_hosts[day_b]), len(
            daily_hosts[day_a] & daily_hosts[day_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )
        assert 0 <= intersection_size <= union_size


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    requests_df = spark.range(1_000_000).selectExpr(
        "string(id % 700000) AS ip",
        "timestamp_seconds(id div 500000 * 86400) AS timestamp",
    )
    sketches_df = audiences.daily_host_sketches(requests_df)
    assert all(len(row.hosts) < 70_000 for row in sketches_df.collect())
    [(_, _, *estimates)] = collect_sorted_rows(
        audiences.approx_audience_overlap(sketches_df)
    )
    assert estimates == pytest.approx([700_000, 300_000], abs=0.02 * 700_000)


def test_path_audience(spark, data_dir):
    hosts_by_path = collect_grouped_values(
        "logged_requests", "path", "ip", "path <> ''", data_dir
    )
    rows = collect_sorted_rows(queries.approx_path_audience(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (*key, len(ips)) for key, ips in hosts_by_path.items()
    )
    for path, _, estimate in rows:
        assert (
            1
            <= estimate
            == pytest.approx(len(set(hosts_by_path[path,])), rel=0.05, abs=2)
        )


def assert_heavy_hitters(rows: list[tuple], requests: list[tuple[str, str]]) -> None:
    n = len(requests)
    exact_counts = Counter(
        item for row in requests for item in zip(("url", "ip"), row) if item[1]
    )
    estimates = {(dimension, item): estimate for dimension, item, estimate in rows}
    assert len(estimates) == len(rows)
    assert {
        item for item, count in exact_counts.items() if count >= 0.005 * n
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert (
            exact_counts[item] >= 0.004 * n
            and abs(estimate - exact_counts[item]) <= 0.001 * n
        )


def test_heavy_hitters(spark, data_dir):
    requests = fetch_rows(
        run_sql(f"SELECT url, ip FROM ({load_sql_definition('parse_logs')})", data_dir)
    )
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir)), requests
    )


def test_heavy_hitters_near_threshold_with_more_items_than_counters(spark):
    requests_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "CASE WHEN id < 1000 THEN '/in' WHEN id < 1799 THEN '/out' ELSE string(id) END AS url",
        "if(id % 200 = 0, 'spread out', string(id)) AS ip",
    )
    assert_heavy_hitters(
        collect_sorted_rows(distributions.approx_heavy_hitters(requests_df)),
        requests_df.collect(),
    )


def test_size_quantiles(spark, data_dir):
    group_keys = "timestamp::DATE, status // 100 || 'xx'"
    not_null_filter = "timestamp NOTNULL AND size NOTNULL"
    sizes_by_group = collect_grouped_values(
        "archived_requests", group_keys, "size ORDER BY size", not_null_filter, data_dir
    )
    rows = collect_sorted_rows(queries.approx_size_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(sizes)) for key, sizes in sizes_by_group.items()
    )
    for day, status_class, n, *estimates in rows:
        sizes = sizes_by_group[day, status_class]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * n), 1)
            max_rank = min(ceil((quantile + 0.005) * n), n)
            assert sizes[min_rank - 1] <= estimate <= sizes[max_rank - 1]


def test_quantiles_stay_in_range_for_sizes_beyond_double_precision(spark):
    requests_df = make_requests_df(spark, [make_request(size=2**53 + 1)])
    quantiles_df = distributions.approx_size_quantiles(requests_df)
    assert collect_sorted_rows(quantiles_df, "p50", "p99") == [(2**53 + 1, 2**53 + 1)]


def test_audience_overlap_distributes_day_pairs_across_partitions(spark, sample_dir):
    overlap_df = queries.approx_audience_overlap(spark, sample_dir)
    rows_per_partition = Counter(
        row[-1] for row in overlap_df.selectExpr("*", "spark_partition_id()").collect()
    )
    assert len(rows_per_partition) >= min(spark.sparkContext.defaultParallelism, 4)
