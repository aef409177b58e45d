from collections import defaultdict
from datetime import date

import pytest

from footfall.plans.traffic.shared_cache import cache_lifetime_hits
from footfall.session import settings
from footfall.sources.tables import archived_requests
from tests.support import make_request, make_requests_df, collect_sorted_rows


def test_cache_entry_persists_past_midnight_and_hits_do_not_reset_ttl(spark):
    responses = [(-30, None), (-30, 5), (-30, 7), (29, 100), (30, 1000), (89, None)]
    rows = [make_request(second, size=size) for second, size in responses] + [
        make_request(0, status=304)
    ]
    assert collect_sorted_rows(
        cache_lifetime_hits(make_requests_df(spark, rows), [60])
    ) == [
        (60, date(2026, 3, 1), 3, 2, 2 / 3, 12, 5),
        (60, date(2026, 3, 2), 3, 2, 2 / 3, 1100, 100),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_cache_hits_match_sequential_simulation(spark, request, tables):
    requests_df = archived_requests(spark, request.getfixturevalue(tables))
    cacheable_df = requests_df.filter("method = 'GET' AND status = 200 AND url <> ''")
    rows = collect_sorted_rows(
        cacheable_df.dropna(subset="timestamp"), "timestamp", "size", "url"
    )
    rows.sort(key=lambda row: (row[0], row[1] is None, -(row[1] or 0)))
    last_miss_times = {}
    daily_sizes = defaultdict(lambda: ([], []))
    for timestamp, size, url in rows:
        for ttl in (60, 3600, 86400):
            all_sizes, hit_sizes = daily_sizes[ttl, timestamp.date()]
            all_sizes.append(size or 0)
            last_miss = last_miss_times.get((ttl, url))
            if last_miss and (timestamp - last_miss).total_seconds() < ttl:
                hit_sizes.append(size or 0)
            else:
                last_miss_times[ttl, url] = timestamp

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(cache_lifetime_hits(requests_df)) == [
            (
                *key,
                len(sizes),
                len(hit_sizes),
                len(hit_sizes) / len(sizes),
                sum(sizes),
                sum(hit_sizes),
            )
            for key, (sizes, hit_sizes) in sorted(daily_sizes.items())
        ]
