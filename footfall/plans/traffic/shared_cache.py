"""Simulation of a shared cache in front of the site, to help choose its TTL."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions import measures
from footfall.functions.times import utc_day

_SUBTOTALS_SCHEMA = pa.schema(
    {
        "lifetime_seconds": pa.int32(),
        "day": pa.date32(),
        "requests": pa.int64(),
        "hits": pa.int64(),
        "bytes": pa.decimal128(38),
        "hit_bytes": pa.decimal128(38),
    }
)


def cache_lifetime_hits(
    requests: DataFrame, ttls: Sequence[int] = (60, 3600, 86400)
) -> DataFrame:
    """Count GET requests with status 200 and their simulated cache hits per TTL and UTC day.

    The cache starts empty and has unlimited capacity. A request is a hit if it arrives less than
    one TTL after its URL's latest miss. Hits do not reset the TTL. Within one second, the largest
    response is assumed to come first.

    Each miss depends on the previous one, so a URL must be processed sequentially across days. Its
    traffic is pre-aggregated to one row per day, with one array entry per active second. The task
    then processes one row at a time, using binary search to find each miss.
    """
    if min(ttls) < 1:
        raise ValueError("A lifetime must be at least one second")

    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotals = defaultdict(Counter)
        current_url = None
        expiry_by_ttl = {}
        for row in (row for batch in batches for row in zip(*batch.columns)):
            url, day, request_count, total_bytes, seconds, sizes = (
                value.as_py() for value in row
            )
            if url != current_url:
                current_url = url
                expiry_by_ttl = dict.fromkeys(ttls, seconds[0])
            for ttl in expiry_by_ttl:
                hits, hit_bytes = request_count, total_bytes
                while (miss_index := bisect_left(seconds, expiry_by_ttl[ttl])) < len(
                    seconds
                ):
                    expiry_by_ttl[ttl] = seconds[miss_index] + ttl
                    hits = hits - 1
                    hit_bytes = hit_bytes - sizes[miss_index]
                subtotals[ttl, day].update(
                    requests=request_count,
                    hits=hits,
                    bytes=total_bytes,
                    hit_bytes=hit_bytes,
                )
        rows = [
            {"lifetime_seconds": key[0], "day": key[1], **subtotals[key]}
            for key in subtotals
        ]
        yield pa.RecordBatch.from_pylist(rows, _SUBTOTALS_SCHEMA)

    sorted_entries = F.sort_array(F.collect_list(F.struct("second", "size")))
    return (
        requests.where(
            "method = 'GET' AND status = 200 AND timestamp IS NOT NULL AND url <> ''"
        )
        .withColumns(
            {"day": utc_day("timestamp"), "second": F.unix_seconds("timestamp")}
        )
        .groupBy("url", "day", "second")
        .agg(
            measures.requests(),
            measures.bytes_sent(),
            F.zeroifnull(F.max("size")).alias("size"),
        )
        .groupBy("url", "day")
        .agg(
            *measures.sum_columns("requests", "bytes"),
            sorted_entries["second"].alias("seconds"),
            sorted_entries["size"].alias("sizes"),
        )
        .repartition("url")
        .sortWithinPartitions("url", "day")
        .mapInArrow(simulate_cache, from_arrow_schema(_SUBTOTALS_SCHEMA))
        .groupBy("lifetime_seconds", "day")
        .agg(
            *measures.sum_columns("requests", "hits"),
            (F.sum("hits") / F.sum("requests")).alias("hit_rate"),
            *(
                measures.clamp_to_bigint(F.sum(name)).alias(name)
                for name in ("bytes", "hit_bytes")
            ),
        )
    )
