"""Detect request floods, attack signatures and image hotlinking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_success
from footfall.functions.text import ascii_lower
from footfall.functions.times import MINUTE
from footfall.functions.urls import (
    decode_ascii_escapes,
    extension,
    referrer_host,
    url_path,
)
from footfall.operators.sliding import with_sliding_aggregates

# Maps each attack type to the lowercase substring that identifies it in a decoded URL.
SIGNATURES = {
    "traversal": "../",
    "script": "<script",
    "sql": "union select",
    "null_byte": "\0",
}
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "webp")


def host_rate_peaks(
    requests: DataFrame, window_seconds: int = MINUTE, limit: int = 30
) -> DataFrame:
    """Return each host's peak request count in a sliding window and when it first occurred.

    `over_limit` counts the requests made at a rate above `limit`, to show the impact of enforcing
    that rate limit.
    """
    per_second_counts = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy("ip", "timestamp")
        .agg(measures.requests())
    )
    over_limit_requests = F.when(F.col("rate") > limit, F.col("requests"))
    return (
        with_sliding_aggregates(
            per_second_counts,
            ["ip"],
            1 - window_seconds,
            0,
            {"rate": F.sum("requests")},
        )
        .groupBy("ip")
        .agg(
            *measures.sum_columns("requests"),
            F.max("rate").alias("peak_rate"),
            measures.argmax("timestamp", by="rate").alias("peak_at"),
            measures.sum_or_zero(over_limit_requests).alias("over_limit"),
        )
    )


def suspicious_requests(
    requests: DataFrame, signatures: Mapping[str, str] = SIGNATURES
) -> DataFrame:
    """Count matching requests and 2xx responses (`served`) per host and attack signature.

    URLs are decoded twice because attackers use double percent-encoding to bypass filters.
    """
    double_decoded = decode_ascii_escapes(decode_ascii_escapes(F.col("url")))
    decoded_url = F.when(F.col("url").contains("%"), double_decoded).otherwise(
        F.col("url")
    )
    normalized_url = ascii_lower(F.replace(decoded_url, F.lit("+"), F.lit(" ")))
    matches = (
        F.when(F.col("text").contains(pattern), name)
        for name, pattern in signatures.items()
    )
    return (
        requests.withColumn("text", normalized_url)
        .withColumn("signature", F.explode(F.array(*matches)))
        .filter(F.col("signature").isNotNull())
        .groupBy("ip", "signature")
        .agg(
            measures.requests(),
            F.count_if(F.col("status").between(200, 299)).alias("served"),
            F.min("url").alias("example_url"),
        )
    )


def hotlinked_images(requests: DataFrame, site_host: str) -> DataFrame:
    """Return the external sites that hotlink this site's images and the resulting traffic."""
    image_traffic = (
        requests.withColumns({"path": url_path(), "referrer_host": referrer_host()})
        .filter(is_success() & extension("path").isin(*IMAGE_EXTENSIONS))
        .filter(~F.col("referrer_host").isin("", site_host))
        .groupBy("referrer_host", "path")
        .agg(measures.requests(), measures.bytes_sent())
    )
    return image_traffic.groupBy("referrer_host").agg(
        *measures.sum_columns("requests"),
        F.count("*").alias("images"),
        *measures.sum_columns("bytes"),
        measures.argmax("path", by="requests").alias("top_image"),
    )
