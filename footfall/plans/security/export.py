"""Export a pseudonymized log that hides visitor identities from external analysts."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import utc_day
from footfall.functions.urls import referrer_host, url_path
from footfall.operators.parsing import parse_logs
from footfall.operators.skew import join_lookup


def pseudonymize(lines: DataFrame, secret: bytes, min_hosts: int = 5) -> DataFrame:
    """Parse raw log lines, replace each host with a `pseudonym` and remove identifying fields.

    User names and query strings are dropped, and referrers are reduced to their host. A user agent
    is set to null unless at least `min_hosts` distinct hosts use it.
    """
    requests = parse_logs(lines, keep=["line_id"])
    common_agents = (
        requests.groupBy("user_agent")
        .agg(measures.hosts())
        .filter(F.col("hosts") >= min_hosts)
    )
    return join_lookup(requests, common_agents, ["user_agent"], "left").select(
        "line_id",
        pseudonym(F.col("ip"), secret).alias("pseudonym"),
        "timestamp",
        "method",
        url_path().alias("path"),
        "status",
        "size",
        F.nullif(referrer_host(), F.lit("")).alias("referrer_host"),
        F.when(F.col("hosts").isNotNull(), F.col("user_agent")).alias("user_agent"),
    )


def export_pseudonymized(lines: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Write the pseudonymized log to a new directory, partitioned by UTC day, and read it back."""
    pseudonymized = pseudonymize(lines, secret)
    with_day = pseudonymized.withColumn("day", utc_day("timestamp"))
    with_day.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return lines.sparkSession.read.schema(with_day.schema).parquet(path).drop("day")


def pseudonym(text: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of `text`.

    The secret is embedded in the query plan, so treat Spark's event logs as equally sensitive.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    block_size = sha256().block_size
    key = (sha256(secret).digest() if len(secret) > block_size else secret).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        ),
        256,
    )
