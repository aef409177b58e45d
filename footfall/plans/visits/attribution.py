"""Last-touch attribution of checkouts to external referrers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.functions.times import DAY, seconds_between, utc_day
from footfall.functions.urls import referrer_host, url_path
from footfall.plans.visits.sessions import VISITOR_KEY
from footfall.storage.workspace import materialize


def checkout_attribution(
    requests: DataFrame,
    site_host: str,
    checkout_path: str = "/checkout",
    lookback: int = 7 * DAY,
) -> DataFrame:
    """Count attributed `checkouts` and their distinct `visitors` per external `referrer_host`.

    A checkout is a successful request for the checkout page, deduplicated by visitor and second.
    It is attributed to the visitor's last external referrer in the `lookback` seconds up to the
    checkout, even from an earlier visit. Unattributed checkouts have a null host.
    """
    host = referrer_host().alias("host")
    referral = F.when(~host.isin("", site_host), F.struct("timestamp", host))
    is_checkout = is_success() & (url_path() == checkout_path)
    per_second = materialize(
        requests.filter(
            F.col("timestamp").isNotNull() & (referral.isNotNull() | is_checkout)
        )
        .groupBy(*VISITOR_KEY, utc_day("timestamp").alias("day"), "timestamp")
        .agg(
            F.max(referral).alias("referral"),
            F.bool_or(is_checkout).alias("checked_out"),
        ),
        "referrals",
    )

    # Carry forward only the last referral from prior days, so a visitor's events are sorted one
    # day at a time.
    day_window = Window.partitionBy(*VISITOR_KEY, "day").orderBy("timestamp")
    prior_days_window = (
        Window.partitionBy(*VISITOR_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_with_checkouts = (
        per_second.groupBy(*VISITOR_KEY, "day")
        .agg(
            F.max("referral").alias("carried"),
            F.bool_or("checked_out").alias("has_checkout"),
        )
        .withColumn("carried", F.max("carried").over(prior_days_window))
        .filter("has_checkout")
    )
    within_lookback = seconds_between("last.timestamp", "timestamp") <= lookback
    return (
        per_second.join(days_with_checkouts, [*VISITOR_KEY, "day"])
        .withColumn("last", F.greatest(F.max("referral").over(day_window), "carried"))
        .filter("checked_out")
        .groupBy(F.when(within_lookback, F.col("last.host")).alias("referrer_host"))
        .agg(
            F.count("*").alias("checkouts"),
            F.count_distinct(*VISITOR_KEY).alias("visitors"),
        )
    )
