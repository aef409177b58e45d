"""Sessionization of each visitor's requests into visits, split at gaps of over 30 minutes.

A visitor is identified by host and user agent. A visit has no maximum duration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_success
from footfall.functions.times import MINUTE, time_bucket_index, utc_day
from footfall.functions.urls import url_path
from footfall.operators.sessions import sessionize_buckets, sessionize

VISITOR_KEY = ("ip", "user_agent")
VISIT_KEY = (*VISITOR_KEY, "visit_start")
VISIT_GAP = 30 * MINUTE

_VISIT_COLUMN_RENAMES = {"session_start": "visit_start", "session_end": "visit_end"}


def aggregate_visits(
    df: DataFrame,
    aggs: Sequence[Column],
    start_col: str = "timestamp",
    end_col: str = "timestamp",
) -> DataFrame:
    """Return each visit's visitor key, `visit_start`, `visit_end` and additive aggregates."""
    return sessionize(
        df, VISITOR_KEY, VISIT_GAP, aggs, start_col, end_col
    ).withColumnsRenamed(_VISIT_COLUMN_RENAMES)


def visit_slots(requests: DataFrame, slot_aggs: Sequence[Column] = ()) -> DataFrame:
    """Return each visitor's active 30-minute buckets as `slot`, with their `visit_start`."""
    return sessionize_buckets(
        requests, VISITOR_KEY, VISIT_GAP, slot_aggs
    ).withColumnsRenamed(_VISIT_COLUMN_RENAMES)


def visit_slot() -> Column:
    """Return the row's `slot`, which with the visitor key forms the join key for `visit_slots`."""
    return time_bucket_index("timestamp", VISIT_GAP).alias("slot")


def visit_sessions(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes per visit."""
    return aggregate_visits(
        requests, [measures.requests(), measures.errors(), measures.bytes_sent()]
    )


def visit_funnel(
    requests: DataFrame,
    product_prefix: str = "/products/",
    cart_path: str = "/cart",
    checkout_path: str = "/checkout",
) -> DataFrame:
    """Count visits reaching each funnel step (product page, cart, checkout) by visit start day.

    Each step is a successful request and must occur in a later second than the previous step.
    """
    path, timestamp = url_path(), F.col("timestamp")
    is_product = is_success() & path.startswith(product_prefix)
    is_cart = is_success() & (path == cart_path)
    is_checkout = is_success() & (path == checkout_path)
    step_aggs = {
        "first_product": (F.min, is_product),
        "last_cart": (F.max, is_cart),
        "last_checkout": (F.max, is_checkout),
    }
    slots = visit_slots(
        requests,
        [
            agg_fn(F.when(is_step, timestamp)).alias(name)
            for name, (agg_fn, is_step) in step_aggs.items()
        ],
    ).withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*VISIT_KEY))
            for name, (agg_fn, _) in step_aggs.items()
        }
    )

    # The funnel is complete if any cart step lies between the first product and the last checkout.
    cart_events = (
        requests.filter(is_cart)
        .select(*VISITOR_KEY, visit_slot(), "timestamp")
        .distinct()
    )
    visits = (
        slots.join(cart_events, [*VISITOR_KEY, "slot"], "left")
        .groupBy(*VISIT_KEY, "first_product", "last_cart")
        .agg(
            F.expr(
                "any(first_product < timestamp AND timestamp < last_checkout) AS complete"
            )
        )
    )
    return visits.groupBy(utc_day("visit_start").alias("day")).agg(
        F.count("*").alias("visits"),
        F.count("first_product").alias("product_visits"),
        F.count_if(F.col("last_cart") > F.col("first_product")).alias("cart_visits"),
        F.count_if("complete").alias("checkout_visits"),
    )
