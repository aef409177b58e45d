"""Unsupervised, threshold-free anomaly detection for visits.

Based on Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions" (2022). The model is the empirical distribution of each feature over all visits. A value's
surprisal is the negative log of its tail probability, and a visit's score is the sum over its
features. This takes two passes and no pairwise distances.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures, statuses
from footfall.functions.times import MINUTE, seconds_between
from footfall.functions.urls import is_direct
from footfall.operators.ordered import with_running_totals
from footfall.operators.ranking import top
from footfall.plans.visits.sessions import VISIT_KEY, aggregate_visits
from footfall.storage.workspace import materialize

# Log-scale bins are about 20% wide, so a feature has at most a few hundred bins.
_BINS_PER_DOUBLING = 4


def rank_anomalous_visits(requests: DataFrame, k: int | None = None) -> DataFrame:
    """Rank the output of `score_visits` by descending score, keeping only the top `k` if given."""
    scored = score_visits(requests)
    order = [F.desc("score"), *VISIT_KEY]
    if k is None:
        ranked = with_running_totals(scored, order, {"rank": F.lit(1)})
    else:
        ranked = top(scored, order, k)
    return ranked.select(F.col("rank").cast("bigint"), *scored.columns)


def score_visits(requests: DataFrame) -> DataFrame:
    """Return every visit with its anomaly `score` and its top contributing feature as `reason`."""
    visits = materialize(_extract_visit_features(requests), "visit-traits")
    surprisals = {
        row.trait: F.try_element_at(
            F.map_from_arrays(F.lit(row.bins), F.lit(row.surprises)),
            F.col("bins")[row.trait],
        )
        for row in _compute_bin_surprisal(visits).collect()
    }
    terms = [
        F.struct(value, F.lit(name).alias("trait"))
        for name, value in surprisals.items()
    ]
    reason = F.array_max(F.array(*terms))["trait"] if terms else F.lit("")
    score = sum(surprisals.values(), F.lit(0.0))
    return visits.withColumns({"score": score, "reason": reason}).drop("bins")


def _extract_visit_features(requests: DataFrame) -> DataFrame:
    """Return every visit with a map from feature name to bin index."""
    conditions = {
        "not_found": statuses.is_not_found(),
        "denied": statuses.is_access_denied(),
        "server_errors": statuses.is_server_error(),
        "writes": ~F.col("method").isin("GET", "HEAD"),
        "direct_requests": is_direct(),
    }
    visits = aggregate_visits(
        requests,
        [
            measures.requests(),
            measures.errors(),
            measures.bytes_sent(),
            F.sum(F.length("url")).alias("url_characters"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        ],
    )
    request_count = F.col("requests")
    seconds = seconds_between("visit_start", "visit_end")
    features = {
        "requests": request_count,
        "duration": seconds,
        "requests_per_minute": request_count * MINUTE / (seconds + MINUTE),
        "bytes_per_request": F.abs(F.col("bytes") / request_count),
        "url_length": F.col("url_characters") / request_count,
        **{name: F.col(name) for name in conditions},
    }

    def to_bin(value: Column) -> Column:
        return F.floor(F.log2(value + 1) * _BINS_PER_DOUBLING).cast("int")

    bins = F.map_from_arrays(
        F.lit(list(features)), F.array(*map(to_bin, features.values()))
    )
    return visits.select(
        *VISIT_KEY, "visit_end", "requests", "errors", "bytes", bins.alias("bins")
    )


def _compute_bin_surprisal(visits: DataFrame) -> DataFrame:
    """Fit the model, returning one row per feature with its bins and their surprisals."""
    feature_window = Window.partitionBy("trait")
    left_tail = F.sum("count").over(feature_window.orderBy("bin"))
    right_tail = F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    surprisal = F.log(
        F.sum("count").over(feature_window) / F.least(left_tail, right_tail)
    )
    entries = F.collect_list(F.struct("bin", "surprise"))
    return (
        visits.select(F.explode("bins").alias("trait", "bin"))
        .groupBy("trait", "bin")
        .count()
        .withColumn("surprise", surprisal)
        .groupBy("trait")
        .agg(entries["bin"].alias("bins"), entries["surprise"].alias("surprises"))
        .orderBy("trait")
    )
