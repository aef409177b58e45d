"""Next-page prediction for prefetching."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import sum_columns
from footfall.operators.ranking import top, top_per_group
from footfall.storage.workspace import materialize


def predict_next_pages(
    transitions: DataFrame, test_from: datetime, k: int = 3
) -> DataFrame:
    """Return the top `k` `predicted` next pages for each page, evaluated on later transitions.

    `transitions` is the output of `extract_transitions`. Rows before `test_from` are the training
    set: a page's most frequent successors rank first, padded with the most frequent ones site-wide.
    `hits` counts the test transitions to a predicted page.
    """
    is_train = F.col("timestamp") < test_from
    pair_counts = materialize(
        transitions.groupBy("from_path", "to_path").agg(
            F.count_if(is_train).alias("train_moves"),
            F.count_if(~is_train).alias("test_moves"),
        ),
        "moves",
    )
    predictions = _top_k_predictions(pair_counts.filter("train_moves > 0"), k)
    hits = (
        predictions.withColumn("to_path", F.explode("predicted"))
        .join(pair_counts, ["from_path", "to_path"], "left")
        .groupBy("from_path", "predicted")
        .agg(F.zeroifnull(F.sum("test_moves")).alias("hits"))
    )
    return (
        pair_counts.groupBy("from_path")
        .agg(*sum_columns("train_moves", "test_moves"))
        .join(hits, "from_path")
        .select("from_path", "predicted", "train_moves", "test_moves", "hits")
    )


def _top_k_predictions(pair_counts: DataFrame, k: int) -> DataFrame:
    order = [F.desc("train_moves"), "to_path"]
    # Take one extra candidate, because a page is excluded from its own predictions.
    top_pages = top(
        pair_counts.groupBy("to_path").agg(*sum_columns("train_moves")), order, k + 1
    )
    fallback = F.lit([row.to_path for row in top_pages.orderBy("rank").collect()])

    successors = F.sort_array(F.collect_list(F.struct("rank", "to_path")))["to_path"]
    candidates = F.array_except(F.concat(successors, fallback), F.array("from_path"))
    return (
        top_per_group(pair_counts, ["from_path"], order, k)
        .groupBy("from_path")
        .agg(F.slice(candidates, 1, k).alias("predicted"))
    )
