"""Bot detection from request features, trained on manually labelled hosts."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures, statuses
from footfall.functions.times import hour_of_day
from footfall.functions.urls import is_direct, url_path
from footfall.operators.ranking import first_per_group
from footfall.storage.workspace import materialize_with_metric

# Every fifth label is held out for the test split.
_TEST_SPLIT_MODULUS = 5
# Static assets that a browser fetches automatically to render a page.
_STATIC_ASSET_PATTERN = r"(?i)\.(?:css|js|ico|gif|jpe?g|png|svg|webp|woff2?)\z"


@dataclass(frozen=True)
class ClassifierMetrics:
    """Evaluation metrics on the test split. A metric is None if it is undefined for that data."""

    bots: int
    people: int
    accuracy: float | None
    area_under_roc: float | None


def classify_bot_hosts(requests: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Return every host with its `label`, its `split`, and a `bot_score` from 0 to 1.

    Uses each host's latest non-null label and fits a logistic regression on the `train` split only.
    If that split is empty or has a single class, no model is fitted and every host is scored with
    the split's Laplace-smoothed bot rate.
    """
    features = requests.groupBy("ip").agg(F.array(*_bot_features()).alias("features"))
    is_train = F.col("split") == "train"
    label = F.col("label")
    hosts, (bot_count, human_count) = materialize_with_metric(
        features.join(_get_latest_labels(host_labels), "ip", "left").fillna(
            {"split": "unlabelled"}
        ),
        "host-features",
        F.array(F.count_if(is_train & label), F.count_if(is_train & ~label)),
    )
    if bot_count and human_count:
        score = _fit_logistic_score(hosts.filter(is_train))
    else:
        score = F.lit((bot_count + 1) / (bot_count + human_count + 2))
    scored = hosts.withColumn("bot_score", score)
    predicted = (F.col("bot_score") >= 0.5).alias("predicted_bot")
    return scored.select("ip", "label", "split", "bot_score", predicted)


def evaluate_classifier(scored: DataFrame) -> ClassifierMetrics:
    """Evaluate the output of `classify_bot_hosts` on its `test` split."""
    test_df = scored.filter(F.col("split") == "test")
    bot_count, human_count, accuracy = test_df.selectExpr(
        "count_if(label)", "count_if(NOT label)", "avg(int(label = predicted_bot))"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    eval_df = test_df.withColumn("label", F.col("label").cast("double"))
    auc = evaluator.evaluate(eval_df) if bot_count and human_count else None
    return ClassifierMetrics(bot_count, human_count, accuracy, auc)


def _get_latest_labels(host_labels: DataFrame) -> DataFrame:
    labelled = host_labels.filter(F.col("is_bot").isNotNull())
    latest = first_per_group(
        labelled, ["ip"], [F.desc("labelled_at"), F.desc("label_id")]
    )
    split = F.when(F.col("label_id") % _TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return latest.select("ip", F.col("is_bot").alias("label"), split.alias("split"))


def _fit_logistic_score(labelled: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression on `features`."""
    train_df = labelled.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(train_df)
    # The last digits depend on task completion order, so round to keep scores reproducible.
    intercept, *weights = (
        round(float(coef), 5) for coef in (model.intercept, *model.coefficients)
    )
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def _bot_features() -> list[Column]:
    """Return per-host feature aggregates. All combine map-side, regardless of a host's volume."""
    method = F.col("method")
    user_agent = F.col("user_agent")
    conditions = [
        statuses.is_error(),
        statuses.is_not_found(),
        statuses.is_access_denied(),
        F.col("status") == 304,
        method == "POST",
        ~method.isin("GET", "POST"),
        is_direct(),
        F.col("url").contains("?"),
        url_path().rlike(_STATIC_ASSET_PATTERN),
        url_path() == "/robots.txt",
        hour_of_day("timestamp") < 5,
        # Browsers list their platform in parentheses; crawlers include a documentation URL.
        user_agent.contains("("),
        user_agent.contains("http"),
    ]
    return [F.log(F.count("*")), *map(measures.share, conditions)]
