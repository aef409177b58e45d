"""Hourly traffic forecasting based on daily and weekly seasonality."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, hour_of_day, is_weekend, add_seconds
from footfall.plans.traffic.load import hourly_requests, fill_missing_hours
from footfall.storage.workspace import materialize


def forecast_hourly_traffic(
    requests: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Return hourly `forecast` and `actual` request counts for `days` UTC days from `start_date`.

    Trains only on earlier days. The forecast is the typical weekday or weekend daily volume times
    the hour's typical share of daily traffic. Both are medians, which makes the forecast robust to
    past outages and traffic spikes.
    """
    start = F.lit(datetime.combine(start_date, time(), UTC))
    hourly = materialize(hourly_requests(requests), "hourly-requests")
    history = fill_missing_hours(hourly.filter(F.col("hour_start") < start)).withColumn(
        "day_requests", F.sum("requests").over(Window.partitionBy("day"))
    )
    volumes = history.groupBy("weekend").agg(F.median("day_requests").alias("volume"))
    shares = history.groupBy("hour").agg(
        F.expr("median(requests / day_requests) AS share")
    )

    forecast_hours = (
        requests.sparkSession.range(0, days * 24, numPartitions=1)
        .select(add_seconds(start, F.col("id") * HOUR).alias("hour_start"))
        .withColumns(
            {"hour": hour_of_day("hour_start"), "weekend": is_weekend("hour_start")}
        )
    )
    return (
        forecast_hours.join(volumes, "weekend", "left")
        .join(shares, "hour", "left")
        .join(hourly, "hour_start", "left")
        .select(
            "hour_start",
            F.zeroifnull("requests").alias("actual"),
            F.zeroifnull(F.col("volume") * F.col("share")).alias("forecast"),
        )
    )


def mean_absolute_error(forecast: DataFrame) -> float:
    """Return the mean absolute error of `forecast_hourly_traffic` output, in requests per hour."""
    return forecast.selectExpr("avg(abs(forecast - actual))").first()[0]
