"""A temporary view of the requests and the Spark SQL reports that query it."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.summary.reports import TOP_STATUSES, TOP_URLS

VIEW = "logs_view"

_TOP_STATUSES = """
SELECT status, count, row_number() OVER (ORDER BY count DESC, status) AS rank
FROM (
    SELECT status, count(*) AS count FROM IDENTIFIER(:view)
    GROUP BY status ORDER BY count DESC, status LIMIT :k
)
"""
_TOP_URLS = """
SELECT url, count, row_number() OVER (ORDER BY count DESC, url) AS rank
FROM (
    SELECT url, count(*) AS count FROM IDENTIFIER(:view) WHERE url <> ''
    GROUP BY url ORDER BY count DESC, url LIMIT :k
)
"""
# Grouping sets compute both reports in one pass, so a view over raw lines parses them only once.
# The constant rank limit lets Spark prune each task's counts before the shuffle.
_BOTH_TOP_LISTS = """
WITH counts AS (
    SELECT if(grouping(url) = 0, 'top_urls', 'top_statuses') AS report, status, url,
        count(*) AS count
    FROM IDENTIFIER(:view) GROUP BY GROUPING SETS (status, url)
), ranked AS (
    SELECT report, coalesce(url, string(status)) AS key, count,
        row_number() OVER (PARTITION BY report ORDER BY count DESC, status, url) AS rank
    FROM counts WHERE report = 'top_statuses' OR url <> ''
)
SELECT * FROM ranked
WHERE rank <= greatest(:statuses, :urls) AND rank <= if(report = 'top_urls', :urls, :statuses)
"""


def register_view(requests: DataFrame, view_name: str = VIEW) -> None:
    """Register `requests` as a temporary view, replacing any existing view of the same name."""
    requests.createOrReplaceTempView(view_name)


def top_statuses_sql(
    spark: SparkSession, view_name: str = VIEW, k: int = TOP_STATUSES
) -> DataFrame:
    return spark.sql(_TOP_STATUSES, args={"view": view_name, "k": k})


def top_urls_sql(
    spark: SparkSession, view_name: str = VIEW, k: int = TOP_URLS
) -> DataFrame:
    return spark.sql(_TOP_URLS, args={"view": view_name, "k": k})


def sql_view_reports(spark: SparkSession, view_name: str = VIEW) -> DataFrame:
    """Return the top statuses and URLs in one table of `report`, `key`, `count` and `rank`."""
    limits = {"statuses": TOP_STATUSES, "urls": TOP_URLS}
    return spark.sql(_BOTH_TOP_LISTS, args={"view": view_name, **limits})
