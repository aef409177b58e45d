"""Expressions that classify the HTTP status code in the `status` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MOVED_PERMANENTLY = 301
NOT_FOUND = 404


def status_class() -> Column:
    """Return the status class (e.g. `4xx`), including for non-standard codes."""
    return F.expr("concat(string(status div 100), 'xx')")


def is_success() -> Column:
    """Return whether the status is a success (2xx) or a redirect (3xx)."""
    return F.col("status").between(200, 399)


def is_error() -> Column:
    return F.col("status").between(400, 599)


def is_client_error() -> Column:
    return F.col("status").between(400, 499)


def is_server_error() -> Column:
    return F.col("status").between(500, 599)


def is_not_found() -> Column:
    return F.col("status") == NOT_FOUND


def is_access_denied() -> Column:
    return F.col("status").isin(401, 403)


def is_delivered() -> Column:
    """Return whether the content was sent (200) or revalidated in the client's cache (304)."""
    return F.col("status").isin(200, 304)
