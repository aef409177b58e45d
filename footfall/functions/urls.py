"""Parsing of request URLs and referrers. Values are not decoded or normalized unless stated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower

# Matches a whole path segment that is a number or a long hexadecimal id such as a UUID.
_ID_SEGMENT_PATTERN = r"(?<![^/])(?:[0-9]++|[0-9A-Fa-f-]{16,}+)(?![^/])"


def url_path(url: Column | str = "url") -> Column:
    return F.substring_index(url, "?", 1)


def split_query_params(url: Column | str = "url") -> Column:
    """Split the query string into an array of `name=value` parameters."""
    return F.split(F.regexp_extract(url, r"(?s)\?(.*)", 1), "&")


def extension(path: Column | str) -> Column:
    """Extract the lowercased alphanumeric file extension, or an empty string if there is none."""
    return ascii_lower(F.regexp_extract(path, r"\.([A-Za-z0-9]++)\z", 1))


def fold_ids(path: Column | str) -> Column:
    """Normalize a path by replacing numeric and long hexadecimal segments with `{id}`."""
    return F.regexp_replace(path, _ID_SEGMENT_PATTERN, "{id}")


def is_direct(referrer: str = "referrer") -> Column:
    """Return whether the request is direct traffic (the referrer is `-` or empty)."""
    return F.col(referrer).isin("-", "")


def referrer_host(referrer: Column | str = "referrer") -> Column:
    """Extract the lowercased host of an absolute URL, or an empty string if there is none."""
    return ascii_lower(F.regexp_extract(referrer, r"\A[A-Za-z]+://([^/?#:]*)", 1))


def referrer_path(referrer: Column | str = "referrer") -> Column:
    """Extract the path of an absolute URL without its query string or fragment; defaults to `/`."""
    path = F.regexp_extract(referrer, r"\A[A-Za-z]+://[^/?#]*+/([^?#]*)", 1)
    return F.concat(F.lit("/"), path)


def decode_ascii_escapes(text: Column) -> Column:
    """Percent-decode `%00` to `%7F` in a single pass, leaving everything else unchanged."""
    # `url_decode` interprets every `%` and `+`, so first escape the ones that must be preserved.
    escaped = F.regexp_replace(text, "%(?![0-7][0-9A-Fa-f])", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def decode_form_value(text: Column) -> Column:
    """Decode a form field: `+` is a space and escapes are UTF-8. Null if an escape is malformed."""
    return F.when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(text))
