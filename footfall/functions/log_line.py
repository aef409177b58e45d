"""Validation, parsing and formatting of Combined Log Format lines.

ip ident user [time] "method url protocol" status size "referrer" "user_agent"
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    utc_day,
)

# Java regex with one capture group per entry in TEXT_FIELDS. Backtracking cannot move characters
# between adjacent fields, so a long malformed line is rejected in linear time.
LINE_PATTERN = (
    r"\A(\S+) \S+ \S+"
    r" \[([\w:/]+[ \t\x0B\f][+-]\d{4})\]"
    r' "(\S+) (\S*)(?:[ \t\x0B\f]+(\S*))?"'
    r" (\d{3}) (\S+)"
    r' "([^"\r\n]*)" "([^"\r\n]+)"'
    r"[\x85\u2028\u2029]?\z"
)
TEXT_FIELDS = (
    "ip",
    "timestamp_str",
    "method",
    "url",
    "protocol",
    "status_str",
    "size_str",
    "referrer",
    "user_agent",
)
# Request timestamp format used by web servers.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def is_valid_line(line: Column) -> Column:
    """Return whether the entire `line` matches the log format. False for null."""
    return line.isNotNull() & line.rlike(LINE_PATTERN)


def may_have_status(line: Column, status: int) -> Column:
    """Prefilter by status, with no false negatives and few false positives. Far cheaper than parsing."""
    return line.contains(f'" {status:03d} ')


def may_match_request(line: Column, method: str, url_prefix: str) -> Column:
    """Prefilter by method and URL prefix, like `may_have_status`."""
    return line.contains(f'] "{method} {url_prefix}')


def split_line(line: Column) -> Column:
    """Split `line` into an array of TEXT_FIELDS; all are empty if the line is invalid.

    Extracting each group separately would run the regex nine times. Instead, a single replacement
    joins the groups with newlines, which never occur in a valid line. Invalid lines match a
    fallback alternative with no capture groups.
    """
    replacement = "\n".join(f"${group}" for group in range(1, len(TEXT_FIELDS) + 1))
    delimited = F.regexp_replace(
        F.coalesce(line, F.lit("")), rf"{LINE_PATTERN}|\A(?s:.*)", replacement
    )
    return F.split(delimited, "\n")


def parse_status_code(text: Column) -> Column:
    """Parse the status field as an integer; null if it is not one."""
    return text.try_cast("int")


def response_size(text: Column) -> Column:
    """Parse the size field in bytes: 0 for `-`, null for anything else that is not a 64-bit integer."""
    return F.when(text == "-", 0).when(
        text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")
    )


def request_time(text: Column) -> Column:
    """Parse the time field as a timestamp; null if it is malformed or not a valid date and time."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def format_time(instant: Column | str, zone: str = "UTC") -> Column:
    """Format `instant` as a log timestamp in `zone`, with the UTC offset in effect at that time.

    Returns null if the format cannot represent it exactly: years over four digits, or offsets with
    seconds (used before standard time). `date_format` only supports the session time zone.
    """

    def zero_pad(number: Column, width: int = 2) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    local_time, is_exact, offset_str = instant, F.lit(True), F.lit(" +0000")
    if zone != "UTC":
        local_time = F.from_utc_timestamp(instant, zone)
        offset_secs = seconds_between(instant, local_time)
        hhmm = F.floor(F.abs(offset_secs) / HOUR) * 100 + F.floor(
            F.abs(offset_secs) % HOUR / MINUTE
        )
        is_exact = offset_secs % MINUTE == 0
        offset_str = F.concat(
            F.when(offset_secs < 0, " -").otherwise(" +"), zero_pad(hhmm, 4)
        )
    day = utc_day(local_time)
    date_str = F.concat_ws(
        "/", zero_pad(F.dayofmonth(day)), F.monthname(day), zero_pad(F.year(day), 4)
    )
    time_parts = [
        zero_pad(F.pmod(time_bucket_index(local_time, unit_secs), modulus))
        for unit_secs, modulus in ((HOUR, 24), (MINUTE, 60), (1, 60))
    ]
    formatted = F.concat(F.concat_ws(":", date_str, *time_parts), offset_str)
    return F.when(is_exact & F.year(day).between(0, 9999), formatted)


def format_line() -> Column:
    """Format the current row as a log line. The size is `-` if it is null or the status is 304."""
    return F.expr("""concat(
            ip, ' - - [', timestamp_str, '] "', method, ' ', url, ' ', protocol, '" ',
            lpad(string(status), 3, '0'), ' ',
            if(status = 304 OR size IS NULL, '-', string(size)),
            ' "', referrer, '" "', user_agent, '"'
        )""")
