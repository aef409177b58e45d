"""Tests for log line parsing and formatting. The malformed lines are synthetic and intentional."""

import re
import time
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.functions import log_line
from footfall.operators import parsing
from footfall.session import settings
from tests.support import evaluate, make_df, collect_sorted_rows, make_raw_log_df

BASE_LINE = (
    '10.0.0.1 - - [05/Jan/2024:00:30:00 +0100] "GET /a HTTP/1.1" 200 10 "-" "curl/8"'
)
BASE_FIELDS = {
    "ip": "10.0.0.1",
    "timestamp_str": "05/Jan/2024:00:30:00 +0100",
    "method": "GET",
    "url": "/a",
    "protocol": "HTTP/1.1",
    "status_str": "200",
    "size_str": "10",
    "referrer": "-",
    "user_agent": "curl/8",
}
EMPTY_FIELDS = [""] * len(BASE_FIELDS)

# Each case is (substring of BASE_LINE, replacement, expected field overrides).
VALID_CASES = [
    ("10.0.0.1", "2001:db8::1", {"ip": "2001:db8::1"}),
    ("10.0.0.1", '"odd"\xa0host', {"ip": '"odd"\xa0host'}),
    ("- -", "ident alice", {}),
    ("Jan", "mars", {"timestamp_str": "05/mars/2024:00:30:00 +0100"}),
    (" +0100", "\t-0100", {"timestamp_str": "05/Jan/2024:00:30:00\t-0100"}),
    ("/a HTTP/1.1", "/old", {"url": "/old", "protocol": ""}),
    ("/a HTTP/1.1", " HTTP/1.1", {"url": ""}),
    ("/a HTTP/1.1", "HTTP/1.1", {"url": "HTTP/1.1", "protocol": ""}),
    ("/a HTTP/1.1", "", {"url": "", "protocol": ""}),
    ("/a HTTP/1.1", "/a \t\v\f HTTP/1.1", {}),
    ("/a HTTP/1.1", '/"a" "b"', {"url": '/"a"', "protocol": '"b"'}),
    ("/a ", "/A%20é?x=$1\\ ", {"url": "/A%20é?x=$1\\"}),
    ("200 10", "007 abc", {"status_str": "007", "size_str": "abc"}),
    ('"-"', '""', {"referrer": ""}),
    ("curl/8", " \t\u2028 ", {"user_agent": " \t\u2028 "}),
    ('curl/8"', 'curl/8"\x85', {}),
    ('curl/8"', 'curl/8"\u2029', {}),
]
INVALID_CASES = [
    ("10.0.0.1", " 10.0.0.1"),
    ("10.0.0.1", "shop.example 10.0.0.1"),
    ("- -", "-\t-"),
    ("Jan", "févr."),
    (" +0100", ""),
    ("+0100", "+01:00"),
    ("GET /a HTTP/1.1", "-"),
    ("/a HTTP", "/a b HTTP"),
    ("/a HTTP", "/a\nHTTP"),
    ("200", "20"),
    ("200", "2000"),
    ("200", "\u0662\u0660\u0660"),
    ("curl/8", ""),
    ("curl/8", 'a \\"b\\" c'),
    ("curl/8", "a\rb"),
    (' "-" "curl/8"', ""),
    ('curl/8"', 'curl/8" '),
    ('curl/8"', 'curl/8" 0.25'),
    ('curl/8"', 'curl/8"\n'),
    ('curl/8"', 'curl/8"\u2028\u2028'),
    (BASE_LINE, ""),
]


def test_valid_lines_return_fields_verbatim(spark):
    lines = [BASE_LINE.replace(old, new) for old, new, _ in VALID_CASES]
    expected = [
        list((BASE_FIELDS | overrides).values()) for *_, overrides in VALID_CASES
    ]
    assert evaluate(spark, log_line.split_line, lines) == expected
    assert all(evaluate(spark, log_line.is_valid_line, lines))


def test_invalid_lines_return_empty_fields(spark):
    lines = [None, *(BASE_LINE.replace(old, new) for old, new in INVALID_CASES)]
    assert evaluate(spark, log_line.split_line, lines) == [EMPTY_FIELDS] * len(lines)
    assert evaluate(spark, log_line.is_valid_line, lines) == [False] * len(lines)


def reference_parse_fields(text: str) -> list[str]:
    """Parse a line by splitting from both ends, independently of the library's regexes."""
    body = text[:-1] if text.endswith(("\x85", "\u2028", "\u2029")) else text
    try:
        prefix, referrer, separator, agent, suffix = body.rsplit('"', 4)
        prefix, status, size, after_size = prefix.rsplit(" ", 3)
        ip, ident, user, rest = prefix.split(" ", 3)
        timestamp, request_line = rest.split('] "', 1)
        method, target = request_line.split(" ", 1)
    except ValueError:
        return EMPTY_FIELDS
    url, *protocol = re.split(r"\s+", target[:-1], flags=re.ASCII)
    checks = (
        not {"\r", "\n"} & set(text),
        (separator, suffix, after_size) == (" ", "", "") and agent,
        all(
            re.fullmatch(r"\S+", token, re.ASCII)
            for token in (ip, ident, user, method, size)
        ),
        re.fullmatch(r"\[[\w:/]+\s[+-]\d{4}", timestamp, re.ASCII),
        target.endswith('"') and len(protocol) < 2,
        re.fullmatch("[0-9]{3}", status),
    )
    fields = [
        ip,
        timestamp[1:],
        method,
        url,
        "".join(protocol),
        status,
        size,
        referrer,
        agent,
    ]
    return fields if all(checks) else EMPTY_FIELDS


@pytest.fixture(scope="module")
def mutated_lines() -> list[str]:
    rng, lines = Random(0), []
    for _ in range(20_000):
        text = BASE_LINE
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            inserted = rng.choice(
                ["", *' "  "\t\n\x85[]4é', '" 404 ', '] "POST /login']
            )
            text = text[:pos] + inserted + text[pos + rng.choice((0, 0, 1, 3)) :]
        lines.append(text.replace("200", rng.choice(("200", "404"))))
    return lines


def test_split_line_matches_reference_parser_on_mutated_lines(spark, mutated_lines):
    expected = [reference_parse_fields(text) for text in mutated_lines]
    assert 1000 < expected.count(EMPTY_FIELDS) < len(expected) - 1000
    assert evaluate(spark, log_line.split_line, mutated_lines) == expected


def test_parse_with_status_matches_parse_then_filter(spark, mutated_lines):
    lines = make_raw_log_df(spark, mutated_lines)
    expected = collect_sorted_rows(parsing.parse_logs(lines).filter("status = 404"))
    assert (
        expected
        and collect_sorted_rows(parsing.parse_with_status(lines, 404)) == expected
    )


def test_long_malformed_lines_are_rejected_quickly(spark):
    fillers = ("x", '"', " ", '" ', '" 200 1 "')
    lines = [BASE_LINE.replace("/a", filler * 200_000)[:-1] for filler in fillers]
    start_time = time.monotonic()
    assert not any(evaluate(spark, log_line.is_valid_line, lines))
    assert time.monotonic() - start_time < 20


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_response_size_parsing(spark, ansi):
    valid = {"-": 0, "007": 7, "+5": 5, "-5": -5, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "abc",
        "12.5",
        "1e3",
        "0x10",
        "--",
        "+",
        "5L",
        "5\0",
        "\u0665",
        str(2**63),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        sizes = evaluate(spark, log_line.response_size, [*valid, *invalid])
    assert sizes == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_request_time_parsing(spark, ansi):
    valid = {
        "05/Jan/2024:00:30:00 +0100": datetime(2024, 1, 4, 23, 30, tzinfo=UTC),
        "29/fEB/2024:12:00:00 -0530": datetime(2024, 2, 29, 17, 30, tzinfo=UTC),
        "01/Jan/1970:00:00:00 +1800": datetime(1969, 12, 31, 6, tzinfo=UTC),
    }
    invalid = [
        "29/Feb/2023:12:00:00 +0000",
        "05/March/2024:00:30:00 +0100",
        "5/Jan/2024:00:30:00 +0100",
        "05/Jan/24:00:30:00 +0100",
        "05/Jan/12024:00:30:00 +0100",
        "05/Jan/2024:24:00:00 +0100",
        "05/Jan/2024:23:59:60 +0100",
        "05/Jan/2024:00:30:00 +1801",
        "05/Jan/2024:00:30:00 +0160",
        "05/Jan/2024:00:30:00\t+0100",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        timestamps = evaluate(spark, log_line.request_time, [*valid, *invalid])
    assert timestamps == [*valid.values(), *[None] * len(invalid)]


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        datetime.fromtimestamp(second, UTC)
        for second in range(-(10**8), 10**9, 9_999_991)
    ]
    formatted = evaluate(spark, log_line.format_time, [*timestamps, None], "timestamp")
    assert formatted == [
        *(f"{timestamp:%d/%b/%Y:%H:%M:%S %z}" for timestamp in timestamps),
        None,
    ]


def test_every_line_is_either_parsed_or_rejected_with_a_reason(spark):
    clf_line = BASE_LINE.removesuffix(' "-" "curl/8"')
    texts = [
        BASE_LINE,
        BASE_LINE.replace(" 10 ", " x "),
        None,
        "",
        " \t\r\n",
        "\xa0",
        clf_line,
        clf_line + " ",
    ]
    lines = make_df(spark, "id int, raw_log string", enumerate(texts))
    assert collect_sorted_rows(
        parsing.parse_logs(lines, keep=["id"]), "id", "size"
    ) == [(0, 10), (1, None)]
    assert collect_sorted_rows(parsing.rejected_lines(lines), "id", "reason") == [
        (2, "missing"),
        (3, "blank"),
        (4, "blank"),
        (5, "malformed"),
        (6, "common_format"),
        (7, "malformed"),
    ]


def test_format_and_parse_round_trip(spark, awkward_dir):
    requests = spark.read.parquet(f"{awkward_dir}/request_archive.parquet")
    expected_size = F.expr("if(status = 304 OR size IS NULL, 0, size)")
    parsed = parsing.parse_logs(parsing.format_logs(requests))
    assert collect_sorted_rows(parsed) == collect_sorted_rows(
        requests.withColumn("size", expected_size)
    )
