"""Local times and repairs. The damaged lines are made up for the tests."""

from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest

from footfall.functions.times import DAY, HOUR
from footfall.operators.parsing import parse_logs
from footfall.plans.lines.local_time import localize_log, convert_to_local_time
from footfall.plans.lines.recovery import RecoveredLines
from footfall.sources.tables import access_log
from tests.support import (
    make_df,
    sort_rows,
    line,
    collect_sorted_rows,
    make_raw_log_df,
    read_output_lines,
)


@pytest.mark.parametrize("zone", ["Europe/Paris", "America/St_Johns", "UTC"])
def test_local_time_conversion_matches_python_and_is_idempotent(
    spark, awkward_dir, zone
):
    lines_df = access_log(spark, awkward_dir).select("line_id", "raw_log")
    requests_df = parse_logs(lines_df, keep=lines_df.columns)
    expected = []
    for line_id, raw_log, timestamp_str, timestamp in collect_sorted_rows(
        requests_df, *lines_df.columns, "timestamp_str", "timestamp"
    ):
        local_time = timestamp and timestamp.astimezone(ZoneInfo(zone))
        if local_time and not local_time.utcoffset() % timedelta(minutes=1):
            raw_log = raw_log.replace(
                timestamp_str, local_time.strftime("%d/%b/%Y:%H:%M:%S %z")
            )
            expected.append((line_id, local_time.date(), local_time.hour, raw_log))
        else:
            expected.append((line_id, None, None, raw_log))
    localized_df = convert_to_local_time(lines_df, zone)
    assert collect_sorted_rows(localized_df) == sort_rows(expected)
    assert collect_sorted_rows(
        convert_to_local_time(localized_df.select(*lines_df.columns), zone)
    ) == sort_rows(expected)


def test_localize_log_writes_and_analyzes_across_dst_transition(
    spark, tmp_path, capsys
):
    dst_start = 27 * DAY + HOUR
    max_year_line = line(0, timestamp_str="31/Dec/9999:23:30:00 +0000")
    lines_df = make_raw_log_df(
        spark,
        [line(dst_start - 1, ip="[é]"), line(dst_start), max_year_line, "invalid"],
    )
    for _ in range(2):
        localized_df = localize_log(lines_df, str(tmp_path), "Europe/Paris")
    day = date(2026, 3, 29)
    assert collect_sorted_rows(localized_df) == [
        (None, None, max_year_line),
        (day, 1, line(0, ip="[é]", timestamp_str="29/Mar/2026:01:59:59 +0100")),
        (day, 3, line(0, timestamp_str="29/Mar/2026:03:00:00 +0200")),
    ]
    assert len(read_output_lines(tmp_path / f"local_day={day}")) == 2
    assert "requests_by_hour 1 0 1 1 1 3 top_" in " ".join(
        capsys.readouterr().out.split()
    )


def test_recovery_applies_matching_repair_and_is_idempotent(spark, tmp_path):
    valid_line = line(0, "/a")
    other_line = line(1, "/b")
    no_agent_line = line(0, "/a", user_agent="-")
    expected_outcomes = {
        valid_line: [],
        f"\v {valid_line}\r\n": [("trimmed", valid_line)],
        valid_line.removesuffix('"-" "agent"'): [("common_format", no_agent_line)],
        line(0, "/a", user_agent=""): [("empty_agent", no_agent_line)],
        line(user_agent=r"a \"b\""): [("escaped_quotes", line(user_agent="a %22b%22"))],
        f"shop.example:443 {valid_line}": [("virtual_host", valid_line)],
        f"{valid_line} 0.012 HIT": [("extra_fields", valid_line)],
        valid_line + other_line: [("glued", valid_line), ("glued", other_line)],
        f"shop.example:443 {valid_line} 0.012": [
            ("none", f"shop.example:443 {valid_line} 0.012")
        ],
        valid_line * 3: [("none", valid_line * 3)],
        " ": [("none", " ")],
        None: [("none", None)],
    }
    lines_df = make_df(
        spark, "line_id bigint, raw_log string", enumerate(expected_outcomes)
    )
    recovered = RecoveredLines(spark, str(tmp_path))
    for _ in range(2):
        recovered.recover(lines_df, batch=0)
    assert collect_sorted_rows(recovered.outcomes()) == [
        (line_id, part, *outcome)
        for line_id, parts in enumerate(expected_outcomes.values())
        for part, outcome in enumerate(parts, 1)
    ]
    assert collect_sorted_rows(
        recovered.requests().filter("repair = 'glued'"), "url"
    ) == [("/a",), ("/b",)]
    assert collect_sorted_rows(recovered.quarantine(), "line_id") == [
        (8,),
        (9,),
        (10,),
        (11,),
    ]
