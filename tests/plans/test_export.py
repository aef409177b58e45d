"""The secrets here are made up for the tests."""

import hmac

import pytest

from footfall.plans.security.export import export_pseudonymized, pseudonym
from tests.support import (
    timestamp_at,
    list_parquet_files,
    evaluate,
    make_df,
    line,
    collect_sorted_rows,
)


@pytest.mark.parametrize("secret", [b"short", b"long" * 20])
def test_pseudonym_matches_hmac_sha256_of_host(spark, secret):
    hosts = ["192.0.2.1", "192.0.2.01", "hôte"]
    actual = evaluate(spark, lambda host: pseudonym(host, secret), hosts)
    assert actual == [
        hmac.new(secret, host.encode(), "sha256").hexdigest() for host in hosts
    ]


def test_export_omits_raw_hosts_query_strings_and_rare_user_agents(spark, tmp_path):
    common_agent_lines = [
        line(0, "/a?user=ann", ip=f"host-{n}", referrer="http://A.b/?ann")
        for n in range(5)
    ]
    rare_agent_lines = [
        line(None, "", ip=f"host-{n % 4}", user_agent="rare") for n in range(9)
    ]
    lines_df = make_df(
        spark,
        "line_id bigint, raw_log string",
        enumerate([*common_agent_lines, *rare_agent_lines, None]),
    )
    rows = collect_sorted_rows(
        export_pseudonymized(lines_df, b"sesame", f"{tmp_path}/export")
    )

    assert len(rows) == 14 and len({row[1] for row in rows}) == 5
    assert rows[0][2:] == (timestamp_at(0), "GET", "/a", 200, 10, "a.b", "agent")
    assert rows[5][1:] == (rows[0][1], None, "GET", "", 200, 10, None, None)
    assert list_parquet_files(tmp_path / "export" / "day=2026-03-02")
    output_bytes = b"".join(file.read_bytes() for file in list_parquet_files(tmp_path))
    assert not any(
        sensitive_value in output_bytes
        for sensitive_value in (b"sesame", b"host-", b"rare")
    )
