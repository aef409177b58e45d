"""Tests for physical plan properties that determine whether a job scales to large logs."""

import re

import pytest

from footfall.catalog import discover_queries
from footfall.plans.synthetic.timeline import synthetic_log
from footfall.session import settings
from tests.support import get_physical_plan

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["parse_logs", "error_requests", "sql_view_reports"])
def test_log_format_regex_is_evaluated_once(plan, name):
    assert plan(name).count(r"\A(\S+) ") == 1


@pytest.mark.parametrize(
    "name", ["scanner_hosts", "logging_gaps", "local_week_profile"]
)
def test_timestamp_used_in_filter_is_parsed_once(plan, name):
    assert plan(name).count("gettimestamp(") == 1


def test_unused_timestamp_is_not_parsed(plan):
    assert "gettimestamp(" not in plan("top_urls")


def test_status_filter_is_pushed_down_to_scan(plan):
    assert 'StringContains(raw_log," 404 )' in plan("top_not_found")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_urls", "raw_log:string"),
        ("host_retention", "ip:string,timestamp:timestamp"),
        ("traffic_anomalies", "timestamp:timestamp"),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["top_urls", "top_hosts", "top_urls_sql", "top_navigation_paths"]
)
def test_top_k_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name", ["log_quality_by_server", "trending_paths", "sql_view_reports"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_synthetic_log_shuffles_only_block_totals(spark):
    assert re.findall(
        r"- Exchange (\w+)", get_physical_plan(synthetic_log(spark, 10**12))
    ) == ["SinglePartition"]


def test_synthetic_log_codegen_stays_below_jit_method_size_limit(spark, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        synthetic_log(spark).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
