import gzip
import shutil
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from footfall.definitions import load_sql_definition
from footfall.functions.times import DAY
from footfall.operators import skew
from footfall.operators.parsing import parse_logs
from footfall.plans.ingest import file_reload, merging, queries, retention
from footfall.plans.ingest.file_reload import UploadedRequests
from footfall.plans.ingest.loading import IncrementalLoader
from footfall.plans.ingest.merging import merge_server_logs
from footfall.plans.ingest.rollups import DailyUrlRollup, HostProfiles
from footfall.plans.ingest.warehouse import RequestWarehouse
from footfall.session import settings
from footfall.sources.tables import access_log
from footfall.storage.store import AppendTable
from footfall.storage.workspace import IntermediateTables
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    list_parquet_files,
    fetch_rows,
    read_completed_uploads,
    make_df,
    line,
    decode_log_lines,
    get_physical_plan,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    count_rows_read,
    run_sql,
    count_shuffled_rows,
    stopping_before_commit,
    table,
    read_output_lines,
)


def test_incremental_load_handles_crashes_reruns_duplicates_and_late_lines(
    spark, tmp_path
):
    deliveries = [
        (1, "web", timestamp_at(10), line(0, "/first")),
        (2, "web", timestamp_at(11), "not a log line"),
        (1, "web", timestamp_at(20), line(0, "/resent")),
        (2, "web", timestamp_at(21), line(0, "/valid-too-late")),
        (3, "web", timestamp_at(22), line(-3 * DAY, "/late")),
        (4, "web", timestamp_at(23), line(None, "/undated")),
        (5, "web", timestamp_at(99), line(0, "/not-yet")),
    ]
    lines_df = table(spark, "access_log", deliveries)

    def create_loader() -> IncrementalLoader:
        return IncrementalLoader(spark, str(tmp_path))

    create_loader().load(lines_df, until=timestamp_at(11))
    initial_files = list_parquet_files(tmp_path)
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        create_loader().load(lines_df, until=timestamp_at(100))
    assert create_loader().loaded_until() == timestamp_at(11)
    for cutoff in (30, 30, 11):
        create_loader().load(lines_df, until=timestamp_at(cutoff))

    assert collect_sorted_rows(create_loader().requests(), "line_id", "day", "url") == [
        (1, date(2026, 3, 2), "/first"),
        (3, date(2026, 2, 27), "/late"),
        (4, None, "/undated"),
    ]
    assert collect_sorted_rows(create_loader().quarantine(), "line_id", "raw_log") == [
        (2, "not a log line")
    ]
    assert initial_files < list_parquet_files(tmp_path)


def test_new_upload_replaces_all_rows_for_its_file(spark, tmp_path):
    def make_content(*urls: str) -> bytes:
        return "\n".join([*(line(0, url) for url in urls), "not a log line"]).encode()

    def load_uploads(*uploads: tuple) -> UploadedRequests:
        store = UploadedRequests(spark, str(tmp_path))
        store.load(table(spark, "log_files", uploads))
        return store

    load_uploads(
        (1, "a", timestamp_at(0), make_content("/a1", "/a2")),
        (2, "b", timestamp_at(0), gzip.compress(make_content("/b"))),
    )
    load_uploads((3, "c", timestamp_at(0), make_content("/c")))
    new_uploads = [
        (4, "a", timestamp_at(9), make_content("/loses-the-tie")),
        (5, "a", timestamp_at(9), make_content("/a3")),
        (6, "b", timestamp_at(9), None),
        (7, "b", timestamp_at(-9), make_content("/outdated")),
        (8, "c", timestamp_at(9), b""),
    ]
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        load_uploads(*new_uploads)
    store = load_uploads(*new_uploads)
    assert collect_sorted_rows(store.files()) == [
        ("a", 5, 2, 1, 10),
        ("b", 2, 2, 1, 10),
        ("c", 8, 0, 0, 0),
    ]
    assert collect_sorted_rows(store.requests(), "file_name", "url") == [
        ("a", "/a3"),
        ("b", "/b"),
    ]

    files = list_parquet_files(tmp_path)
    load_uploads(*new_uploads)
    assert list_parquet_files(tmp_path) == files


def test_upload_load_skips_old_content_and_rewrites_no_files(
    spark, tmp_path, monkeypatch
):
    rows = [(n, f"{n}.log", timestamp_at(n), line(n).encode()) for n in range(30)]
    table(spark, "log_files", rows).write.parquet(f"{tmp_path}/uploads")
    store = UploadedRequests(spark, f"{tmp_path}/job")
    store.load(spark.read.parquet(f"{tmp_path}/uploads"))
    initial_files = list_parquet_files(tmp_path)
    plans = []
    original_unpack = file_reload.unpack_uploads

    def unpack_spy(uploads, **options):
        plans.append(get_physical_plan(uploads))
        return original_unpack(uploads, **options)

    monkeypatch.setattr(file_reload, "unpack_uploads", unpack_spy)
    new_uploads_df = table(
        spark, "log_files", [(30, "0.log", timestamp_at(9 * DAY), b"")]
    )
    new_uploads_df.write.mode("append").parquet(f"{tmp_path}/uploads")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        store.load(spark.read.parquet(f"{tmp_path}/uploads"))
    assert (
        "GreaterThanOrEqual(uploaded_at,2026-03-1" in plans[0]
        and "hashpart" not in plans[0]
    )
    assert (
        initial_files < list_parquet_files(tmp_path) and store.requests().count() == 29
    )


def test_corrupt_upload_is_quarantined_without_replacing_existing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "FAN_IN", 2)
    # Synthetic test data: a gzip stream truncated after a few megabytes of log lines.
    truncated_gzip = gzip.compress(
        "\n".join(line(n, "/cut") for n in range(40_000)).encode()
    )[:-50]
    store = UploadedRequests(spark, str(tmp_path))
    store.load(
        table(spark, "log_files", [(1, "a", timestamp_at(0), line(0, "/old").encode())])
    )
    new_uploads = [
        (2, "a", timestamp_at(1), line(0, "/new").encode()),
        (3, "a", timestamp_at(2), truncated_gzip),
    ]
    for _ in range(2):
        store.load(
            table(spark, "log_files", [*new_uploads, (4, "b", timestamp_at(2), None)])
        )

    assert collect_sorted_rows(store.files()) == [("a", 2, 1, 1, 10)]
    assert collect_sorted_rows(store.requests(), "url") == [("/new",)]
    reasons = [
        (upload_id, reason.split(":")[0])
        for _, upload_id, reason in collect_sorted_rows(store.quarantine())
    ]
    assert reasons == [(3, "damaged gzip"), (4, "no content")]

    for upload_id in (5, 6):
        store.load(
            table(spark, "log_files", [(upload_id, "c", timestamp_at(upload_id), b"")])
        )
    compacted_df = spark.read.parquet(f"{tmp_path}/lines/batch=3/rows")
    assert collect_sorted_rows(compacted_df, "url") == [("/new",)]


def test_loaded_file_stats_match_python_reference(spark, awkward_dir):
    uploads = read_completed_uploads(awkward_dir)
    uploads.sort(key=lambda upload: (upload["uploaded_at"], upload["upload_id"]))
    latest_uploads = {upload["file_name"]: upload for upload in uploads}
    lines = [
        (name, text)
        for name in latest_uploads
        for text in decode_log_lines(latest_uploads[name]["content"])
    ]
    parsed_rows = parse_logs(
        make_df(spark, "name string, raw_log string", lines), ["name"]
    ).collect()

    expected = []
    for name, upload in sorted(latest_uploads.items()):
        sizes = [row.size or 0 for row in parsed_rows if row.name == name]
        line_count = len(decode_log_lines(upload["content"]))
        expected.append((name, upload["upload_id"], line_count, len(sizes), sum(sizes)))
    assert collect_sorted_rows(queries.log_file_reload(spark, awkward_dir)) == expected


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    old_df = make_requests_df(
        spark, [make_request(0, "/a"), make_request(DAY, "/a"), make_request(DAY, "/b")]
    )
    new_df = make_requests_df(
        spark,
        [make_request(DAY, "/a", 500), make_request(2 * DAY, "/c"), make_request(None)],
    )
    rollup = DailyUrlRollup(spark, str(tmp_path))
    rollup.merge(old_df, batch=0)
    first_day_files = list_parquet_files(tmp_path / "daily_urls" / "day=2026-03-02")

    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        rollup.merge(new_df, batch=1)
    for _ in range(2):
        DailyUrlRollup(spark, str(tmp_path)).merge(new_df, batch=1)

    assert collect_sorted_rows(rollup.read()) == [
        (date(2026, 3, 2), "/a", 1, 0, 10, "kept"),
        (date(2026, 3, 3), "/a", 2, 1, 20, "updated"),
        (date(2026, 3, 3), "/b", 1, 0, 10, "kept"),
        (date(2026, 3, 4), "/c", 1, 0, 10, "inserted"),
    ]
    assert first_day_files and first_day_files <= list_parquet_files(tmp_path)


def test_late_arriving_line_does_not_overwrite_newer_profile_user_agent(
    spark, tmp_path
):
    old_rows = [
        make_request(50, ip="back", user_agent="newer"),
        make_request(0, ip="gone"),
    ]
    new_rows = [
        make_request(5, ip="back", user_agent="older"),
        make_request(None, ip="undated", size=None),
    ]
    for batch_id, rows in ((0, old_rows), (1, new_rows), (1, new_rows)):
        HostProfiles(spark, str(tmp_path)).merge(
            make_requests_df(spark, rows), batch_id
        )
    assert collect_sorted_rows(HostProfiles(spark, str(tmp_path)).read()) == [
        ("back", 2, 20, timestamp_at(5), timestamp_at(50), "newer", "returning"),
        ("gone", 1, 10, timestamp_at(0), timestamp_at(0), "agent", "absent"),
        ("undated", 1, 0, None, None, None, "new"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_merged_files_sorted_by_name_preserve_line_order(spark, awkward_dir, tmp_path):
    merged_df = merge_server_logs(access_log(spark, awkward_dir), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == [
        text for *_, text in collect_sorted_rows(merged_df)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_merge_writes_subdirectories_when_max_ordered_files_is_exceeded(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_ORDERED_FILES", 2)
    for _ in range(2):
        merged_df = merge_server_logs(access_log(spark, awkward_dir), str(tmp_path))
    first_dir, second_dir = sorted(tmp_path.glob("series=*"))
    assert read_output_lines(first_dir) + read_output_lines(second_dir) == [
        text for *_, text in collect_sorted_rows(merged_df)
    ]


def test_warehouse_load_is_idempotent_and_preserves_surrogate_keys(spark, tmp_path):
    lookups = {
        "ip_ranges": [(1, 0xC0000200, 0xC00002FF, "net")],
        "site_pages": [("/a", "shop"), ("/a", "help"), ("/a", None)],
        "agent_rules": [(1, 0, "BOT", "Robot", True)],
    }
    lookups = {name: table(spark, name, rows) for name, rows in lookups.items()}
    old_df = make_requests_df(spark, [make_request(0, "/a?x")] * 2)
    new_rows = [
        make_request(None, "/A", ip="1.example", user_agent="a bot", size=None),
        make_request(DAY, "/a"),
    ]
    warehouse = RequestWarehouse(spark, str(tmp_path))
    warehouse.load(old_df, "archive", 0, **lookups)
    for _ in range(2):
        warehouse.load(make_requests_df(spark, new_rows), "log", 1, **lookups)

    first_dimensions = (
        1,
        "192.0.2.1",
        "net",
        1,
        "/a",
        "help",
        1,
        "agent",
        "Unknown",
        False,
    )
    second_dimensions = (2, "1.example", None, 2, "/A", None, 2, "a bot", "Robot", True)
    assert collect_sorted_rows(warehouse.read()) == [
        *[("archive", timestamp_at(0), "GET", 200, 10, *first_dimensions)] * 2,
        ("log", None, "GET", 200, None, *second_dimensions),
        ("log", timestamp_at(DAY), "GET", 200, 10, *first_dimensions),
    ]
    assert "ip" not in warehouse.facts().columns and list(
        tmp_path.rglob("day=2026-03-03")
    )


@pytest.mark.usefixtures("as_if_large")
def test_warehouse_loads_all_requests_with_one_surrogate_key_per_natural_key(
    spark, awkward_dir
):
    loaded_df = queries.request_warehouse_load(spark, awkward_dir)
    natural_key_exprs = "ip, split_part(url, '?', 1), user_agent"
    statement = (
        f"SELECT {natural_key_exprs} FROM ({load_sql_definition('all_requests')})"
    )
    rows = collect_sorted_rows(
        loaded_df, "ip", "path", "user_agent", "host_key", "page_key", "agent_key"
    )
    assert [row[:3] for row in rows] == sorted(
        fetch_rows(run_sql(statement, awkward_dir))
    )
    columns = list(zip(*rows))
    for natural_keys, surrogate_keys in zip(columns[:3], columns[3:]):
        assert (
            len(set(natural_keys))
            == len(set(surrogate_keys))
            == len(set(zip(natural_keys, surrogate_keys)))
        )


def test_facts_with_hot_keys_are_not_shuffled_when_joining_large_dimensions(
    spark, tmp_path, monkeypatch
):
    lookups = {
        name: table(spark, name, [])
        for name in ("ip_ranges", "site_pages", "agent_rules")
    }
    host_page_pairs = [
        *[(n % 3, n % 4) for n in range(1800)],
        *((n, n // 2) for n in range(200)),
    ]
    rows = [
        make_request(n, f"/{page}", ip=f"host {host}")
        for n, (host, page) in enumerate(host_page_pairs)
    ]
    warehouse = RequestWarehouse(spark, str(tmp_path))
    shuffled_row_counts = []
    original_append = warehouse._facts.append

    def append_spy(facts):
        shuffled_row_counts.append(count_shuffled_rows(facts))
        return original_append(facts)

    monkeypatch.setattr(warehouse._facts, "append", append_spy)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_aqe_or_broadcast_conf):
        warehouse.load(make_requests_df(spark, rows), "log", 0, **lookups)
        loaded_df = warehouse.read()
        shuffled_row_counts.append(count_shuffled_rows(loaded_df))
    expected = [(row["timestamp"], row["ip"], row["url"]) for row in rows]
    assert collect_sorted_rows(loaded_df, "timestamp", "ip", "path") == expected
    assert all(
        0 < count < len(rows) for count in shuffled_row_counts
    ), shuffled_row_counts


@pytest.fixture
def no_lookups(spark) -> dict:
    return {
        name: table(spark, name, [])
        for name in ("ip_ranges", "site_pages", "agent_rules")
    }


def test_load_scans_requests_once_for_dimensions_and_once_for_facts(
    spark, tmp_path, no_lookups
):
    rows = [make_request(n, f"/{n % 5}", ip=f"host {n % 3}") for n in range(2000)]
    warehouse = RequestWarehouse(spark, str(tmp_path))
    load = partial(
        warehouse.load, make_requests_df(spark, rows), "log", 0, **no_lookups
    )
    assert count_rows_read(spark, load) // len(rows) == 2
    assert warehouse.facts().count() == len(rows)


def test_new_dimension_members_are_written_without_repartitioning(spark, tmp_path):
    def add_attributes(hosts_df):
        return hosts_df.repartition(3).selectExpr("*", "'net' AS provider")

    batch_hosts_df = make_df(
        spark, "ip string, host_key bigint", [(f"host {n}", None) for n in range(30)]
    )
    with IntermediateTables() as intermediates:
        RequestWarehouse(spark, str(tmp_path)).hosts.admit(
            batch_hosts_df, add_attributes, intermediates
        )
    assert [
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path)
    ] == [10, 10, 10]


@pytest.mark.parametrize("whole", [0, 1])
def test_load_with_null_natural_keys_is_rejected(spark, tmp_path, no_lookups, whole):
    rows = [
        make_request(ip=None),
        make_request(url=None),
        make_request(user_agent=None),
        *[make_request()] * whole,
    ]
    warehouse = RequestWarehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match=f"{len(rows)} requests gave {whole} facts"):
        warehouse.load(make_requests_df(spark, rows), "log", 0, **no_lookups)
    assert warehouse.facts().isEmpty() and warehouse.hosts.read().isEmpty()


def test_dimensions_key_identical_values_independently_across_compaction_and_empty_loads(
    spark, tmp_path, no_lookups, monkeypatch
):
    monkeypatch.setattr(AppendTable, "FAN_IN", 2)
    first = make_request(0, "x", ip="x", user_agent="")
    second = make_request(1, "?x", ip="", user_agent="x")
    warehouse = RequestWarehouse(spark, str(tmp_path))
    for batch_id, rows in enumerate(([first], [first, second, second], [])):
        warehouse.load(make_requests_df(spark, rows), "log", batch_id, **no_lookups)
    columns = ("host_key", "ip", "page_key", "path", "agent_key", "user_agent")
    assert collect_sorted_rows(warehouse.read(), *columns) == [
        *[(1, "x", 1, "x", 1, "")] * 2,
        *[(2, "", 2, "", 2, "x")] * 2,
    ]


def test_load_tolerates_metrics_double_counted_by_task_retry(
    spark, tmp_path, no_lookups, monkeypatch
):
    class DoubleCountingObservation(Observation):
        @property
        def get(self) -> dict:
            return {name: 2 * count for name, count in super().get.items()}

    monkeypatch.setattr(
        "footfall.plans.ingest.warehouse.Observation", DoubleCountingObservation
    )
    warehouse = RequestWarehouse(spark, str(tmp_path))
    warehouse.load(make_requests_df(spark, [make_request()]), "log", 0, **no_lookups)
    assert warehouse.facts().count() == 1


def test_retention_drops_temporary_database(spark, awkward_dir):
    databases = spark.catalog.listDatabases()
    assert queries.archive_retention(spark, awkward_dir).count()
    assert spark.catalog.listDatabases() == databases


def test_retention_resumes_after_crash_and_preserves_newer_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_request(-1, ip="192.0.2.1"),
        make_request(0, ip="192.0.2.2"),
        make_request(DAY - 1, ip="host.example"),
        make_request(None, ip="198.51.100.3"),
        make_request(DAY, ip="192.0.2.4"),
    ]
    spark.sql("CREATE DATABASE retained LOCATION {path}", path=str(tmp_path))
    retention.save_by_day(make_requests_df(spark, rows), "retained.requests")
    latest_day_files = list_parquet_files(tmp_path / "requests" / "day=2026-03-03")

    def run_retention() -> None:
        retention.apply_retention(
            spark, "retained.requests", date(2026, 3, 2), date(2026, 3, 3)
        )

    with monkeypatch.context() as patch:
        patch.setattr(retention, "_mask_days", lambda *_: None)
        run_retention()
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        run_retention()

    def delete_partition_and_crash(*_) -> None:
        shutil.rmtree(tmp_path / "requests" / "day=2026-03-02")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            retention._MaskedPartitionStaging, "_swap_in", delete_partition_and_crash
        )
        run_retention()
    run_retention()
    files = set(tmp_path.glob("requests/day=*/*.parquet"))
    run_retention()

    hosts = [
        ip for (ip,) in collect_sorted_rows(spark.table("retained.requests"), "ip")
    ]
    assert hosts == ["-", "192.0.2.0", "192.0.2.4", "198.51.100.0"]
    assert not (tmp_path / "requests" / "day=2026-03-01").exists()
    assert latest_day_files and latest_day_files <= files == set(
        tmp_path.glob("requests/day=*/*.parquet")
    )
    assert not any(
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path) - files
    )
