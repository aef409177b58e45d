import pytest

from footfall.catalog import discover_queries
from footfall.cli import main
from footfall.plans.ingest.file_reload import UploadedRequests
from footfall.plans.ingest.loading import IncrementalLoader
from footfall.plans.ingest.retention import save_by_day
from footfall.plans.ingest.rollups import HostProfiles
from footfall.plans.ingest.warehouse import RequestWarehouse
from footfall.plans.lines.recovery import RecoveredLines
from tests.support import (
    assert_matches_reference_sql,
    line,
    make_request,
    make_requests_df,
    collect_sorted_rows,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_analyze_reports_on_generated_log(spark, tmp_path):
    run(
        "generate",
        "-n",
        300,
        "-o",
        tmp_path / "log",
        "--start",
        "2026-05-01T14:00+02:00",
    )
    run("analyze", tmp_path / "log", "-o", tmp_path / "reports")
    reports = collect_sorted_rows(spark.read.parquet(str(tmp_path / "reports")))
    assert ("total_requests", "", 300) in reports and (
        "requests_by_hour",
        "12",
        300,
    ) in reports


def test_parsed_requests_can_be_exported_and_rolled_up(spark, tmp_path, capsys):
    log_path = tmp_path / "access.log"
    requests_path = tmp_path / "requests"
    quarantine_path = tmp_path / "rejected"
    log_path.write_text(f"{line(0)}\nnot a log line\n{line(1)}\n")
    run("parse", log_path, "-o", requests_path, "--quarantine", quarantine_path)
    assert capsys.readouterr().out == "2 requests, 1 rejected lines\n"
    quarantined = collect_sorted_rows(spark.read.parquet(str(quarantine_path)))
    assert quarantined == [("access.log", "not a log line", "malformed")]

    run("export", requests_path, "-o", tmp_path / "exported")
    assert read_output_lines(tmp_path / "exported") == [line(0), line(1)]

    run(
        "roll-up",
        "host-profiles",
        requests_path,
        "--folder",
        tmp_path / "profiles",
        "--batch",
        0,
    )
    profiles_df = HostProfiles(spark, str(tmp_path / "profiles")).read()
    assert collect_sorted_rows(profiles_df, "ip", "requests") == [("192.0.2.1", 2)]


def test_access_log_can_be_loaded_and_merged(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/access_log.parquet"
    run("load", log_path, "--folder", tmp_path / "loaded", "--until", "2030-01-01")
    loaded_df = IncrementalLoader(spark, str(tmp_path / "loaded")).requests()
    rows = assert_matches_reference_sql(
        loaded_df, "incremental_log_ingest", awkward_dir
    )
    run("merge", log_path, "-o", tmp_path / "merged")
    assert len(read_output_lines(tmp_path / "merged")) == len(rows)


def test_uploads_can_be_reloaded(spark, awkward_dir, tmp_path):
    run("reload", f"{awkward_dir}/log_files.parquet", "--folder", tmp_path)
    uploads = UploadedRequests(spark, str(tmp_path))
    assert (
        uploads.requests().count()
        == sum(n for (n,) in collect_sorted_rows(uploads.files(), "requests"))
        > 0
    )


def test_retention_is_applied_to_named_table(spark):
    save_by_day(
        make_requests_df(spark, [make_request(-1), make_request(0)]), "kept_requests"
    )
    run(
        "retain",
        "kept_requests",
        "--keep-from",
        "2026-03-02",
        "--unmasked-from",
        "2026-03-09",
    )
    assert collect_sorted_rows(spark.table("kept_requests"), "ip") == [("192.0.2.0",)]


def test_watch_processes_only_new_files_on_restart(tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_count in (1, 2):
        (inbox / f"{file_count}.log").write_text(line())
        run(
            "watch",
            "host-counts",
            "--text",
            "--inbox",
            inbox,
            "--folder",
            tmp_path / "job",
        )
        assert f"|192.0.2.1|{file_count} " in capsys.readouterr().out


def test_watch_rejects_text_input_when_job_requires_delivery_metadata(tmp_path):
    with pytest.raises(SystemExit, match="--text works with"):
        run("watch", "ingest", "--text", "--inbox", tmp_path, "--folder", tmp_path)


def test_every_query_is_listed_and_can_be_run_by_name(awkward_dir, capsys):
    run("list")
    listed_queries = [
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(discover_queries())
    assert all(description.endswith(".") for _, description in listed_queries)
    run("query", "top_hosts", "--data", awkward_dir)
    assert "192.0.2.10" in capsys.readouterr().out


def test_generate_analyze_and_localize_respect_time_zone(tmp_path, capsys):
    run("generate", "-n", 5, "-o", tmp_path / "log", "--zone", "Asia/Kolkata")
    assert all(
        ":05:30:0" in text and "+0530]" in text
        for text in read_output_lines(tmp_path / "log")
    )
    run("analyze", tmp_path / "log", "--zone", "Asia/Tokyo")
    assert "requests_by_hour 5 9 top_" in " ".join(capsys.readouterr().out.split())
    run(
        "localize", tmp_path / "log", "-o", tmp_path / "local", "--zone", "America/Lima"
    )
    assert len(read_output_lines(tmp_path / "local" / "local_day=2025-12-31")) == 5


def test_lines_can_be_recovered_and_pseudonymized(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/access_log.parquet"
    secret_path = tmp_path / "secret"
    run("recover", log_path, "--folder", tmp_path / "recovered", "--batch", 0)
    assert RecoveredLines(spark, f"{tmp_path}/recovered").requests().count()
    secret_path.write_text("made up for the test")
    run(
        "pseudonymize",
        log_path,
        "-o",
        tmp_path / "export",
        "--secret-file",
        secret_path,
    )
    assert "pseudonym" in spark.read.parquet(f"{tmp_path}/export").columns


def test_requests_can_be_loaded_into_warehouse(spark, awkward_dir, tmp_path):
    requests_path = f"{awkward_dir}/request_archive.parquet"
    job_args = ("--folder", tmp_path, "--batch", 0)
    run(
        "warehouse",
        requests_path,
        "--source",
        "archive",
        "--data",
        awkward_dir,
        *job_args,
    )
    facts_df = RequestWarehouse(spark, str(tmp_path)).facts()
    assert facts_df.count() == spark.read.parquet(requests_path).count()
