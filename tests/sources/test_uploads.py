import gzip

import pytest

from footfall.plans.lines.queries import read_logs
from footfall.sources.tables import read_table
from footfall.sources.uploads import read_uploads_as_files, unpack_uploads
from tests.support import (
    timestamp_at,
    read_completed_uploads,
    decode_log_lines,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_upload_lines_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = sorted(
        (upload["upload_id"], text)
        for upload in read_completed_uploads(data_dir)
        for text in decode_log_lines(upload["content"])
    )
    assert expected and collect_sorted_rows(read_logs(spark, data_dir)) == expected
    assert (
        collect_sorted_rows(unpack_uploads(read_table(spark, data_dir, "log_files")))
        == expected
    )


def test_compression_is_detected_from_content_not_file_name(spark, tmp_path):
    uploads_df = table(
        spark,
        "log_files",
        [
            (1, "a/../../outside.log", timestamp_at(0), gzip.compress(b"packed")),
            (2, "plain.log.gz", timestamp_at(0), b"plain\xff"),
            (3, "plain.log.gz", timestamp_at(0), b"\r\n\r"),
            (4, "only a mark", timestamp_at(0), "\ufeff".encode()),
            (5, "packed and empty", timestamp_at(0), gzip.compress(b"")),
        ],
    )
    expected = [(1, "packed"), (2, "plain\ufffd"), (3, ""), (3, "")]
    assert collect_sorted_rows(unpack_uploads(uploads_df)) == expected
    assert (
        collect_sorted_rows(read_uploads_as_files(uploads_df, f"file:{tmp_path}"))
        == expected
    )
    file_names = sorted(file.name for file in tmp_path.iterdir())
    assert file_names == ["1.log.gz", "2.log", "3.log", "4.log", "5.log.gz"]


def test_large_upload_preserves_lines_across_chunk_boundaries(spark):
    lines = ["é" * 3_000_000, "", *(f"line {number} " * 20 for number in range(20_000))]
    upload = (
        1,
        "large.log.gz",
        timestamp_at(0),
        gzip.compress("\r\n".join(lines).encode()),
    )
    unpacked_df = unpack_uploads(table(spark, "log_files", [upload]))
    assert [row.raw_log for row in unpacked_df.collect()] == lines
