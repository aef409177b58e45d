import gzip

import pytest

from footfall.sources.text import read_logs, write_logs
from tests.support import collect_sorted_rows, make_raw_log_df, read_output_lines


def test_plain_and_compressed_files_are_read_together(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(
        "\ufeffone\r\ntwo\r\rthree\u2028still three".encode()
    )
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"four\nnot UTF-8: \xff\n"))
    (tmp_path / "empty.log").touch()
    (tmp_path / "_draft.log").write_text("unfinished")
    assert collect_sorted_rows(read_logs(spark, str(tmp_path), file_name="file")) == [
        ("a.log", ""),
        ("a.log", "one"),
        ("a.log", "three\u2028still three"),
        ("a.log", "two"),
        ("b.log.gz", "four"),
        ("b.log.gz", "not UTF-8: \ufffd"),
    ]


def test_write_logs_creates_parent_dirs_and_overwrites_previous_output(spark, tmp_path):
    output_dir = tmp_path / "not" / "there"
    write_logs(
        make_raw_log_df(spark, ["old"] * 20), str(output_dir), compression="gzip"
    )
    write_logs(make_raw_log_df(spark, ["né", " new "]), str(output_dir))
    assert read_output_lines(output_dir) == ["né", " new "]


@pytest.mark.parametrize("folder_name", ["plain", "with [brackets] and {braces}"])
@pytest.mark.parametrize("file_name", ["notes.txt", ".hidden", "part-00000.txt/inside"])
def test_write_logs_refuses_to_overwrite_unrelated_files(
    spark, tmp_path, folder_name, file_name
):
    existing_file = tmp_path / folder_name / file_name
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("precious")
    for target in (tmp_path / folder_name, existing_file):
        with pytest.raises(FileExistsError):
            write_logs(make_raw_log_df(spark, ["line"]), str(target))
    assert existing_file.read_text() == "precious"
