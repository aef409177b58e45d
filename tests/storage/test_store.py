from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.storage.store import AppendTable, KeyedTable, PartitionedTable, Store
from tests.support import (
    SimulatedCrash,
    list_parquet_files,
    make_df,
    collect_sorted_rows,
    stopping_before_commit,
)

SCHEMA = "key int, value string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def test_skips_committed_batch_and_rejects_out_of_order_batch(spark, store):
    calls = []
    store.run_batch(0, lambda: calls.append("first"), mark="noted")
    reopened = Store(spark, store.folder)
    reopened.run_batch(0, lambda: calls.append("again"))
    with pytest.raises(ValueError, match="before batch 1"):
        reopened.run_batch(2, lambda: calls.append("too early"))
    assert (calls, reopened.last_notes()) == (["first"], {"mark": "noted"})


def test_reader_sees_batches_committed_after_opening(spark, store):
    reader = Store(spark, store.folder)
    for batch_id in range(21):
        assert Store(spark, store.folder).finished_batches() == batch_id
        store.run_batch(batch_id, lambda: None)
    assert reader.finished_batches() == 21


def test_uncommitted_writes_are_never_visible(spark, store):
    append_table = AppendTable(store, "appended", SCHEMA, partition_by=["key"])
    keyed_table = KeyedTable(store, "keyed", SCHEMA, key=["key"])

    def write_batch(batch_id: int, *rows: tuple) -> None:
        changes_df = make_df(spark, SCHEMA, rows)
        store.run_batch(
            batch_id,
            lambda: (append_table.append(changes_df), keyed_table.upsert(changes_df)),
        )

    write_batch(0, (1, "old"), (None, "no key"))
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        write_batch(1, (1, "lost"), (2, "lost"))
    assert (
        collect_sorted_rows(append_table.read())
        == collect_sorted_rows(keyed_table.read())
        == [(None, "no key"), (1, "old")]
    )

    write_batch(1, (1, "new"))
    assert collect_sorted_rows(append_table.read()) == [
        (None, "no key"),
        (1, "new"),
        (1, "old"),
    ]
    assert collect_sorted_rows(keyed_table.read()) == [(None, "no key"), (1, "new")]


def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FAN_IN", 2)
    table = KeyedTable(store, "table", SCHEMA, key=["key"])
    rng, expected = Random(0), {}

    def upsert_random_changes() -> None:
        changes = {
            key: rng.choice((None, "a", "b")) for key in rng.sample(range(20), 5)
        }
        table.upsert(
            make_df(spark, SCHEMA, changes.items()), delete_if=F.col("value").isNull()
        )
        expected.update(changes)

    for batch_id in range(14):
        files_before = list_parquet_files(table.path)
        store.run_batch(batch_id, upsert_random_changes)
        assert collect_sorted_rows(table.read()) == sorted(
            row for row in expected.items() if row[1]
        )
        assert files_before <= list_parquet_files(table.path)

    folders_read = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {Path(folder).name for folder in store.superseded_folders()}
    assert folders_read == {"batch=7", "batch=11", "batch=13"}
    assert superseded == {f"batch={batch_id}" for batch_id in range(14)} - folders_read


def test_partitioned_table_overwrites_only_staged_partitions(spark, store):
    table = PartitionedTable(store, "table", SCHEMA, partition_by="key")
    store.run_batch(
        0, lambda: table.stage(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "c")]))
    )
    table.publish()
    files_before = list_parquet_files(f"{table.path}/key=1")

    store.run_batch(1, lambda: table.stage(make_df(spark, SCHEMA, [(2, "d")])))
    # Simulate a restart after the batch is committed but before it is published.
    reopened = PartitionedTable(
        Store(spark, store.folder), "table", SCHEMA, partition_by="key"
    )
    reopened.publish()
    assert collect_sorted_rows(reopened.read()) == [(1, "a"), (2, "d")]
    assert list_parquet_files(f"{table.path}/key=1") == files_before


def test_append_table_compaction_preserves_rows_and_index(spark, store, monkeypatch):
    monkeypatch.setattr(AppendTable, "FAN_IN", 3)
    table = AppendTable(store, "table", SCHEMA, partition_by=["value"], index=["key"])
    rows = [(batch_id, "ab"[batch_id % 2]) for batch_id in range(10)]
    for batch_id, row in enumerate(rows):
        store.run_batch(batch_id, partial(table.append, make_df(spark, SCHEMA, [row])))
    assert collect_sorted_rows(table.read()) == rows and collect_sorted_rows(
        table.read_index()
    ) == list(zip(range(10)))
    folders_read = {Path(file).parents[2].name for file in table.read().inputFiles()}
    assert folders_read == {"batch=8", "batch=9"}


def test_hundred_batches_compact_to_nine_folders(store):
    table = AppendTable(store, "table", SCHEMA)
    for batch_id in range(100):
        store.run_batch(batch_id, lambda: None)
    assert len(table.superseded_folders()) == 100 - 9
