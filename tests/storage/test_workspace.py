from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from footfall.storage import workspace
from footfall.storage.files import Location
from tests.support import collect_sorted_rows


def test_results_are_materialized_in_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_CONFIG_KEY)
    materialized_df, total = workspace.materialize_with_metric(
        spark.range(4), "ids", F.sum("id")
    )
    assert (collect_sorted_rows(materialized_df), total) == (
        [(0,), (1,), (2,), (3,)],
        6,
    )
    assert all(
        file.startswith(f"file://{shared_folder}/")
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_cleanup_preserves_other_folders(spark):
    work_folder = workspace.create_work_folder(spark, "test")
    with workspace.scratch_folder(spark, "test") as scratch:
        Location(spark, f"{scratch}/file").create_with_text("text")
    assert (
        Location(spark, work_folder).exists() and not Location(spark, scratch).exists()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONFIG_KEY):
        workspace.get_shared_folder(session)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    ids_df = spark.range(3)
    with pytest.raises(KeyError), workspace.cached(ids_df):
        assert ids_df.is_cached
        raise KeyError
    assert not ids_df.is_cached


def test_intermediate_tables_are_deleted_eagerly_unless_retained(spark):
    def exists(df) -> bool:
        return Location(spark, df.inputFiles()[0]).exists()

    with workspace.IntermediateTables() as intermediates:
        other_df = intermediates.store(spark.range(1), "other")
        first_df, _ = intermediates.advance(spark.range(3), "ids")
        second_df, row_count = intermediates.advance(first_df.filter("id > 0"), "ids")
        assert (row_count, exists(first_df), exists(other_df)) == (2, False, True)
        intermediates.keep(second_df)
    assert not exists(other_df) and collect_sorted_rows(second_df) == [(1,), (2,)]
