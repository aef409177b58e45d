"""Tests that query results do not depend on executor-local state."""

import pytest
from pyspark.sql import SparkSession

from footfall.catalog import discover_queries
from footfall.storage import workspace
from tests.support import assert_matches_reference_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["merge_server_logs", "host_bandwidth_ranking", "click_depth"]
)
def test_results_are_unchanged_by_executor_loss_at_every_step(
    spark, awkward_dir, monkeypatch, name
):
    original_scratch_folder = workspace.scratch_folder

    def scratch_folder_with_executor_loss(session: SparkSession, purpose: str) -> str:
        simulate_executor_loss(spark)
        return original_scratch_folder(session, purpose)

    monkeypatch.setattr(workspace, "scratch_folder", scratch_folder_with_executor_loss)
    result_df = discover_queries()[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_reference_sql(result_df, name, awkward_dir)
