import pytest
from pyspark.sql import functions as F

from footfall.operators import skew
from footfall.session import settings
from tests.support import make_df, get_physical_plan, collect_sorted_rows

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, how):
    keys = [
        *[0] * 50,
        *[1] * 20,
        *[None] * 10,
        *range(2, 12),
        *range(2, 12),
        *range(2, 20),
    ]
    df = make_df(spark, "key int, n int", ((key, n // 2) for n, key in enumerate(keys)))
    lookup_df = make_df(
        spark, "key bigint, value string", zip([0, 0, 2, 11, 19, 99, None], "abcdefg")
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(skew.salted_join(df, lookup_df, ["key"], how)) == expected
    )


@pytest.mark.parametrize("room", [0, 100, 250, 10_000])
def test_partial_broadcast_join_matches_regular_join(spark, monkeypatch, room):
    keys = [*[0] * 50, *[1] * 20, *[None] * 10, *range(2, 12), *range(2, 20)]
    df = make_df(spark, "key int, n int", ((key, n // 2) for n, key in enumerate(keys)))
    lookup_rows = [
        (0, "a"),
        (0, "b" * 60),
        (None, "c"),
        *((key, None) for key in range(2, 40)),
    ]
    lookup_df = make_df(spark, "key bigint, value string", lookup_rows)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", room)
    joined_df = skew.partial_broadcast_join(df, lookup_df, ["key"], keys_in=df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )


def test_salted_join_spreads_hot_key_across_all_partitions(spark):
    df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew.salted_join(df, spark.range(90_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 1.2 * 90_000 / 8


def test_salt_buckets_scale_with_key_frequency_and_join_preserves_all_rows(spark):
    sizes_df = make_df(
        spark, "key int", [(size,) for size in (1023, 1024, 4095, 4096, 1_100_000)]
    )
    df = sizes_df.withColumn("n", F.explode(F.sequence(F.lit(1), "key")))
    hot_keys = skew.HotKeys.of(df, ["key"])
    num_keys_by_bucket_count = {
        bucket_count: len(hashes)
        for bucket_count, hashes in hot_keys.hashes_by_lanes.items()
    }
    assert num_keys_by_bucket_count == {16: 2, 64: 1, skew.MOST_LANES: 1}
    assert collect_sorted_rows(
        hot_keys.join(df, sizes_df).groupBy("key").count()
    ) == collect_sorted_rows(sizes_df, "key", "key")


@pytest.mark.usefixtures("as_if_large")
def test_repeated_joins_shuffle_input_once(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 7)
    lookup_df = spark.range(50).selectExpr("id + 1 AS key")
    with skew.HotKeys.of(df, ["key"]).joining(df) as join_rows:
        assert join_rows(lookup_df, "semi").count() == 85
        plan_above_cache = get_physical_plan(join_rows(lookup_df, "inner")).partition(
            "InMemoryTableScan"
        )[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    def is_broadcast(length: int) -> bool:
        lookup_df = make_df(spark, "id bigint, text string", [(1, "x" * length)])
        return "BroadcastExchange" in get_physical_plan(
            skew.join_lookup(spark.range(9), lookup_df, ["id"])
        )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert is_broadcast(900) and not is_broadcast(1100)
