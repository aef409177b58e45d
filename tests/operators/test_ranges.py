from footfall.operators.ranges import merge_into_ranges, build_range_filter
from tests.support import make_df, collect_sorted_rows, count_rows_read


def test_merged_ranges_exclude_largest_gaps():
    assert merge_into_ranges([(50, 51), (0, 1), (3, 4), (9, 9)], most=2) == (
        (0, 9),
        (50, 51),
    )
    assert merge_into_ranges([], most=2) == ()


def test_range_filter_excludes_rows_between_outlier_ids(spark):
    ids = [-(2**63), 7, 40_000, *range(99_000, 100_000), 2**63 - 1]
    range_filter = build_range_filter(make_df(spark, "id bigint", zip(ids)), "id")
    assert collect_sorted_rows(spark.range(200_000).filter(range_filter)) == list(
        zip(ids[1:-1])
    )
    assert spark.range(9).filter(build_range_filter(spark.range(0), "id")).isEmpty()


def test_range_filter_scans_once_and_covers_duplicate_and_extreme_ids(spark, tmp_path):
    ids = [-(2**63), -1025, -1, 0, 0, 1023, 1024, 2**62 + 1, 2**63 - 1]
    make_df(spark, "id bigint", zip([None, *ids])).write.parquet(f"{tmp_path}/ids")
    df = spark.read.parquet(f"{tmp_path}/ids")
    assert collect_sorted_rows(df.filter(build_range_filter(df, "id", most=3))) == list(
        zip(ids)
    )
    assert df.filter(build_range_filter(df.filter("id IS NULL"), "id")).isEmpty()
    assert count_rows_read(spark, lambda: build_range_filter(df, "id")) == df.count()
