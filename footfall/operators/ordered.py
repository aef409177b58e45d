"""Running totals and lead/lag over ordered data too large for one task.

A window function sorts each group in a single task. These operators split the sort order into
blocks, process the blocks in parallel and reconcile the boundaries using a few rows per block. The
block column must be non-decreasing in sort order within each group. A time bucket works, and
`with_range_block` creates a block column for any sort order. The sort order must have no ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.storage.workspace import checkpoint, materialize

Order = Sequence[Column | str]


def with_range_block(rows: DataFrame, order: Order, block: str) -> DataFrame:
    """Range-partition by `order` and add the partition id as the column `block`.

    Blocks are roughly equal in size regardless of skew. The bounds are sampled and differ between
    executions, so materialize the result before using it in two branches of a plan.
    """
    return rows.repartitionByRange(*order).withColumn(block, F.spark_partition_id())


def with_running_totals(
    rows: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (`<name>`) and a group total (`<name>_end`) for each of `amounts`."""
    partitioned = materialize(
        with_range_block(rows, [*group, *order], "_block"), "blocks"
    )
    # Wrap the group columns in a struct to make the join null-safe.
    keys = ["_group"] if group else []
    partitioned = partitioned.withColumns({key: F.struct(*group) for key in keys})
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        name: F.col(f"{name}_before") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(
            block_offsets(partitioned, "_block", amounts, keys), [*keys, "_block"]
        )
        .withColumns(running_totals)
        .drop("_block", *keys, *(f"{name}_before" for name in amounts))
    )


def block_offsets(
    rows: DataFrame,
    block: str,
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Per block, sum each amount over preceding (`<name>_before`) and all (`<name>_end`) blocks."""
    group_window = Window.partitionBy(*group)
    preceding = group_window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    subtotals = rows.groupBy(*group, block).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return subtotals.select(
        *group,
        block,
        *(
            F.zeroifnull(F.sum(name).over(preceding)).alias(f"{name}_before")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_end") for name in amounts),
    )


def sort_and_number(rows: DataFrame, order: Order) -> tuple[DataFrame, DataFrame]:
    """Sort once, and return the sorted rows and the same rows with a one-based `position`.

    The partitions of the first result are ordered, so writing it produces globally sorted files.
    """
    # These ids are consecutive within a partition, starting at the partition id times 2^33.
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    with_block = sorted_df.withColumn("_block", F.shiftright("_id", 33))
    # Small enough to broadcast: one row per sorted partition.
    offsets = F.broadcast(block_offsets(with_block, "_block", {"rows": F.lit(1)}))
    position = F.col("rows_before") + F.col("_id") % (1 << 33) + 1
    numbered = with_block.join(offsets, "_block").select(
        position.alias("position"), *rows.columns
    )
    return sorted_df.drop("_id"), numbered


def with_neighbours(
    rows: DataFrame,
    group: Sequence[str],
    block: str,
    order: Order,
    neighbours: Mapping[str, tuple[str, int]],
    keep: Column | None = None,
) -> DataFrame:
    """Add `lead` and `lag` values within each group.

    `neighbours` maps each new column to a source column and a row offset, negative for a lag. Most
    offsets resolve within the row's own block. The rest are resolved in a second pass, which
    shuffles only the boundary rows (the first and last few) of each block.

    `keep` filters the result and may reference the new columns. It prunes each block before the
    second pass, and the remaining rows are shuffled with the boundary rows instead of materialized.
    """
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    block_window = Window.partitionBy(*group, block)
    ordered_window = block_window.orderBy(*order)
    row_number = F.col("_place")
    block_size = F.col("_size")
    first_pass = rows.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "_size": F.count("*").over(block_window),
            **{
                name: F.lead(*spec).over(ordered_window)
                for name, spec in neighbours.items()
            },
        }
    )

    def resolve_boundaries(df: DataFrame, *extra_keys: Column) -> DataFrame:
        group_window = Window.partitionBy(*group, *extra_keys).orderBy(*order)
        values = {
            name: F.when(
                (row_number + offset).between(1, block_size), F.col(name)
            ).otherwise(F.lead(column, offset).over(group_window))
            for name, (column, offset) in neighbours.items()
        }
        return df.withColumns(values)

    is_inner = (row_number > max_offset) & (row_number <= block_size - max_offset)
    if keep is None:
        stored = materialize(first_pass, "neighbours")
        result = stored.filter(is_inner).unionByName(
            resolve_boundaries(stored.filter(~is_inner))
        )
    else:
        # Keep inner rows partitioned by block, so only a hot group's boundary rows go to one task.
        inner_block = F.when(is_inner, F.col(block))
        result = resolve_boundaries(
            first_pass.filter(~is_inner | keep), inner_block
        ).filter(keep)
    return result.drop("_place", "_size")
