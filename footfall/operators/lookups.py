"""Range and substring lookups implemented as equi-joins.

With `BETWEEN` or `contains` as the join condition, Spark would fall back to a nested loop join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import join_lookup

_LEVEL_BITS = 4
_TOKEN_PREFIX_LENGTH = 4


def with_narrowest_range(
    df: DataFrame, lookup_key: Column, ranges: DataFrame, bits: int, into: str
) -> DataFrame:
    """Add the column `into` with the `value` of the narrowest range containing the key, or null.

    The rows of `df` must be distinct, and `lookup_key` must be null or an unsigned integer of
    `bits` bits. `ranges` has the columns `first`, `last` (both inclusive), `value` and `id`. Ties
    go to the lowest `id`.

    Like prefixes in a routing table, ranges are split into aligned cells of size 1, 16, 256...,
    and each cell keeps only its narrowest range. A key falls into one cell of each size, so it
    joins to only a few candidates regardless of how deeply the ranges are nested.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.lit(bits), F.lit(_LEVEL_BITS)))
    cells = _best_range_per_cell(ranges, bits, shifts)
    probes = (
        df.withColumn("_number", lookup_key)
        .withColumn("_shift", shifts)
        .withColumn("_cell", F.expr("shiftright(_number, _shift)"))
    )
    return (
        join_lookup(probes, cells, ["_shift", "_cell"], "left")
        .groupBy(*df.columns)
        .agg(F.min("_range")["value"].alias(into))
    )


def _best_range_per_cell(ranges: DataFrame, bits: int, shifts: Column) -> DataFrame:
    intervals = ranges.selectExpr(
        "struct(CAST(last AS decimal(20)) - first AS width, id, value) AS _range",
        "if(first < 0, 0, first) AS start",
        f"if(last >= {1 << bits}, {1 << bits}, last + 1) AS stop",
    ).filter("start < stop")

    # Cells in [low, high) are fully contained in the range. Those in [inner_low, inner_high) form
    # complete cells of the next size and are handled at that level.
    round_up = (1 << _LEVEL_BITS) - 1
    align_mask = -(1 << _LEVEL_BITS)
    levels = (
        intervals.withColumn("_shift", shifts)
        .withColumn("low", F.expr("shiftright(start - 1, _shift) + 1"))
        .withColumn("high", F.expr("shiftright(stop, _shift)"))
        .filter("low < high")
        .withColumn(
            "inner_low", F.expr(f"least((low + {round_up}) & {align_mask}, high)")
        )
        .withColumn("inner_high", F.expr(f"greatest(high & {align_mask}, inner_low)"))
    )
    boundary_intervals = levels.selectExpr(
        "_range",
        "_shift",
        "stack(2, low, inner_low, inner_high, high) AS (start, stop)",
    ).filter("start < stop")
    return (
        boundary_intervals.withColumn(
            "_cell", F.expr("explode(sequence(start, stop - 1))")
        )
        .groupBy("_shift", "_cell")
        .agg(F.min("_range").alias("_range"))
    )


def join_contained_tokens(
    df: DataFrame, text_col: str, tokens: DataFrame, token_col: str
) -> DataFrame:
    """Join each row of `df` to the rows of `tokens` whose token is a substring of its text.

    Tokens are indexed by prefix. Each text is joined on its distinct character n-grams of the same
    length, and only the resulting candidates are checked for a full substring match.
    """
    indexed = tokens.withColumn(
        "_anchor", F.substring(token_col, 1, _TOKEN_PREFIX_LENGTH)
    )
    # Collects at most _TOKEN_PREFIX_LENGTH + 1 values: short tokens have shorter prefixes.
    lengths = indexed.agg(F.collect_set(F.length("_anchor"))).first()[0] or [
        _TOKEN_PREFIX_LENGTH
    ]
    ngrams = (
        F.regexp_extract_all(text_col, F.lit(rf"(?s)(?=(.{{{n}}})).?"), 1)
        for n in lengths
    )
    probes = df.withColumn("_anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
    return (
        join_lookup(probes, indexed, ["_anchor"])
        .filter(F.contains(text_col, token_col))
        .drop("_anchor")
    )
