"""Test range and substring lookups against a brute-force comparison of all pairs."""

from random import Random

from pyspark.sql import functions as F

from footfall.operators.lookups import join_contained_tokens, with_narrowest_range
from tests.support import make_df, collect_sorted_rows


def test_range_lookup_returns_narrowest_matching_range(spark):
    rng, ranges = Random(0), []
    for range_id in range(150):
        start = rng.choice((rng.randrange(-50, 3000), rng.randrange(12) * 256))
        width = rng.choice((-1, 0, 1, 15, 16, 255, 256, 700))
        ranges.append((range_id, start, start + width, f"range {range_id}"))
    ranges += [(150, 4000, 2**63 - 1, "to the end"), (151, None, 4095, "no start")]

    def find_narrowest_value(number: int) -> str | None:
        matching_ranges = (
            (end - start, key, value)
            for key, start, end, value in ranges
            if start is not None and start <= number <= end
        )
        return min(matching_ranges, default=(None,))[-1]

    result_df = with_narrowest_range(
        make_df(spark, "number bigint", zip([None, *range(4096)])),
        F.col("number"),
        make_df(spark, "id int, first bigint, last bigint, value string", ranges),
        bits=12,
        into="value",
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        *((n, find_narrowest_value(n)) for n in range(4096)),
    ]


def test_substring_join_returns_each_matching_pair_once(spark):
    rng = Random(0)

    def generate_strings(count: int, max_length: int) -> set[str]:
        lengths = (rng.randint(0, max_length) for _ in range(count))
        return {
            "".join(rng.choices("aab.\n\U0001f600", k=length)) for length in lengths
        }

    texts = generate_strings(200, 30)
    tokens = generate_strings(150, 7)
    joined_df = join_contained_tokens(
        make_df(spark, "text string", zip(texts)),
        "text",
        make_df(spark, "token string", zip(tokens)),
        "token",
    )
    assert "" in texts and "" in tokens
    assert collect_sorted_rows(joined_df) == sorted(
        (text, token) for text in texts for token in tokens if token in text
    )
