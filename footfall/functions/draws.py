"""Deterministic pseudorandom column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 1 << 40


class Draws:
    """Generates random values that depend only on a seed, a row key and a draw name.

    `rand(seed)` depends on partitioning, so its values vary with cluster size and can change when
    a task is retried. Hashing avoids both problems. Draws with different names are independent;
    reusing a name returns the same value.
    """

    def __init__(self, key: str, seed: int):
        self._key = F.col(key)
        self._seed = seed

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return self._below(name, high - low + 1) + low

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self._below(name, _UNIFORM_RESOLUTION) < int(
            probability * _UNIFORM_RESOLUTION
        )

    def one_of(self, name: str, values: Sequence[str]) -> Column:
        """Sample uniformly from `values`, which must not contain newlines."""
        choices = F.split(F.lit("\n".join(values)), "\n")
        return F.get(choices, self._below(name, len(values)).cast("int"))

    def weighted(
        self, name: str, weights: Mapping[str, int] | Mapping[int, int]
    ) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        repeated_values = (
            F.array_repeat(F.lit(value), weight) for value, weight in weights.items()
        )
        return F.get(
            F.concat(*repeated_values),
            self._below(name, sum(weights.values())).cast("int"),
        )

    def _below(self, name: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{self._seed}:{name}"), self._key), upper_bound)
