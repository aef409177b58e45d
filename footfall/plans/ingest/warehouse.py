"""Star schema for requests: a fact table partitioned by day, and host, page and agent dimensions."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_day
from footfall.functions.urls import url_path
from footfall.operators.ordered import with_running_totals
from footfall.operators.skew import partial_broadcast_join
from footfall.plans.traffic.agents import with_agent_family
from footfall.plans.traffic.audience import with_provider
from footfall.storage.store import AppendTable, Store
from footfall.storage.workspace import IntermediateTables, scratch_folder

_FACT_COLUMNS = ("source", "timestamp", "method", "status", "size")


class Dimension:
    """Dimension table mapping each natural key (`text`) to an immutable surrogate key (`key`).

    Surrogate keys are sequential from 1 and never reused. Hashes would avoid the lookup, but could
    collide.
    """

    def __init__(self, store: Store, name: str, text: str, attribute_schema: str):
        self.key, self.text = f"{name}_key", text
        schema = f"{self.key} bigint, {text} string, {attribute_schema}"
        self._table = AppendTable(store, f"{name}s", schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def keys(self) -> DataFrame:
        """Return each member's `text` and `key`, with the source column name as `field`."""
        members = self.read().withColumnsRenamed({self.text: "text", self.key: "key"})
        return members.select(F.lit(self.text).alias("field"), "text", "key")

    def part_of(self, usage: DataFrame) -> DataFrame:
        """Filter a table in the `keys` layout to this dimension and restore its column names."""
        filtered = usage.filter(F.col("field") == self.text).drop("field")
        return filtered.withColumnsRenamed({"text": self.text, "key": self.key})

    def admit(
        self,
        usage: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
        steps: IntermediateTables,
    ) -> DataFrame:
        """Insert the members of `usage` that have no surrogate key, as part of the current batch.

        `usage` must have one row per natural key. Returns all of them with their surrogate keys.
        """
        key = F.col(self.key)
        existing = self.read().select(self.key, self.text)
        max_key = existing.count()
        new_members = usage.filter(key.isNull()).select(self.text)
        numbered = with_running_totals(new_members, [self.text], {"number": F.lit(1)})
        keyed = numbered.select((F.col("number") + max_key).alias(self.key), self.text)
        written = self._table.append(enrich(steps.store(keyed, "keys")), balanced=True)
        # Existing members may have been compacted into the same folder.
        inserted = written.filter(key > max_key).select(*existing.columns)

        if (
            not existing.unionByName(inserted)
            .groupBy(self.key)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError(f"Some {self.key} has more than one row")
        return (
            usage.filter(key.isNotNull())
            .select(*existing.columns)
            .unionByName(inserted)
        )


class RequestWarehouse:
    """A request fact table partitioned by UTC day and its three dimensions, stored in `folder`.

    Dimension attributes are set on insert and never updated. The caller numbers batches from 0.
    Loads are idempotent: replaying a batch does not duplicate it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        self.hosts = Dimension(self.store, "host", "ip", "provider string")
        self.pages = Dimension(self.store, "page", "path", "site_section string")
        self.agents = Dimension(
            self.store, "agent", "user_agent", "family string, is_bot boolean"
        )
        schema = (
            "day date, load bigint, source string, timestamp timestamp, method string, status int, "
            "size bigint, host_key bigint, page_key bigint, agent_key bigint"
        )
        self._facts = AppendTable(self.store, "facts", schema, partition_by=["day"])

    def load(
        self,
        requests: DataFrame,
        source: str,
        batch: int,
        *,
        ip_ranges: DataFrame,
        site_pages: DataFrame,
        agent_rules: DataFrame,
    ) -> None:
        """Append the requests to the fact table and insert any new dimension members.

        The batch commits only if every request yields a fact matching exactly one row per dimension.
        """
        sections = site_pages.groupBy("path").agg(
            F.min("site_section").alias("site_section")
        )
        # Replace the longest strings with surrogate keys first to keep them out of later shuffles.
        enrichers = {
            self.agents: partial(with_agent_family, rules=agent_rules),
            self.pages: lambda pages: pages.join(sections, "path", "left"),
            self.hosts: partial(with_provider, ip_ranges=ip_ranges),
        }
        prepared = requests.withColumns({"source": F.lit(source), "path": url_path()})

        def write_batch() -> None:
            with IntermediateTables() as steps, scratch_folder(
                self.store.spark, "usage"
            ) as scratch:
                staged = prepared.select(*_FACT_COLUMNS, "ip", "path", "user_agent")
                staged, expected_count = steps.store_and_measure(
                    staged, "requests", F.count("*")
                )
                usage = self._store_usage(staged, f"{scratch}/rows")
                facts = staged.withColumn("day", utc_day("timestamp"))
                for dimension, enrich in enrichers.items():
                    dimension_usage = dimension.part_of(usage)
                    members = dimension.admit(dimension_usage, enrich, steps)
                    facts = partial_broadcast_join(
                        facts,
                        members,
                        [dimension.text],
                        keys_in=dimension_usage,
                        counted="count",
                    ).drop(dimension.text)
                self._add_facts(facts, batch, expected_count)

        self.store.run_batch(batch, write_batch)

    def facts(self) -> DataFrame:
        """Return the fact table, with surrogate keys and the batch number as `load`."""
        return self._facts.read()

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions."""
        facts = self.facts()
        joined, columns = facts, list(_FACT_COLUMNS)
        for dimension in (self.hosts, self.pages, self.agents):
            joined = partial_broadcast_join(
                joined, dimension.read(), [dimension.key], keys_in=facts
            )
            columns += dimension.read().columns
        return joined.select(*columns)

    def _store_usage(self, requests: DataFrame, folder: str) -> DataFrame:
        """Stage all natural keys with their `count` and existing `key`, if any, in a single pass."""
        dimensions = (self.hosts, self.pages, self.agents)
        existing = reduce(
            DataFrame.unionByName, (dimension.keys() for dimension in dimensions)
        )
        values = requests.unpivot(
            [], [dimension.text for dimension in dimensions], "field", "text"
        )
        usage = (
            values.groupBy("field", "text")
            .count()
            .join(existing, ["field", "text"], "left")
        )
        usage.write.partitionBy("field").parquet(folder)
        return self.store.spark.read.schema(usage.schema).parquet(folder)

    def _add_facts(self, facts: DataFrame, batch: int, expected_count: int) -> None:
        """Append the current batch's facts and raise if the row count is not `expected_count`."""
        observation = Observation()
        batch_facts = facts.withColumn("load", F.lit(batch).cast("bigint"))
        written = self._facts.append(
            batch_facts.observe(observation, F.count("*").alias("facts"))
        )
        if written.inputFiles() and observation.get["facts"] == expected_count:
            return
        # Empty writes report no metric and retried tasks double-count, so count the stored rows.
        if (
            actual_count := written.filter(F.col("load") == batch).count()
        ) != expected_count:
            raise ValueError(f"{expected_count} requests gave {actual_count} facts")
