"""Retention for a catalog table of requests that is partitioned by `day`."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import mask_host
from footfall.functions.times import utc_day
from footfall.storage.store import PartitionedTable, Store


def save_by_day(requests: DataFrame, table: str) -> None:
    """Save requests as a new managed table with one partition per UTC day."""
    by_day = requests.withColumn("day", utc_day("timestamp")).hint("rebalance", "day")
    by_day.write.partitionBy("day").saveAsTable(table, format="parquet")


def apply_retention(
    spark: SparkSession, table: str, keep_from: date, unmasked_from: date
) -> None:
    """Drop partitions before `keep_from`, and mask hosts before `unmasked_from` or with a null day.

    Newer partitions are neither read nor written. A run interrupted at any point is completed by
    the next, provided that nothing else writes to the old partitions in between. Dropping a
    partition deletes its files only for a managed table; an external table's files stay in place.
    """
    staging = _MaskedPartitionStaging(spark, table)
    staging.publish()
    _drop_expired_partitions(spark, table, keep_from)
    _mask_days(spark.table(table), staging, unmasked_from)


class _MaskedPartitionStaging(PartitionedTable):
    """Stages masked partitions in a hidden subfolder of the catalog table, which readers skip."""

    def __init__(self, spark: SparkSession, table: str):
        table_metadata = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
        )
        store = Store(
            spark, f"{json.loads(table_metadata.first()[0])['location']}/_retention"
        )
        super().__init__(
            store, "masked", spark.table(table).schema.toDDL(), partition_by="day"
        )
        self._table = table

    def replace(self, masked_requests: DataFrame) -> None:
        self._store.run_batch(
            self._store.finished_batches(), lambda: self.stage(masked_requests)
        )
        self.publish()

    def _swap_in(self, staged: DataFrame) -> None:
        # Use a separate session so that this setting does not affect the caller's other writes.
        session = self._store.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        session.catalog.setCurrentDatabase(self._store.spark.catalog.currentDatabase())
        masked_requests = session.read.schema(staged.schema).parquet(self._staged)
        masked_requests.write.insertInto(self._table, overwrite=True)
        self._store.spark.catalog.refreshTable(self._table)


def _drop_expired_partitions(spark: SparkSession, table: str, keep_from: date) -> None:
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", args={"table": table})
    day = F.substring_index("partition", "=", -1)
    expired = partitions.filter(day.try_cast("date") < keep_from).select(day).collect()
    if expired:
        partition_specs = ", ".join(f"PARTITION (day = '{row[0]}')" for row in expired)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partition_specs}",
            args={"table": table},
        )


def _mask_days(
    requests: DataFrame, staging: _MaskedPartitionStaging, unmasked_from: date
) -> None:
    day = F.col("day")
    masked_ip = mask_host(F.col("ip"))
    day_label = F.coalesce(day.cast("string"), F.lit("unknown"))
    requests_to_mask = requests.filter(day.isNull() | (day < unmasked_from))
    unmasked_days = (
        requests_to_mask.filter(F.col("ip") != masked_ip)
        .agg(F.collect_set(day_label))
        .first()[0]
    )
    if unmasked_days:
        staging.replace(
            requests_to_mask.filter(day_label.isin(unmasked_days)).withColumn(
                "ip", masked_ip
            )
        )
    # Clear the staged copy so that it does not outlive the partitions' retention period.
    staging.stage(requests.limit(0))
