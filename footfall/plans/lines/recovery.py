"""Recovery of rejected lines that use a similar log format or were concatenated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.log_line import is_valid_line
from footfall.operators.parsing import (
    REQUEST_COLUMNS,
    REQUEST_SCHEMA,
    parse_every_line,
    rejected_lines,
)
from footfall.storage.store import AppendTable, Store

_REPAIR_COLUMNS = ("line_id", "part", "repair", "raw_log")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return each invalid line's `line_id`, `part`, first successful `repair` and repaired text.

    Each repair is applied independently to the trimmed line. Two concatenated lines are split into
    parts 1 and 2. An unrecoverable line is returned unchanged, with the repair `none`.
    """
    line = F.col("stripped")
    repairs = {
        "trimmed": line,
        "common_format": F.concat(line, F.lit(' "-" "-"')),
        "empty_agent": F.regexp_replace(line, r'""\z', '"-"'),
        "escaped_quotes": F.replace(line, F.lit('\\"'), F.lit("%22")),
        "virtual_host": F.regexp_replace(line, r"\A\S*:\d++ ", ""),
        "extra_fields": F.regexp_extract(line, r'(?s)\A.*"', 0),
    }

    def to_result(repair: str, parts: Column) -> Column:
        return F.struct(F.lit(repair).alias("repair"), parts.alias("parts"))

    first_valid_repair = F.coalesce(
        *(
            F.when(is_valid_line(text), to_result(name, F.array(text)))
            for name, text in repairs.items()
        ),
        F.get(
            F.transform(_valid_splits(line), lambda parts: to_result("glued", parts)), 0
        ),
        to_result("none", F.array("raw_log")),
    )
    return (
        rejected_lines(lines)
        .withColumn("stripped", F.btrim("raw_log", F.lit(" \t\n\v\f\r")))
        .select("line_id", F.inline(F.array(first_valid_repair)))
        .select("line_id", "repair", F.posexplode("parts").alias("place", "raw_log"))
        .withColumn("part", F.col("place") + 1)
        .select(*_REPAIR_COLUMNS)
    )


def _valid_splits(line: Column) -> Column:
    """Return every split after a double quote that yields two valid lines, from left to right."""

    def split_at(position: Column) -> Column:
        return F.array(F.left(line, position), F.substr(line, position + 1))

    occurrences = F.sequence(F.lit(1), F.regexp_count(line, F.lit('"')))
    positions = F.transform(
        occurrences,
        lambda n: F.length(F.call_function("substring_index", line, F.lit('"'), n)) + 1,
    )
    valid_positions = F.filter(
        positions, lambda pos: F.forall(split_at(pos), is_valid_line)
    )
    return F.transform(valid_positions, split_at)


class RecoveredLines:
    """Requests recovered from rejected lines, and the unrecoverable lines, stored in `folder`.

    The caller numbers batches from 0. Writes are idempotent: replaying a batch does not duplicate it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        repair_schema = "line_id bigint, part int, repair string, raw_log string"
        schema = f"{repair_schema}, valid boolean, {REQUEST_SCHEMA}"
        self._lines = AppendTable(self.store, "lines", schema, partition_by=["valid"])

    def recover(self, lines: DataFrame, batch: int) -> None:
        parsed = parse_every_line(repair_lines(lines), keep=_REPAIR_COLUMNS)
        self.store.run_batch(batch, lambda: self._lines.append(parsed))

    def outcomes(self) -> DataFrame:
        """Return the `repair_lines` results for all batches."""
        return self._lines.read().select(*_REPAIR_COLUMNS)

    def requests(self) -> DataFrame:
        recovered = self._lines.read().filter("valid")
        return recovered.select("line_id", "part", "repair", *REQUEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._lines.read().filter("NOT valid").select("line_id", "raw_log")
