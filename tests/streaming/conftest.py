from collections.abc import Iterable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from footfall.sources.tables import SCHEMAS
from footfall.streaming.job import StreamJob
from footfall.streaming.sources import arriving_lines
from tests.support import make_arrow_table, timestamp_at


class StreamFeed:
    """A file-based streaming source of test log lines, with a working folder for the job."""

    def __init__(self, spark: SparkSession, root: Path):
        self.folder = str(root / "job")
        self._inbox = root / "inbox"
        self._inbox.mkdir()
        self._numbers = count()
        self.lines = arriving_lines(spark, str(self._inbox))

    def drop_rows(self, rows: Iterable[tuple]) -> None:
        path = self._inbox / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS["access_log"], rows), path)

    def drop(self, log_lines: Iterable[str | None], received: int = 0) -> None:
        self.drop_rows(
            (next(self._numbers), "web", timestamp_at(received), text)
            for text in log_lines
        )

    def run(
        self, job: StreamJob, log_lines: Iterable[str | None], received: int = 0
    ) -> None:
        """Write `log_lines` as a new micro-batch and process it with `job`."""
        self.drop(log_lines, received)
        job.catch_up(self.lines)


@pytest.fixture
def feed(spark, tmp_path, as_if_large) -> StreamFeed:
    return StreamFeed(spark, tmp_path)
