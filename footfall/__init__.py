"""Web access-log analytics on Apache Spark.

The functions exported here convert between text log files and a requests table. Reports and
batch jobs on that table are in `footfall.plans`; streaming jobs are in `footfall.streaming`.
"""

from footfall.operators.parsing import format_logs, parse_logs, rejected_lines
from footfall.sources.text import read_logs, write_logs

__all__ = ["format_logs", "parse_logs", "read_logs", "rejected_lines", "write_logs"]
