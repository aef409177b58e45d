"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Hostnames and protocol tokens are case-insensitive only for ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
