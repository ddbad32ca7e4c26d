"""Log level ranking: TRACE 0, DEBUG 1, INFO 2, WARN 3, ERROR 4, FATAL 5.

Entry levels are matched exactly (case kept): any other value, another case, unknown
names and null rank 0. Only a requested level is upper-cased before lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level names and their ranks, lowest first.
LEVELS = {"TRACE": 0, "DEBUG": 1, "INFO": 2, "WARN": 3, "ERROR": 4, "FATAL": 5}


def normalised_level(level: Column) -> Column:
    """Level trimmed and upper-cased for grouping (null stays null)."""
    return F.upper(F.trim(level))
