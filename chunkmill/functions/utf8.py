"""UTF-8 validity of binary content.

Spark's ``is_valid_utf8`` answers yes or no on the JVM side; only invalid content goes
through this small Arrow UDF, which finds the length of the longest valid prefix.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_prefix_length(data: bytes) -> int:
    """Largest n such that the first n bytes are valid UTF-8 (Unicode definition)."""
    try:
        bytes(data).decode("utf-8")
    except UnicodeDecodeError as err:
        return err.start
    return len(data)


@F.pandas_udf(T.LongType())
def _prefix(contents: pd.Series) -> pd.Series:
    return pd.Series([None if c is None else valid_prefix_length(c) for c in contents], dtype="Int64")


def first_bad_offset(content: Column) -> Column:
    """Offset of the first byte that breaks UTF-8, or null when the content is valid."""
    return F.when(~F.is_valid_utf8(content), _prefix(content))
