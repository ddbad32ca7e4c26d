"""Lines of whole file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_text_lines(content: Column) -> Column:
    """Lines of UTF-8 text: LF, CR and CRLF end a line, an unterminated last line counts,
    and a final terminator adds no empty line."""
    text = F.regexp_replace(content.cast("string"), r"(\r\n|\r|\n)\z", "")
    return F.when(F.octet_length(content) == 0, F.array().cast("array<string>")).otherwise(
        F.split(text, r"\r\n|\r|\n", -1))
