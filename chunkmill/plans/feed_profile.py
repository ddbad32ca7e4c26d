"""Which fields the items of JSON feeds carry, to lay out the columns of an import's target."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from chunkmill.functions.jsontext import value_end
from chunkmill.plans.json_chunks import parsed_documents
from chunkmill.session import materialize, ship_package
from chunkmill.sources.json_docs import elements

KINDS = ["nulls", "booleans", "integers", "decimals", "strings", "arrays", "objects"]
_BY_FIRST = {"n": "nulls", "t": "booleans", "f": "booleans", '"': "strings", "[": "arrays", "{": "objects"}


def _text(literal: str) -> str:
    """A JSON string's text; half of a surrogate pair, which UTF-8 can't hold, becomes U+FFFD."""
    return json.loads(literal).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def own_fields(item: str) -> dict[str, tuple[str, int | None]]:
    """Kind of each field of a compact JSON object, and the UTF-8 length of strings; the last of equal names holds."""
    found, at = {}, 1
    while item[at] != "}":
        at += item[at] == ","
        colon = value_end(item, at)
        end = value_end(item, colon + 1)
        value = item[colon + 1:end]
        kind = _BY_FIRST.get(value[0]) or ("decimals" if set(value) & set(".eE") else "integers")
        found[_text(item[at:colon])] = kind, len(_text(value).encode()) if kind == "strings" else None
        at = end
    return found


_FIELD = StructType([StructField("field", StringType()), StructField("kind", StringType()), StructField("bytes", LongType())])


@F.pandas_udf(ArrayType(_FIELD))
def _fields(items: pd.Series) -> pd.Series:
    return pd.Series([[{"field": name, "kind": kind, "bytes": size} for name, (kind, size) in own_fields(item).items()]
                      for item in items], dtype=object)


def field_profile(items: DataFrame) -> DataFrame:
    """One row per field name of the objects among JSON elements (source, value).

    Columns: field, items that have it, missing (all other items), documents with such an item, items
    by type of the value, and the longest string in bytes. A number is an integer if it is written
    without point and exponent. Elements that aren't objects are left out.
    """
    ship_package(items.sparkSession)
    objects = items.where(F.col("value").startswith("{"))
    found = objects.select("source", F.inline(_fields("value")))
    per_document = materialize(found.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("items"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS], F.max("bytes").alias("max_bytes")))
    total = objects.count()
    return per_document.groupBy("field").agg(
        F.sum("items").alias("items"), (F.lit(total) - F.sum("items")).cast("long").alias("missing"),
        F.count(F.lit(1)).alias("documents"), *[F.sum(kind).alias(kind) for kind in KINDS], F.max("max_bytes").alias("max_bytes"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the items of all received JSON arrays."""
    return field_profile(elements(parsed_documents(spark, data_dir)))
