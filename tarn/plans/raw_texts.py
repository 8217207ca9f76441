"""What the raw JSON texts of the landed tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.json_fields import count_fields
from tarn.session import read_table

#: Tables with a column of raw JSON text.
JSON_COLUMNS = [("events", "props"), ("shop_customers", "profile"), ("customer_updates", "profile")]


def json_fields_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields and types in the JSON texts of events and customers, and how many texts are broken."""
    texts = [read_table(spark, sf_dir, t).select(F.lit(f"{t}.{c}").alias("source"), F.col(c).alias("text")) for t, c in JSON_COLUMNS]
    return count_fields(reduce(DataFrame.union, texts))
