"""Load all datasets of the bookstore from the root folder that the session's configuration names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The setting that names the root folder.
ROOT_SETTING = "dataset.bookstore"

_CUSTOMERS = "customer_id string, email string, profile string, updated string"
_BOOKS = "book_id string, title string, author string, category string, price double"
_LINES = "array<struct<book_id: string, quantity: bigint, subtotal: bigint>>"
#: Folder below the root, file format and columns of every dataset.
DATASETS = [
    ("customers-json", "json", _CUSTOMERS),
    ("customers-json-new", "json", _CUSTOMERS),
    ("books-csv", "csv", _BOOKS),
    ("books-csv-new", "csv", _BOOKS),
    ("orders", "parquet", f"order_id string, order_timestamp bigint, customer_id string, quantity bigint, books {_LINES}, landed_file string"),
    ("books-cdc", "json", "book_id string, title string, author string, category string, price double, row_status string, row_time timestamp, landed_file string"),
]
#: How the files are written, so that every text comes back as it was: NULL has a mark of its own, and quotes are doubled.
FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "csv": {
        "header": "true", "sep": ";", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0001",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}


def dataset_rows(spark: SparkSession) -> DataFrame:
    """The list of datasets as typed rows ``(dataset, format, columns)``."""
    return spark.createDataFrame(DATASETS, "dataset string, format string, columns string")


def load_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Load every dataset below the configured root into a typed Parquet table in the folder ``tables``.

    Returns ``(dataset, format, rows)`` with the rows of each table.  Another
    environment needs only another value of the setting.
    """
    root = spark.sql("SELECT '${" + ROOT_SETTING + "}' AS root").first()["root"]
    if not root or root.startswith("${"):
        raise ValueError(f"the setting {ROOT_SETTING} must name the root folder of the datasets")
    counts = []
    datasets = dataset_rows(spark)
    for name, form, columns in datasets.collect():
        source = spark.read.format(form).schema(columns).options(**FORMAT_OPTIONS[form]).load(f"{root}/{name}")
        source.write.parquet(f"{tables}/{name}")
        counts.append(spark.read.schema(columns).parquet(f"{tables}/{name}").agg(F.lit(name).alias("dataset"), F.count("*").alias("rows")))
    loaded = counts[0]
    for count in counts[1:]:
        loaded = loaded.union(count)
    return datasets.join(loaded, "dataset").select("dataset", "format", "rows")
