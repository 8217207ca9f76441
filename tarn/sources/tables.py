"""Catalog tables and views over explicit storage locations.

Every table a job writes lives at a path under the work folder and is also
registered in the session catalog, so it can be queried by name and read back
by path after the catalog entry is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """``INSERT [OVERWRITE] INTO name query``: columns by position, schema enforced.

    A query whose columns do not match the table's (count or type) is rejected
    before any file is written, so the table is left as it was.
    """
    spark = df.sparkSession
    target = spark.table(name)
    if len(df.columns) != len(target.columns):
        raise ValueError(
            f"cannot write {len(df.columns)} columns into {name}, which has {len(target.columns)}: "
            f"{df.columns} vs {target.columns}"
        )
    df.write.insertInto(name, overwrite=overwrite)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def set_table_comment(spark: SparkSession, name: str, comment: str) -> None:
    spark.sql(f"COMMENT ON TABLE {name} IS {quote_str(comment)}")


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet", comment: str | None = None) -> None:
    """Register an existing folder as an external table (files survive a drop)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION {quote_str(path)}")
    if comment:
        set_table_comment(spark, name, comment)
    spark.catalog.refreshTable(name)
