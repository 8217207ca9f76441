"""Schemas, managed and external tables, and the three kinds of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.session import new_work_dir, table_path, unique_name
from tarn.sources import storage
from tarn.sources.tables import quote_str


def _describe_kind(spark: SparkSession, table: str) -> tuple[str, str]:
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return info.get("Type", ""), info.get("Location", "")


def managed_and_external_copies(spark: SparkSession, source: DataFrame, work: str) -> list[tuple[str, int, bool]]:
    """Copy ``source`` into a managed and an external table of a new schema, drop both.

    Returns ``(kind, rows_before_drop, files_remain)`` per table kind.  The
    schema's own location is under ``work`` so managed files stay in shared
    storage; the session's current schema is restored afterwards.
    """
    schema = unique_name("lakehouse")
    view = unique_name("src")
    source.createOrReplaceTempView(view)
    ext_path = f"{work}/external_employees"
    previous = spark.catalog.currentDatabase()
    out = []
    try:
        spark.sql(f"CREATE SCHEMA {schema} LOCATION {quote_str(work + '/' + schema + '.db')}")
        spark.sql(f"USE {schema}")
        spark.sql(f"CREATE TABLE managed_employees USING parquet AS SELECT * FROM {view}")
        spark.sql(
            f"CREATE TABLE external_employees USING parquet LOCATION {quote_str(ext_path)} AS SELECT * FROM {view}"
        )
        listed = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {schema}").collect()}
        if not {"managed_employees", "external_employees"} <= listed:
            raise RuntimeError(f"tables missing from SHOW TABLES: {listed}")
        found = {}
        for kind, name in (("managed", "managed_employees"), ("external", "external_employees")):
            typ, loc = _describe_kind(spark, name)
            if typ.upper() != kind.upper():
                raise RuntimeError(f"{name} is described as {typ}, expected {kind}")
            found[kind] = (loc, spark.table(name).count())
        spark.sql("DROP TABLE managed_employees")
        spark.sql("DROP TABLE external_employees")
        listed = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {schema}").collect()}
        if listed & {"managed_employees", "external_employees"}:
            raise RuntimeError("dropped tables are still listed")
        for kind in ("managed", "external"):
            loc, rows = found[kind]
            remain = bool(storage.list_files(spark, loc))
            if remain and spark.read.parquet(loc).count() != rows:
                raise RuntimeError(f"{kind} files left behind do not hold the table's rows")
            out.append((kind, rows, remain))
    finally:
        spark.sql(f"USE {previous}")
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
        spark.catalog.dropTempView(view)
    return out


def managed_external_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Managed vs external tables: only the external table's files survive a drop."""
    rows = managed_and_external_copies(spark, spark.read.parquet(table_path(sf_dir, "employees")), new_work_dir(spark, "catalog"))
    return spark.createDataFrame(rows, "kind string, rows_before_drop bigint, files_remain boolean")


def book_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stored, a temporary and a global temporary view over the catalog.

    They are made in a schema and a session of their own, so that views of the
    same names in the caller's session stay as they are.
    """
    schema = unique_name("views")
    session, other = spark.newSession(), spark.newSession()
    catalog_path = table_path(sf_dir, "book_catalog")
    src = f"parquet.`{catalog_path}`"
    defs = [
        ("cs_books", "stored", f"CREATE VIEW {schema}.cs_books AS SELECT * FROM {src} WHERE category = 'Computer Science'"),
        ("book_categories", "temporary", f"CREATE OR REPLACE TEMP VIEW book_categories AS SELECT DISTINCT category FROM {src}"),
        (
            "priced_books",
            "global temporary",
            f"CREATE OR REPLACE GLOBAL TEMP VIEW priced_books AS SELECT * FROM {src} WHERE price > 30 ORDER BY price DESC",
        ),
    ]
    qualified = {"cs_books": f"{schema}.cs_books", "book_categories": "book_categories", "priced_books": "global_temp.priced_books"}
    out = []
    try:
        session.sql(f"CREATE SCHEMA {schema} LOCATION {quote_str(new_work_dir(spark, schema))}")
        for _, _, ddl in defs:
            session.sql(ddl)
        listed = {r["tableName"] for place in (schema, "global_temp") for r in session.sql(f"SHOW TABLES IN {place}").collect()}
        for name, kind, _ in defs:
            if name not in listed:
                raise RuntimeError(f"view {name} is not listed")
            count = session.table(qualified[name]).count()
            try:
                other.table(qualified[name]).limit(1).collect()
                visible = True
            except Exception:
                visible = False
            out.append((name, kind, count, visible))
    finally:
        session.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
        session.sql("DROP VIEW IF EXISTS book_categories")
        session.sql("DROP VIEW IF EXISTS global_temp.priced_books")
    return spark.createDataFrame(out, "view_name string, view_kind string, row_count bigint, visible_elsewhere boolean")


BOOK_VIEWS_SQL = """
SELECT 'cs_books' AS view_name, 'stored' AS view_kind, count(*) AS row_count, true AS visible_elsewhere
FROM book_catalog WHERE category = 'Computer Science'
UNION ALL SELECT 'book_categories', 'temporary', count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END), false FROM book_catalog
UNION ALL SELECT 'priced_books', 'global temporary', count(*), true FROM book_catalog WHERE price > 30
"""

MANAGED_EXTERNAL_TABLES_SQL = """
SELECT 'managed' AS kind, count(*) AS rows_before_drop, false AS files_remain FROM employees
UNION ALL SELECT 'external', count(*), true FROM employees
"""


def table_write_sequence(spark: SparkSession, name: str, base: str, new: str, location: str) -> list[tuple[int, str, int]]:
    """Create, replace, overwrite and append a table from Parquet folders.

    A write with an extra column is attempted between the overwrite and the
    append and must be rejected, leaving the table as it was.  Returns
    ``(write_no, kind, rows_after)`` for each successful write.
    """
    from tarn.sources.tables import insert_into

    out = []

    def rows() -> int:
        spark.catalog.refreshTable(name)
        return spark.table(name).count()

    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quote_str(location)} AS SELECT * FROM parquet.`{base}`")
    out.append((1, "create", rows()))
    spark.read.parquet(base).write.mode("overwrite").format("parquet").option("path", location + "_v2").saveAsTable(name)
    out.append((2, "replace", rows()))
    spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT * FROM parquet.`{base}`")
    out.append((3, "overwrite", rows()))
    before = rows()
    from pyspark.sql import functions as F

    try:
        insert_into(spark.read.parquet(base).withColumn("loaded_at", F.current_timestamp()), name, overwrite=True)
        raise RuntimeError("a write with an extra column was accepted")
    except ValueError:
        pass
    if rows() != before:
        raise RuntimeError("a rejected write changed the table")
    spark.sql(f"INSERT INTO {name} SELECT * FROM parquet.`{new}`")
    out.append((4, "append", rows()))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return out


def csv_table_append_refresh(spark: SparkSession, name: str, folder: str, columns_ddl: str, more: DataFrame) -> DataFrame:
    """A table over a CSV folder sees rows appended behind the catalog only after a refresh.

    Appends ``more`` to the folder as CSV files, refreshes the table, reads its
    rows, then drops the table (its files stay) and returns the rows read back
    from the folder.
    """
    from tarn.sources.files import append_csv, create_csv_table

    table = create_csv_table(spark, name, folder, columns_ddl)
    before = table.count()  # lists and caches the folder's files
    append_csv(more, folder)
    if spark.table(name).count() != before:
        raise RuntimeError("the table shows new files before its refresh")
    spark.catalog.refreshTable(name)
    refreshed = spark.table(name).count()
    spark.sql(f"DROP TABLE {name}")
    again = spark.read.schema(columns_ddl).option("header", "true").option("sep", ";").csv(folder)
    if again.count() != refreshed:
        raise RuntimeError("the table's files did not survive the drop")
    return again
