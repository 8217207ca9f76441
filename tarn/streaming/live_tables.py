"""The bookstore's live tables, refreshed in dependency order.

::

    order files     -> orders_raw (incremental)  -+
    customer files  -> customers  (recomputed)   -+-> orders_cleaned (incremental, drop rule)
                                                       -> cn_daily_customer_books, fr_daily_customer_books (recomputed)
    change files    -> books_bronze (incremental) -> books_silver (incremental, apply changes)
                                                       -> author_counts_state (recomputed)
    orders_cleaned + books_silver -> books_sales (view)

Incremental tables are Structured Streaming queries run with ``availableNow``
on their own checkpoints, so each refresh reads only newly landed input.
Recomputed tables are batch queries over all current rows, replacing a new
version of their table.  Every refresh appends progress, lineage,
data-quality and error events to the run log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.cdc import apply_changes
from tarn.operators.quality import Expectation, expect
from tarn.operators.runlog import RunLog
from tarn.operators.versioned import VersionedTable
from tarn.sources.tables import register_external
from tarn.streaming.ingest import ingest_folder, remembered_schema
from tarn.streaming.medallion import clean_orders, daily_books
from tarn.streaming.sinks import replace_each_batch, run_foreach_batch

ORDER_ID_RULE = Expectation("valid_order_number", "order_id IS NOT NULL", "drop")

# Gold tables: (dataset name, country kept exactly as written in profiles).
COUNTRY_TABLES = [("cn_daily_customer_books", "China"), ("fr_daily_customer_books", "France")]

CHANGE_COLUMNS = ["book_id", "title", "author", "category", "price", "row_status", "row_time", "landed_file"]
CONTROL_COLUMNS = ["row_status", "row_time", "landed_file"]

REFRESH_ORDER = [
    "orders_raw",
    "customers",
    "orders_cleaned",
    "cn_daily_customer_books",
    "fr_daily_customer_books",
    "books_bronze",
    "books_silver",
    "author_counts_state",
]


@dataclass
class Source:
    """A folder (or glob) of input files and how to read it."""

    path: str
    fmt: str = "json"
    options: dict = field(default_factory=dict)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; timestamps carry their offset, so that they stay distinct when clocks change."""
    times = {name for name, kind in df.dtypes if kind == "timestamp"}
    return df.select(
        *[(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX") if c in times else F.col(c).cast("string")).alias(c) for c in df.columns]
    )


def country_daily(cleaned: DataFrame, country: str | None = None) -> DataFrame:
    """Daily books per customer; one country (exact match) or, if None, every country."""
    if country is None:
        return daily_books(cleaned, extra_keys=["country"])
    return daily_books(cleaned.filter(F.col("country") == F.lit(country)))


def author_counts(books: DataFrame) -> DataFrame:
    """Current books per author (NULL authors form one group), with the refresh time."""
    return books.groupBy("author").agg(F.count(F.lit(1)).alias("books_count")).withColumn(
        "updated_time", F.current_timestamp()
    )


def book_sales(cleaned_orders: DataFrame, books: DataFrame) -> DataFrame:
    """One row per order line whose book is current: title, order quantity, line quantity."""
    lines = cleaned_orders.select("quantity", F.explode("books").alias("line"))
    cur = books.select("book_id", "title")
    joined = lines.join(cur, F.col("line.book_id") == cur["book_id"], "inner")
    return joined.select("title", "quantity", F.col("line.quantity").alias("line_quantity"))


def title_totals(cleaned_orders: DataFrame, books: DataFrame) -> DataFrame:
    """Books sold and order lines per current title.

    Lines are summed per book id first (map-side combined, so best sellers
    collapse before the shuffle), joined to the current books (unique key),
    then rolled up per title.
    """
    per_book = (
        cleaned_orders.select(F.explode("books").alias("line"))
        .groupBy(F.col("line.book_id").alias("book_id"))
        .agg(F.sum("line.quantity").alias("qty"), F.count(F.lit(1)).alias("n"))
    )
    joined = per_book.join(books.select("book_id", "title"), "book_id", "inner")
    return joined.groupBy("title").agg(
        F.sum("qty").cast("bigint").alias("books_sold"), F.sum("n").cast("bigint").alias("order_lines")
    )


class BookstoreLiveTables:
    """Live bookstore tables under ``root``, fed by three landing sources."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        orders: Source,
        customers: Source,
        changes: Source,
        order_rule: Expectation = ORDER_ID_RULE,
        name_prefix: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders_src, self.customers_src, self.changes_src = orders, customers, changes
        self.order_rule = order_rule
        self.prefix = name_prefix
        self.log = RunLog(spark, f"{self.root}/_run_log")
        self.customers = VersionedTable(spark, f"{self.root}/customers")
        self.orders_cleaned = VersionedTable(spark, f"{self.root}/orders_cleaned")
        self.gold = {name: VersionedTable(spark, f"{self.root}/{name}") for name, _ in COUNTRY_TABLES}
        self.books = VersionedTable(spark, f"{self.root}/books_silver")
        self.author_counts = VersionedTable(spark, f"{self.root}/author_counts_state")

    # ------------------------------------------------------------- locations

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table_name(self, name: str) -> str | None:
        return f"{self.prefix}_{name}" if self.prefix else None

    # -------------------------------------------------------------- datasets

    def refresh_orders_raw(self) -> int:
        """Incremental: new order files, column types inferred once and kept."""
        n = ingest_folder(
            self.spark,
            self.orders_src.path,
            self.folder("orders_raw"),
            self.checkpoint("orders_raw"),
            fmt=self.orders_src.fmt,
            infer_options=self.orders_src.options,
        )
        self._register("orders_raw", "Raw order records, ingested incrementally from landed files")
        return n

    def refresh_customers(self) -> int:
        """Recomputed: the full customer lookup, re-read from its files."""
        df = self.spark.read.format(self.customers_src.fmt).options(**self.customers_src.options).load(
            self.customers_src.path
        )
        return self._refresh(self.customers, df)

    def refresh_orders_cleaned(self, round_no: int | None, run_id: str) -> int:
        """Incremental: drop rule, customer attributes, epoch to timestamp."""
        raw = self.spark.read.parquet(self.folder("orders_raw")).schema
        stream = self.spark.readStream.schema(raw).parquet(self.folder("orders_raw"))
        rule = self.order_rule
        customers, target = self.customers, self.orders_cleaned
        if not target.exists():
            VersionedTable.create(self.spark, target.root, clean_orders(self.spark.createDataFrame([], raw), customers.read()).schema)
        before = target.entry().rows_after

        def sink(batch: DataFrame, batch_id: int) -> None:
            if target.entry().batch < batch_id:
                checked = expect(batch, [rule])
                target.append(clean_orders(checked.df, customers.read()), "stream_append", batch=batch_id, quality=checked.metrics)

        try:
            run_foreach_batch(stream, sink, self.checkpoint("orders_cleaned"))
        finally:
            self._log_quality(target, "orders_cleaned", round_no, run_id)
        return target.entry().rows_after - before

    def refresh_country_tables(self) -> dict[str, int]:
        """Recomputed: daily books per customer for each gold country."""
        cleaned = self.orders_cleaned.read()
        return {name: self._refresh(self.gold[name], country_daily(cleaned, country)) for name, country in COUNTRY_TABLES}

    def refresh_books_bronze(self) -> int:
        """Incremental: new change files, every field kept as text."""
        src = self.changes_src
        if src.fmt == "json":
            schema = remembered_schema(
                self.spark, src.path, "json", f"{self.checkpoint('books_bronze')}/_schema",
                {"primitivesAsString": "true", **src.options},
            )
            transform = None
        else:
            schema = remembered_schema(self.spark, src.path, src.fmt, f"{self.checkpoint('books_bronze')}/_schema", src.options)
            transform = as_text
        n = ingest_folder(
            self.spark, src.path, self.folder("books_bronze"), self.checkpoint("books_bronze"),
            fmt=src.fmt, schema=schema, transform=transform,
        )
        self._register("books_bronze", "Raw book change records as text, ingested incrementally")
        return n

    def refresh_books_silver(self) -> int:
        """Incremental: fold new changes into the current books (latest change per key wins)."""
        folder = self.folder("books_bronze")
        stream = self.spark.readStream.schema(self.spark.read.parquet(folder).schema).parquet(folder)
        typed = stream.select(
            "book_id", "title", "author", "category",
            F.col("price").try_cast("double").alias("price"),
            "row_status",
            F.col("row_time").try_cast("timestamp").alias("row_time"),
            "landed_file",
        )
        current = apply_changes(typed, ["book_id"], "row_time", F.col("row_status") == "DELETE", CONTROL_COLUMNS)
        if not self.books.exists():
            VersionedTable.create(self.spark, self.books.root, current.schema)
        before = self.books.entry().version
        run_foreach_batch(current, replace_each_batch(self.books), self.checkpoint("books_silver"), "complete")
        now = self.books.entry()
        return now.affected_rows if now.version > before else 0

    def refresh_author_counts(self) -> int:
        return self._refresh(self.author_counts, author_counts(self.books.read()))

    # --------------------------------------------------------------- refresh

    def row_count(self, dataset: str) -> int:
        if dataset in ("orders_raw", "books_bronze"):
            return self.spark.read.parquet(self.folder(dataset)).count()
        tables = {
            "customers": self.customers,
            "orders_cleaned": self.orders_cleaned,
            "books_silver": self.books,
            "author_counts_state": self.author_counts,
            **self.gold,
        }
        return tables[dataset].entry().rows_after

    def refresh(self, round_no: int | None = None, datasets: list[str] | None = None) -> str:
        """Refresh the datasets (default: all) in dependency order; returns the run id."""
        run_id = self.log.new_run()
        todo = datasets or REFRESH_ORDER
        lineage = {
            "orders_raw": [self.orders_src.path],
            "customers": [self.customers_src.path],
            "orders_cleaned": ["orders_raw", "customers"],
            "cn_daily_customer_books": ["orders_cleaned"],
            "fr_daily_customer_books": ["orders_cleaned"],
            "books_bronze": [self.changes_src.path],
            "books_silver": ["books_bronze"],
            "author_counts_state": ["books_silver"],
        }
        steps = {
            "orders_raw": lambda: self.refresh_orders_raw(),
            "customers": lambda: self.refresh_customers(),
            "orders_cleaned": lambda: self.refresh_orders_cleaned(round_no, run_id),
            "cn_daily_customer_books": lambda: self.refresh_country_tables()["cn_daily_customer_books"],
            "fr_daily_customer_books": lambda: self.gold["fr_daily_customer_books"].entry().affected_rows,
            "books_bronze": lambda: self.refresh_books_bronze(),
            "books_silver": lambda: self.refresh_books_silver(),
            "author_counts_state": lambda: self.refresh_author_counts(),
        }
        try:
            for name in REFRESH_ORDER:
                if name not in todo:
                    continue
                if name == "fr_daily_customer_books" and "cn_daily_customer_books" not in todo:
                    self.refresh_country_tables()
                written = steps[name]()
                self.log.add(run_id, name, "lineage", round_no, inputs=lineage[name])
                self.log.add(run_id, name, "progress", round_no, rows_written=int(written or 0),
                             row_count=self.row_count(name))
        except Exception as exc:
            self.log.add(run_id, "refresh", "error", round_no, message=f"{type(exc).__name__}: {exc}")
            self.log.flush()
            raise
        self.log.flush()
        return run_id

    # --------------------------------------------------------------- helpers

    def _log_quality(self, table: VersionedTable, dataset: str, round_no: int | None, run_id: str) -> None:
        """Log the rule counts of all versions that the run log lacks, also those of a refresh that stopped after its commit."""
        if not table.exists():
            return
        logged = self.log.last_quality_version(dataset)
        for version in (v for v in table.versions() if v > logged):
            for q in table.entry(version).parameters.get("quality", []):
                self.log.add(run_id, dataset, "data_quality", round_no, rule=q["rule"], passed=q["passed"], failed=q["failed"],
                             message=f"version {version}")

    def _refresh(self, table: VersionedTable, df: DataFrame) -> int:
        """Let ``df`` replace the table's rows; returns their number."""
        return VersionedTable.create_or_replace(df, table.root, operation="refresh").entry().rows_after

    def _register(self, dataset: str, comment: str) -> None:
        name = self.table_name(dataset)
        if name:
            register_external(self.spark, name, self.folder(dataset), comment=comment)
