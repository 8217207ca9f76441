"""Session-level helpers: the shared work folder, unique names and table paths.

Jobs that write (tables, checkpoints, landing folders) place their files under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a cluster; only a local-mode session without the setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs that write"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tarn-")
    return _LOCAL_ROOTS[key]


def unique_name(prefix: str) -> str:
    """A catalog-safe name that does not collide with other runs."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/tarn/{unique_name(label)}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps neither redo nor lose it."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table_dir(spark: SparkSession, name: str) -> str:
    """The folder under the work root of a table that each run of its job replaces."""
    return f"{work_root(spark)}/tarn/tables/{name}"


def table_path(sf_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))


def stream_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder as a file stream.

    The file source lists a folder or a glob, so a single-file table is named
    by a one-file glob; files added beside it later are not picked up.
    """
    path = table_path(sf_dir, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path[:-1] + "[" + path[-1] + "]")
