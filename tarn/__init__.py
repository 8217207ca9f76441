"""tarn: a lakehouse ELT library on stock Apache Spark and Parquet.

Batch and streaming DataFrame operators for loading raw files, reshaping nested
data, merging updates, applying change feeds, keeping table versions, compacting
files, enforcing data-quality rules, and running bronze/silver/gold pipelines.
"""

__version__ = "0.1.0"
