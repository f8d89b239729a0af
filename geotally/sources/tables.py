"""Access to a folder of landed Parquet tables, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.  Columns a job does not use are
    pruned at the Parquet scan, and its filters are pushed into it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has
    cores (a small file or a single row group) round-robin over the cores,
    so per-row work such as tokenising runs in parallel.  Large inputs
    already arrive in many splits and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
