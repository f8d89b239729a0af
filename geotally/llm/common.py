"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geotally.session import ensure_checkpoint_dir, scratch_dir


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, or the first ``wish_2``, ``wish_3``, ... that no column of
    ``df`` has (names compare without case, as Spark resolves them)."""
    taken = {c.lower() for c in df.columns}
    name, n = wish, 1
    while name.lower() in taken:
        n += 1
        name = f"{wish}_{n}"
    return name


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither repeat its Python work nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared scratch folder and read
    back: like :func:`settled`, for wide rows of which later steps read only
    some columns."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
