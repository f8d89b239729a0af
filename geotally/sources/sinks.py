"""Text sinks: ``key<TAB>value`` lines, no header, quoting or escaping.

Spark's CSV writer would quote empty strings and escape quotes, so lines are
built with ``concat_ws`` and written with the plain text writer.  A value
holding a tab or line break makes the text ambiguous; the DataFrame that a
job returns stays the exact result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.session import scratch_dir


def _line(columns: list[str]) -> Column:
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")


def write_kv_text(df: DataFrame, columns: list[str], path: str,
                  order_by: list[Column] | None = None) -> None:
    """Write one text file of tab-joined ``columns``, globally ordered by
    ``order_by``.  Fails if ``path`` exists.

    One file has one writer, so its task sorts all rows, on disk if need be.
    Use :func:`write_ranged_text` for results that outgrow one task."""
    (df.repartition(1).sortWithinPartitions(*(order_by or [F.col(columns[0])]))
       .select(_line(columns)).write.mode("errorifexists").text(path))


def write_ranged_text(df: DataFrame, columns: list[str], path: str, key: str,
                      order_by: list[Column]) -> None:
    """Write several text files that hold disjoint, ascending ranges of
    ``key`` and are each ordered by ``order_by``, which starts with the key.
    Fails if ``path`` exists."""
    (df.repartitionByRange(F.col(key)).sortWithinPartitions(*order_by)
       .select(_line(columns)).write.mode("errorifexists").text(path))


def write_sharded_text(df: DataFrame, columns: list[str], path: str, key: str,
                       n: int = 3, order_by: list[Column] | None = None) -> None:
    """Write ``n`` text files; every value of ``key`` lands in exactly one file
    and each file is ordered by ``order_by`` (default: the key).  Fails if
    ``path`` exists."""
    if n < 1:
        raise ValueError("n must be at least 1")
    order = order_by or [F.col(key)]
    (df.repartition(n, F.col(key))
       .sortWithinPartitions(*order)
       .select(_line(columns))
       .write.mode("errorifexists").text(path))


def write_split_text(df: DataFrame, column: str, by: str, path: str) -> None:
    """Write the texts of ``column``, one a line, into a folder ``<by>=<value>``
    for each value of ``by``; null has a folder of its own.  Fails if ``path``
    exists.

    Rows are gathered by value so that folders hold few files, and a value with
    very many rows is spread over several tasks."""
    (df.select(F.col(column).alias("value"), by).hint("rebalance", by)
       .write.mode("errorifexists").partitionBy(by).text(path))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared scratch folder
    and read back, so that several outputs share one computation and nothing
    stays in the executors' memory."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
